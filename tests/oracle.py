"""Compare a Spark DataFrame with the result of reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "qa_responses",
    "answer_batches",
    "answer_items",
    "corpus_lines",
    "stopword_entries",
    "saved_word_counts",
    "conversations",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]
    return sorted(out, key=repr)


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    collected = sdf.collect()
    cols = sdf.columns
    data = [tuple(_norm(r[c]) for c in cols) for r in collected]
    return cols, sorted(data, key=repr)


def sql_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    data = [tuple(_norm(v) for v in r) for r in res.fetchall()]
    return cols, sorted(data, key=repr)


def close(a: list[tuple], b: list[tuple], rel: float = 1e-6) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if abs(u - v) > rel * max(1.0, abs(u), abs(v)):
                    return False
            elif u != v:
                return False
    return True


def diff_summary(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    sa, sb = set(a), set(b)
    only_a = [r for r in a if r not in sb][:limit]
    only_b = [r for r in b if r not in sa][:limit]
    return f"spark={len(a)} sql={len(b)} only_spark={only_a} only_sql={only_b}"
