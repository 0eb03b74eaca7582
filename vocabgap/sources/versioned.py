"""A table replaced atomically by writing whole new versions.

Each version is a Parquet folder ``<root>/version=<n>`` written by one Spark job;
Spark's commit writes ``_SUCCESS`` last, so a version without it is incomplete
and ignored. Readers take the highest complete version. Replacing the table is
writing version n+1: readers see either the old table or the new one, never a
mix, and a failed write leaves the old version current.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession

from vocabgap.sources.fs import list_dirs, path_exists

_VERSION = re.compile(r"^version=(\d+)$")


def versions(spark: SparkSession, root: str) -> list[int]:
    """Complete versions of the table at ``root``, ascending."""
    found = []
    for name in list_dirs(spark, root):
        m = _VERSION.match(name)
        if m and path_exists(spark, os.path.join(root, name, "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The current (highest complete) version of the table."""
    vs = versions(spark, root)
    if not vs:
        raise FileNotFoundError(f"no complete version under {root}")
    return spark.read.parquet(os.path.join(root, f"version={vs[-1]}"))


def write_next(spark: SparkSession, df: DataFrame, root: str) -> int:
    """Write ``df`` as the next version and return its number."""
    vs = versions(spark, root)
    nxt = (vs[-1] + 1) if vs else 1
    df.write.mode("errorifexists").parquet(os.path.join(root, f"version={nxt}"))
    return nxt
