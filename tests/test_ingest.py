"""The Spark load against a plain-Python statement of the rules, and restarts."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

import ingest_reference as R
from vocabgap.plans import ingest
from vocabgap.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_load_matches_python_rules(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    items = duckdb.sql(f"select batch_id, pos, record from '{d}/answer_items.parquet'").fetchall()
    expected = R.load(items)
    rejects = {(r.batch_id, r.pos): r.reason for r in ingest.ingest_rejects(spark, d).collect()}
    accepted = {(r.batch_id, r.pos): r.asDict() for r in ingest.ingest_responses(spark, d).collect()}
    assert len(rejects) + len(accepted) == len(items)
    for key, (reason, fields) in expected.items():
        if reason:
            assert rejects.get(key) == reason, key
        else:
            row = accepted[key]
            for name, value in fields.items():
                if name == "score":
                    assert R.same_score(value, row[name]), (key, name)
                else:
                    assert row[name] == value, (key, name)


def test_ids_unique_rising_and_above_table(spark, sf001):
    rows = sorted((r.batch_id, r.pos, r.id) for r in ingest.ingest_responses(spark, sf001).collect())
    ids = [r[2] for r in rows]
    assert ids == sorted(ids) and len(set(ids)) == len(ids)
    top = read_table(spark, sf001, "qa_responses").agg(F.max("id")).first()[0]
    assert ids[0] > top


def test_resume_after_stop_equals_one_run(spark, data_root, scratch):
    d = os.path.join(data_root, "sf0.1")
    items = read_table(spark, d, "answer_items")
    batches = read_table(spark, d, "answer_batches")
    base = 1000
    once = ingest.LoadLedger(spark, os.path.join(scratch, "once"))
    ingest.run_ingest_resume(spark, items, batches, once, base)
    stopped = ingest.LoadLedger(spark, os.path.join(scratch, "stopped"))
    assert ingest.run_ingest_resume(spark, items, batches, stopped, base, batches_per_commit=2, max_commits=1) == 1
    # A write that died before its commit marker: ignored on restart.
    spark.createDataFrame([(1, 0)], "batch_id bigint, pos bigint").write.parquet(
        os.path.join(scratch, "stopped", "commit=zz-partial", "_temporary"))
    ingest.run_ingest_resume(spark, items, batches, stopped, base, batches_per_commit=2, max_commits=1)
    ingest.run_ingest_resume(spark, items, batches, stopped, base, batches_per_commit=2)
    ingest.run_ingest_resume(spark, items, batches, stopped, base, batches_per_commit=2)
    a = sorted(tuple(r) for r in once.accepted().collect())
    b = sorted(tuple(r) for r in stopped.accepted().collect())
    assert a == b
    assert len({(r[0], r[1]) for r in b}) == len(b)
    redelivered = {r.batch_id for r in batches.collect()} - {r.batch_id for r in stopped.read().select("batch_id").distinct().collect()}
    assert redelivered, "re-delivered files are skipped whole"


def test_append_keeps_old_rows_and_doubles_on_second_load(spark, sf0001, scratch):
    from vocabgap.sources.tables import table_path

    table = ingest.ResponsesTable(spark, [table_path(sf0001, "qa_responses")], os.path.join(scratch, "loads"))
    items = read_table(spark, sf0001, "answer_items")
    batches = read_table(spark, sf0001, "answer_batches")
    before = read_table(spark, sf0001, "qa_responses").count()
    first = ingest.run_ingest(spark, items, batches, table)
    second = ingest.run_ingest(spark, items, batches, table)
    after = table.read()
    assert after.count() == before + 2 * first["accepted"]
    assert second["total"] == after.count()
    assert after.select("id").distinct().count() == after.count()


def test_random_records_match_python_rules(spark, scratch):
    import json
    import random

    from vocabgap.sources.tables import SCHEMAS

    random.seed(11)
    texts = ["", " ", "abc", "Más información", "x" * 51, "y" * 21, "0.5", "1,5", "n/a", " 12 ", "12x", "-3", "1.5", "NaN", "1e3"]

    def value():
        kind = random.randrange(9)
        if kind == 0:
            return None
        if kind == 1:
            return random.choice(texts)
        if kind == 2:
            return random.randint(-10**12, 10**12)
        if kind == 3:
            return random.choice([0.5, 1.5, -2.5, 1700000000.5, 1e3, 2.0])
        if kind == 4:
            return random.choice([True, False])
        if kind == 5:
            return [1, "a"]
        if kind == 6:
            return {"k": 1}
        return random.choice(texts)

    keys = ["question_id", "question", "human_answer", "llm_answer", "source", "score", "timestamp", "extra"]
    items = []
    for b in range(1, 6):
        for pos in range(40):
            # Made-up records: random keys and value types, some not objects.
            roll = random.random()
            if roll < 0.05:
                text = random.choice(["null", "[1, 2]", "3", '"s"'])
            else:
                rec = {k: value() for k in keys if random.random() < 0.85}
                text = json.dumps(rec)
            items.append((b, pos, text))
    items.append((5, 40, '{"question_id": "cut'))  # made-up truncated record
    path = os.path.join(scratch, "answer_items.parquet")
    spark.createDataFrame(items, SCHEMAS["answer_items"]).write.parquet(path)
    df = spark.read.parquet(path)
    expected = R.load(items)
    rows = {(r.batch_id, r.pos): r for r in ingest.validated_items(df).collect()}
    for key, (reason, fields) in expected.items():
        got = rows[key]
        record = next(t for b, p, t in items if (b, p) == key)
        assert got.reason == reason, (key, record)
        if reason is None:
            for name, v in fields.items():
                if name == "score":
                    assert R.same_score(v, got[name]), (key, name, v, got[name])
                elif name in ("question_id", "question", "human_answer", "llm_answer", "source"):
                    assert R.same_text(v, got[name]), (key, name, v, got[name])
                else:
                    assert got[name] == v, (key, name, v, got[name], record)


def test_nanosecond_times_have_no_month(spark):
    from pyspark.sql import functions as F

    from vocabgap.functions.text import epoch_month

    rows = spark.createDataFrame([(1700000000123456789,), (1700000000,), (1700000000000,), (None,)], "ts long")
    assert [r[0] for r in rows.select(epoch_month("ts")).collect()] == [None, "2023-11", "2023-11", None]
