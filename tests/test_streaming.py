"""The streaming load: restart without loss or double counting, skipped re-deliveries."""

import datetime
import json
import os
import time

import pytest

from vocabgap.sources.stopwords import Stopwords
from vocabgap.sources.tables import SCHEMAS
from vocabgap.streaming.load import ID_STRIDE, StreamingLoad


def record(qid, human, llm, ts=1700000000, **extra):
    # A made-up delivered record.
    r = {"question_id": qid, "question": "q?", "human_answer": human, "llm_answer": llm, "source": "s", "score": 0.5, "timestamp": ts}
    r.update(extra)
    return json.dumps(r)


FILES = {
    1: ("in/a.json", [record("q1", "cat dog", "dog dog"), record("q2", "cat", None)]),
    2: ("in/b.json", [record("q3", "bird", "bird cat"), '{"question_id": "q4", "question": "cut off']),
    3: ("in/a.json", [record("q1", "cat dog", "dog dog"), record("q2", "cat", None)]),
    4: ("in/c.json", [record("q5", "fish", "fish fish fish"), record(None, "x", "y")]),
}


@pytest.fixture()
def landing(spark, scratch):
    items_dir = os.path.join(scratch, "items")
    batches_dir = os.path.join(scratch, "batches")

    def deliver(batch_id):
        path, recs = FILES[batch_id]
        spark.createDataFrame([(batch_id, i, r) for i, r in enumerate(recs)], SCHEMAS["answer_items"]).coalesce(1) \
            .write.mode("append").parquet(items_dir)
        day = datetime.datetime(2024, 1, batch_id, 12)
        spark.createDataFrame([(batch_id, path, day)], SCHEMAS["answer_batches"]).coalesce(1) \
            .write.mode("append").parquet(batches_dir)

    return items_dir, batches_dir, deliver


def counts(load):
    return {(r.corpus, r.word): r["count"] for r in load.word_counts().collect()}


def test_stream_restarts_without_double_counting(spark, scratch, landing):
    items_dir, batches_dir, deliver = landing
    stops = Stopwords.of(spark, ["the"])
    out = os.path.join(scratch, "out")
    deliver(1)
    deliver(2)
    StreamingLoad(spark, items_dir, batches_dir, out, 100, stops).run()
    first = StreamingLoad(spark, items_dir, batches_dir, out, 100, stops)
    assert counts(first) == {("human", "cat"): 2, ("human", "dog"): 1, ("llm", "dog"): 2}
    # Batch 2 holds a cut-off record: refused whole.
    assert {r.reason for r in first.rejected().where("batch_id = 2").collect()} == {"malformed_file"}

    deliver(3)  # re-delivery of a.json
    deliver(4)
    StreamingLoad(spark, items_dir, batches_dir, out, 100, stops).run()
    again = StreamingLoad(spark, items_dir, batches_dir, out, 100, stops)
    again.run()  # nothing new: no change
    assert counts(again) == {("human", "cat"): 2, ("human", "dog"): 1, ("llm", "dog"): 2,
                             ("human", "fish"): 1, ("llm", "fish"): 3}
    acc = again.accepted().collect()
    assert sorted((r.batch_id, r.pos) for r in acc) == [(1, 0), (1, 1), (4, 0)]
    assert all(r.id == 100 + r.batch_id * ID_STRIDE + r.pos + 1 for r in acc)
    existing = spark.createDataFrame([(1, "q0", "q?", "a", "b", "s", 0.5, 1)], SCHEMAS["qa_responses"])
    assert again.responses(existing).count() == 4
    daily = {r.day.day: (r.files, r.redelivered, r.accepted, r.rejected) for r in again.daily_counts().collect()}
    assert daily == {1: (1, 0, 2, 0), 2: (1, 0, 0, 2), 3: (0, 1, 0, 0), 4: (1, 0, 1, 1)}


def test_split_late_and_empty_deliveries_lose_nothing(spark, scratch, landing):
    """A delivery in two files, one registered after its items came, one delivered again and one without records."""
    items_dir, batches_dir, _ = landing
    out = os.path.join(scratch, "out")

    def items(batch_id, *pairs):
        spark.createDataFrame([(batch_id, pos, r) for pos, r in pairs], SCHEMAS["answer_items"]).coalesce(1).write.mode("append").parquet(items_dir)

    def register(batch_id, path):
        day = datetime.datetime(2024, 1, batch_id, 12)
        spark.createDataFrame([(batch_id, path, day)], SCHEMAS["answer_batches"]).coalesce(1).write.mode("append").parquet(batches_dir)

    register(1, "in/a.json")
    items(1, (0, record("q1", "cat", "dog")))
    items(1, (1, record("q2", "bird", None)))
    items(2, (0, record("q3", "fish", None)))
    load = StreamingLoad(spark, items_dir, batches_dir, out, 0, Stopwords.of(spark, []))
    load.run()
    assert sorted((r.batch_id, r.pos) for r in load.accepted().collect()) == [(1, 0), (1, 1)]
    register(2, "in/b.json")
    register(3, "in/a.json")
    register(4, "in/empty.json")
    items(3, (0, record("q1", "cat", "dog")), (1, record("q2", "bird", None)))
    load.run()
    assert sorted((r.batch_id, r.pos) for r in load.accepted().collect()) == [(1, 0), (1, 1), (2, 0)]
    assert counts(load) == {("human", "cat"): 1, ("human", "bird"): 1, ("llm", "dog"): 1, ("human", "fish"): 1}
    daily = {r.day.day: (r.files, r.redelivered, r.accepted, r.rejected) for r in load.daily_counts().collect()}
    assert daily == {1: (1, 0, 2, 0), 2: (1, 0, 1, 0), 3: (0, 1, 0, 0), 4: (1, 0, 0, 0)}


def test_snapshots_keep_counts(spark, scratch, landing):
    items_dir, batches_dir, deliver = landing
    for b in (1, 2, 3, 4):
        deliver(b)
    plain = StreamingLoad(spark, items_dir, batches_dir, os.path.join(scratch, "p"), 0, Stopwords.of(spark, []), snapshot_every=0)
    plain.run()
    snap = StreamingLoad(spark, items_dir, batches_dir, os.path.join(scratch, "s"), 0, Stopwords.of(spark, []), snapshot_every=2)
    snap.run()
    assert snap._epochs("word_count_snapshots") == [1, 3]
    assert counts(snap) == counts(plain)


def test_replayed_micro_batch_rewrites_its_own_output(spark, scratch, landing):
    items_dir, batches_dir, deliver = landing
    stops = Stopwords.of(spark, [])
    deliver(1)
    load = StreamingLoad(spark, items_dir, batches_dir, os.path.join(scratch, "o"), 0, stops)
    items = spark.read.parquet(items_dir)
    load.process(items, 0)
    load.process(items, 0)  # a replay of the same epoch
    assert load.accepted().count() == 2
    assert counts(load)[("llm", "dog")] == 2


def test_report_per_micro_batch_is_the_same_with_and_without_a_stop(spark, scratch, landing):
    items_dir, batches_dir, deliver = landing
    stopped = os.path.join(scratch, "stopped")
    deliver(1)
    deliver(2)
    StreamingLoad(spark, items_dir, batches_dir, stopped, 0).run()
    rows = lambda out, n: [
        (r["micro_batch"], r["files_taken"], r["files_skipped"], r["files_refused"], r["watermark"].day)
        for r in StreamingLoad(spark, items_dir, batches_dir, out, 0).micro_batches(n).orderBy("micro_batch").collect()
    ]
    assert rows(stopped, 1) == [(0, 1, 0, 0, 1), (1, 0, 0, 1, 2)]
    deliver(3)
    deliver(4)
    # A delivery without records, registered with an earlier time.
    late = [(5, "in/e.json", datetime.datetime(2024, 1, 2, 1))]
    spark.createDataFrame(late, SCHEMAS["answer_batches"]).coalesce(1).write.mode("append").parquet(batches_dir)
    StreamingLoad(spark, items_dir, batches_dir, stopped, 0).run()
    straight = os.path.join(scratch, "straight")
    StreamingLoad(spark, items_dir, batches_dir, straight, 0).run()
    single = [(0, 1, 0, 0, 1), (1, 0, 0, 1, 2), (2, 0, 1, 0, 3), (3, 1, 0, 0, 4), (4, 1, 0, 0, 4)]
    assert rows(stopped, 1) == rows(straight, 1) == single
    assert rows(stopped, 2) == rows(straight, 2) == [(0, 1, 0, 1, 2), (1, 1, 1, 0, 4), (2, 1, 0, 0, 4)]
