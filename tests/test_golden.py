"""A small end-to-end example: load five records, export, count and compare."""

import json
import os

import pytest
from pyspark.sql import functions as F

from vocabgap.plans import analysis, files, ingest
from vocabgap.sources.stopwords import StopwordListMissing
from vocabgap.sources.tables import SCHEMAS

# Made-up records covering a numeric id, a quoted score, an unknown key,
# missing keys, a blank answer, a repeated id and a reject.
RECORDS = [
    {"question_id": "q1", "question": "Best pet?", "human_answer": "The cat, the CAT (and a dog).",
     "llm_answer": "Yes, a dog is loyal.", "source": "a", "score": 0.5, "timestamp": 1700000000},
    {"question_id": 2, "question": "Link?", "human_answer": "  see\thttp://x.org/cat\nwell-known \\n 42 ",
     "llm_answer": "Yes*yes \"dog\"", "source": "a", "score": "1", "extra": True},
    {"question_id": "q3", "question": "Blank?", "human_answer": " \n\t ", "llm_answer": "Más información", "source": "b"},
    {"question_id": "q1", "question": "Again?", "human_answer": "don't cat"},
    {"question": "No id", "human_answer": "rejected"},
]

EXPECTED_COMPARISON = [
    ("cat", 3, 0, 3), ("yes", 0, 3, 3), ("dog", 1, 2, 1), ("don", 1, 0, 1), ("http", 1, 0, 1),
    ("informaci", 0, 1, 1), ("loyal", 0, 1, 1), ("m", 0, 1, 1), ("n", 1, 0, 1), ("see", 1, 0, 1), ("well", 1, 0, 1),
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))

    def write(name, rows):
        spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))

    write("qa_responses", [])
    write("answer_items", [(1, i, json.dumps(r, ensure_ascii=False)) for i, r in enumerate(RECORDS)])
    import datetime

    write("answer_batches", [(1, "inbox/golden.json", datetime.datetime(2024, 1, 1))])
    # No 'bilingual' list: the eleven-word fallback applies.
    write("stopword_entries", [(1, "english_core", 1, "the")])
    return root


@pytest.fixture(scope="module")
def loaded_tables(spark, tables, tmp_path_factory):
    """The same tables with the accepted records as the responses table."""
    root = str(tmp_path_factory.mktemp("golden_loaded"))
    accepted = ingest.ingest_responses(spark, tables).drop("batch_id", "pos")
    accepted.write.parquet(os.path.join(root, "qa_responses.parquet"))
    for name in ("stopword_entries", "answer_items", "answer_batches"):
        spark.read.parquet(os.path.join(tables, f"{name}.parquet")).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def test_ingest_counts(spark, tables):
    accepted = ingest.ingest_responses(spark, tables)
    rejects = ingest.ingest_rejects(spark, tables).collect()
    assert accepted.count() == 4
    assert [(r.pos, r.reason) for r in rejects] == [(4, "missing_question_id")]
    row = accepted.where(F.col("pos") == 1).first()
    assert row.question_id == "2" and row.score == 1.0 and row.timestamp is None
    summary = {(r.metric, r.source): r.value for r in ingest.ingest_summary(spark, tables).collect()}
    assert summary[("read", None)] == 5 and summary[("accepted", None)] == 4 and summary[("rejected", None)] == 1
    assert summary[("by_source", "a")] == 2 and summary[("by_source", "b")] == 1 and summary[("by_source", None)] == 1


def test_export_counts(spark, loaded_tables):
    stages = {r.stage: r["count"] for r in files.export_stage_counts(spark, loaded_tables).collect()}
    assert stages["human_exported"] == 3 and stages["llm_exported"] == 3


def test_comparison_in_order(spark, loaded_tables):
    with pytest.warns(StopwordListMissing):
        top = analysis.top_differences(spark, loaded_tables).collect()
    assert [tuple(r) for r in top] == EXPECTED_COMPARISON


def test_frequency_tables(spark, loaded_tables):
    with pytest.warns(StopwordListMissing):
        human = [tuple(r) for r in analysis.human_top100(spark, loaded_tables).collect()]
        llm = [tuple(r) for r in analysis.llm_top100(spark, loaded_tables).collect()]
    assert human == [("cat", 3), ("dog", 1), ("don", 1), ("http", 1), ("n", 1), ("see", 1), ("well", 1)]
    assert llm == [("yes", 3), ("dog", 2), ("informaci", 1), ("loyal", 1), ("m", 1)]


def test_recorded_counts_compare(spark):
    """Counts from an earlier recorded run give these differences, in this order."""
    from vocabgap.operators.frequency import by_count, compare_counts

    rows = [("n", 3613, 7), ("one", 1912, 221), ("like", 1570, 144), ("get", 1621, 204),
            ("provide", 126, 815), ("several", 206, 893), ("http", 672, 5)]
    h = spark.createDataFrame([(w, a) for w, a, _ in rows], "word string, count bigint")
    m = spark.createDataFrame([(w, b) for w, _, b in rows], "word string, count bigint")
    got = [(r.word, r.diff) for r in compare_counts(h, m).orderBy(*by_count("diff")).collect()]
    assert got == [("n", 3606), ("one", 1691), ("like", 1426), ("get", 1417), ("provide", 689), ("several", 687), ("http", 667)]


def test_load_from_envelope_file(spark, scratch):
    from vocabgap.sources.json_files import read_envelopes

    folder = os.path.join(scratch, "inbox")
    os.makedirs(folder)
    with open(os.path.join(folder, "responses.json"), "w", encoding="utf-8") as fh:
        json.dump({"responses": RECORDS}, fh, ensure_ascii=False)
    with open(os.path.join(folder, "broken.json"), "w", encoding="utf-8") as fh:
        fh.write('{"responses": [{"question_id": "x"')  # made-up truncated delivery
    items = read_envelopes(spark, folder)
    assert items.count() == 5
    table = ingest.ResponsesTable(spark, [], os.path.join(scratch, "table"))
    report = ingest.run_ingest_files(spark, folder, table)
    assert (report["read"], report["accepted"], report["rejected"]) == (5, 4, 1)
    assert report["by_source"] == {"a": 2, "b": 1, None: 1}
    assert [p.rsplit("/", 1)[-1] for p in report["unreadable_files"]] == ["broken.json"]
    assert sorted(r.question_id for r in table.read().collect()) == ["2", "q1", "q1", "q3"]


def test_load_from_json_lines(spark, scratch):
    folder = os.path.join(scratch, "lines")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(json.dumps(r) for r in RECORDS) + "\n")
    table = ingest.ResponsesTable(spark, [], os.path.join(scratch, "table"))
    report = ingest.run_ingest_files(spark, folder, table, json_lines=True)
    assert (report["read"], report["accepted"]) == (5, 4)


def test_stopword_file(spark, scratch):
    from vocabgap.sources.stopwords import StopwordListMissing, read_stopword_file

    path = os.path.join(scratch, "stop.txt")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("the\nThe\n de\nthe\n")
    assert read_stopword_file(spark, path).words == [" de", "The", "the"]
    with pytest.warns(StopwordListMissing):
        assert len(read_stopword_file(spark, os.path.join(scratch, "none.txt")).words) == 11
