"""From JSON files to published results, on files made up for the tests."""

import json
import os

import pytest

from vocabgap.plans import reports
from vocabgap.plans.ingest import ResponsesTable
from vocabgap.plans.whole_run import run_files_to_results
from vocabgap.sources.stopwords import Stopwords
from vocabgap.sources.text_files import COUNTS_SCHEMA, read_tsv


def record(question_id, human, llm, **other):
    return {"question_id": question_id, "question": "q", "human_answer": human, "llm_answer": llm, "source": "s", "score": 1, "timestamp": 0} | other


FILES = {
    "a.json": {"responses": [record("1", "The cat\nsat, the\tcat", "A cat \r sits"), record("2", None, "  "), record("3", "cat", "dog", score="bad")]},
    "b.json": {"responses": []},
    "c.json": {"responses": [record("4", 'don\'t say "cats"', "Dog dog")]},
}


@pytest.fixture()
def inbox(scratch):
    folder = os.path.join(scratch, "inbox")
    os.makedirs(folder)
    for name, content in FILES.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as file:
            json.dump(content, file)
    with open(os.path.join(folder, "d.json"), "w", encoding="utf-8") as file:
        file.write('{"responses": [{"question_id": "5"')  # cut off on purpose
    return folder


def lines(folder):
    parts = sorted(name for name in os.listdir(folder) if name.startswith("part-"))
    return [line for name in parts for line in open(os.path.join(folder, name), encoding="utf-8", newline="").read().split("\n")[:-1]]


def test_files_become_results(spark, scratch, inbox):
    out, table = os.path.join(scratch, "run"), ResponsesTable(spark, [], os.path.join(scratch, "table"))
    report = run_files_to_results(spark, inbox, table, Stopwords.of(spark, ["the"]), out)
    assert (report["read"], report["accepted"], report["rejected"], report["total"]) == (4, 3, 1, 3)
    assert report["by_source"] == {"s": 3} and [os.path.basename(f) for f in report["unreadable_files"]] == ["d.json"]
    assert report["exported"] == {"human": 2, "llm": 2}
    assert [r["reason"] for r in spark.read.parquet(os.path.join(out, "rejects")).collect()] == ["bad_score"]
    assert sorted(lines(os.path.join(out, "corpora", "corpus=human"))) == ["The cat sat, the cat", 'don\'t say "cats"']
    results = {name: lines(folder) for name, folder in report["results"].items()}
    assert results["human_wordcount"] == results["human_top100"] == ["cat\t2", "cats\t1", "don\t1", "sat\t1", "say\t1"]
    assert results["llm_wordcount"] == ["dog\t2", "a\t1", "cat\t1", "sits\t1"]
    assert results["comparison"][:3] == ["dog\t0\t2\t2", "a\t0\t1\t1", "cat\t2\t1\t1"] and len(results["comparison"]) == 8


def test_a_failing_stage_stops_the_run(spark, scratch, inbox, monkeypatch):
    from vocabgap.plans import whole_run

    out, table = os.path.join(scratch, "run"), ResponsesTable(spark, [], os.path.join(scratch, "table"))
    monkeypatch.setattr(whole_run, "export_answers", lambda *a, **b: {})  # a stage that writes nothing
    with pytest.raises(RuntimeError, match="not written completely"):
        run_files_to_results(spark, inbox, table, Stopwords.of(spark, []), out)
    assert sorted(os.listdir(out)) == ["rejects"]
    with pytest.raises(FileExistsError):
        run_files_to_results(spark, inbox, table, Stopwords.of(spark, []), out)


def test_published_rows_are_read_from_their_files(spark, scratch, monkeypatch):
    monkeypatch.setattr(reports, "work_path", lambda spark, name: os.path.join(scratch, name))
    counts = spark.createDataFrame([("b", 2), ("", 2), ("a", 7), ('"x\\', None)], COUNTS_SCHEMA)
    back = reports.published(counts, "counts")
    assert lines(os.path.join(scratch, "counts")) == ["a\t7", "\t2", "b\t2", '"x\\\t']
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, counts.collect()), key=str)
    assert read_tsv(spark, os.path.join(scratch, "counts"), COUNTS_SCHEMA).where("word = ''").count() == 1


def test_command_line(spark, scratch, inbox, sf0001, capsys):
    from vocabgap.__main__ import main

    out = lambda name: os.path.join(scratch, name)
    main(["top_differences", "--tables", sf0001, "--out", out("top"), "--format", "tsv"])
    assert len(lines(out("top"))) == 50 and all(len(line.split("\t")) == 4 for line in lines(out("top")))
    main(["export_corpora", "--tables", sf0001, "--out", out("corpora")])
    assert lines(out("corpora/corpus=human"))
    main(["files_to_results", "--files", inbox, "--tables", sf0001, "--out", out("run"), "--loads", out("loads")])
    assert "accepted\t3" in capsys.readouterr().out and len(os.listdir(out("run/results"))) == 6
