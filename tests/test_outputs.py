"""Written outputs: order, format, refusal to overwrite, and the six-output run."""

import os

import pytest
from pyspark.sql import functions as F

from vocabgap.plans import analysis, files
from vocabgap.sources.text_files import COUNTS_SCHEMA, read_tsv, write_tsv


def _lines(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith("part-"):
            with open(os.path.join(folder, name), encoding="utf-8", newline="") as fh:
                text = fh.read()
            # Lines end with a newline only; a carriage return inside an answer stays.
            out.extend(text.split("\n")[:-1] if text else [])
    return out


def test_tsv_round_trip_keeps_rows_and_order(spark, sf001, scratch):
    counts = analysis.human_word_counts(spark, sf001)
    path = os.path.join(scratch, "human_wordcount")
    write_tsv(counts, path, order=[F.col("count").desc(), F.col("word").asc()])
    lines = _lines(path)
    parsed = [(l.split("\t")[0], int(l.split("\t")[1])) for l in lines]
    assert parsed == sorted(parsed, key=lambda r: (-r[1], r[0]))
    assert sorted(parsed) == sorted(tuple(r) for r in counts.collect())
    back = read_tsv(spark, path, COUNTS_SCHEMA)
    assert back.count() == len(lines)
    with pytest.raises(Exception):
        write_tsv(counts, path)


def test_full_analysis_writes_six_sorted_folders_and_refuses_rerun(spark, sf001, scratch):
    out = os.path.join(scratch, "analysis")
    targets = analysis.run_full_analysis(spark, sf001, out)
    assert sorted(os.listdir(out)) == sorted(analysis.FULL_ANALYSIS_OUTPUTS)
    top = [l.split("\t") for l in _lines(targets["top_differences"])]
    assert len(top) == 50
    keys = [(-int(r[3]), r[0]) for r in top]
    assert keys == sorted(keys)
    human = [l.split("\t") for l in _lines(targets["human_top100"])]
    assert len(human) == 100 and [(-int(c), w) for w, c in human] == sorted((-int(c), w) for w, c in human)
    with pytest.raises(FileExistsError):
        analysis.run_full_analysis(spark, sf001, out)
    analysis.run_full_analysis(spark, sf001, out, mode="overwrite")


def test_export_writes_one_answer_per_line(spark, sf001, scratch):
    out = os.path.join(scratch, "corpora")
    counts = files.run_export_corpora(spark, sf001, out)
    human = _lines(os.path.join(out, "corpus=human"))
    llm = _lines(os.path.join(out, "corpus=llm"))
    assert counts == {"human": len(human), "llm": len(llm)}
    assert all(l and "\t" not in l for l in human + llm)


def test_stopword_fallback_warns(spark, sf001):
    from vocabgap.sources.stopwords import FALLBACK_STOPWORDS, StopwordListMissing

    with pytest.warns(StopwordListMissing):
        got = analysis.stopword_list(spark, sf001, "no_such_list").collect()
    assert sorted(r.stop for r in got) == FALLBACK_STOPWORDS


def test_stopword_entries_kept_exactly(spark, sf001):
    stops = {r.stop for r in analysis.stopword_list(spark, sf001).collect()}
    assert " de" in stops and "que " in stops and "The" in stops and "" in stops


def test_update_word_counts_creates_new_version(spark, sf001, scratch):
    from vocabgap.operators.tokens import LLM, kept_tokens
    from vocabgap.plans.common import one_corpus, stopwords
    from vocabgap.sources.versioned import read_latest, versions, write_next

    root = os.path.join(scratch, "counts")
    write_next(spark, files.stored_counts(spark, sf001, 2), root)
    toks = kept_tokens(one_corpus(spark, sf001, LLM), stopwords(spark, sf001), keep=())
    assert files.run_update_word_counts(spark, root, toks) == 2
    assert versions(spark, root) == [1, 2]
    merged = read_latest(spark, root)
    assert merged.count() == merged.select("word").distinct().count()


def test_responses_catalog_table(spark, sf0001, scratch):
    from vocabgap.sources.tables import create_responses_table, responses

    table = create_responses_table(spark, "responses_test_table", os.path.join(scratch, "responses_table"))
    assert table.count() == 0
    create_responses_table(spark, "responses_test_table", os.path.join(scratch, "responses_table"))
    responses(spark, sf0001).write.mode("append").saveAsTable("responses_test_table")
    assert spark.table("responses_test_table").count() == responses(spark, sf0001).count()
    spark.sql("DROP TABLE responses_test_table")


def test_word_count_and_comparison_writers(spark, sf001, scratch):
    t = analysis.run_word_counts(spark, sf001, "llm", os.path.join(scratch, "w"))
    rows = [l.split("\t") for l in _lines(t["top"])]
    assert len(rows) == 100 and [(-int(c), w) for w, c in rows] == sorted((-int(c), w) for w, c in rows)
    c = analysis.run_comparison(spark, sf001, os.path.join(scratch, "c"))
    full = [l.split("\t") for l in _lines(c["comparison"])]
    assert len(full) == analysis.compare_frequencies(spark, sf001).count()
    assert [(-int(r[3]), r[0]) for r in full] == sorted((-int(r[3]), r[0]) for r in full)
