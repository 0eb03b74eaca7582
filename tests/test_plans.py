"""The physical plans are the ones intended: pruned scans, no join for the
stopword filter, partial aggregation, top-k without a full sort, no Python."""

from vocabgap.plans import analysis


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_top_differences_plan(spark, sf001):
    plan = _plan(analysis.top_differences(spark, sf001))
    assert "TakeOrderedAndProject" in plan
    assert "INSET" in plan.upper()
    assert "Join" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_count" in plan


def test_scan_reads_only_answer_columns(spark, sf001):
    df = analysis.compare_frequencies(spark, sf001)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<human_answer:string,llm_answer:string>" in text


def test_single_corpus_reads_one_column(spark, sf001):
    text = _plan(analysis.human_word_counts(spark, sf001))
    assert "ReadSchema: struct<human_answer:string>" in text


def test_top_k_per_group_limits_before_shuffle(spark, sf001):
    from vocabgap.plans.corpus_stats import top_differences_by_source

    text = _plan(top_differences_by_source(spark, sf001))
    assert "WindowGroupLimit" in text
