"""Properties of the counts that hold for any input."""


from pyspark.sql import functions as F

from vocabgap.operators.frequency import paired_counts
from vocabgap.operators.tokens import answers, kept_tokens, tokens
from vocabgap.plans import analysis, corpus_stats
from vocabgap.plans.common import stopwords
from vocabgap.sources.stopwords import Stopwords
from vocabgap.sources.tables import responses


def test_counts_sum_to_kept_tokens(spark, sf001):
    cmp = analysis.compare_frequencies(spark, sf001).agg(F.sum("human_count"), F.sum("llm_count")).first()
    stats = {r.corpus: r.kept for r in corpus_stats.stopword_removal_stats(spark, sf001).collect()}
    assert (cmp[0], cmp[1]) == (stats["human"], stats["llm"])


def test_swapping_corpora_keeps_diff(spark, sf001):
    resp = responses(spark, sf001)
    swapped = resp.withColumnRenamed("human_answer", "_h").withColumnRenamed("llm_answer", "human_answer").withColumnRenamed("_h", "llm_answer")
    stops = stopwords(spark, sf001)
    a = {r.word: (r.human_count, r.llm_count, r.diff) for r in paired_counts(kept_tokens(answers(resp, keep=()), stops)).collect()}
    b = {r.word: (r.human_count, r.llm_count, r.diff) for r in paired_counts(kept_tokens(answers(swapped, keep=()), stops)).collect()}
    assert a.keys() == b.keys()
    assert all(a[w] == (b[w][1], b[w][0], b[w][2]) for w in a)


def test_repeating_a_stopword_changes_nothing(spark, sf001):
    base = Stopwords.of(spark, ["the", "a"])
    repeated = Stopwords.of(spark, ["the", "a", "the", "a"])
    rows = answers(responses(spark, sf001), keep=())
    x = sorted(tuple(r) for r in paired_counts(kept_tokens(rows, base)).collect())
    y = sorted(tuple(r) for r in paired_counts(kept_tokens(rows, repeated)).collect())
    assert x == y


def test_loading_twice_doubles_counts(spark, sf001):
    resp = responses(spark, sf001)
    stops = stopwords(spark, sf001)
    once = {r.word: r.human_count for r in paired_counts(kept_tokens(answers(resp, keep=()), stops)).collect()}
    twice = {r.word: r.human_count for r in paired_counts(kept_tokens(answers(resp.unionByName(resp), keep=()), stops)).collect()}
    assert all(twice[w] == 2 * c for w, c in once.items())


def test_large_list_path_equals_inline_path(spark, sf001):
    stops = stopwords(spark, sf001)
    joined = Stopwords(stops.frame, inline_limit=5)
    assert not joined.inline
    rows = answers(responses(spark, sf001), keep=("id",))
    x = sorted(tuple(r) for r in paired_counts(kept_tokens(rows, stops)).collect())
    y = sorted(tuple(r) for r in paired_counts(kept_tokens(rows, joined)).collect())
    assert x == y
    from vocabgap.operators.tokens import kept_word_arrays

    a = sorted((r.id, r.corpus, tuple(r.kept)) for r in kept_word_arrays(rows, stops, ["id", "corpus"]).collect())
    b = sorted((r.id, r.corpus, tuple(r.kept)) for r in kept_word_arrays(rows, joined, ["id", "corpus"]).collect())
    assert a == b


def test_partitioning_changes_nothing(spark, sf001):
    rows = answers(responses(spark, sf001), keep=())
    stops = stopwords(spark, sf001)
    x = sorted(tuple(r) for r in paired_counts(kept_tokens(rows, stops)).collect())
    y = sorted(tuple(r) for r in paired_counts(kept_tokens(rows.repartition(13), stops)).collect())
    assert x == y


def test_by_source_sums_to_totals(spark, sf001):
    by_source = corpus_stats.word_counts_by_source(spark, sf001).groupBy("corpus", "word").agg(F.sum("count").alias("c"))
    human = {r.word: r["count"] for r in analysis.human_word_counts(spark, sf001).collect()}
    assert {r.word: r.c for r in by_source.where("corpus = 'human'").collect()} == human


def test_tokens_have_no_empty_words(spark, sf001):
    t = tokens(answers(responses(spark, sf001), keep=()))
    assert t.where((F.col("word") == "") | F.col("word").isNull()).count() == 0
