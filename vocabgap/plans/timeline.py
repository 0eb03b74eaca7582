"""Vocabulary over time and by source: monthly counts, monthly top words, the
month each word first appears, and the most characteristic words per source.

Months come from record timestamps (seconds, or milliseconds for values of
10^11 and above) as UTC ``yyyy-MM`` text, computed without the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.functions.text import epoch_month
from vocabgap.operators.frequency import by_count, paired_counts, ranked_top_k, word_counts
from vocabgap.operators.staging import written
from vocabgap.operators.tokens import kept_tokens
from vocabgap.plans.common import both_corpora, stopwords
from vocabgap.sources.tables import responses

TOP_MONTHLY = 10
TOP_TFIDF = 20


def monthly_response_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per UTC month and source (null month and null source are groups)."""
    df = responses(spark, tables_dir).select(epoch_month("timestamp").alias("month"), "source")
    return df.groupBy("month", "source").agg(F.count(F.lit(1)).alias("responses"))


def _monthly_kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = both_corpora(spark, tables_dir, keep=("timestamp",)).where(F.col("timestamp").isNotNull())
    rows = rows.select(epoch_month("timestamp").alias("month"), "corpus", "answer")
    return kept_tokens(rows, stopwords(spark, tables_dir), keep=("month", "corpus"))


def monthly_top_words(spark: SparkSession, tables_dir: str, k: int = TOP_MONTHLY) -> DataFrame:
    """The ``k`` most frequent kept words per month and corpus, ranked from 1."""
    counts = word_counts(_monthly_kept(spark, tables_dir), by=["month", "corpus"])
    ranked = ranked_top_k(counts, ["month", "corpus"], k, by_count())
    return ranked.select("month", "corpus", "rank", "word", "count")


def first_seen_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The earliest month in which each kept word appears in each corpus."""
    return _monthly_kept(spark, tables_dir).groupBy("corpus", "word").agg(F.min("month").alias("first_month"))


def tfidf_top_words_by_source(spark: SparkSession, tables_dir: str, k: int = TOP_TFIDF) -> DataFrame:
    """Per source, the ``k`` words with the highest tf * ln(N / df) above zero.

    Each source group is one document of its human and LLM answers; N is the
    number of source groups of the table (the null source included).
    """
    resp = responses(spark, tables_dir)
    rows = both_corpora(spark, tables_dir, keep=("source",))
    tf = word_counts(kept_tokens(rows, stopwords(spark, tables_dir), keep=("source",)), by=["source"])
    n_docs = resp.select("source").distinct().select(F.count(F.lit(1)).cast("double")).scalar()
    df = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    scored = tf.join(df, "word").select(
        "source", "word", (F.col("count") * F.log(n_docs / F.col("df"))).alias("score")
    ).where(F.col("score") > 0)
    ranked = ranked_top_k(scored, ["source"], k, [F.col("score").desc(), F.col("word").asc()])
    return ranked.select("source", "rank", "word", "score")


def corpus_distance(counts: DataFrame, by: list[str]) -> DataFrame:
    """Jensen-Shannon divergence (base 2) of the two corpora's word shares, per group of ``by``.

    ``counts`` has ``by``, ``word``, ``human_count`` and ``llm_count``. Output: ``by``,
    ``human_words``, ``llm_words`` and ``distance``, from 0 (equal shares) to 1 (no common word), for groups
    in which both corpora have words. A group's words are added up before they are exchanged.
    """
    totals = counts.groupBy(*by).agg(F.sum("human_count").alias("human_words"), F.sum("llm_count").alias("llm_words"))
    p, q = F.col("human_count") / F.col("human_words"), F.col("llm_count") / F.col("llm_words")
    term = lambda share: F.when(share > 0, share * F.log2(2 * share / (p + q))).otherwise(0.0)
    joined = counts.join(totals.where("human_words > 0 and llm_words > 0"), by)
    distance = F.sum(term(p) + term(q)) / 2
    return joined.groupBy(*by, "human_words", "llm_words").agg(F.least(F.greatest(distance, F.lit(0.0)), F.lit(1.0)).alias("distance"))


def monthly_corpus_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far apart the word use of people and the model is in each month."""
    counts = written(paired_counts(_monthly_kept(spark, tables_dir).where("month is not null"), by=["month"]), "monthly-words")
    return corpus_distance(counts, ["month"])
