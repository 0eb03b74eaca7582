"""Inputs shared by the jobs: the responses table, the stopword list, the corpora."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.operators.tokens import HUMAN, LLM, answers, text_rows
from vocabgap.sources.stopwords import DEFAULT_LIST, Stopwords, load_stopwords
from vocabgap.sources.tables import read_table, responses


def stopwords(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST) -> Stopwords:
    """The stopword list ``list_name`` of ``tables_dir`` (the bilingual list by default)."""
    return load_stopwords(spark, tables_dir, list_name)


def both_corpora(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = ("id",)) -> DataFrame:
    """``keep..., corpus, answer`` for every non-null answer of the responses table."""
    return answers(responses(spark, tables_dir).select(*keep, "human_answer", "llm_answer"), keep)


def one_corpus(spark: SparkSession, tables_dir: str, corpus: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Answers of one corpus; only that answer column is read from storage."""
    column = {HUMAN: "human_answer", LLM: "llm_answer"}[corpus]
    return text_rows(responses(spark, tables_dir).select(*keep, column), F.lit(corpus), column, keep)


def corpus_labels(spark: SparkSession) -> DataFrame:
    """The two corpus labels, for results that need a row per corpus even when empty."""
    return spark.createDataFrame([(HUMAN,), (LLM,)], "corpus string")


def conversation_corpora(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User turns as the human corpus and assistant turns as the LLM corpus."""
    conv = read_table(spark, tables_dir, "conversations").select("role", "text")
    corpus = F.when(F.col("role") == "user", F.lit(HUMAN)).when(F.col("role") == "assistant", F.lit(LLM))
    return conv.where(F.col("role").isin("user", "assistant")).select(
        corpus.alias("corpus"), F.col("text").alias("answer")
    ).where(F.col("answer").isNotNull())
