"""The analysis results as published files.

Each job writes its result as headerless, tab-separated text in its order, to a fresh
folder under the shared checkpoint folder, and returns the rows it finds in the
files. To publish to a chosen folder, use the ``run_*`` functions of
``vocabgap.plans.analysis`` and ``vocabgap.plans.files`` or the command line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vocabgap.operators.frequency import by_count, top_k
from vocabgap.plans import analysis, files
from vocabgap.session import work_path
from vocabgap.sources.text_files import COMPARISON_SCHEMA, COUNTS_SCHEMA, read_tsv, write_tsv


def published(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as text by falling count or difference, then by word, and read back."""
    spark, path = df.sparkSession, work_path(df.sparkSession, name)
    compared = "diff" in df.columns
    write_tsv(df, path, order=by_count("diff" if compared else "count"))
    return read_tsv(spark, path, COMPARISON_SCHEMA if compared else COUNTS_SCHEMA)


def human_word_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published frequency table of the human answers."""
    return published(analysis.human_word_counts(spark, tables_dir), "human_wordcount")


def llm_word_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published frequency table of the LLM answers."""
    return published(analysis.llm_word_counts(spark, tables_dir), "llm_wordcount")


def human_top_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published list of the most frequent words of the human answers, in order."""
    return published(analysis.human_top100(spark, tables_dir), "human_top100").orderBy(*by_count())


def llm_top_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published list of the most frequent words of the LLM answers, in order."""
    return published(analysis.llm_top100(spark, tables_dir), "llm_top100").orderBy(*by_count())


def comparison_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published word-by-word comparison of both corpora."""
    return published(analysis.compare_frequencies(spark, tables_dir), "comparison")


def top_difference_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published list of the words whose counts differ most, in order."""
    return published(analysis.top_differences(spark, tables_dir), "top_differences").orderBy(*by_count("diff"))


def stored_comparison_table(spark: SparkSession, tables_dir: str, run_id: int = 1) -> DataFrame:
    """The published comparison of the LLM answers with stored human counts; its top list is published beside it."""
    compared = published(files.compare_with_stored(spark, tables_dir, run_id), "stored_comparison")
    published(top_k(compared, analysis.TOP_DIFFERENCES, by_count("diff")), "stored_top_differences")
    return compared
