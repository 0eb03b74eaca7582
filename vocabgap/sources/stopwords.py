"""Stopword lists and the stopword filter.

A list is a small, fixed input (one row per line of a list file). It is matched
exactly: no trimming, case folding or normalisation, so an entry with a space or
a capital never matches a word.

The filter picks its plan from the list's checked size. A list of at most
``INLINE_LIMIT`` distinct words is collected once and becomes an ``InSet``
predicate inside the scan's code-generated stage: no join and no exchange. A
larger list falls back to a left-anti join, which Spark broadcasts or shuffles
by its measured size.
"""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.sources.tables import read_table

log = logging.getLogger(__name__)

# The eleven English words used when the requested list is missing.
FALLBACK_STOPWORDS = ["a", "an", "and", "for", "in", "is", "it", "of", "that", "the", "to"]

DEFAULT_LIST = "bilingual"

# Lists up to this many distinct entries are applied as an in-memory set; the
# set travels inside the plan, so larger lists use a join instead.
INLINE_LIMIT = 20_000


class StopwordListMissing(UserWarning):
    """The requested stopword list has no entries; the fallback list is used."""


def stopword_list(spark: SparkSession, entries: DataFrame, list_name: str = DEFAULT_LIST) -> DataFrame:
    """Distinct words of list ``list_name`` as ``DF[stop]``.

    When the list has no entries, warn and return the eleven-word fallback.
    """
    chosen = entries.where(F.col("list_name") == F.lit(list_name)).select(F.col("word").alias("stop"))
    if chosen.limit(1).count() == 0:
        msg = f"stopword list {list_name!r} is missing; using the {len(FALLBACK_STOPWORDS)}-word fallback"
        warnings.warn(msg, StopwordListMissing, stacklevel=2)
        log.warning(msg)
        return fallback_stopwords(spark)
    return chosen.distinct()


def fallback_stopwords(spark: SparkSession) -> DataFrame:
    """The eleven-word English fallback as ``DF[stop]``."""
    return spark.createDataFrame([(w,) for w in FALLBACK_STOPWORDS], "stop string")


def load_stopwords(spark: SparkSession, tables_dir: str, list_name: str = DEFAULT_LIST,
                   inline_limit: int = INLINE_LIMIT) -> "Stopwords":
    """Stopword list ``list_name`` from the ``stopword_entries`` table of ``tables_dir``.

    One bounded read decides everything: at most ``inline_limit + 1`` distinct
    entries are fetched; none means the list is missing (warn, use the
    fallback), more than the limit means the list is applied by a join.
    """
    entries = read_table(spark, tables_dir, "stopword_entries")
    chosen = entries.where(F.col("list_name") == F.lit(list_name)).select(F.col("word").alias("stop")).distinct()
    bounded = [r["stop"] for r in chosen.limit(inline_limit + 1).collect()]
    if not bounded:
        msg = f"stopword list {list_name!r} is missing; using the {len(FALLBACK_STOPWORDS)}-word fallback"
        warnings.warn(msg, StopwordListMissing, stacklevel=2)
        log.warning(msg)
        return Stopwords.of(spark, FALLBACK_STOPWORDS)
    if len(bounded) > inline_limit:
        return Stopwords(chosen, inline_limit)
    return Stopwords(chosen, inline_limit, words=bounded)


class Stopwords:
    """A stopword list with a size-checked filtering strategy."""

    def __init__(self, stops: DataFrame, inline_limit: int = INLINE_LIMIT, words: list[str] | None = None):
        self.frame = stops
        self.words: list[str] | None = None
        if words is None:
            bounded = [r["stop"] for r in stops.limit(inline_limit + 1).collect()]
            words = bounded if len(bounded) <= inline_limit else None
        if words is not None:
            self.words = sorted({w for w in words if w is not None})

    @classmethod
    def of(cls, spark: SparkSession, words: list[str]) -> "Stopwords":
        return cls(spark.createDataFrame([(w,) for w in words], "stop string"), words=list(words))

    @property
    def inline(self) -> bool:
        return self.words is not None

    def is_stop(self, word: Column) -> Column:
        """Boolean column: ``word`` is on the list (only for inline lists)."""
        if self.words is None:
            raise ValueError("list too large to inline; use remove_from()")
        if not self.words:
            return F.lit(False)
        return word.isin(self.words)

    def remove_from(self, df: DataFrame, word_col: str = "word") -> DataFrame:
        """Rows of ``df`` whose ``word_col`` is not a stopword; repeats survive."""
        if self.inline:
            return df.where(~self.is_stop(F.col(word_col)))
        return df.join(self.frame, F.col(word_col) == F.col("stop"), "left_anti")

    def flag(self, df: DataFrame, word_col: str = "word", flag_col: str = "is_stop") -> DataFrame:
        """``df`` with a boolean ``flag_col``: is ``word_col`` a stopword."""
        if self.inline:
            return df.withColumn(flag_col, self.is_stop(F.col(word_col)))
        marks = self.frame.select(F.col("stop").alias("_stop"), F.lit(True).alias("_hit"))
        joined = df.join(marks, F.col(word_col) == F.col("_stop"), "left")
        return joined.withColumn(flag_col, F.coalesce(F.col("_hit"), F.lit(False))).drop("_stop", "_hit")

    def keep_in_array(self, words: Column) -> Column:
        """``words`` without stopwords, order kept (only for inline lists)."""
        if self.words is None:
            raise ValueError("list too large to inline")
        if not self.words:
            return words
        return F.filter(words, lambda w: ~w.isin(self.words))


def read_stopword_file(spark: SparkSession, path: str | None) -> "Stopwords":
    """A stopword list from a text file, one entry per line, taken exactly.

    A missing file (or no path) gives the eleven-word fallback with a warning.
    """
    from vocabgap.sources.fs import path_exists

    if not path or not path_exists(spark, path):
        msg = f"stopword file {path!r} is missing; using the {len(FALLBACK_STOPWORDS)}-word fallback"
        warnings.warn(msg, StopwordListMissing, stacklevel=2)
        log.warning(msg)
        return Stopwords.of(spark, FALLBACK_STOPWORDS)
    lines = spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("stop")).distinct()
    return Stopwords(lines)
