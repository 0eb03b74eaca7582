"""Word frequency tables, their comparison and top-k cuts.

Counting is ``groupBy(...).count()``: Spark aggregates partially before the
shuffle, so a very common word costs one row per map task, not one row per
occurrence. Ties in every ranking break on the word, ascending, so results are
deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocabgap.operators.tokens import HUMAN, LLM

COMPARISON_COLUMNS = ["word", "human_count", "llm_count", "diff"]


def word_counts(tokens: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of each word (per ``by`` group): ``by..., word, count``."""
    return tokens.groupBy(*by, "word").agg(F.count(F.lit(1)).alias("count"))


def paired_counts(tokens: DataFrame, by: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Both corpora's counts of each word in one aggregation.

    ``tokens`` carries ``corpus`` (human or llm) and ``word``. One scan and one
    shuffle replace two counts and a full outer join. Output:
    ``by..., word, human_count, llm_count, diff`` with zero for an absent side.
    """
    agg = tokens.groupBy(*by, "word").agg(
        F.count_if(F.col("corpus") == HUMAN).alias("human_count"),
        F.count_if(F.col("corpus") == LLM).alias("llm_count"),
    )
    return agg.withColumn("diff", F.abs(F.col("human_count") - F.col("llm_count")))


def compare_counts(human: DataFrame, llm: DataFrame) -> DataFrame:
    """Full outer join of two counted tables ``DF[word, count]`` on ``word``.

    For tables that are already counted (for example stored ones). A word from
    either side appears; a missing count becomes 0. A word repeated on one side
    gives repeated rows, as a join does.
    """
    h = human.select("word", F.col("count").alias("human_count"))
    m = llm.select("word", F.col("count").alias("llm_count"))
    joined = h.join(m, "word", "full_outer")
    hc = F.coalesce(F.col("human_count"), F.lit(0)).cast("bigint")
    lc = F.coalesce(F.col("llm_count"), F.lit(0)).cast("bigint")
    return joined.select("word", hc.alias("human_count"), lc.alias("llm_count"), F.abs(hc - lc).alias("diff"))


def by_count(column: str = "count") -> list[Column]:
    """Sort order: ``column`` descending, then word ascending."""
    return [F.col(column).desc(), F.col("word").asc()]


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows in ``order`` (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def ranked_top_k(df: DataFrame, group: list[str], k: int, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``group`` in ``order``, numbered from 1.

    The ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the exchange, so no group, however hot, ships more than ``k`` rows
    per map partition.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (
        df.withColumn(rank_col, F.row_number().over(w))
        .where(F.col(rank_col) <= k)
        .withColumn(rank_col, F.col(rank_col).cast("int"))
    )


def frequency_outputs(paired: DataFrame) -> dict[str, DataFrame]:
    """Per-corpus frequency tables from a paired count table."""
    return {
        HUMAN: paired.where(F.col("human_count") > 0).select("word", F.col("human_count").alias("count")),
        LLM: paired.where(F.col("llm_count") > 0).select("word", F.col("llm_count").alias("count")),
    }
