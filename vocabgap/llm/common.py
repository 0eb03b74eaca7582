"""Shared pieces of the corpus operators: reading tables, written intermediates, ranks and running totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocabgap.sources.tables import table_path

# A word is a run of characters other than space, tab, newline, vertical tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORD_BREAK = r"[\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``tables_dir``, with the columns it has."""
    return spark.read.parquet(table_path(tables_dir, name))


def words(text: Column) -> Column:
    """The words of ``text`` in order (null for null). Splitting is several times faster than matching the words."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def word_count(text: Column) -> Column:
    """Number of words of ``text``; null text has none."""
    return F.coalesce(F.size(words(text)), F.lit(0)).cast("long")


def shuffled_key(*columns: str | Column, seed: int = 0) -> Column:
    """A reproducible pseudo-random long for each row, from the values of ``columns``."""
    return F.xxhash64(F.lit(seed), *columns)


def hash_block(key: Column, bits: int) -> Column:
    """The first ``bits`` bits of the long ``key``, in the order of the signed key."""
    return (F.shiftright(key, 64 - bits) if bits else F.lit(0)).cast("long")


def running_total(rows: DataFrame, group: list[str], block: str, order: list[str], value: str, into: str) -> DataFrame:
    """Adds ``into``: the sum of ``value`` over the rows of the same group that come before each row.

    Rows are ordered by ``block`` and, inside it, by ``order``, which must leave no
    ties. Only blocks are sorted row by row; a group's blocks are totalled first
    and their totals summed, so a group may hold any share of the table.
    Null group values count as equal.
    """
    totals = rows.groupBy(*group, block).agg(F.sum(value).alias("_block_total"))
    earlier = Window.partitionBy(*group).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(c).alias(f"_b_{c}") for c in [*group, block]],
        F.coalesce(F.sum("_block_total").over(earlier), F.lit(0)).alias("_block_start"),
    )
    same_block = [F.col(c).eqNullSafe(F.col(f"_b_{c}")) for c in [*group, block]]
    before = Window.partitionBy(*group, block).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    condition = same_block[0]
    for part in same_block[1:]:
        condition = condition & part
    return (
        rows.withColumn(into, F.coalesce(F.sum(value).over(before), F.lit(0)))
        .join(starts, condition)
        .withColumn(into, F.col(into) + F.col("_block_start"))
        .drop("_block_start", *[f"_b_{c}" for c in [*group, block]])
    )


# Most rows of a table that is sent to every task (tens of bytes each).
BROADCAST_ROWS = 1_000_000


# Most bytes of arrays in such a table.
BROADCAST_BYTES = 64 << 20


def small_side(df: DataFrame, *sizes: Column) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``BROADCAST_ROWS`` narrow rows; otherwise left to a shuffled join.

    ``sizes`` are the bytes of columns whose length varies; together they may come to ``BROADCAST_BYTES``.
    """
    measured = df.agg(F.count("*").alias("rows"), F.coalesce(F.sum(sum(sizes, F.lit(0))), F.lit(0)).alias("bytes")).first()
    return F.broadcast(df) if measured["rows"] <= BROADCAST_ROWS and measured["bytes"] <= BROADCAST_BYTES else df
