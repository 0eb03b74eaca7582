"""Edited versions of documents, to see how fingerprints react to a known change."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocabgap.llm.common import small_side
from vocabgap.operators.staging import written

# Width of a range of document ids; ids are unique, so a range holds at most as many documents.
ID_RANGE = 2_000


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` (null: empty) and the ``next_id`` and ``next_text`` of the document with the next higher id.

    The last document is followed by the first. Ids are cut into ranges that are
    sorted one by one; the first document of a range also visits the range before.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.floor(F.col("doc_id") / ID_RANGE).alias("_range"))
    in_order = Window.orderBy("_range")
    everything = Window.partitionBy()
    firsts = rows.groupBy("_range").agg(F.min("doc_id").alias("_first")).select(
        "_first", F.coalesce(F.lag("_range").over(in_order), F.max("_range").over(everything)).alias("_visits")
    )
    firsts = small_side(written(firsts, "range-starts"))
    placed = (
        rows.join(firsts, F.col("doc_id") == F.col("_first"), "left")
        .withColumn("_place", F.explode(F.array_compact(F.array(
            F.struct(F.col("_range").alias("range"), F.lit(False).alias("visitor")),
            F.when(F.col("_visits").isNotNull(), F.struct(F.col("_visits").alias("range"), F.lit(True).alias("visitor"))),
        ))))
        .select("doc_id", "text", "_place.range", "_place.visitor")
    )
    order = Window.partitionBy("range").orderBy("visitor", "doc_id")
    return (
        placed.withColumn("next_id", F.lead("doc_id").over(order))
        .withColumn("next_text", F.lead("text").over(order))
        .where("not visitor")
        .select("doc_id", "text", "next_id", "next_text")
    )


def with_last_quarter_replaced(docs: DataFrame) -> DataFrame:
    """Adds ``n_chars`` and ``edited`` to ``with_next``: the last quarter replaced by the start of the next document."""
    chars = F.length("text")
    quarter = F.floor(chars / 4).cast("int")
    return with_next(docs).select(
        "*", chars.cast("long").alias("n_chars"),
        F.concat(F.substring("text", F.lit(1), chars - quarter), F.substring("next_text", F.lit(1), quarter)).alias("edited"),
    )
