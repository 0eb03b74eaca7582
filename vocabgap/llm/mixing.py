"""Mixing sources to target weights by weighted fair queueing.

Every source is a queue of its documents in a reproducible shuffled order, and
a source of weight w is served w words per unit of virtual time. A document's
virtual finish time is therefore the words of its source up to and including
it, divided by the source's weight. Sorting all documents by finish time gives
the mixture; it ends at the virtual time at which the word budget is spent. A
source that has been repeated as often as allowed leaves the queue, and the
others are served its share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vocabgap.llm.common import hash_block, running_total, shuffled_key, word_count
from vocabgap.operators.staging import block_bits, written


def source_targets(sizes: DataFrame, weights: Column, budget: float, max_copies: int) -> DataFrame:
    """One row per source: ``source``, ``source_size``, ``weight`` and ``target``, the words it is to give.

    ``sizes`` has ``source`` and ``size``. ``weights`` is an expression over the
    source's rank from 0 (``source_rank``; sources by code point, null last). The
    targets add up to ``budget`` times all words unless every source reaches
    ``max_copies`` times its size. There is one row per source, so the windows
    over them stay small.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.encode("source", "UTF-8"))
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_rank", F.row_number().over(by_name) - 1)
        .withColumn("weight", weights.cast("double"))
        .withColumn("_most", F.col("source_size") * F.lit(float(max_copies)))
        .withColumn("_runs_out", F.col("_most") / F.col("weight"))
    )
    # Sources in the order in which they run out: all before the current one are
    # used up, the rest share what remains by weight.
    order = Window.orderBy("_runs_out", "source_rank")
    everything = Window.partitionBy()
    used_up = F.coalesce(F.sum("_most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    total = F.sum("source_size").over(everything) * F.lit(float(budget))
    end_if_first = (total - used_up) / sharing
    return (
        sources.withColumn("_end", end_if_first)
        .withColumn("_end", F.max(F.when(F.col("_end") <= F.col("_runs_out"), F.col("_end"))).over(everything))
        .withColumn("target", F.least("_most", F.coalesce(F.col("weight") * F.col("_end"), F.col("_most"))))
        .select("source", "source_size", "weight", "target")
    )


def queue(docs: DataFrame, weights: Column, budget: float = 1.5, max_copies: int = 2, seed: int = 0) -> DataFrame:
    """One row per document: its place in its source's queue and the words the mixture takes of it.

    Columns: ``doc_id``, ``source``, ``size`` (words; null text has none),
    ``source_size``, ``target`` (of the source), ``words_before`` (of the source, in
    shuffled order), ``taken`` (repeats counted, at most ``max_copies * size``) and
    ``finish`` (virtual time at which its first copy is complete). The document being
    served when the budget runs out is taken in part, so each source gives its
    target to the word. Rows that repeat a ``doc_id`` queue as separate documents.
    An empty table gives no rows.
    """
    sizes = written(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mixing-sizes")
    bits = block_bits(sizes.count())
    targets = source_targets(sizes, weights, budget, max_copies)
    rows = (
        sizes.withColumn("_key", shuffled_key("doc_id", seed=seed))
        .withColumn("_block", hash_block(F.col("_key"), bits))
    )
    queued = running_total(rows, ["source"], "_block", ["_key", "doc_id", "size"], "size", "words_before")
    target_words = F.round("target").cast("long")
    taken = F.lit(0).cast("long")
    for copy in range(max_copies):
        start = F.col("words_before") + F.col("source_size") * copy
        taken = taken + F.least(F.col("size"), F.greatest(F.lit(0).cast("long"), target_words - start))
    return (
        queued.join(targets.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("taken", taken)
        .withColumn("finish", (F.col("words_before") + F.col("size")) / F.col("weight"))
        .select("doc_id", "source", "size", "source_size", "weight", "target", "words_before", "taken", "finish")
    )


def mixture(docs: DataFrame, weights: Column, budget: float = 1.5, max_copies: int = 2, seed: int = 0) -> DataFrame:
    """The documents of the mixture with all columns of ``docs``, sorted by virtual finish time.

    A document appears once for each copy of which the mixture takes any word;
    copies are whole, so each source exceeds its target by less than a document.
    Documents without words are no part of a mixture. ``doc_id`` must be unique.
    """
    served = queue(docs, weights, budget, max_copies, seed).where("taken > 0")
    copies = served.select(
        F.col("doc_id").alias("_id"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("taken") - 1) / F.col("size")))).alias("_copy"),
        "finish", "source_size", "weight",
    ).withColumn("_finish", F.col("finish") + F.col("_copy") * F.col("source_size") / F.col("weight"))
    return (
        docs.join(copies.select("_id", "_copy", "_finish"), F.col("doc_id") == F.col("_id"))
        .orderBy("_finish", "_id", "_copy")
        .select(*[docs[c] for c in docs.columns])
    )
