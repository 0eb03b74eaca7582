"""Connected components of a distributed table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocabgap.llm.common import BROADCAST_ROWS
from vocabgap.operators.staging import written


def _with_least(edges: DataFrame, few: bool) -> DataFrame:
    """Edges (``u``, ``v``) with ``least``: the smallest neighbour of ``u``, or ``u`` itself.

    If there are ``few``, the minima go to every task and the edges stay where they are.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("_v")).select(F.col("u").alias("_u"), F.least("u", "_v").alias("least"))
    return edges.join(F.broadcast(least) if few else least, F.col("u") == F.col("_u")).select("u", "v", "least")


def _all_stars(edges: DataFrame) -> bool:
    """Whether every node of the distinct ``edges`` either hangs on one other node, or has nodes hanging on it."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).unionByName(
        edges.select(F.col("v").alias("node"), F.lit(0).alias("hangs"), F.lit(1).alias("holds"))
    )
    nodes = ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds"))
    return nodes.where("hangs + holds > 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node of ``links`` (``a``, ``b``).

    Alternating star operations (Kiveris et al., 2014): neighbours are hung on
    their smallest common neighbour until every component is a star. Each pass is
    a written table. Only minima are summed up for a node, so no node's
    neighbours meet in one task.
    """
    edges = written(
        links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links"
    )
    while not _all_stars(edges):
        few = 2 * edges.count() <= BROADCAST_ROWS
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both, few).where("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).where("u != v")
        small = _with_least(large, few)
        hung = small.select(F.col("v").alias("u"), F.col("least").alias("v")).unionByName(small.select("u", F.col("least").alias("v")))
        edges = written(hung.where("u != v").distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
