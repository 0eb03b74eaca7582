"""Word co-occurrence graphs and weighted PageRank, as iterated DataFrame joins.

Nodes are a corpus's kept words; the weight between two words is the number
of times they stand next to each other (in either order) in an answer's
sequence of kept words. Scores solve

    s(v) = (1 - d) / V + d * (sum_u s(u) w(u, v) / W(u) + D / V)

with d = 0.85, W(u) the total weight at u and D the summed score of words
without links. Each round is one join and one aggregation per corpus graph,
over tables bucketed alike so that the edges never move between rounds.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.session import checkpoint_root, work_path
from vocabgap.sources.fs import delete_paths

DAMPING = 0.85
# Largest change of a score in one round, as a share of the average score.
TOLERANCE = 1e-7
MAX_ROUNDS = 300


def cooccurrence_edges(kept: DataFrame) -> DataFrame:
    """``corpus, src, dst, w`` from ``corpus, kept`` word arrays (both directions)."""
    n = F.greatest(F.size("kept") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("kept", 1, n).alias("a"), F.slice("kept", 2, n).alias("b"))
    adj = kept.select("corpus", F.inline(pairs)).where(F.col("a") != F.col("b"))
    both = adj.select("corpus", F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        adj.select("corpus", F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    return both.groupBy("corpus", "src", "dst").agg(F.count(F.lit(1)).cast("double").alias("w"))


# Edges per bucket of the iteration tables; the bucket count follows the data.
ROWS_PER_BUCKET = 2_000_000


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Buckets for a table of ``rows`` rows: one per ``ROWS_PER_BUCKET``, at
    most ``spark.sql.shuffle.partitions``, at least one."""
    cap = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, min(cap, -(-rows // ROWS_PER_BUCKET)))


def bucketed_table(spark: SparkSession, df: DataFrame, cols: list[str], buckets: int, made: list[tuple[str, str]]) -> DataFrame:
    """Write ``df`` as a table bucketed and sorted on ``cols`` under the checkpoint folder."""
    name = f"vocabgap_rank_{uuid.uuid4().hex[:12]}"
    path = work_path(spark, name)
    df.write.bucketBy(buckets, *cols).sortBy(*cols).option("path", path).saveAsTable(name)
    made.append((name, path))
    return spark.table(name)


def weighted_pagerank(spark: SparkSession, nodes: DataFrame, edges: DataFrame, damping: float = DAMPING,
                      tol: float = TOLERANCE, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """``corpus, word, score`` for ``nodes`` (corpus, word) and weighted ``edges``.

    The transition table and every round's scores are written as tables
    bucketed on the same keys with the same bucket count, so the join of
    scores to edges in each round reads co-located buckets and moves no edge;
    only the per-word contribution sums are exchanged. Writing each round's
    scores also cuts the lineage, so a lost executor replays one round.
    Iterates until no score changes by more than ``tol`` average scores in a round;
    raises an error if ``max_rounds`` are not enough.
    """
    checkpoint_root(spark)
    buckets = bucket_count(spark, edges.count())
    made: list[tuple[str, str]] = []
    out_w = edges.groupBy("corpus", "src").agg(F.sum("w").alias("total"))
    trans = bucketed_table(
        spark,
        edges.join(out_w, ["corpus", "src"]).select("corpus", "src", "dst", (F.col("w") / F.col("total")).alias("p")),
        ["corpus", "src"], buckets, made,
    )
    sizes = nodes.groupBy("corpus").agg(F.count(F.lit(1)).cast("double").alias("V"))
    linked = out_w.select("corpus", F.col("src").alias("word"), F.lit(False).alias("dangling"))
    ranks = bucketed_table(
        spark,
        nodes.join(F.broadcast(sizes), "corpus")
        .join(linked, ["corpus", "word"], "left")
        .select("corpus", "word", "V", F.coalesce("dangling", F.lit(True)).alias("dangling"),
                (F.lit(1.0) / F.col("V")).alias("s"), F.lit(0.0).alias("old")),
        ["corpus", "word"], buckets, made,
    )
    try:
        for i in range(max_rounds):
            contrib = trans.join(ranks.select("corpus", F.col("word").alias("src"), "s"), ["corpus", "src"]).groupBy(
                "corpus", F.col("dst").alias("word")
            ).agg(F.sum(F.col("s") * F.col("p")).alias("c"))
            lost = ranks.where(F.col("dangling")).groupBy("corpus").agg(F.sum("s").alias("D"))
            new = (
                ranks.select("corpus", "word", "V", "dangling", F.col("s").alias("old"))
                .join(contrib, ["corpus", "word"], "left")
                .join(F.broadcast(lost), "corpus", "left")
                .select(
                    "corpus", "word", "V", "dangling",
                    ((1 - damping) / F.col("V")
                     + damping * (F.coalesce("c", F.lit(0.0)) + F.coalesce("D", F.lit(0.0)) / F.col("V"))).alias("s"),
                    "old",
                )
            )
            ranks = bucketed_table(spark, new, ["corpus", "word"], buckets, made)
            # Test for convergence every other round: one job fewer per two rounds.
            if i % 2 == 1:
                delta = ranks.agg(F.max(F.abs(F.col("s") - F.col("old")) * F.col("V"))).first()[0]
                if delta is None or delta < tol:
                    break
        else:
            raise RuntimeError(f"word scores did not settle in {max_rounds} rounds")
        final_path = made[-1][1]
    finally:
        for name, _ in made:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    # Earlier rounds' files were written by this run and are no longer needed.
    delete_paths(spark, [path for _, path in made if path != final_path])
    return spark.read.parquet(final_path).select("corpus", "word", F.col("s").alias("score"))
