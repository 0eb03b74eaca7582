"""Near-duplicate answers: shared rare words, exact verification, connected components.

Sets are compared in numpy inside tasks; all else is built-in expressions, joins and aggregations:

* an answer's *set* is its distinct kept words, sorted;
* answers with the same set are linked to one representative per set (a star,
  linear in their number) instead of to each other;
* the words of each distinct set are ordered from the rarest to the most common.
  Two sets of similarity 0.8 or more share at least four fifths of the words of
  each, so they always share one of the first ``floor(n / 5) + 1`` words of each
  (n: the set's size). Sets that do are compared by size and by a sketch of a few
  bytes, which never rules out a similar pair, so no link is missed;
* every candidate is verified exactly (``array_intersect``), so no reported
  pair is below the threshold.

Node numbers order answers by (id, corpus) with human before llm:
``node = 2 * id + (1 if llm else 0)``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.operators.staging import written
from vocabgap.operators.tokens import kept_word_arrays
from vocabgap.session import checkpoint_root
from vocabgap.sources.stopwords import Stopwords

# The least similarity of a link, as a fraction of whole numbers.
ALIKE, OF = 4, 5
THRESHOLD = ALIKE / OF
MIN_WORDS = 5

# Most sets under one word that a task compares with each other, and the filed sets of a task on average.
GROUP_ROWS = 20_000
SHARD_ROWS = 100_000

# Bits that tell apart words with the same number of uses.
HASH_BITS = 24


def node_of(id_col: Column, corpus_col: Column) -> Column:
    """Node number of an answer: ``2 * id``, plus one for the llm answer."""
    return id_col * 2 + F.when(corpus_col == "llm", F.lit(1)).otherwise(F.lit(0))


def node_id(node: Column) -> Column:
    """The record id of a node number."""
    return F.floor(node / 2).cast("bigint")


def node_corpus(node: Column) -> Column:
    """The corpus of a node number."""
    return F.when(node % 2 == 1, F.lit("llm")).otherwise(F.lit("human"))


def answer_sets(answer_rows: DataFrame, stops: Stopwords, min_words: int = MIN_WORDS) -> DataFrame:
    """``node, s``: each answer's sorted distinct kept words, for answers with at least ``min_words``."""
    kept = kept_word_arrays(answer_rows, stops, key=["id", "corpus"])
    s = F.array_sort(F.array_distinct("kept"))
    return (
        kept.select(node_of(F.col("id"), F.col("corpus")).alias("node"), s.alias("s"))
        .where(F.size("s") >= min_words)
    )


def rare_words(sets: DataFrame) -> DataFrame:
    """``node, n, s, rare``: each set with its rarest words, of which a similar set must share one.

    ``n`` is the set's size and ``s`` its words. ``rare`` has each ``word`` and how many of the set's words come ``after`` it.
    Words are numbers here, which take a fraction of the room when they are exchanged: a word's uses, then bits of its hash.
    Words with the same number count as one word used twice, which adds candidates but loses none.
    """
    in_sets = sets.select("node", F.explode(F.transform("s", lambda w: F.xxhash64(w))).alias("hash"))
    uses = written(in_sets.groupBy("hash").agg(F.count("*").alias("uses")), "set-word-uses")
    number = F.shiftleft("uses", HASH_BITS) + F.col("hash").bitwiseAND(F.lit((1 << HASH_BITS) - 1))
    ordered = in_sets.join(uses, "hash").groupBy("node").agg(F.sort_array(F.collect_list(number)).alias("s"))
    n = F.size("s")
    first = F.slice("s", F.lit(1), F.floor(n * (OF - ALIKE) / OF).cast("int") + 1)
    rare = F.transform(first, lambda w, at: F.struct(w.alias("word"), (n - at - 1).alias("after")))
    return ordered.select("node", n.alias("n"), "s", rare.alias("rare"))


def parity_sketch(hashes: pd.Series, bits: pd.Series) -> pd.Series:
    """``2 ** bits`` bits per set: which places an odd number of its word hashes fall on.

    A word that only one of two sets has changes one bit, so sketches differ in no more bits than their sets in words.
    """
    return pd.Series(
        [np.packbits(np.bincount(h & ((1 << b) - 1), minlength=1 << b) % 2 == 1).tobytes() for h, b in zip(hashes, bits)], dtype=object
    )


def _filed_sets(sets: DataFrame) -> DataFrame:
    """``key, node, n, after, own, sketch``: each set under its rare words, together with sets of about its size.

    Sizes from one power of two to the next are filed together. Sets that are similar to a
    larger size are filed there too, not as its ``own``.
    """
    sized = rare_words(sets).withColumn("bits", F.length(F.bin("n")))
    reaches_next = F.col("n") * OF >= F.pow(F.lit(2), "bits") * ALIKE
    sizes = F.when(reaches_next, F.array(F.col("bits"), F.col("bits") + 1)).otherwise(F.array("bits"))
    hashes = F.transform("s", lambda w: F.xxhash64(w))
    return sized.withColumn("size", F.explode(sizes)).select(
        "node", "n", (F.col("size") == F.col("bits")).alias("own"), "size",
        F.pandas_udf(parity_sketch, "binary")(hashes, F.greatest("size", F.lit(6))).alias("sketch"), F.explode("rare").alias("w"),
    ).select(F.xxhash64("w.word", "size").alias("key"), "node", "n", "w.after", "own", "sketch")


def _close_sketches(n: np.ndarray, sketches: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places ``i < j`` of sets, sorted by size ``n``, whose sizes and sketches allow the similarity."""
    both = ALIKE + OF
    for start in range(0, len(n), 64):
        rows = slice(start, start + 64)
        largest = n[rows][-1]
        end = np.searchsorted(n, largest * OF // ALIKE, side="right")
        for left in range(start, end, 4096):
            columns = slice(left, min(left + 4096, end))
            apart = np.bitwise_count(sketches[rows, None, 0] ^ sketches[None, columns, 0])
            for k in range(1, sketches.shape[1]):
                apart = apart.astype(np.int32) if k == 1 else apart
                apart += np.bitwise_count(sketches[rows, None, k] ^ sketches[None, columns, k])
            most = (n[columns] + largest) * (OF - ALIKE) // both
            i, j = np.nonzero(apart <= most.astype(np.int32 if sketches.shape[1] > 1 else np.uint8))
            yield i + start, j + left


def _candidates(filed: pd.DataFrame) -> pd.DataFrame:
    """``a, b`` (a < b) for all sets filed under the same key and cell that may be similar."""
    filed = filed.sort_values(["key", "cell", "n"], kind="stable")
    node, n, after, own, block = (filed[c].to_numpy() for c in ("node", "n", "after", "own", "block"))
    key, cell = filed["key"].to_numpy(), filed["cell"].to_numpy()
    edges = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (cell[1:] != cell[:-1]), True])
    found = [np.empty((0, 2), dtype=np.int64)]
    for first, last in zip(edges[:-1], edges[1:]):
        if last - first < 2:
            continue
        sketches = np.frombuffer(b"".join(filed["sketch"].iloc[first:last]), dtype=np.uint64).reshape(last - first, -1)
        across = filed["across"].iloc[first]
        for i, j in _close_sketches(n[first:last], sketches):
            i, j = i + first, j + first
            # The first word that two sets share leaves room for at most the words after it.
            enough = (np.minimum(after[i], after[j]) + 1) * (ALIKE + OF) >= (n[i] + n[j]) * ALIKE
            # A set is filed twice under a key if two of its words share their number.
            chosen = (i < j) & (node[i] != node[j]) & enough & (own[i] | own[j]) & ((block[i] != block[j]) | (not across))
            found.append(np.sort(np.column_stack((node[i[chosen]], node[j[chosen]])), axis=1))
    return pd.DataFrame(np.unique(np.concatenate(found), axis=0), columns=["a", "b"])


def candidate_pairs(sets: DataFrame, group_rows: int = GROUP_ROWS) -> DataFrame:
    """``a, b`` (a < b): sets that share a rare word and may be similar, by their sizes and sketches.

    Sets are compared inside tasks, and only pairs that pass leave them. A word with more than
    ``group_rows`` sets is cut into blocks, and each two blocks meet in a cell of their own.
    """
    filed = written(_filed_sets(sets), "filed-sets")
    groups = written(filed.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1"), "filed-groups")
    total = groups.agg(F.sum("rows")).first()[0] or 0
    parts = F.ceil(F.col("rows") / group_rows)
    block = F.pmod(F.xxhash64("node"), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1), lambda i: F.struct(
        (F.least(i, F.col("block")) * F.col("parts") + F.greatest(i, F.col("block"))).alias("cell"), (i != F.col("block")).alias("across")
    ))
    dealt = filed.join(groups, "key").withColumn("parts", parts).withColumn("block", block).withColumn("c", F.explode(cells))
    shard = F.pmod(F.xxhash64("key", "c.cell"), F.lit(total // SHARD_ROWS + 1))
    return dealt.select(shard.alias("shard"), "key", "c.cell", "c.across", "block", "node", "n", "after", "own", "sketch").groupBy(
        "shard"
    ).applyInPandas(_candidates, "a long, b long").distinct()


def jaccard(sa: Column, sb: Column) -> Column:
    """Jaccard similarity of two arrays of distinct words."""
    inter = F.size(F.array_intersect(sa, sb))
    return inter / (F.size(sa) + F.size(sb) - inter)


def verified_pairs(cands: DataFrame, sets: DataFrame) -> DataFrame:
    """``a, b, jaccard`` for candidates whose exact similarity reaches ``THRESHOLD``."""
    sa = sets.select(F.col("node").alias("a"), F.col("s").alias("sa"))
    sb = sets.select(F.col("node").alias("b"), F.col("s").alias("sb"))
    j = cands.join(sa, "a").join(sb, "b").select("a", "b", jaccard(F.col("sa"), F.col("sb")).alias("jaccard"))
    return j.where(F.col("jaccard") >= THRESHOLD)


def near_pairs_of_sets(sets: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Representatives, answer-to-representative map, and verified pairs of distinct sets."""
    # Words have no spaces, so joined texts are equal if the sets are. They are also smaller than arrays when exchanged.
    joined = F.concat_ws(" ", "s")
    sets = written(sets.withColumn("digest", F.unhex(F.sha2(joined, 256))), "answer-sets")
    distinct_sets = sets.groupBy("digest").agg(F.min("node").alias("node"), F.any_value(joined).alias("text"))
    distinct_sets = written(distinct_sets.select("digest", "node", F.array_remove(F.split("text", " "), "").alias("s")), "distinct-sets")
    reps = distinct_sets.select("digest", F.col("node").alias("rep"))
    members = written(sets.select("node", "digest").join(reps, "digest").select("node", "rep"), "set-members")
    # Written first: few candidates are then sent to the sets, which stay where they are.
    candidates = written(candidate_pairs(distinct_sets), "candidate-sets")
    pairs = written(verified_pairs(candidates, distinct_sets), "similar-sets")
    return distinct_sets, members, pairs


def answer_pairs(sets: DataFrame) -> DataFrame:
    """``a, b, jaccard`` over answers: identical sets (1.0) and verified near pairs."""
    _, members, rep_pairs = near_pairs_of_sets(sets)
    ma = members.select(F.col("node").alias("x"), F.col("rep").alias("rx"))
    mb = members.select(F.col("node").alias("y"), F.col("rep").alias("ry"))
    same = ma.join(mb, F.col("rx") == F.col("ry")).where(F.col("x") < F.col("y")).select(
        F.col("x").alias("a"), F.col("y").alias("b"), F.lit(1.0).alias("jaccard")
    )
    expanded = (
        rep_pairs.join(ma, F.col("a") == F.col("rx")).join(mb, F.col("b") == F.col("ry"))
        .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b"), "jaccard")
    )
    return same.unionByName(expanded)


def _filed_under_rare_words(sets: DataFrame, uses: DataFrame, threshold: float) -> DataFrame:
    """``node``, ``n`` and ``word``: each set (``node``, ``s``) under the rarest words of which a similar set shares one."""
    ordered = sets.select("node", F.explode("s").alias("word")).join(uses, "word").groupBy("node").agg(
        F.sort_array(F.collect_list(F.struct("uses", "word"))).alias("ordered")
    )
    n = F.size("ordered")
    # The small addition keeps a product that rounding has raised from costing a word.
    first = F.floor(n - threshold * n + 1e-9).cast("int") + 1
    return ordered.select("node", n.alias("n"), F.explode(F.slice("ordered", F.lit(1), F.least(first, n))).alias("w")).select("node", "n", "w.word")


def best_matches(new: DataFrame, stored: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``s``, ``match_id`` and ``similarity``: the stored set most similar to each new one, if any reaches ``threshold``.

    ``new`` has ``s`` and ``stored`` has ``id`` and ``s``, both sorted arrays of distinct words; empty ones
    match nothing. Ties go to the smallest id. Equal sets are found by a plain
    join. Other sets are compared only if they share one of their rarest words
    and their sizes allow the similarity, so all matches are found without comparing all pairs.
    """
    have = stored.where(F.size("s") > 0).groupBy("s").agg(F.min("id").alias("id"))
    have = written(have, "stored-sets")
    asked = written(new.where(F.size("s") > 0).select("s").distinct().withColumn("node", F.monotonically_increasing_id()), "new-sets")
    equal = asked.join(have, "s").select("node", F.col("id").alias("match_id"), F.lit(1.0).alias("similarity"))
    open_sets = asked.join(equal.select("node"), "node", "left_anti")
    uses = have.select(F.explode("s").alias("word")).unionByName(asked.select(F.explode("s").alias("word"))).groupBy("word").agg(F.count("*").alias("uses"))
    uses = written(uses, "set-word-uses")
    left = _filed_under_rare_words(open_sets.select("node", "s"), uses, threshold)
    right = _filed_under_rare_words(have.select(F.col("id").alias("node"), "s"), uses, threshold).select(
        F.col("node").alias("id"), F.col("n").alias("_n"), "word"
    )
    sizes_allow = F.least("n", "_n") + 1e-9 >= threshold * F.greatest("n", "_n")
    candidates = left.join(right, "word").where(sizes_allow).select("node", "id").distinct()
    compared = candidates.join(open_sets, "node").join(have.withColumnRenamed("s", "_s"), "id").select(
        "node", F.col("id").alias("match_id"), jaccard(F.col("s"), F.col("_s")).alias("similarity")
    ).where(F.col("similarity") >= threshold)
    best = compared.groupBy("node").agg(F.min(F.struct((-F.col("similarity")).alias("less"), "match_id")).alias("best"))
    found = equal.unionByName(best.select("node", "best.match_id", (-F.col("best.less")).alias("similarity")))
    return asked.join(found, "node").select("s", "match_id", "similarity")


def connected_components(spark: SparkSession, edges: DataFrame, max_iter: int = 100) -> DataFrame:
    """``node, label``: the smallest node of each node's component.

    Min-label propagation with pointer jumping: every round, a node takes the
    smallest label among itself and its neighbours, then the label of that
    label, so labels travel along long chains in a logarithmic number of
    rounds rather than one hop per round. It stops when no label changes.
    The edges and each round's labels are written as tables bucketed on the
    node under the shared checkpoint folder: the label-to-edge join reads
    co-located buckets, lineage stays one round long, and a lost executor
    replays one round.
    """
    from vocabgap.operators.graph import bucket_count, bucketed_table
    from vocabgap.sources.fs import delete_paths

    checkpoint_root(spark)
    n_edges = edges.count()
    if n_edges == 0:
        return spark.createDataFrame([], "node bigint, label bigint")
    buckets = bucket_count(spark, 2 * n_edges)
    made: list[tuple[str, str]] = []
    try:
        both = bucketed_table(spark, edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
            edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
        ).distinct(), ["src"], buckets, made)
        labels = bucketed_table(
            spark, both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")),
            ["node"], buckets, made,
        )
        for _ in range(max_iter):
            offers = both.join(labels.withColumnRenamed("node", "src"), "src").select(F.col("dst").alias("node"), "label")
            hop = labels.unionByName(offers).groupBy("node").agg(F.min("label").alias("label"))
            target = labels.select(F.col("node").alias("_t"), F.col("label").alias("_tl"))
            jumped = hop.join(target, hop.label == target._t, "left").select(
                "node", F.least(F.col("label"), F.coalesce(F.col("_tl"), F.col("label"))).alias("label")
            )
            previous = labels
            labels = bucketed_table(spark, jumped, ["node"], buckets, made)
            changed = labels.join(previous.withColumnRenamed("label", "old"), "node").where(
                F.col("label") != F.col("old")
            ).limit(1).count()
            if changed == 0:
                final_path = made[-1][1]
                break
        else:
            raise RuntimeError(f"components did not settle within {max_iter} rounds")
    finally:
        for name, _ in made:
            spark.sql(f"DROP TABLE IF EXISTS {name}")
    delete_paths(spark, [path for _, path in made if path != final_path])
    return spark.read.parquet(final_path)
