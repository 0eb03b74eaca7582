"""Near-duplicate documents by a chosen-path similarity join over word shingles.

Documents walk down independent trees. At each node they branch by a minwise
token of their shingle set: two sets take the same branch as often as they
overlap, so similar documents stay together and others part soon. Nodes with few
documents are compared exhaustively; larger ones branch again, twice, to make up
for similar documents that part. Enough trees find practically every pair. They share
the tokens of one signature, so their chances are not independent: by calculation, a pair
exactly at the threshold is missed about once in 70,000 times where nodes branch once more, and once in
12,000 where they branch three times more. Links are confirmed on the full sets, so none is false.

Large groups of copies never yield all their pairs. Equal sets are joined first.
Then every node's documents are compared with two of them, and the links found are
joined into components. Only documents that are still in different components are
compared exhaustively, and one link between a document and a component is enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocabgap.llm import shingles
from vocabgap.llm.common import small_side
from vocabgap.llm.components import components
from vocabgap.llm.shingles import SIGNATURE_TOKENS
from vocabgap.operators.staging import written

SIMILAR_PERCENT = 75
TREES = 12
BRANCHES = 2
DEEPEST = 12

# A node is compared exhaustively once at most so many of its documents lie outside its
# largest component; its documents then come in blocks of about the second number.
LEAF_DOCUMENTS = 1_000
BLOCK_DOCUMENTS = 1_000

# Full shingle sets that are compared at once, in bytes.
BLOCK_BYTES = 1_000_000

# Signatures of sets at the threshold agree on 36 of 48 tokens on average, on fewer than 21 about once in a million.
LEAST_AGREEMENT = 21


def sketches(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``digest`` and ``signature`` (both null without words) of every document."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                found = shingles.shingle_set(text)
                some = len(found) > 0
                rows.append((
                    doc_id, len(found), shingles.digest(found) if some else None,
                    shingles.signature(found).tobytes() if some else None,
                ))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "digest", "signature"])

    return docs.select("doc_id", "text").mapInPandas(sketch, "doc_id long, n_shingles long, digest binary, signature binary")


def _agreeing(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a == b).sum(axis=-1) >= LEAST_AGREEMENT


def _pivot_pairs(members: DataFrame) -> DataFrame:
    """Every document of a node with two documents of the node, where their signatures agree enough."""
    own = F.struct("doc", "signature")
    pivots = members.groupBy("node").agg(
        F.min_by(own, "doc").alias("_first"), F.min_by(own, F.xxhash64("node", "doc")).alias("_second")
    ).withColumnRenamed("node", "_node")

    def agree(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            if not len(frame):
                continue
            tokens, first, second = (
                np.frombuffer(b"".join(frame[c]), "<u4").reshape(-1, SIGNATURE_TOKENS) for c in ("signature", "_s1", "_s2")
            )
            for pivot, other in (("_d1", first), ("_d2", second)):
                near = frame[_agreeing(tokens, other) & (frame["doc"] != frame[pivot])]
                yield pd.DataFrame({"a": near[["doc", pivot]].min(axis=1), "b": near[["doc", pivot]].max(axis=1)})

    return members.join(pivots, F.col("node") == F.col("_node")).select(
        "doc", "signature", F.col("_first.doc").alias("_d1"), F.col("_first.signature").alias("_s1"),
        F.col("_second.doc").alias("_d2"), F.col("_second.signature").alias("_s2"),
    ).mapInPandas(agree, "a long, b long").distinct()


def _questions(members: DataFrame) -> DataFrame:
    """Which documents (``doc``) may be linked with which other component (``target``).

    They are those with a signature that agrees enough with one of the component in the
    same node. Documents that are components of their own would ask about each other one
    by one; instead, those of a node form a group (``grouped``, with the node as target)
    that is compared within itself. Of two documents in different components, one lies
    outside the node's main component. Those are few and travel as one list; all members
    meet them in blocks of bounded size.
    """

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            found = []
            for row in frame.itertuples(index=False):
                tokens, other_tokens = (
                    np.frombuffer(b"".join(map(bytes, s)), "<u4").reshape(-1, SIGNATURE_TOKENS) for s in (row.signature, row.signatures)
                )
                docs, groups, single = np.asarray(row.doc), np.asarray(row.component), np.asarray(row.single)
                in_group = set()
                for other, group, alone, own in zip(row.docs, row.components, row.singles, other_tokens):
                    near = (groups != group) & _agreeing(tokens, own)
                    found += [(other, target, False) for target in np.unique(groups[near & ~single])]
                    if alone:
                        in_group.update(docs[near & single], [other] if (near & single).any() else [])
                    else:
                        found += [(doc, group, False) for doc in docs[near & single]]
                found += [(doc, row.node, True) for doc in in_group]
            yield pd.DataFrame(found, columns=["doc", "target", "grouped"]).drop_duplicates()

    columns = ["doc", "component", "single", "signature"]
    outside = members.where("component != main").groupBy("node").agg(*[F.collect_list(c).alias(f"{c}s") for c in columns])
    block = F.pmod(F.xxhash64("doc"), F.ceil(F.col("size") / BLOCK_DOCUMENTS)).alias("_block")
    blocks = members.groupBy("node", block).agg(*[F.collect_list(c).alias(c) for c in columns])
    return (
        blocks.join(outside.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"))
        .select("node", *columns, *[f"{c}s" for c in columns]).mapInPandas(compare, "doc long, target long, grouped boolean").distinct()
    )


def _shingle_sets(ids: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc`` and ``shingles`` (the full set, as bytes) of the documents in ``ids`` (``_doc``)."""

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            sets = [shingles.shingle_set(text).tobytes() for text in frame["text"]]
            yield pd.DataFrame({"doc": frame["_doc"], "shingles": sets})

    wanted = small_side(written(ids.distinct(), "candidate-docs"))
    found = docs.join(wanted, F.col("doc_id") == F.col("_doc")).select("_doc", "text")
    return written(found.mapInPandas(build, "doc long, shingles binary"), "candidate-sets")


def _answers(questions: DataFrame, known: DataFrame, docs: DataFrame) -> DataFrame:
    """Links (``a``, ``b``) between documents and the components they ask about, and within groups of single documents.

    Both sides meet in blocks of about ``BLOCK_BYTES`` of full sets. A component is
    connected already, so one link a block is enough, and the output stays linear however
    large a group of copies is. Within groups of single documents, all links count.
    """
    questions = written(questions, "questions")
    targets = questions.where("not grouped").select(F.col("target").alias("_target")).distinct()
    members = known.join(targets, F.col("component") == F.col("_target")).select(
        F.col("node").alias("doc"), F.col("component").alias("target"), F.lit(False).alias("grouped")
    )
    held = written(members.unionByName(questions.where("grouped")), "targets")
    sets = _shingle_sets(questions.select(F.col("doc").alias("_doc")).unionByName(held.select(F.col("doc").alias("_doc"))), docs)

    def in_blocks(rows: DataFrame, block: str) -> DataFrame:
        """The rows' sets with a ``block`` of their target, and the number of blocks it has."""
        filled = rows.join(sets.withColumnRenamed("doc", "_doc"), F.col("doc") == F.col("_doc")).select("doc", "target", "grouped", "shingles")
        blocks = filled.groupBy("target").agg(F.ceil(F.sum(F.length("shingles")) / BLOCK_BYTES).alias(f"{block}s"))
        joined = filled.join(blocks.withColumnRenamed("target", "_target"), F.col("target") == F.col("_target")).drop("_target")
        return joined.withColumn(block, F.pmod(F.xxhash64("doc"), f"{block}s"))

    def answer(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            links = []
            for row in frame.itertuples(index=False):
                asked = [np.frombuffer(s, np.uint64) for s in row.asked_sets]
                matches = shingles.similar_places(asked, [np.frombuffer(s, np.uint64) for s in row.held_sets], SIMILAR_PERCENT)
                for doc, places in zip(row.asked, matches):
                    links += [(doc, row.held[place]) for place in (places if row.grouped else places[:1])]
            yield pd.DataFrame(links, columns=["a", "b"])

    holders = in_blocks(held, "block")
    counts = holders.select(F.col("target").alias("_target"), "blocks").distinct()
    holders = holders.groupBy("target", "grouped", "block").agg(F.collect_list("doc").alias("held"), F.collect_list("shingles").alias("held_sets"))
    askers = in_blocks(questions, "part").groupBy("target", "part").agg(
        F.collect_list("doc").alias("asked"), F.collect_list("shingles").alias("asked_sets")
    )
    askers = askers.join(counts, F.col("target") == F.col("_target")).select(
        "_target", "asked", "asked_sets", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("_block")
    )
    return (
        holders.join(askers, (F.col("target") == F.col("_target")) & (F.col("block") == F.col("_block")))
        .select("grouped", "held", "held_sets", "asked", "asked_sets").mapInPandas(answer, "a long, b long")
    )


def _confirmed(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) whose full shingle sets are similar enough."""
    pairs = written(pairs, "candidate-pairs")
    def check(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            kept = [
                shingles.similar(np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64), SIMILAR_PERCENT)
                for a, b in zip(frame["_sa"], frame["_sb"])
            ]
            yield frame.loc[np.array(kept, dtype=bool), ["a", "b"]]

    sets = _shingle_sets(pairs.select(F.explode(F.array("a", "b")).alias("_doc")), docs)
    first = sets.select(F.col("doc").alias("_a"), F.col("shingles").alias("_sa"))
    second = sets.select(F.col("doc").alias("_b"), F.col("shingles").alias("_sb"))
    return (
        pairs.join(first, F.col("a") == F.col("_a")).join(second, F.col("b") == F.col("_b"))
        .select("a", "b", "_sa", "_sb").mapInPandas(check, "a long, b long")
    )


def _token(signature: str, position: Column) -> Column:
    """The minwise token at ``position`` of a binary signature."""
    return F.substring(signature, (position * 4 + 1).cast("int"), F.lit(4))


def _unfinished(members: DataFrame) -> DataFrame:
    """Members of nodes with more than one component, with the node's ``size``, ``main`` component and documents ``outside`` it."""
    parts = members.groupBy("node", "component").agg(F.count("*").alias("_n"))
    nodes = parts.groupBy("node").agg(F.sum("_n").alias("size"), F.max(F.struct("_n", "component")).alias("_main")).select(
        F.col("node").alias("_node"), "size", F.col("_main.component").alias("main"), (F.col("size") - F.col("_main._n")).alias("outside")
    ).where("outside > 0")
    columns = ["node", "doc", "component", "single", "signature"]
    joined = members.select(*columns).join(nodes, F.col("node") == F.col("_node"))
    return written(joined.select(*columns, "size", "main", "outside"), "tree-nodes")


def _leaves(members: DataFrame) -> DataFrame:
    """Walks down the trees from their first nodes to all nodes that are small, or nearly one component."""
    members, depth = _unfinished(members), 0
    leaves = members.where(F.col("outside") <= LEAF_DOCUMENTS)
    while True:
        large = members.where(F.col("outside") > LEAF_DOCUMENTS)
        if large.isEmpty():
            return leaves
        depth += 1
        if depth > DEEPEST:
            # Documents that no token parts are compared in blocks, each with each.
            blocks = F.ceil(F.col("size") * 2 / LEAF_DOCUMENTS)
            every = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)).alias("_other")
            split = large.select("*", F.pmod(F.xxhash64("doc"), blocks).alias("_own"), every)
            node = F.xxhash64("node", F.least("_own", "_other"), F.greatest("_own", "_other"))
            return leaves.unionByName(_unfinished(split.withColumn("node", node)))
        branch = F.explode(F.array(*[F.lit(i) for i in range(BRANCHES)])).alias("_branch")
        chosen = F.pmod(F.xxhash64("node", "_branch"), F.lit(SIGNATURE_TOKENS))
        members = _unfinished(
            large.select("*", branch).withColumn("node", F.xxhash64("node", "_branch", _token("signature", chosen)))
        )
        leaves = leaves.unionByName(members.where(F.col("outside") <= LEAF_DOCUMENTS))


def _labelled(members: DataFrame, known: DataFrame) -> DataFrame:
    """Members (``node``, ``doc``, ``signature``) with the component each document is known to belong to."""
    known = known.select(F.col("node").alias("_known"), "component")
    return members.select("node", "doc", "signature").join(known, F.col("doc") == F.col("_known"), "left").select(
        "node", "doc", F.coalesce("component", "doc").alias("component"), F.col("component").isNull().alias("single"), "signature"
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups documents that a chain of similar texts connects.

    ``docs`` has ``doc_id`` (unique, long) and ``text``. Returns for every document
    ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest ``doc_id`` it
    is connected with) and ``kept`` (whether it is that document). Null texts and
    texts without words are connected with nothing. An empty table gives no rows.
    """
    drawn = written(sketches(docs), "sketches")
    sets = written(
        drawn.where("n_shingles > 0").groupBy("digest", "signature").agg(F.min("doc_id").alias("doc"), F.count("*").alias("copies")),
        "distinct-sets",
    )
    roots = F.explode(F.array(*[F.struct(F.lit(t).alias("tree"), _token("signature", F.lit(t)).alias("token")) for t in range(TREES)]))
    members = sets.select("doc", "signature", roots.alias("_root")).select(
        F.xxhash64("_root.tree", "_root.token").alias("node"), "doc", "signature"
    )
    crowded = members.groupBy("node").agg(F.count("*").alias("_n")).where("_n > 1").select(F.col("node").alias("_node"))
    members = written(members.join(crowded, F.col("node") == F.col("_node")).select("node", "doc", "signature"), "shared-roots")

    joined = components(_confirmed(_pivot_pairs(members), docs))
    leaves = _leaves(_labelled(members, joined))
    links = _answers(_questions(leaves), joined, docs)
    joined = components(links.unionByName(joined.select(F.col("node").alias("a"), F.col("component").alias("b"))))
    groups = (
        sets.join(joined, F.col("doc") == F.col("node"), "left")
        .where("copies > 1 or component is not null")
        .select(F.col("digest").alias("_digest"), F.coalesce("component", "doc").alias("_component"))
    )
    groups = small_side(written(groups, "duplicate-groups"))
    component = F.coalesce("_component", "doc_id")
    return drawn.join(groups, F.col("digest") == F.col("_digest"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept")
    )
