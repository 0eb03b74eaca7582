"""Near-duplicate answers (pairs and groups) and keyword ranking by co-occurrence.

See ``vocabgap.operators.similarity`` for the pair search and
``vocabgap.operators.graph`` for the ranking.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.operators.graph import cooccurrence_edges, weighted_pagerank
from vocabgap.operators.similarity import (
    THRESHOLD,
    answer_pairs,
    answer_sets,
    best_matches,
    connected_components,
    near_pairs_of_sets,
    node_corpus,
    node_id,
)
from vocabgap.operators.staging import written
from vocabgap.operators.tokens import kept_word_arrays
from vocabgap.plans.common import both_corpora, stopwords
from vocabgap.plans.ingest import validated_items
from vocabgap.sources.tables import read_table, responses


def _sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_sets(both_corpora(spark, tables_dir, keep=("id",)), stopwords(spark, tables_dir))


def near_duplicate_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of answers whose word sets have Jaccard similarity of at least 0.8."""
    pairs = answer_pairs(_sets(spark, tables_dir))
    return pairs.select(
        node_id(F.col("a")).alias("id_a"), node_corpus(F.col("a")).alias("corpus_a"),
        node_id(F.col("b")).alias("id_b"), node_corpus(F.col("b")).alias("corpus_b"),
        F.col("jaccard").cast("double"),
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of near-copies: connected components of the similarity links.

    Answers with identical sets belong together without any link search: each
    takes its set's representative (the smallest member). Components are then
    found over verified links between distinct sets only, so a large group of
    identical answers is one node of that graph, not a hub with an edge per
    copy. Each answer's group is its representative's component.
    """
    sets = _sets(spark, tables_dir)
    _, members, rep_pairs = near_pairs_of_sets(sets)
    rep_labels = connected_components(spark, rep_pairs.select("a", "b"))
    labelled = members.join(rep_labels.withColumnRenamed("node", "rep"), "rep", "left").select(
        "node", F.coalesce(F.col("label"), F.col("rep")).alias("label")
    )
    sizes = labelled.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    grouped = labelled.join(sizes, "label").where(F.col("size") >= 2)
    return grouped.select(
        node_id(F.col("node")).alias("id"), node_corpus(F.col("node")).alias("corpus"),
        node_id(F.col("label")).alias("group_id"), node_corpus(F.col("label")).alias("group_corpus"),
        F.col("size").cast("bigint"),
    )


def word_cooccurrence_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each corpus's words ranked by weighted PageRank over consecutive-word links."""
    stops = stopwords(spark, tables_dir)
    rows = both_corpora(spark, tables_dir, keep=("id",))
    kept = kept_word_arrays(rows, stops, key=["id", "corpus"])
    nodes = kept.select("corpus", F.explode("kept").alias("word")).distinct()
    return weighted_pagerank(spark, nodes, cooccurrence_edges(kept))


def match_new_questions(spark: SparkSession, tables_dir: str, threshold: float = THRESHOLD) -> DataFrame:
    """For each accepted new record, the stored question most like its own, so that stored answers can be reused.

    Questions are compared as sets of words without stopwords. Records without a match keep their row.
    """
    stops = stopwords(spark, tables_dir)

    def sets(rows: DataFrame, key: list[str]) -> DataFrame:
        kept = kept_word_arrays(rows.withColumnRenamed("question", "answer"), stops, key=key)
        return kept.select(*key, F.array_sort(F.array_distinct("kept")).alias("s"))

    accepted = validated_items(read_table(spark, tables_dir, "answer_items")).where("reason is null").select("batch_id", "pos", "question")
    stored = sets(responses(spark, tables_dir).select("id", "question").where("question is not null"), ["id"])
    new = written(accepted.join(sets(accepted, ["batch_id", "pos"]), ["batch_id", "pos"]), "new-questions")
    matches = best_matches(new.select("s"), stored, threshold)
    return new.join(matches, "s", "left").select("batch_id", "pos", "question", "match_id", "similarity")
