"""The training-corpus pipeline: from raw documents to packed sequences.

Each stage takes the documents its predecessor kept and returns those that go on,
with the columns of ``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.llm import jobs, mixing, near_dup, packing, quality, suffix_dedup
from vocabgap.llm.common import corpus_table, small_side
from vocabgap.operators.staging import written


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected`` (``doc_id``)."""
    gone = small_side(written(rejected.select(F.col("doc_id").alias("_gone")), "rejected-ids"))
    return docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")


def drop_unfit(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that are judged poor or toxic."""
    judged = quality.judge(docs, corpus_table(spark, sf_dir, "labels"), jobs.unfit(), ["source", "lang"])
    return _without(docs, judged.where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near copies, the one with the smallest id."""
    return _without(docs, near_dup.near_duplicates(docs).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Removes passages that an earlier document has too; a document may be left with an empty text."""
    cut = suffix_dedup.texts_without_repeats(docs)
    return cut.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else cut


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats and drops documents so that sources come near their weights; documents without words go."""
    return mixing.mixture(docs, jobs.source_weight())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packs the documents into training sequences."""
    return packing.pack(docs, jobs.tokenizer_file())


STAGES = [
    ("quality classifier", drop_unfit),
    ("near-duplicate removal", drop_near_copies),
    ("repeated passage removal", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to ``documents``, each written before the next one reads it."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
