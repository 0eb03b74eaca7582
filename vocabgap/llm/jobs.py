"""Corpus jobs over the ``documents`` and ``pages`` tables, each a function of (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.llm import divergence, edits, html_text, language, mixing, near_dup, packing, quality, sharding, simhash, suffix_dedup, url_filter
from vocabgap.llm.common import corpus_table
from vocabgap.operators.staging import written
from vocabgap.session import work_path

# Which sites to use: a domain with a path prefix; the longest fitting rule decides.
SITE_RULES = [
    ("allow", "org/"),
    ("block", "example.org/es/"),
    ("block", "example.org/en/1"),
    ("allow", "com/fr/"),
    ("block", "com/de/"),
]

# Relative weights of the sources in the order of their names, repeating.
SOURCE_WEIGHTS = (3, 1, 2)


def unfit() -> Column:
    """Which labels mark documents that are not to be trained on."""
    return (F.col("quality") == 0) | (F.col("toxic") == 1)


def source_weight() -> Column:
    """The weight of a source by its rank."""
    return F.element_at(F.array(*[F.lit(w) for w in SOURCE_WEIGHTS]), (F.col("source_rank") % len(SOURCE_WEIGHTS) + 1).cast("int"))


def tokenizer_file() -> str:
    """The tokenizer used for packing, from the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into 4096-token sequences: one row per piece with a checksum of its ids."""
    pieces = packing.pack(corpus_table(spark, tables_dir, "documents"), tokenizer_file())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spreads documents stored by source, and so unevenly, over 16 shards of equal bytes.

    Shards that change are written anew; their documents are listed as they stand in the new files.
    """
    # Ids may repeat; a row's place in its file does not.
    row = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    docs = corpus_table(spark, tables_dir, "documents").select(
        row.alias("row_id"), "doc_id", "text", F.pmod(F.xxhash64("source"), F.lit(16)).cast("int").alias("stored_in")
    )
    placed = written(sharding.reshard(docs, "stored_in", 16, keep=("row_id",)), "shard-places")
    path = work_path(spark, "shards")
    changed = sharding.rewrite_shards(docs.select("row_id", "text"), placed, path, key="row_id")
    stored = spark.read.schema(docs.select("row_id", "text", F.lit(0).alias("shard")).schema).parquet(path)
    text = F.coalesce("text", F.lit(""))
    rewritten = stored.select(
        "row_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), "shard"
    ).join(placed.select("row_id", "doc_id", "slot", "old_shard"), "row_id")
    return placed.where(~F.col("shard").isin(changed)).unionByName(rewritten).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "old_shard",
    )


def judged_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by the site rules."""
    return url_filter.judge(corpus_table(spark, tables_dir, "pages"), SITE_RULES)


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mixture of one and a half times the corpus takes, sources by weight."""
    queued = mixing.queue(corpus_table(spark, tables_dir, "documents"), source_weight())
    return queued.orderBy("finish", "doc_id").select(
        "doc_id", "size", "source_size", "target", "taken", "source", "finish"
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, of the same texts with their last quarter replaced, and how alike they are."""
    texts = edits.with_last_quarter_replaced(corpus_table(spark, tables_dir, "documents"))
    versions = texts.select(
        "doc_id", "next_id", "n_chars", F.sha2(F.encode("edited", "UTF-8"), 256).alias("edited_sha256"),
        F.explode(F.array(
            F.struct(F.lit(False).alias("is_edited"), F.col("text")), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"))
        )).alias("version"),
    ).select("*", "version.*")
    keys = ["doc_id", "next_id", "n_chars", "edited_sha256", "is_edited"]
    prints = written(simhash.fingerprints(versions, keys, "text"), "fingerprints")
    own = prints.groupBy(*keys[:-1]).agg(
        F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("own"),
        F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited"),
    )
    following = prints.where("not is_edited").select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("following"))
    digits = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return own.join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", digits("own").alias("fingerprint"), digits("edited").alias("edited_fingerprint"),
        simhash.likeness(F.col("own"), F.col("edited")).alias("near_edited"),
        simhash.likeness(F.col("own"), F.col("following")).alias("near_next"),
    )


def judged_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are fit for training: neither poor nor toxic, by text, source and language."""
    docs, labels = corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels")
    return quality.judge(docs, labels, unfit(), ["source", "lang"])


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it passes the quality rules."""
    measured = divergence.measure(corpus_table(spark, tables_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return measured.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & F.col("typical")).alias("kept"), "char_distance", "word_distance",
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.main_text(corpus_table(spark, tables_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents grouped with their near copies; the one with the smallest id is kept."""
    return near_dup.near_duplicates(corpus_table(spark, tables_dir, "documents"))


def unrepeated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without the passages of 100 bytes or more that occur earlier in the corpus."""
    docs = suffix_dedup.without_repeats(corpus_table(spark, tables_dir, "documents").select("doc_id", "text"))
    removed = F.reduce(F.zip_with("starts", "ends", lambda a, b: b - a), F.lit(0).cast("long"), lambda total, n: total + n)
    return written(docs.select(
        "doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
        F.size("starts").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    ), "unrepeated-documents")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the other fifth is held out."""
    docs = corpus_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    judged = language.identify(docs.select("doc_id", "text"), docs.where(~held_out))
    return judged.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
