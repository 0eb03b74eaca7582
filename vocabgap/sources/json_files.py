"""Delivered answer files: JSON envelopes, read into item rows.

An envelope file is one JSON object whose ``responses`` array holds the
records. Here each file is read whole by one task (``wholetext``), which suits
many files of moderate size; ``json_dump`` reads larger ones. Each
array element becomes one item row ``(file_path, pos, record)`` with the
element's JSON text, which then goes through the same validation as items
from the ``answer_items`` table.

A file that is not valid JSON, or has no ``responses`` array, gives no items;
it is listed by ``unreadable_files`` instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vocabgap.operators.ingest import accept_repeated_keys, parse_whole_json


def _files(spark: SparkSession, path: str) -> DataFrame:
    accept_repeated_keys(spark)
    raw = spark.read.option("wholetext", "true").text(path)
    return raw.select(F.input_file_name().alias("file_path"), parse_whole_json(F.col("value")).alias("doc"))


def read_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, pos, record``: one row per element of each file's ``responses``."""
    docs = _files(spark, path)
    elements = F.try_variant_get(F.col("doc"), "$.responses", "array<variant>")
    return docs.select("file_path", F.posexplode(elements).alias("pos", "element")).select(
        "file_path", F.col("pos").cast("bigint"), F.to_json("element").alias("record")
    )


def unreadable_files(spark: SparkSession, path: str) -> DataFrame:
    """Files that are not valid JSON or hold no ``responses`` array."""
    docs = _files(spark, path)
    elements = F.try_variant_get(F.col("doc"), "$.responses", "array<variant>")
    return docs.where(F.col("doc").isNull() | elements.isNull()).select("file_path")


def as_items(files: DataFrame, first_batch_id: int = 1) -> tuple[DataFrame, DataFrame]:
    """Number the files as deliveries: ``(items, batches)`` in the table layouts.

    Files are numbered in path order from ``first_batch_id``; the numbering
    runs over one row per file.
    """
    from pyspark.sql import Window

    paths = files.select("file_path").distinct()
    numbered = paths.select(
        "file_path",
        (F.row_number().over(Window.orderBy("file_path")) + F.lit(first_batch_id - 1)).cast("bigint").alias("batch_id"),
    )
    items = files.join(numbered, "file_path").select("batch_id", "pos", "record")
    batches = numbered.select("batch_id", "file_path", F.current_timestamp().alias("received_at"))
    return items, batches
