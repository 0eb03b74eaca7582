"""Declared schemas and readers for the project's tables.

Every reader passes an explicit schema, so no job pays for schema inference and
a changed file fails loudly instead of silently changing types. Parquet scans
prune columns and push filters down by themselves once the plan is declarative.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("question_id", T.StringType()),
        T.StructField("question", T.StringType()),
        T.StructField("human_answer", T.StringType()),
        T.StructField("llm_answer", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("timestamp", T.LongType()),
    ]
)

# The seven record fields, in table order (every column but the surrogate id).
RECORD_COLUMNS = [f.name for f in RESPONSES_SCHEMA.fields if f.name != "id"]

BATCHES_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

ITEMS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType()),
        T.StructField("pos", T.LongType()),
        T.StructField("record", T.StringType()),
    ]
)

CORPUS_LINES_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("line", T.StringType()),
    ]
)

STOPWORD_ENTRIES_SCHEMA = T.StructType(
    [
        T.StructField("entry_id", T.LongType()),
        T.StructField("list_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("word", T.StringType()),
    ]
)

SAVED_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("corpus", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

CONVERSATIONS_SCHEMA = T.StructType(
    [
        T.StructField("conv_id", T.LongType()),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

SCHEMAS = {
    "qa_responses": RESPONSES_SCHEMA,
    "answer_batches": BATCHES_SCHEMA,
    "answer_items": ITEMS_SCHEMA,
    "corpus_lines": CORPUS_LINES_SCHEMA,
    "stopword_entries": STOPWORD_ENTRIES_SCHEMA,
    "saved_word_counts": SAVED_COUNTS_SCHEMA,
    "conversations": CONVERSATIONS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet file or folder) under ``tables_dir``."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The loaded responses table: one row per record, in load order."""
    return read_table(spark, tables_dir, "qa_responses")


def create_responses_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Register the typed responses table ``name`` at ``location`` if it is absent.

    The table is Parquet with the declared schema; appends then go through
    ``DataFrame.write.mode("append").saveAsTable(name)`` or to the location.
    """
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RESPONSES_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet LOCATION '{location}'")
    return spark.table(name)
