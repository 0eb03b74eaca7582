"""Text-file edges: corpus files, headerless TSV results and stored count files.

Writers take a ``mode``; the default refuses to overwrite an existing output,
so a rerun never silently replaces results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocabgap.functions.text import first_field


def write_tsv(df: DataFrame, path: str, order: list[Column] | None = None, mode: str = "errorifexists") -> None:
    """Write ``df`` as headerless, unquoted, tab-separated text.

    With ``order``, rows are range-partitioned and sorted, so reading the part
    files in name order gives the rows in that order. Nulls are written as
    empty fields.
    """
    if order:
        df = df.orderBy(*order)
    line = F.concat_ws("\t", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in df.columns])
    df.select(line.alias("value")).write.mode(mode).text(path)


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read headerless, unquoted TSV with a declared schema; a bad number is null, an empty text stays empty."""
    declared = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = F.split("value", "\t", -1)
    lines = spark.read.option("lineSep", "\n").text(path)
    return lines.select(*[F.get(fields, F.lit(i)).try_cast(f.dataType).alias(f.name) for i, f in enumerate(declared.fields)])


COUNTS_SCHEMA = "word string, count bigint"
COMPARISON_SCHEMA = "word string, human_count bigint, llm_count bigint, diff bigint"


def write_corpora(corpora: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``DF[corpus, answer]`` as one UTF-8 text folder per corpus.

    One job writes both corpora (``corpus=human`` and ``corpus=llm``), one
    answer per line. The default replaces any earlier copy.
    """
    corpora.select("corpus", F.col("answer").alias("value")).write.mode(mode).partitionBy("corpus").text(path)


def read_corpora(spark: SparkSession, path: str) -> DataFrame:
    """Exactly the answers that ``write_corpora`` wrote, as ``DF[corpus, answer]``."""
    answers = spark.read.schema("value string, corpus string").option("lineSep", "\n").text(path)
    return answers.select("corpus", F.col("value").alias("answer"))


def read_corpus_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read corpus folders written by ``write_corpora`` as ``DF[corpus, answer]``.

    Only the text before the first tab of a line is kept. The line reader also
    ends a line at a carriage return.
    """
    df = spark.read.text(path)
    return df.select(F.col("corpus").cast("string"), first_field("value").alias("answer"))


def parse_count_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Parse stored ``word<TAB>count`` lines.

    A carriage return ends the line. ``word`` is the text before the first tab
    (the whole line without one); ``count`` is the second field as a 64-bit
    integer, null when absent, empty or not an integer. Further fields are
    ignored. Other columns of ``lines`` are kept.
    """
    body = F.substring_index(F.col(line_col), "\r", 1)
    fields = F.split(body, "\t")
    count_text = F.when(F.size(fields) >= 2, F.element_at(fields, 2))
    others = [c for c in lines.columns if c != line_col]
    return lines.select(
        *others,
        first_field(body).alias("word"),
        count_text.try_cast("bigint").alias("count"),
    )
