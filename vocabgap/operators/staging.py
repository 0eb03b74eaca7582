"""Written intermediate tables, and how many blocks a table of a given size is cut into."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from vocabgap.session import work_path

# Rows that one block of a table holds on average.
BLOCK_ROWS = 4_000


# Most bytes of rows that a Python worker gets at once. Spark's 64 MB are held several times over: as
# Arrow buffers on both sides, as Python objects, and again as results.
BATCH_BYTES = 8 << 20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Rows reach Python workers in batches of at most ``BATCH_BYTES``, unless the session has a limit of its own."""
    if BATCH_SETTING in spark.conf.getAll:
        yield
        return
    spark.conf.set(BATCH_SETTING, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.unset(BATCH_SETTING)


def written(df: DataFrame, name: str, file_rows: int = 0) -> DataFrame:
    """``df`` written once to the shared work folder and read back, so that no later step computes it again.

    Files hold at most ``file_rows`` rows (0: no limit). Small files let many tasks share the reading
    of compact rows that take long to work on.
    """
    spark = df.sparkSession
    path = work_path(spark, name)
    with small_batches(spark):
        df.write.option("maxRecordsPerFile", file_rows).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def block_bits(rows: int) -> int:
    """How many leading bits of a uniform hash cut ``rows`` rows into blocks of about ``BLOCK_ROWS``."""
    return max(0, math.ceil(math.log2(max(1, rows) / BLOCK_ROWS)))
