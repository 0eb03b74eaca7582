"""Loading delivered answer files into the responses table.

``answer_items`` holds one row per element of a delivered file's ``responses``
array and ``answer_batches`` one row per delivery. The load parses and
validates every record (see ``vocabgap.operators.ingest``), assigns ids above
the table's largest id, and appends the accepted rows without rewriting any
existing row. ``run_ingest_resume`` additionally skips re-delivered files and
records loaded deliveries atomically with their rows, so it can be stopped and
restarted at any point.
"""

from __future__ import annotations

import logging
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vocabgap.operators.ingest import (
    ACCEPTED_COLUMNS,
    apply_malformed_files,
    assign_ids,
    batch_offsets,
    first_deliveries,
    parse_items,
)
from vocabgap.operators.staging import written
from vocabgap.session import work_path
from vocabgap.sources.fs import list_dirs, path_exists
from vocabgap.sources.json_dump import read_large_envelopes, read_record_lines
from vocabgap.sources.json_files import as_items, read_envelopes, unreadable_files
from vocabgap.sources.tables import RESPONSES_SCHEMA, read_table, responses, table_path

log = logging.getLogger(__name__)

LOADED_COLUMNS = ["batch_id", "pos", "id"] + ACCEPTED_COLUMNS


def validated_items(items: DataFrame) -> DataFrame:
    """Every item with its typed fields and reason (null when accepted)."""
    return apply_malformed_files(parse_items(items))


def load_items(items: DataFrame, batches: DataFrame, base_id, parse_once: bool = False) -> DataFrame:
    """Validated items with ids: ``batch_id, pos, id, reason, <fields>``.

    Finding malformed deliveries needs every record's parse twice in one plan
    (per record, and aggregated per delivery). With ``parse_once`` the parsed
    items are written first, so each record is parsed once; jobs that
    write their result use it.
    """
    parsed = parse_items(items)
    if parse_once:
        parsed = written(parsed, "parsed-items")
    return assign_ids(apply_malformed_files(parsed), batch_offsets(items, batches), base_id)


def _base_id(spark: SparkSession, tables_dir: str):
    return responses(spark, tables_dir).select(F.coalesce(F.max("id"), F.lit(0))).scalar()


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered items."""
    return read_table(spark, tables_dir, "answer_items")


def ingest_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refused records with their reason."""
    items = _items(spark, tables_dir)
    return validated_items(items).where(F.col("reason").isNotNull()).select("batch_id", "pos", "reason")


def ingest_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records read, accepted and rejected, rows in the whole table, rows per source.

    Records are parsed once and counted by outcome and source; all figures are sums of those counts.
    """
    outcome = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected").alias("outcome")
    rows = responses(spark, tables_dir).select(F.lit("stored").alias("outcome"), "source").unionByName(
        validated_items(_items(spark, tables_dir)).select(outcome, "source")
    )
    counts = rows.groupBy("outcome", "source").agg(F.count(F.lit(1)).alias("n"))
    # A row that counts nothing makes every total appear, if only as 0.
    nothing = spark.range(1).select(F.lit("none").alias("outcome"), F.lit(None).cast("string").alias("source"), F.lit(0).cast("long").alias("n"))

    def figure(metric: str, source: Column, *outcomes: str) -> Column:
        value = F.when(F.col("outcome").isin(*outcomes), F.col("n")).otherwise(F.lit(0).cast("long"))
        return F.struct(F.lit(metric).alias("metric"), source.alias("figure_source"), value.alias("value"))

    no_source = F.lit(None).cast("string")
    figures = counts.unionByName(nothing).select("outcome", F.inline(F.array(
        figure("read", no_source, "accepted", "rejected"),
        figure("accepted", no_source, "accepted"),
        figure("rejected", no_source, "rejected"),
        figure("total", no_source, "stored", "accepted"),
        figure("by_source", F.col("source"), "stored", "accepted"),
    )))
    return (
        figures.where((F.col("metric") != "by_source") | F.col("outcome").isin("stored", "accepted"))
        .groupBy("metric", F.col("figure_source").alias("source")).agg(F.sum("value").alias("value"))
    )


def batch_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery: records, accepted, refused, and whether it repeats an earlier file."""
    items = _items(spark, tables_dir)
    batches = read_table(spark, tables_dir, "answer_batches")
    per = validated_items(items).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    out = batches.join(first_deliveries(batches).select("batch_id", "redelivered"), "batch_id").join(per, "batch_id", "left")
    return out.select(
        "batch_id", "file_path", "received_at",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("items", "accepted", "rejected")],
        "redelivered",
    )


class ResponsesTable:
    """The responses table as a base location plus appended load folders.

    Existing rows are never rewritten: each load appends a folder of Parquet
    files under ``append_root``, and reading the table unions all locations.
    """

    def __init__(self, spark: SparkSession, base_paths: list[str], append_root: str):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.append_root = append_root

    def create_if_absent(self) -> None:
        if not path_exists(self.spark, self.append_root):
            self.spark.createDataFrame([], RESPONSES_SCHEMA).write.parquet(os.path.join(self.append_root, "load=init"))

    def read(self) -> DataFrame:
        """The table: the base locations plus every completed load (one with ``_SUCCESS``)."""
        paths = [p for p in self.base_paths if path_exists(self.spark, p)]
        paths += [
            os.path.join(self.append_root, d)
            for d in sorted(list_dirs(self.spark, self.append_root))
            if d.startswith("load=") and path_exists(self.spark, os.path.join(self.append_root, d, "_SUCCESS"))
        ]
        if not paths:
            return self.spark.createDataFrame([], RESPONSES_SCHEMA)
        return self.spark.read.schema(RESPONSES_SCHEMA).parquet(*paths)

    def max_id(self):
        return self.read().select(F.coalesce(F.max("id"), F.lit(0))).scalar()

    def append(self, rows: DataFrame) -> str:
        target = os.path.join(self.append_root, f"load={uuid.uuid4().hex}")
        rows.select(*[f.name for f in RESPONSES_SCHEMA.fields]).write.mode("errorifexists").parquet(target)
        return target


def load_into(table: ResponsesTable, items: DataFrame, batches: DataFrame, rejects_path: str | None = None) -> DataFrame:
    """Load deliveries into ``table`` and return every item with its id, fields and reason.

    Creates the table if absent, appends accepted rows with ids above its largest
    id, and writes refused records with their reasons to ``rejects_path``. The
    validated items are written once, so that all of this and any report share one parse.
    """
    table.create_if_absent()
    loaded = written(load_items(items, batches, table.max_id(), parse_once=True), "loaded-items")
    table.append(loaded.where(F.col("reason").isNull()))
    if rejects_path:
        loaded.where(F.col("reason").isNotNull()).select("batch_id", "pos", "reason").write.parquet(rejects_path)
    return loaded


def load_report(loaded: DataFrame, table: ResponsesTable) -> dict[str, object]:
    """Records read, accepted and rejected by a load, and the table's rows in total and per source."""
    counts = loaded.agg(F.count(F.lit(1)).alias("read"), F.count_if(F.col("reason").isNull()).alias("accepted")).first()
    by_source = {r["source"]: r["n"] for r in table.read().groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    report = {
        "read": counts["read"],
        "accepted": counts["accepted"],
        "rejected": counts["read"] - counts["accepted"],
        "total": sum(by_source.values()),
        "by_source": by_source,
    }
    log.info("load report: %s", report)
    return report


def run_ingest(spark: SparkSession, items: DataFrame, batches: DataFrame, table: ResponsesTable,
               rejects_path: str | None = None) -> dict[str, object]:
    """Load deliveries into ``table`` and report the totals."""
    return load_report(load_into(table, items, batches, rejects_path), table)


def _own_table(spark: SparkSession, tables_dir: str) -> ResponsesTable:
    """The responses table of ``tables_dir``, with appended rows in a fresh folder."""
    return ResponsesTable(spark, [table_path(tables_dir, "qa_responses")], work_path(spark, "responses_loads"))


def ingest_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every delivery into the responses table and return the accepted records, typed, with their new ids."""
    table = _own_table(spark, tables_dir)
    loaded = load_into(table, _items(spark, tables_dir), read_table(spark, tables_dir, "answer_batches"), work_path(spark, "rejects"))
    load_report(loaded, table)
    return loaded.where(F.col("reason").isNull()).select(*LOADED_COLUMNS)


def append_to_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The responses table after appending one load of every delivery."""
    table = _own_table(spark, tables_dir)
    run_ingest(spark, read_table(spark, tables_dir, "answer_items"), read_table(spark, tables_dir, "answer_batches"), table)
    return table.read()


class LoadLedger:
    """Committed loads of a restartable ingest, kept in one folder.

    Each commit is one Spark write to ``commit=<name>``, partitioned by
    ``kind``: ``kind=item`` holds every item of the deliveries it loaded,
    accepted or refused (``reason`` is null when accepted), and
    ``kind=delivery`` one marker row per delivery. Spark writes ``_SUCCESS``
    last, so a commit is visible only when whole: the rows and the record that
    their deliveries are loaded appear together. An interrupted commit is
    ignored and its deliveries load again on restart. Asking which deliveries
    are loaded reads only the small marker partitions, never the items.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def _committed(self, kind: str, exclude: str | None = None) -> list[str]:
        out = []
        for d in sorted(list_dirs(self.spark, self.root)):
            if not d.startswith("commit=") or d == exclude:
                continue
            folder = os.path.join(self.root, d)
            if path_exists(self.spark, os.path.join(folder, "_SUCCESS")) and path_exists(self.spark, os.path.join(folder, f"kind={kind}")):
                out.append(os.path.join(folder, f"kind={kind}"))
        return out

    def read(self, exclude: str | None = None) -> DataFrame:
        paths = self._committed("item", exclude)
        if not paths:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*paths)

    def loaded_batches(self, exclude: str | None = None) -> DataFrame:
        paths = self._committed("delivery", exclude)
        if not paths:
            return self.spark.createDataFrame([], "batch_id bigint")
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*paths).select("batch_id").distinct()

    def write(self, rows: DataFrame, deliveries: DataFrame, name: str, mode: str = "errorifexists") -> None:
        """Commit ``rows`` (items) and the ``deliveries`` (batch_id) they complete, in one write."""
        cols = [f.name for f in LEDGER_SCHEMA.fields]
        items = rows.select(*cols).withColumn("kind", F.lit("item"))
        marks = deliveries.select(
            *[F.col("batch_id") if c == "batch_id" else F.lit(None).cast(LEDGER_SCHEMA[c].dataType).alias(c) for c in cols]
        ).withColumn("kind", F.lit("delivery"))
        items.unionByName(marks).write.mode(mode).partitionBy("kind").parquet(os.path.join(self.root, name))

    def accepted(self) -> DataFrame:
        return self.read().where(F.col("reason").isNull()).select(*LOADED_COLUMNS)

    def rejected(self) -> DataFrame:
        return self.read().where(F.col("reason").isNotNull()).select("batch_id", "pos", "reason")


LEDGER_SCHEMA = T.StructType(
    [T.StructField("batch_id", T.LongType()), T.StructField("pos", T.LongType()), T.StructField("id", T.LongType()),
     T.StructField("reason", T.StringType())]
    + [RESPONSES_SCHEMA[c] for c in ACCEPTED_COLUMNS]
)


def pending_deliveries(batches: DataFrame, ledger: LoadLedger, exclude: str | None = None) -> DataFrame:
    """``batch_id`` of first deliveries that no committed load holds yet."""
    firsts = first_deliveries(batches).where(~F.col("redelivered")).select("batch_id")
    return firsts.join(ledger.loaded_batches(exclude), "batch_id", "left_anti")


def run_ingest_resume(spark: SparkSession, items: DataFrame, batches: DataFrame, ledger: LoadLedger, base_id,
                      batches_per_commit: int | None = None, max_commits: int | None = None) -> int:
    """Load every first delivery not loaded yet, one commit per block of ``batches_per_commit`` batch ids.

    Re-delivered files (a smaller batch_id has the same file_path) are skipped
    whole. Ids depend only on ``base_id`` and the delivery table, so a
    restarted load assigns the same ids. ``max_commits`` stops after that many
    commits (a planned stop). Returns the number of commits written.
    """
    todo = pending_deliveries(batches, ledger).join(items.select("batch_id").distinct(), "batch_id", "left_semi")
    offsets = batch_offsets(items, batches)
    if batches_per_commit is None:
        ranges = [None]
    else:
        # Commit blocks of batch ids; only the block numbers reach the driver.
        ranges = sorted(
            r["b"] for r in todo.select(F.floor(F.col("batch_id") / batches_per_commit).alias("b")).distinct().collect()
        )
    commits = 0
    for block in ranges:
        if max_commits is not None and commits >= max_commits:
            break
        chosen = todo if block is None else todo.where(F.floor(F.col("batch_id") / batches_per_commit) == block)
        part = items.join(chosen, "batch_id", "left_semi")
        loaded = assign_ids(validated_items(part), offsets, F.lit(base_id))
        ledger.write(loaded, chosen, f"commit={uuid.uuid4().hex}")
        commits += 1
    return commits


def ingest_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records of each file's first delivery, loaded restartably."""
    ledger = LoadLedger(spark, work_path(spark, "resumable_load"))
    items = read_table(spark, tables_dir, "answer_items")
    batches = read_table(spark, tables_dir, "answer_batches")
    run_ingest_resume(spark, items, batches, ledger, _base_id(spark, tables_dir))
    return ledger.accepted()


def file_items(spark: SparkSession, path: str, json_lines: bool = False, large_files: bool = False) -> tuple[DataFrame, DataFrame]:
    """The records of the JSON files under ``path`` and the files themselves, as items and deliveries in path order.

    ``large_files`` reads documents that are too large for one task.
    """
    read = read_record_lines if json_lines else read_large_envelopes if large_files else read_envelopes
    return as_items(read(spark, path))


def run_ingest_files(spark: SparkSession, path: str, table: ResponsesTable, json_lines: bool = False,
                     rejects_path: str | None = None, large_files: bool = False) -> dict[str, object]:
    """Load delivered JSON files (envelopes, or JSON Lines) into ``table``.

    Files are numbered as deliveries in path order and go through the same
    validation, id assignment and append as ``run_ingest``. Unreadable files
    load nothing and are reported under ``unreadable_files``; of ``large_files``, as refused records.
    """
    report = run_ingest(spark, *file_items(spark, path, json_lines, large_files), table, rejects_path)
    if not json_lines and not large_files:
        report["unreadable_files"] = [r.file_path for r in unreadable_files(spark, path).collect()]
    return report


def load_dump(spark: SparkSession, path: str, table: ResponsesTable, json_lines: bool = False, rejects_path: str | None = None) -> DataFrame:
    """Load one dump file of any size into ``table`` and return its accepted records with their place in the file.

    The file is a document with a ``responses`` array, or has one record per line. Refused
    records go to ``rejects_path``. A file with any invalid JSON loads nothing.
    """
    loaded = load_into(table, *file_items(spark, path, json_lines, large_files=True), rejects_path)
    load_report(loaded, table)
    return loaded.where(F.col("reason").isNull()).select("pos", *ACCEPTED_COLUMNS)
