"""Loading answer files continuously with Structured Streaming.

A delivery's items may arrive in several files, in different micro-batches, and
before the delivery itself is registered. So a micro-batch decides nothing about
deliveries: it parses the items it took and keeps them all, each with its own
verdict. Which deliveries count is decided whenever the load is read, from all
items and the delivery table as they are then:

* a delivery counts once it is registered;
* a delivery whose file_path already came with a smaller batch_id is skipped;
* a delivery holding invalid JSON is refused whole.

Every output of micro-batch ``e`` is written to folders named after ``e`` in
overwrite mode. If the query dies after writing and before its checkpoint
records the batch, Spark replays micro-batch ``e`` with the same files and
the replay rewrites the same folders: results are exactly once. A micro-batch
reads nothing that earlier ones wrote, so its cost does not grow over time.

Each micro-batch also writes the word counts of its valid records, by delivery
(``word_counts/epoch=e``), so that a delivery refused later takes its words along.
Every ``snapshot_every`` micro-batches the counts so far are folded into a
snapshot; the counts are the newest snapshot plus those written after it.

Ids are ``base + batch_id * ID_STRIDE + pos + 1``: they rise with (batch_id,
pos), never collide, and need no knowledge of earlier files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocabgap.operators.frequency import word_counts
from vocabgap.operators.ingest import OFFSET_BLOCK, apply_malformed_files, first_deliveries, parse_items
from vocabgap.operators.tokens import answers, kept_tokens
from vocabgap.plans.ingest import LEDGER_SCHEMA, LOADED_COLUMNS
from vocabgap.sources.fs import list_dirs, path_exists, stream_reader
from vocabgap.sources.stopwords import Stopwords
from vocabgap.sources.tables import BATCHES_SCHEMA, ITEMS_SCHEMA, RESPONSES_SCHEMA

# More records than one delivered file can hold.
ID_STRIDE = 1 << 32

COUNTS_SCHEMA = "batch_id bigint, corpus string, word string, count bigint"


class StreamingLoad:
    """A restartable streaming load of delivered items into ``out_root``."""

    def __init__(self, spark: SparkSession, items_path: str, batches_path: str, out_root: str,
                 base_id: int, stops: Stopwords | None = None, files_per_trigger: int = 1,
                 snapshot_every: int = 20):
        self.spark = spark
        self.items_path = items_path
        self.batches_path = batches_path
        self.out_root = out_root
        self.base_id = int(base_id)
        self.stops = stops
        self.files_per_trigger = files_per_trigger
        self.snapshot_every = snapshot_every

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.out_root, "_checkpoint")

    def process(self, items: DataFrame, epoch_id: int) -> None:
        """Parse and keep the items of one micro-batch."""
        ids = F.lit(self.base_id) + F.col("batch_id") * F.lit(ID_STRIDE) + F.col("pos") + F.lit(1)
        parsed = parse_items(items).withColumn("id", ids.cast("bigint")).select(*[f.name for f in LEDGER_SCHEMA.fields])
        path = os.path.join(self.out_root, "records", f"epoch={epoch_id}")
        parsed.write.mode("overwrite").parquet(path)
        if self.stops is not None:
            valid = self.spark.read.schema(LEDGER_SCHEMA).parquet(path).where(F.col("reason").isNull())
            deltas = word_counts(kept_tokens(answers(valid, keep=("batch_id",)), self.stops, keep=("batch_id", "corpus")), by=["batch_id", "corpus"])
            deltas.write.mode("overwrite").parquet(os.path.join(self.out_root, "word_counts", f"epoch={epoch_id}"))
            if self.snapshot_every and epoch_id % self.snapshot_every == self.snapshot_every - 1:
                self.snapshot_counts(epoch_id)

    def run(self, available_now: bool = True):
        """Start the query; with ``available_now`` it stops once all present files are loaded."""
        reader, path = stream_reader(self.spark, self.items_path, ITEMS_SCHEMA, self.files_per_trigger)
        stream = reader.parquet(path)
        writer = stream.writeStream.foreachBatch(self.process).option("checkpointLocation", self.checkpoint)
        if available_now:
            writer = writer.trigger(availableNow=True)
        query = writer.start()
        query.awaitTermination()
        return query

    # Results -------------------------------------------------------------

    def records(self) -> DataFrame:
        """Every item taken so far, with its own fields and reason."""
        paths = [os.path.join(self.out_root, "records", f"epoch={e}") for e in self._epochs("records")]
        if not paths:
            return self.spark.createDataFrame([], LEDGER_SCHEMA)
        return self.spark.read.schema(LEDGER_SCHEMA).parquet(*paths)

    def _deliveries(self) -> DataFrame:
        """Registered deliveries: ``batch_id``, ``received_at`` and ``redelivered``."""
        batches = self.spark.read.schema(BATCHES_SCHEMA).parquet(self.batches_path)
        return first_deliveries(batches).join(batches.select("batch_id", "received_at"), "batch_id")

    def _checked(self) -> DataFrame:
        """Items of all deliveries that count, refused whole where one of their records is not valid JSON."""
        firsts = self._deliveries().where(~F.col("redelivered")).select("batch_id")
        valid = ~F.coalesce(F.col("reason") == "malformed_file", F.lit(False))
        return apply_malformed_files(self.records().withColumn("valid_json", valid)).join(firsts, "batch_id", "left_semi")

    def accepted(self) -> DataFrame:
        """Accepted records, with their ids."""
        return self._checked().where(F.col("reason").isNull()).select(*LOADED_COLUMNS)

    def rejected(self) -> DataFrame:
        """The quarantine: refused records with their reason."""
        return self._checked().where(F.col("reason").isNotNull()).select("batch_id", "pos", "reason")

    def responses(self, existing: DataFrame) -> DataFrame:
        """The responses table after the stream: ``existing`` rows plus every accepted record."""
        cols = [f.name for f in RESPONSES_SCHEMA.fields]
        return existing.select(*cols).unionByName(self.accepted().select(*cols))

    def _epochs(self, folder: str) -> list[int]:
        found = []
        for d in list_dirs(self.spark, os.path.join(self.out_root, folder)):
            key, _, value = d.partition("=")
            if key in ("epoch", "upto") and value.isdigit():
                if path_exists(self.spark, os.path.join(self.out_root, folder, d, "_SUCCESS")):
                    found.append(int(value))
        return sorted(found)

    def _counts_after(self, after: int) -> DataFrame:
        """Sum of the snapshot at ``after`` (if any) and every later delta."""
        paths = [os.path.join(self.out_root, "word_counts", f"epoch={e}") for e in self._epochs("word_counts") if e > after]
        parts = [self.spark.read.schema(COUNTS_SCHEMA).parquet(p) for p in paths]
        if after >= 0:
            parts.append(self.spark.read.schema(COUNTS_SCHEMA).parquet(
                os.path.join(self.out_root, "word_count_snapshots", f"upto={after}")))
        if not parts:
            return self.spark.createDataFrame([], COUNTS_SCHEMA)
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        return union.groupBy("batch_id", "corpus", "word").agg(F.sum("count").cast("bigint").alias("count"))

    def snapshot_counts(self, upto: int) -> None:
        """Fold every delta up to epoch ``upto`` into one snapshot table.

        Readers then read the newest complete snapshot plus the deltas after
        it, so reading the counts does not grow with the number of micro-batches.
        A snapshot is rewritten whole if its epoch is replayed.
        """
        earlier = [e for e in self._epochs("word_count_snapshots") if e < upto]
        base = earlier[-1] if earlier else -1
        counts = self._counts_after(base).where(F.col("count") > 0)
        path = os.path.join(self.out_root, "word_count_snapshots", f"upto={upto}")
        deltas = [os.path.join(self.out_root, "word_counts", f"epoch={e}") for e in self._epochs("word_counts") if e > upto]
        if deltas:
            raise RuntimeError("a snapshot may only cover the newest epochs")
        counts.write.mode("overwrite").parquet(path)

    def word_counts(self) -> DataFrame:
        """Current counts of the accepted records: the newest snapshot plus the counts written after it."""
        snaps = self._epochs("word_count_snapshots")
        counts = self._counts_after(snaps[-1] if snaps else -1)
        refused = self.records().where(F.col("reason") == "malformed_file").select("batch_id").distinct()
        firsts = self._deliveries().where(~F.col("redelivered")).select("batch_id")
        taken = counts.join(firsts, "batch_id", "left_semi").join(refused, "batch_id", "left_anti")
        return taken.groupBy("corpus", "word").agg(F.sum("count").cast("bigint").alias("count"))

    def micro_batches(self, deliveries: int = 1) -> DataFrame:
        """Per step of ``deliveries`` deliveries, in the order of their ids: files taken, skipped and refused, and the watermark.

        A re-delivered file is skipped, one with invalid JSON refused, any other
        taken, also without records. The watermark is the latest time of delivery so far, so it never falls.
        Steps follow from the delivery table, not from how the stream happened to be cut, so a restart changes no
        row. Deliveries are numbered in blocks of ids; only one row per block is ordered in a single task.
        """
        refused = self.records().where(F.col("reason") == "malformed_file").select("batch_id", F.lit(True).alias("refused")).distinct()
        known = self._deliveries().join(refused, "batch_id", "left").withColumn("_block", F.floor(F.col("batch_id") / OFFSET_BLOCK))
        earlier = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        blocks = known.groupBy("_block").agg(F.count("*").alias("n"), F.max("received_at").alias("latest")).select(
            "_block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"), F.max("latest").over(earlier).alias("_latest")
        )
        within = Window.partitionBy("_block").orderBy("batch_id")
        numbered = known.select(
            "_block", "redelivered", "refused", (F.row_number().over(within) - 1).alias("_at"), F.max("received_at").over(within).alias("_received")
        ).join(blocks, "_block")
        refuses = F.coalesce("refused", F.lit(False)) & ~F.col("redelivered")
        return numbered.groupBy(F.floor((F.col("_before") + F.col("_at")) / deliveries).alias("micro_batch")).agg(
            F.count_if(~F.col("redelivered") & ~refuses).alias("files_taken"), F.count_if("redelivered").alias("files_skipped"),
            F.count_if(refuses).alias("files_refused"), F.max(F.greatest("_latest", "_received")).alias("watermark"),
        )

    def daily_counts(self) -> DataFrame:
        """Per delivery day: files loaded (also empty ones), re-deliveries skipped, records accepted and refused."""
        per_batch = self._checked().groupBy("batch_id").agg(
            F.count_if(F.col("reason").isNull()).alias("accepted"), F.count_if(F.col("reason").isNotNull()).alias("rejected")
        )
        day = F.date_from_unix_date(F.floor(F.unix_micros("received_at") / 86_400_000_000).cast("int")).alias("day")
        return self._deliveries().join(per_batch, "batch_id", "left").groupBy(day).agg(
            F.count_if(~F.col("redelivered")).alias("files"),
            F.count_if("redelivered").alias("redelivered"),
            F.coalesce(F.sum("accepted"), F.lit(0)).cast("bigint").alias("accepted"),
            F.coalesce(F.sum("rejected"), F.lit(0)).cast("bigint").alias("rejected"),
        )
