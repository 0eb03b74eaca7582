"""JSON files of any size, read by many tasks: one large document, or one record per line.

A JSON document has no natural places to split it. Here Spark splits it at closing braces, wherever
they stand, and what a brace means is worked out afterwards. Each block of the
file first reports how many quotes and brackets it has, once for the case that it begins inside
a text and once for the case that it does not. Adding these up block by block tells where each
block really begins, and a second pass cuts out the elements of every array
and object in the outermost object. Only elements that lie across two blocks are put together
from parts. What remains, the outermost object with its members emptied, is small and
tells which of them is ``responses``.

No task holds more than a few records, and the driver nothing; one row per block goes to every task.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vocabgap.operators.ingest import accept_repeated_keys, parse_whole_json
from vocabgap.operators.staging import written

# Place given to the record that stands for a file which is not one valid JSON document.
BROKEN_FILE = -1

_ESCAPED = re.compile(r"\\.", re.DOTALL)
_REST_OF_TEXT = re.compile(r'(?:[^"\\]+|\\.)*("?)', re.DOTALL)
_MARK = re.compile(r'"(?:[^"\\]+|\\.)*("?)|[\[\]{},]', re.DOTALL)


def _pieces(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """The text between separators: ``file_path``, ``file_size``, ``block`` (where the task's part of the file begins) and ``value``, in order."""
    return spark.read.option("lineSep", separator).text(path).select(
        F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size"),
        F.col("_metadata.file_block_start").alias("block"), "value",
    )


def _before(value: Column) -> Column:
    """The sum of ``value`` over a file's earlier blocks (one row per block)."""
    return F.coalesce(F.sum(value).over(Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))


def read_record_lines(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, pos, record`` for files with one record per line; ``pos`` is the line's number in its file, from 0.

    Large files are read by several tasks. Each numbers its own lines; the lines
    of earlier blocks are added afterwards. Blank lines are numbered but give no row.
    """
    lines = written(_pieces(spark, path, "\n").select("file_path", "block", F.monotonically_increasing_id().alias("at"), F.rtrim("value", F.lit("\r")).alias("record")), "record-lines")
    blocks = lines.groupBy("file_path", "block").agg(F.min("at").alias("_first"), F.count("*").alias("n"))
    starts = blocks.select("file_path", "block", (_before(F.col("n")) - F.col("_first")).alias("_shift"))
    numbered = lines.where(F.length(F.trim("record")) > 0).join(starts, ["file_path", "block"])
    return numbered.select("file_path", (F.col("at") + F.col("_shift")).alias("pos"), "record")


def _block_starts(pieces: DataFrame) -> DataFrame:
    """Per block: whether it begins inside a text, how many brackets are open there (``depth``), and the file's ``missing`` last brace.

    A brace is put behind every piece. The last one may not have had any; the file's size tells.
    """

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for value in frame["value"]:
                parts = (_ESCAPED.sub("", value) + "}").split('"')
                levels = [sum(p.count("{") + p.count("[") - p.count("}") - p.count("]") for p in parts[start::2]) for start in (0, 1)]
                rows.append((len(parts) - 1, *levels))
            quotes, even, odd = (pd.Series(column) for column in zip(*rows))
            place = [frame["file_path"], frame["block"], frame["file_size"]]
            # Every quote so far in the block turns inside and outside around.
            turned = (quotes.groupby(place).cumsum() - quotes) % 2 == 1
            sums = pd.DataFrame({"quotes": quotes, "outside": even.where(~turned, odd), "inside": odd.where(~turned, even), "bytes": frame["bytes"] + 1})
            yield sums.groupby(place, sort=False).sum().reset_index()

    longs = ", ".join(f"{name} long" for name in ("block", "file_size", "quotes", "outside", "inside", "bytes"))
    measured = pieces.select("file_path", "block", "file_size", "value", F.octet_length("value").cast("long").alias("bytes"))
    # A block may come in several batches, in order.
    sums = written(measured.mapInPandas(add_up, f"file_path string, {longs}").withColumn("batch", F.monotonically_increasing_id()), "block-sums")
    earlier = Window.partitionBy("file_path").orderBy("block", "batch").rowsBetween(Window.unboundedPreceding, -1)
    begun = sums.withColumn("begins_inside", F.coalesce(F.sum("quotes").over(earlier), F.lit(0)) % 2 == 1)
    level = F.when(F.col("begins_inside"), F.col("inside")).otherwise(F.col("outside"))
    begun = begun.withColumn("level", level).withColumn("depth", F.coalesce(F.sum("level").over(earlier), F.lit(0)))
    missing = F.sum("bytes").over(Window.partitionBy("file_path")) > F.col("file_size")
    return written(begun.withColumn("missing", missing).groupBy("file_path", "block").agg(
        F.min_by("begins_inside", "batch").alias("begins_inside"), F.min_by("depth", "batch").alias("depth"), F.any_value("missing").alias("missing")
    ), "block-starts")


class _Cutter:
    """Cuts the text of one block into elements of the outermost object's members, and the rest, its frame.

    An emptied member holds two marks, for the first of its elements and the one after its
    last: the block, and how many elements had ended in it.
    """

    def __init__(self, block: int, inside: bool, depth: int):
        self.block, self.inside, self.depth = block, inside, depth
        self.ended, self.frames, self.begins, self.text = 0, 0, False, ""
        self.rows: list[tuple[bool, int, bool, bool, str]] = []

    def _element(self, ends: bool) -> None:
        self.rows.append((True, self.ended, self.begins and ends, ends, self.text))
        self.text, self.begins, self.ended = "", True, self.ended + ends

    def _frame(self) -> None:
        self.rows.append((False, self.frames, False, False, self.text))
        self.text, self.frames = "", self.frames + 1

    def take(self, text: str) -> None:
        at = copied = 0
        if self.inside:
            rest = _REST_OF_TEXT.match(text)
            at, self.inside = rest.end(), not rest[1]
        for found in _MARK.finditer(text, at):
            mark, mark_at = found[0][0], found.start()
            if mark == '"':
                self.inside = not found[1]
            elif mark in "[{":
                if self.depth == 1:
                    self.text += text[copied : mark_at + 1] + f'"{self.block}:{self.ended}"' + (":0" if mark == "{" else "")
                    self._frame()
                    copied, self.begins = mark_at + 1, True
                self.depth += 1
            elif mark != ",":
                if self.depth == 2:
                    self.text += text[copied:mark_at]
                    self._element(True)
                    self.text, copied = f',"{self.block}:{self.ended}."' + (":0" if mark == "}" else ""), mark_at
                self.depth -= 1
            elif self.depth == 2:
                self.text += text[copied:mark_at]
                # The comma stays with the next element, so that an empty one behind it is seen; one before it is marked.
                self.text = self.text if self.text.strip() or not self.begins else ","
                self._element(True)
                copied = mark_at
        self.text += text[copied:]

    def rest(self) -> list[tuple[bool, int, bool, bool, str]]:
        if self.depth >= 2:
            self._element(False)
        else:
            self._frame()
        return self.rows


def _cut(pieces: DataFrame, starts: DataFrame) -> DataFrame:
    """The parts of every file: ``element`` or frame, ``at`` (its number in the block), ``whole``, ``ends`` and ``text``."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place, cutter = None, None

        def table(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=["element", "at", "whole", "ends", "text"]).assign(file_path=place[0], block=place[1])

        for frame in batches:
            for path, block, inside, depth, value in frame.itertuples(index=False):
                if (path, block) != place:
                    if cutter:
                        yield table(cutter.rest())
                    place, cutter = (path, block), _Cutter(block, inside, depth)
                cutter.take(value + "}")
                if len(cutter.rows) >= 2000:
                    yield table(cutter.rows)
                    cutter.rows = []
        if cutter:
            yield table(cutter.rest())

    placed = pieces.join(F.broadcast(starts), ["file_path", "block"]).select("file_path", "block", "begins_inside", "depth", "value")
    return placed.mapInPandas(cut, "element boolean, at long, whole boolean, ends boolean, text string, file_path string, block long")


def _joined(order: list[str]) -> Column:
    return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(*order, "text"))), lambda part: part["text"]), "")


def read_large_envelopes(spark: SparkSession, path: str) -> DataFrame:
    """``file_path, pos, record``: one row per element of the ``responses`` array of each JSON document under ``path``.

    ``pos`` is the element's place in the array. A file that is not one valid JSON document has one more row, with ``pos``
    ``BROKEN_FILE`` and an empty record, so that a load refuses it whole; its records may be missing. A document without ``responses`` has no rows.
    """
    accept_repeated_keys(spark)
    pieces = _pieces(spark, path, "}")
    starts = _block_starts(pieces)
    parts = written(_cut(pieces, starts), "document-parts")
    counts = parts.groupBy("file_path", "block").agg(F.count_if(F.col("element") & F.col("ends")).alias("n"))
    first = written(counts.select("file_path", "block", _before(F.col("n")).alias("_before")), "block-elements")
    numbered = parts.where("element").join(first, ["file_path", "block"]).select(
        "file_path", (F.col("_before") + F.col("at")).alias("element"), "whole", "block", "text"
    )
    # Only elements that lie in several blocks have parts.
    elements = numbered.where("whole").select("file_path", "element", "text").unionByName(
        numbered.where("not whole").groupBy("file_path", "element").agg(_joined(["block"]).alias("text"))
    )
    missing = starts.groupBy("file_path").agg(F.any_value("missing").alias("missing"))
    frames = parts.where("not element").groupBy("file_path").agg(_joined(["block", "at"]).alias("frame")).join(missing, "file_path")
    frame = F.when(F.col("missing"), F.regexp_replace("frame", r"\}$", "")).otherwise(F.col("frame"))
    documents = written(frames.select("file_path", parse_whole_json(frame).alias("document")), "document-frames")

    def element_at(which: int) -> DataFrame:
        """The number, in its file, of the element that a mark of ``responses`` stands for."""
        mark = F.split(F.regexp_replace(F.try_variant_get("document", f"$.responses[{which}]", "string"), r"\.$", ""), ":")
        marked = documents.select("file_path", mark[0].cast("long").alias("block"), mark[1].cast("long").alias("_at"))
        return marked.join(first, ["file_path", "block"]).select("file_path", (F.col("_before") + F.col("_at")).alias(f"bound_{which}"))

    bounds = element_at(0).join(element_at(1), "file_path")
    placed = written(elements.join(bounds, "file_path", "left").select(
        "file_path", "element", "text", "bound_0", "bound_1", F.coalesce(F.col("element").between(F.col("bound_0"), F.col("bound_1") - 1), F.lit(False)).alias("response")
    ), "document-elements")
    blank = F.trim(F.regexp_replace("text", r"[\t\n\r]", " ")) == ""
    record = F.regexp_replace("text", "^,", "")
    alone = F.col("bound_1") - F.col("bound_0") == 1
    records = placed.where(F.col("response") & ~(blank & alone)).select("file_path", (F.col("element") - F.col("bound_0")).alias("pos"), record.alias("record"))
    other = placed.where(~F.col("response") & ~blank)
    member = F.when(F.trim(record) != "", parse_whole_json(F.concat(F.lit("{"), record, F.lit("}"))))
    invalid = other.where(parse_whole_json(record).isNull() & member.isNull())
    broken = documents.where("document is null").select("file_path").unionByName(invalid.select("file_path")).distinct()
    return records.unionByName(broken.select("file_path", F.lit(BROKEN_FILE).cast("long").alias("pos"), F.lit("").alias("record")))
