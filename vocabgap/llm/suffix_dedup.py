"""Removing passages that repeat anywhere in a corpus, by suffix sorting in shards.

Sorting the suffixes of a whole corpus would move every text many times. Here
each 100-byte string is named by an anchor, a short gram chosen by its content.
Strings whose anchor occurs once in the corpus cannot repeat and are dropped at
once. The rest travels as runs: strings that share an anchor, as a digest without their text.
Equal runs are matched as a whole. A string shared by different runs has at least 38 of its 76 other
bytes on one side of the anchor, so only runs that share this much with another are
compared: their text is cut from the documents, and they meet in
a shard, where their suffixes are sorted and equal 100-byte strings found. An
anchor with very many different runs is spread over several shards, whose first
strings are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocabgap.llm.common import small_side
from vocabgap.llm.suffixes import GRAM_BYTES, PASSAGE_BYTES, anchors, equal_passages, merged, passage_hashes
from vocabgap.operators.staging import written

# Text of a shard on average, and the most runs of one anchor that share a shard.
SHARD_BYTES = 1 << 19
SHARD_RUNS = 1_000

# Two different runs that share a string share its anchor and this many bytes on one side.
SHARED_SIDE = (PASSAGE_BYTES - GRAM_BYTES) // 2

SPANS = "doc_id long, first long, last long"


def _utf8(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _anchor_rows(docs: DataFrame) -> DataFrame:
    """``anchor``, ``doc_id`` and ``run`` (its number in the document) for every anchored run."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            for part in range(0, len(frame), 500):
                ids = frame["doc_id"].to_numpy()[part : part + 500]
                found = [anchors(_utf8(text))[0] for text in frame["text"].iloc[part : part + 500]]
                counts = [len(a) for a in found]
                yield pd.DataFrame({
                    "anchor": np.concatenate(found), "doc_id": np.repeat(ids, counts),
                    "run": np.concatenate([np.arange(n, dtype=np.int32) for n in counts]),
                })

    return docs.select("doc_id", "text").mapInPandas(find, "anchor long, doc_id long, run int")


def _repeated_runs(docs: DataFrame) -> DataFrame:
    """``_doc`` and ``_runs`` (packed bits, one for each run): which runs of a document have an anchor that occurs again."""
    rows = _anchor_rows(docs)
    again = written(
        rows.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select(F.col("anchor").alias("_again")), "repeated-anchors"
    )

    @F.pandas_udf("binary")
    def bits(runs: pd.Series) -> pd.Series:
        return pd.Series([np.packbits(np.bincount(r).astype(bool)).tobytes() for r in runs], dtype=object)

    found = rows.join(again, F.col("anchor") == F.col("_again")).select("doc_id", "run")
    return written(
        found.groupBy("doc_id").agg(F.collect_list("run").alias("runs")).select(F.col("doc_id").alias("_doc"), bits("runs").alias("_runs")),
        "repeated-runs",
    )


def _short_digest(data: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(data, digest_size=8).digest(), "big", signed=True)


def _runs(docs: DataFrame) -> DataFrame:
    """The runs that may repeat: ``anchor``, ``doc_id``, ``first`` and ``last`` (starts of their strings), ``digest``, ``left`` and ``right``.

    ``left`` and ``right`` stand for the anchor with the 38 bytes on that side, and are null if those reach beyond the run.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for doc_id, text, flags in zip(frame["doc_id"], frame["text"], frame["_runs"]):
                data = _utf8(text)
                names, *places = anchors(data)
                chosen = np.flatnonzero(np.unpackbits(np.frombuffer(flags, np.uint8), count=len(names)))
                for name, first, last, at in zip(names[chosen].tolist(), *[p[chosen].tolist() for p in places]):
                    end, after = last + PASSAGE_BYTES, at + GRAM_BYTES
                    left = _short_digest(b"<" + data[at - SHARED_SIDE : after]) if at - SHARED_SIDE >= first else None
                    right = _short_digest(b">" + data[at : after + SHARED_SIDE]) if after + SHARED_SIDE <= end else None
                    rows.append((name, doc_id, first, last, hashlib.blake2b(data[first:end], digest_size=16).digest(), left, right))
                if len(rows) > 20_000:
                    yield table(rows)
                    rows = []
            yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame(rows, columns=["anchor", "doc_id", "first", "last", "digest", "left", "right"], dtype=object)
        return frame.astype({"left": "Int64", "right": "Int64"})

    flagged = small_side(_repeated_runs(docs), F.octet_length("_runs"))
    wanted = docs.join(flagged, F.col("doc_id") == F.col("_doc")).select("doc_id", "text", "_runs")
    return written(wanted.mapInPandas(cut, f"anchor long, {SPANS}, digest binary, left long, right long"), "passage-runs")


def _texts_to_compare(docs: DataFrame, firsts: DataFrame, shard_runs: int) -> DataFrame:
    """The text of all different runs that may share a string: ``doc_id``, ``first``, ``body``, ``parts`` and ``shard``.

    ``parts`` is the number of shards over which the runs of an anchor are spread.
    """
    sides = firsts.select("anchor", "_place", F.explode(F.array("left", "right")).alias("side")).where("side is not null")
    shared = sides.groupBy("side").agg(F.count("*").alias("_n")).where("_n > 1").select("side")
    alike = written(sides.join(shared, "side").select("anchor", "_place").distinct(), "runs-to-compare")
    several = alike.groupBy("anchor").agg(F.ceil(F.count("*") / shard_runs).alias("parts"))
    shards = max(1, alike.count() * 2 * PASSAGE_BYTES // SHARD_BYTES)
    shard = F.pmod(F.xxhash64("anchor", F.pmod(F.xxhash64("_place"), F.col("parts"))), F.lit(shards))
    cuts = written(
        alike.join(several, "anchor").select("_place.*", "parts", shard.alias("shard"))
        .groupBy("doc_id").agg(F.collect_list(F.struct("first", "last", "parts", "shard")).alias("_cuts"))
        .select(F.col("doc_id").alias("_doc"), *[F.col(f"_cuts.{c}").alias(f"_{c}") for c in ("first", "last", "parts", "shard")]),
        "texts-to-compare",
    )

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            rows = []
            for doc_id, text, *places in frame.itertuples(index=False, name=None):
                data = _utf8(text)
                rows.extend((doc_id, first, data[first : last + PASSAGE_BYTES], parts, shard) for first, last, parts, shard in zip(*places))
                if len(rows) > 20_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    columns = ["doc_id", "first", "body", "parts", "shard"]
    joined = docs.select("doc_id", "text").join(small_side(cuts, 32 * F.size("_first")), F.col("doc_id") == F.col("_doc"))
    return joined.select("doc_id", "text", "_first", "_last", "_parts", "_shard").mapInPandas(cut, "doc_id long, first long, body binary, parts long, shard long")


def _within_shards(runs: DataFrame) -> DataFrame:
    """Compares different runs with the same anchor (``doc_id``, ``first``, ``body``, ``parts`` and ``shard``).

    Returns spans of starts (``doc_id``, ``first``, ``last``) whose strings occur
    earlier in their shard, without hashes; and, for anchors spread over several
    shards, each remaining string with its hashes ``a`` and ``b``.
    """

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        lengths = frame["body"].map(len).to_numpy()
        text = b"".join(frame["body"])
        group = equal_passages(text)
        counts = lengths - PASSAGE_BYTES + 1
        owner = np.repeat(np.arange(len(frame)), counts)
        within = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        places = np.repeat(np.cumsum(lengths) - lengths, counts) + within
        group = group[places]
        doc, start = frame["doc_id"].to_numpy()[owner], frame["first"].to_numpy()[owner] + within
        order = np.lexsort((start, doc, group))
        repeats = np.zeros(len(order), dtype=bool)
        repeats[order[1:]] = group[order[1:]] == group[order[:-1]]
        hit = np.flatnonzero(repeats)
        breaks = np.append(True, (np.diff(hit) != 1) | (np.diff(owner[hit]) != 0)) if len(hit) else np.zeros(0, bool)
        ends = np.append(np.flatnonzero(breaks)[1:] - 1, len(hit) - 1) if len(hit) else np.zeros(0, int)
        spans = pd.DataFrame({"doc_id": doc[hit[breaks]], "first": start[hit[breaks]], "last": start[hit[ends]]}).assign(a=None, b=None)
        spread = np.flatnonzero(~repeats & (frame["parts"].to_numpy()[owner] > 1))
        if not len(spread):
            return spans
        a, b = passage_hashes(np.frombuffer(text, dtype=np.uint8))[:, places[spread]]
        left = pd.DataFrame({"doc_id": doc[spread], "first": start[spread], "last": start[spread], "a": a, "b": b})
        return pd.concat([spans.astype({"a": "Int64", "b": "Int64"}), left.astype({"a": "Int64", "b": "Int64"})])

    return runs.groupBy("shard").applyInPandas(compare, f"{SPANS}, a long, b long")


def repeated_spans(docs: DataFrame, shard_runs: int = SHARD_RUNS) -> DataFrame:
    """For each document with repeated passages: ``_doc``, and ``_starts`` and ``_ends``, its byte spans to remove.

    A byte is removed if a 100-byte string that covers it also starts earlier: in a
    document with a smaller id, or before it in the same one.
    """
    runs = _runs(docs)
    place = F.struct("doc_id", "first")
    firsts = written(runs.groupBy("anchor", "digest").agg(
        F.min(F.struct("doc_id", "first", "last")).alias("_place"), F.count("*").alias("_copies"),
        F.any_value("left").alias("left"), F.any_value("right").alias("right"),
    ), "distinct-runs")
    copied = firsts.where("_copies > 1").select(F.col("digest").alias("_digest"), F.struct("_place.doc_id", "_place.first").alias("_place"))
    whole = (
        runs.select("doc_id", "first", "last", "digest").join(copied, F.col("digest") == F.col("_digest"))
        .where(place != F.col("_place")).select("doc_id", "first", "last")
    )
    compared = written(_within_shards(_texts_to_compare(docs, firsts, shard_runs)), "shard-matches")
    # Strings of anchors that lie in several shards: all but the first of each are repeats.
    strings = compared.where("a is not null")
    least = strings.groupBy("a", "b").agg(F.min(place).alias("_place"), F.count("*").alias("_n")).where("_n > 1")
    across = strings.join(least, ["a", "b"]).where(place != F.col("_place")).select("doc_id", "first", "last")
    spans = whole.unionByName(compared.where("a is null").select("doc_id", "first", "last")).unionByName(across)

    @F.pandas_udf("starts array<long>, ends array<long>")
    def union(firsts: pd.Series, lasts: pd.Series) -> pd.DataFrame:
        both = [merged(first, last + PASSAGE_BYTES) for first, last in zip(firsts, lasts)]
        return pd.DataFrame({"starts": [b[0] for b in both], "ends": [b[1] for b in both]})

    gathered = spans.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("found"))
    return written(
        gathered.select(F.col("doc_id").alias("_doc"), union("found.first", "found.last").alias("_u")).select("_doc", F.col("_u.starts").alias("_starts"), F.col("_u.ends").alias("_ends")),
        "repeated-spans",
    )


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` with ``kept`` (binary: its UTF-8 text without repeated passages), ``starts`` and ``ends``.

    ``docs`` has ``doc_id`` (unique, long) and ``text``; other columns are passed on, except for those
    that have the name of a new one.
    ``starts`` and ``ends`` are the removed byte spans, empty if there are none. Null
    and short texts are kept whole (null as empty). An empty table gives no rows.
    """

    @F.pandas_udf("binary")
    def rest(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.Series:
        kept = []
        for text, first, last in zip(texts, starts, ends):
            data = _utf8(text)
            if first is not None and len(first):
                edges = [0, *np.column_stack((first, last)).ravel(), len(data)]
                data = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))
            kept.append(data)
        return pd.Series(kept, dtype=object)

    none: Column = F.array().cast("array<long>")
    joined = docs.join(small_side(repeated_spans(docs), 16 * F.size("_starts")), F.col("doc_id") == F.col("_doc"), "left")
    return joined.select(
        *[docs[c] for c in docs.columns if c not in ("kept", "starts", "ends")], rest(docs["text"], "_starts", "_ends").alias("kept"),
        F.coalesce("_starts", none).alias("starts"), F.coalesce("_ends", none).alias("ends"),
    )


def texts_without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; characters cut in half go whole. Null texts stay null."""

    @F.pandas_udf("string")
    def decoded(kept: pd.Series) -> pd.Series:
        return kept.map(lambda data: bytes(data).decode("utf-8", "ignore"))

    # Other columns travel as one, so that none can clash with a new name.
    cut = without_repeats(docs.select("doc_id", "text", F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")]).alias("row")))
    text = F.when(F.col("text").isNotNull(), decoded("kept")).alias("text")
    return cut.select(*[text if c == "text" else F.col(f"row.`{c}`") for c in docs.columns])
