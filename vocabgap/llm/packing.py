"""Packing tokenised documents into fixed-length training sequences.

Each partition keeps a fixed number of open sequences. A document goes whole
into the one it fills best. When none has room, the fullest is topped up with the
document's head and leaves the partition full. What is still open at the end is
strung together over all partitions and cut at the sequence length, so that only
the very last sequence of a table can need padding.
"""

from __future__ import annotations

import os
import re
import string
import struct
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocabgap.operators.staging import written

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 32
END_OF_DOCUMENT = 2

# Words that a task remembers in each of two generations (about 200 bytes a word).
REMEMBERED_WORDS = 500_000

# Python counts these separators as white space; tokenizers read them as characters of the text.
SEPARATORS = re.compile("[\x1c-\x1f]")
SPACED_WORD = re.compile(r"[\S\x1c-\x1f]+")

# Letters of a word that normalising can only turn to lower case, one by one.
LATIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
LATIN_WORD = re.compile(f"[{LATIN_LETTERS}]+")


def spaced_words(text: str) -> list[str]:
    """The parts of ``text`` between white space as a tokenizer knows it (Unicode's White_Space)."""
    return SPACED_WORD.findall(text) if SEPARATORS.search(text) else text.split()


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class WordIds(dict):
    """Token ids of words, each encoded when it is first asked for.

    Words of Latin letters go straight to the tokenizer's model; marks after
    them are looked up apart, since the tokenizer never joins the two. All others pass
    through the whole tokenizer. When ``limit`` words are held they become the
    older generation, from which words still in use come back; the rest are forgotten.
    """

    def __init__(self, tokenizer, limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.tokenizer, self.model, self.limit = tokenizer, tokenizer.model, limit
        self.older: dict[str, bytes] = {}
        letters = (chr(c) for c in range(0xC0, 0x100) if LATIN_WORD.match(chr(c)))
        self.spelling = str.maketrans({c: tokenizer.pre_tokenizer.pre_tokenize_str(c)[0][0] for c in letters})

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._encode(word)
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        letters = word.rstrip(string.punctuation)
        if LATIN_WORD.fullmatch(letters):
            small = letters.lower()
            if small != word:
                return self[small] + self[word[len(letters) :]] if len(letters) < len(word) else self[small]
            spelt = word if word.isascii() else word.translate(self.spelling)
            return _packed([token.id for token in self.model.tokenize(spelt)])
        return _packed(self.tokenizer.encode(word, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def loaded_tokenizer(path: str):
    """The tokenizer in the file ``path``, loaded once in each Python worker."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


class WordTokenizer:
    """Token ids of texts, as little-endian 4-byte integers, for a tokenizer that drops white space and letter case.

    Such a tokenizer never joins characters across white space, so each distinct
    word is encoded once and remembered, for as long as this object lives.
    """

    def __init__(self, path: str):
        self.tokenizer = loaded_tokenizer(path)
        self.ids = WordIds(self.tokenizer)

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of each text (null: none) followed by the end-of-document id."""
        end = _packed([END_OF_DOCUMENT])
        for text in texts:
            yield b"".join(map(self.ids.__getitem__, spaced_words(text or ""))) + end


class OpenSequences:
    """The bounded set of sequences that a partition is filling."""

    def __init__(self, length: int, limit: int):
        self.length, self.limit = length, limit
        self.room: list[tuple[int, int]] = []  # (free tokens, number), ascending
        self.started = 0

    def place(self, size: int) -> Iterator[tuple[int, int, int, int]]:
        """Pieces (start, length, sequence number, offset) of the next document of ``size`` tokens."""
        start = 0
        while start < size:
            left = size - start
            if left >= self.length:
                taken, free, number = self.length, self.length, self._open()
            else:
                best = bisect_left(self.room, (left, -1))
                if best < len(self.room):
                    free, number = self.room.pop(best)
                    taken = left
                elif len(self.room) < self.limit:
                    taken, free, number = left, self.length, self._open()
                else:
                    free, number = self.room.pop(0)
                    taken = free
            yield start, taken, number, self.length - free
            if free > taken:
                insort(self.room, (free - taken, number))
            start += taken

    def _open(self) -> int:
        self.started += 1
        return self.started - 1


def tokenized_pieces(docs: DataFrame, tokenizer: str, length: int, limit: int) -> DataFrame:
    """Pieces of the documents as each partition places them; ``is_open`` marks sequences left unfilled.

    ``tokenizer`` is the path of the tokenizer file on every executor.
    """

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        # Words are forgotten with the task: workers live on, and other steps need their memory.
        encoder, sequences = WordTokenizer(tokenizer), OpenSequences(length, limit)
        partition = TaskContext.get().partitionId()
        held: dict[int, list[tuple]] = {}
        names = ["doc_id", "start", "length", "doc_tokens", "ids", "partition", "number", "offset", "is_open"]
        for frame in batches:
            done: list[tuple] = []
            for doc_id, ids in zip(frame["doc_id"], encoder.encode(frame["text"].tolist())):
                size = len(ids) // 4
                for start, taken, number, offset in sequences.place(size):
                    piece = (doc_id, start, taken, size, ids[4 * start : 4 * (start + taken)], partition, number, offset)
                    held.setdefault(number, []).append(piece)
                    if offset + taken == length:
                        done += [(*p, False) for p in held.pop(number)]
            yield pd.DataFrame(done, columns=names)
        yield pd.DataFrame([(*p, True) for pieces in held.values() for p in pieces], columns=names)

    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, start long, length long, doc_tokens long, ids binary, "
        "partition long, number long, offset long, is_open boolean"
    )
    return docs.select("doc_id", "text").mapInPandas(pack, schema)


def pack(
    docs: DataFrame, tokenizer: str, length: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES
) -> DataFrame:
    """Packs every document into sequences of at most ``length`` tokens; one row per piece.

    Columns: ``doc_id``, ``start`` (tokens of the document before the piece),
    ``length``, ``ids`` (the piece's token ids, 4 bytes each, little-endian),
    ``doc_tokens`` (with the end-of-document id), ``sequence_id`` and ``offset`` (of the
    piece in its sequence). Null and empty texts give their end-of-document id
    only. Rows that repeat a document are packed again. An empty table gives no
    rows. Texts are tokenised once; the pieces are kept in the shared work folder.
    """
    pieces = written(tokenized_pieces(docs, tokenizer, length, open_sequences), "packed-pieces")
    columns = ["doc_id", "start", "length", "ids", "doc_tokens"]
    full = pieces.where(~F.col("is_open")).select(
        *columns, (F.shiftleft(F.col("partition") + 1, 32) + F.col("number")).alias("sequence_id"), "offset"
    )
    # Open pieces: at most `open_sequences` sequences a partition, placed one after
    # another. Partitions are totalled first, so only one row for each meets in a task.
    rest = pieces.where("is_open")
    before = Window.orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    starts = rest.groupBy("partition").agg(F.sum("length").alias("tokens")).select(
        "partition", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("partition_start")
    )
    within = Window.partitionBy("partition").orderBy("number", "offset").rowsBetween(Window.unboundedPreceding, -1)
    strung = rest.withColumn("_before", F.coalesce(F.sum("length").over(within), F.lit(0))).join(starts, "partition")
    at = F.col("partition_start") + F.col("_before")
    cut = strung.withColumn("_at", at).withColumn(
        "_sequence",
        F.explode(F.sequence(F.floor(F.col("_at") / length), F.floor((F.col("_at") + F.col("length") - 1) / length))),
    )
    low = F.greatest("_at", F.col("_sequence") * length)
    high = F.least(F.col("_at") + F.col("length"), (F.col("_sequence") + 1) * length)
    skipped = (F.col("_low") - F.col("_at")).cast("int")
    merged = cut.withColumn("_low", low).withColumn("_high", high).select(
        "doc_id",
        (F.col("start") + F.col("_low") - F.col("_at")).alias("start"),
        (F.col("_high") - F.col("_low")).alias("length"),
        F.substring("ids", skipped * 4 + 1, ((F.col("_high") - F.col("_low")) * 4).cast("int")).alias("ids"),
        "doc_tokens",
        F.col("_sequence").alias("sequence_id"),
        (F.col("_low") - F.col("_sequence") * length).alias("offset"),
    )
    return full.unionByName(merged)
