"""Exact URL filtering with a cascade of Bloom filters.

A Bloom filter of the listed keys also lets some unlisted keys through. When
the complete set of keys that will ever be asked about is known (every key that
the corpus's URLs can produce), those false positives can be listed in a second
filter, the listed keys that the second lets through in a third, and so on until
none is left. The first filter that rejects a key then settles it: the answers
are exact for the whole corpus, and a task needs only the filters, whose size
follows the number of listed keys, not the number of URLs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from vocabgap.operators.staging import written


UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Largest filter sent to every task: 256 MB, room for about 200 million listed keys.
MAX_FILTER_BYTES = 256 << 20


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def rule_keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """Every rule that could fit a URL: each domain the host lies in, with each path prefix of the given lengths."""
    labels = F.split(host, r"\.", -1)
    domains = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.array(*[F.lit(n) for n in sorted(path_lengths)])
    fitting = F.filter(lengths, lambda n: n <= F.length(path))
    return F.flatten(
        F.transform(domains, lambda d: F.transform(fitting, lambda n: F.concat(d, F.substring(path, F.lit(1), n))))
    )


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key), F.xxhash64(F.lit("second"), key)]


def _positions(first, second, level: int, probes: int, bits: int):
    """Bit positions of keys in the filter of ``level``, one row per probe."""
    step = (second | np.uint64(1)) * np.uint64(2 * level + 1)
    start = first ^ (second >> np.uint64(level + 1))
    return [((start + np.uint64(i) * step) >> np.uint64(11)) % np.uint64(bits) for i in range(probes)]


@dataclass
class BloomFilter:
    words: np.ndarray
    bits: int
    probes: int
    level: int

    def accepts(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.ones(len(first), dtype=bool)
        for position in _positions(first, second, self.level, self.probes, self.bits):
            found &= (self.words[position >> np.uint64(6)] >> (position & np.uint64(63))) & np.uint64(1) == 1
        return found


def build_filter(keys: DataFrame, level: int, bits_per_key: int) -> BloomFilter:
    """A Bloom filter of ``keys`` (columns ``first``, ``second``), set in parallel; only its words reach the driver."""
    count = keys.count()
    bits = max(64, count * bits_per_key)
    if bits > MAX_FILTER_BYTES * 8:
        raise ValueError(f"{count} listed keys need a filter of {bits // 8} bytes, more than {MAX_FILTER_BYTES}")
    probes = max(1, round(bits_per_key * math.log(2)))

    def positions(batches):
        for frame in batches:
            rows = _positions(
                frame["first"].to_numpy().astype(np.int64).view(np.uint64),
                frame["second"].to_numpy().astype(np.int64).view(np.uint64), level, probes, bits,
            )
            at = np.unique(np.concatenate(rows)) if len(frame) else np.zeros(0, np.uint64)
            yield pd.DataFrame({"word": (at >> np.uint64(6)).astype(np.int64), "bit": (at & np.uint64(63)).astype(np.int32)})

    words = np.zeros((bits + 63) // 64, dtype=np.uint64)
    set_words = (
        keys.mapInPandas(positions, "word long, bit int")
        .groupBy("word")
        .agg(F.expr("bit_or(shiftleft(1L, bit))").alias("value"))
        .toPandas()
    )
    words[set_words["word"].to_numpy(dtype=np.int64)] = set_words["value"].to_numpy(dtype=np.int64).view(np.uint64)
    return BloomFilter(words, bits, probes, level)


class BloomCascade:
    """Exact membership in a key list, for all keys of a known universe."""

    def __init__(self, levels: list[BloomFilter]):
        self.levels = levels

    @classmethod
    def build(cls, listed: DataFrame, universe: DataFrame, bits_per_key: int = 10) -> BloomCascade:
        """``listed`` and ``universe`` have one string column ``key``; nulls are ignored.

        The universe is read once, for the first filter. Later levels see only
        the keys that the filter before let through by mistake, a shrinking set.
        """
        first, second = _hashes(F.col("key"))
        inside = written(listed.dropna().distinct().select(first.alias("first"), second.alias("second")), "url-listed")
        levels = [build_filter(inside, 0, bits_per_key)]
        passed = _accepted(universe.dropna().select(first.alias("first"), second.alias("second")), levels[0])
        outside = written(passed.distinct().join(inside, ["first", "second"], "left_anti"), "url-passed")
        while not outside.isEmpty():
            levels.append(build_filter(outside, len(levels), bits_per_key))
            # The keys this filter should reject but accepts are what the next one encodes.
            inside, outside = outside, written(_accepted(inside, levels[-1]), "url-passed")
        return cls(levels)

    def contains(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Whether each key is listed, by its two hashes."""
        open_keys = np.arange(len(first))
        listed = np.zeros(len(first), dtype=bool)
        for depth, level in enumerate(self.levels):
            accepted = level.accepts(first[open_keys], second[open_keys])
            listed[open_keys[~accepted]] = depth % 2 == 1
            open_keys = open_keys[accepted]
        listed[open_keys] = len(self.levels) % 2 == 1
        return listed

    def members(self, spark, keys: Column) -> Column:
        """For an array of keys, an array of booleans: which of them are listed."""
        shared = spark.sparkContext.broadcast(self)

        @F.pandas_udf("array<boolean>")
        def listed(first: pd.Series, second: pd.Series) -> pd.Series:
            sizes = first.map(len).to_numpy(dtype=np.int64)
            flat = [
                np.concatenate([np.asarray(x, dtype=np.int64) for x in column]).view(np.uint64)
                if sizes.sum() else np.zeros(0, np.uint64)
                for column in (first, second)
            ]
            found = shared.value.contains(*flat)
            return pd.Series(np.split(found, np.cumsum(sizes)[:-1]) if len(sizes) else [], dtype=object)

        return listed(F.transform(keys, lambda k: _hashes(k)[0]), F.transform(keys, lambda k: _hashes(k)[1]))


def _accepted(keys: DataFrame, level: BloomFilter) -> DataFrame:
    shared = keys.sparkSession.sparkContext.broadcast(level)

    def keep(batches):
        for frame in batches:
            hashes = [frame[c].to_numpy().astype(np.int64).view(np.uint64) for c in ("first", "second")]
            yield frame[shared.value.accepts(*hashes)]

    return keys.mapInPandas(keep, keys.schema)


def judge(pages: DataFrame, rules: list[tuple[str, str]], default: str = "allow") -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to the ``page_id`` of ``pages``.

    ``rules`` are pairs of verdict (``allow`` or ``block``) and rule, a domain
    followed by a path prefix (``example.org/es/``). A rule fits its domain and all
    subdomains when the path starts with the rule's path; the longest fitting
    rule wins. A page that no rule fits gets ``default``. Null URLs and URLs
    without ``://`` have an empty host and path, which no rule fits; repeated pages
    are judged one by one.
    """
    spark = pages.sparkSession
    lengths = sorted({len(rule) - rule.index("/") for _, rule in rules})
    urls = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    keyed = urls.withColumn("_keys", rule_keys(F.col("host"), F.col("path"), lengths))
    universe = keyed.select(F.explode("_keys").alias("key"))
    fits = {}
    for verdict in ("allow", "block"):
        listed = spark.createDataFrame([(r,) for v, r in rules if v == verdict], "key string")
        fits[verdict] = BloomCascade.build(listed, universe).members(spark, F.col("_keys"))
    longest = {
        v: F.expr(
            f"reduce(filter(_keys, (k, i) -> _{v}[i]), cast(null as string), "
            "(a, k) -> if(a is null or length(k) > length(a), k, a))"
        )
        for v in fits
    }
    both = keyed.withColumn("_allow", fits["allow"]).withColumn("_block", fits["block"])
    both = both.withColumn("_allowed", longest["allow"]).withColumn("_blocked", longest["block"])
    blocked = F.coalesce(F.length("_blocked"), F.lit(0)) > F.coalesce(F.length("_allowed"), F.lit(0))
    rule = F.when(blocked, F.col("_blocked")).otherwise(F.col("_allowed"))
    return both.select(
        "page_id", "host", "path", rule.alias("rule"),
        F.when(blocked, "block").when(F.col("_allowed").isNotNull(), "allow").otherwise(default).alias("verdict"),
    )
