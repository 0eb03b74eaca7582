"""SimHash fingerprints of documents and search within a Hamming radius, in built-in Spark functions only.

Every word of a text votes on each of 64 bits with its hash; longer words weigh
more, since they say more about a text than the short ones every text shares. A
bit is set when more than half of the weight votes for it, so texts that share
most of their words differ in few bits.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocabgap.llm.common import words

BITS = 64
HEAVIEST_WORD = 12

# Bits i and i + 32 of a hash are counted together, in the halves of one long.
HALF = 32
BOTH_HALVES = (1 << HALF) + 1


def fingerprints(rows: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``keys`` and ``fingerprint`` (long) for every distinct combination of ``keys``.

    Texts with the same key values count as one text. Null texts, and texts
    without words, have the fingerprint 0. A key's words are summed before they
    are exchanged, so long texts ship no more than short ones.
    """
    terms = rows.select(*keys, F.explode_outer(words(F.lower(text))).alias("_word"))
    votes = terms.select(
        *keys, F.xxhash64("_word").alias("_hash"),
        F.when(F.col("_word").isNull(), 0).otherwise(F.least(F.length("_word"), F.lit(HEAVIEST_WORD))).cast("long").alias("_weight"),
    )
    counted = votes.groupBy(*keys).agg(
        F.sum("_weight").alias("_all"),
        *[
            F.sum(F.shiftrightunsigned("_hash", i).bitwiseAND(F.lit(BOTH_HALVES)) * F.col("_weight")).alias(f"_v{i}")
            for i in range(HALF)
        ],
    )
    bits = F.lit(0).cast("long")
    for i in range(HALF):
        low = F.col(f"_v{i}").bitwiseAND(F.lit((1 << HALF) - 1))
        high = F.shiftrightunsigned(f"_v{i}", HALF)
        for bit, weight in ((i, low), (i + HALF, high)):
            mask = (1 << bit) if bit < BITS - 1 else -(1 << bit)
            bits = bits.bitwiseOR(F.when(weight * 2 > F.col("_all"), F.lit(mask)).otherwise(F.lit(0)).cast("long"))
    return counted.select(*keys, bits.alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """Share of equal bits of two fingerprints, from 0 to 1."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / BITS


def block_masks(radius: int, blocks: int) -> list[int]:
    """Masks of every choice of ``blocks - radius`` blocks: two fingerprints within the radius agree on at least one."""
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum(((1 << (edges[b + 1] - edges[b])) - 1) << edges[b] for b in chosen)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)
    return masks


def within_radius(queries: DataFrame, corpus: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs of distinct fingerprints, one of ``queries`` and one of ``corpus``, that differ in at most ``radius`` bits.

    Both tables have a long column ``fingerprint``; repeated values and nulls are
    dropped first, so equal documents never multiply. Each block table holds the
    corpus under the bits of some blocks; a pair is checked wherever those bits
    agree and reported by the first table that finds it. Returns ``query``,
    ``match`` and ``distance``; no pair within the radius is missed.
    """
    masks = F.array(*[F.lit(m) for m in block_masks(radius, blocks)])

    def tables(df: DataFrame, name: str) -> DataFrame:
        one_each = df.select(F.col("fingerprint").alias(name)).dropna().distinct()
        return one_each.select(name, F.posexplode(masks).alias("_table", "_mask")).select(
            name, "_table", F.col(name).bitwiseAND(F.col("_mask")).alias("_bits")
        )

    differing = F.col("query").bitwiseXOR(F.col("match"))
    first_table = F.array_position(F.transform(masks, lambda m: differing.bitwiseAND(m) == 0), F.lit(True)) - 1
    return (
        tables(queries, "query").join(tables(corpus, "match"), ["_table", "_bits"])
        .withColumn("distance", F.bit_count(differing))
        .where((F.col("distance") <= radius) & (first_table == F.col("_table")))
        .select("query", "match", "distance")
    )
