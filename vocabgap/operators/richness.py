"""Vocabulary size at equal text length, from how often each word occurs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Below this argument the remainder of Stirling's formula is looked up, above it three terms of its series do.
EXACT_BELOW = 16


def _stirling_remainder(y: Column) -> Column:
    """ln Gamma(y) - ((y - 1/2) ln y - y + ln(2 pi) / 2) for a whole number ``y`` of at least 1."""
    small = [
        math.lgamma(n) - ((n - 0.5) * math.log(n) - n + 0.5 * math.log(2 * math.pi)) for n in range(1, EXACT_BELOW)
    ]
    series = 1 / (12 * y) - 1 / (360 * F.pow(y, F.lit(3))) + 1 / (1260 * F.pow(y, F.lit(5)))
    return F.when(y < EXACT_BELOW, F.get(F.array(*[F.lit(r) for r in small]), (y - 1).cast("int"))).otherwise(series)


def chance_of_absence(total: Column, uses: Column, drawn: Column) -> Column:
    """Chance that ``drawn`` of ``total`` words, drawn without replacement, hold none of a word's ``uses`` places.

    This is C(total - uses, drawn) / C(total, drawn). The large terms of the four factorials are
    subtracted from each other on paper, so the result stays exact for corpora of any size.
    """
    rest = (total - drawn + 1).cast("double")
    everything, f = (total + 1).cast("double"), uses.cast("double")
    log_chance = (
        -(rest - 0.5) * F.log1p(-f / rest)
        + (everything - 0.5) * F.log1p(-f / everything)
        + f * F.log1p(-drawn / (everything - f))
        + _stirling_remainder(rest) + _stirling_remainder(everything - f)
        - _stirling_remainder(everything) - _stirling_remainder(rest - f)
    )
    return F.when(uses > total - drawn, F.lit(0.0)).otherwise(F.exp(log_chance))


def vocabulary_growth(counts: DataFrame, corpora: DataFrame, steps: int = 10) -> DataFrame:
    """``corpus, step, words, vocabulary``: distinct words to expect in equally long random parts of each corpus.

    ``counts`` has ``corpus``, ``word`` and ``count``; ``corpora`` lists the corpora, one row each. The last of
    ``steps`` equal steps is as long as the smallest corpus. Nothing is drawn: expectations are summed over
    how many words occur once, twice and so on, a table that grows with the square root of the text at most.
    A corpus without words makes every step empty.
    """
    alike = counts.groupBy("corpus", F.col("count").alias("uses")).agg(F.count("*").alias("n"))
    sizes = corpora.join(alike.groupBy("corpus").agg(F.sum(F.col("uses") * F.col("n")).alias("total")), "corpus", "left")
    sizes = sizes.select("corpus", F.coalesce("total", F.lit(0)).alias("total"))
    shortest = sizes.agg(F.min("total").alias("shortest"))
    at = sizes.join(F.broadcast(shortest), F.lit(True)).select(
        "corpus", "total", "shortest", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step")
    )
    # shortest * step / steps, rounded down, without a product that could overflow.
    whole, left = F.floor(F.col("shortest") / steps), F.col("shortest") % steps
    at = at.select("corpus", "total", "step", (whole * F.col("step") + F.floor(left * F.col("step") / steps)).alias("words"))
    seen = F.when(F.col("words") > 0, F.col("n") * (1 - chance_of_absence(F.col("total"), F.col("uses"), F.col("words"))))
    return at.join(alike, "corpus", "left").groupBy("corpus", "step", "words").agg(
        F.coalesce(F.sum(seen), F.lit(0.0)).alias("vocabulary")
    )
