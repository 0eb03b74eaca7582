"""Words one edit away from a much more frequent word.

Words are looked up through an index: every word is filed under itself and under
what is left of it when one letter is taken away. If a letter is added, removed or
replaced, or two neighbours are swapped, both words are filed under a common
entry, so no two unrelated words are ever compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _filed(words: DataFrame) -> DataFrame:
    """``words`` once for every entry: ``entry``, and which letter was taken away ``at`` which place (none for the word itself)."""
    without = lambda i: F.struct(
        F.concat(F.substr("word", F.lit(1), i), F.substr("word", i + 2)).alias("entry"), i.alias("at"), F.substr("word", i + 1, F.lit(1)).alias("letter")
    )
    itself = F.struct(F.col("word").alias("entry"), F.lit(None).cast("int").alias("at"), F.lit(None).cast("string").alias("letter"))
    places = F.sequence(F.lit(0), F.length("word") - 1)
    return words.select("*", F.inline(F.concat(F.array(itself), F.transform(places, without))))


def frequent_neighbours(words: DataFrame, targets: DataFrame, times: int) -> DataFrame:
    """The most frequent word of ``targets`` that is one edit away from each word of ``words``.

    Both have distinct ``word`` (not empty) and ``n``, its number of uses. A target must occur at least
    ``times`` as often as the word; ties go to the first in alphabetical order. Words without
    such a target have no row. Output: ``word``, ``likely_word``, ``likely_count``.
    """
    rare = _filed(words.select("word", "n"))
    common = _filed(targets.where(F.col("n") >= times).select("word", "n")).select(
        F.col("entry").alias("_entry"), F.col("at").alias("_at"), F.col("letter").alias("_letter"), F.col("word").alias("_word"), F.col("n").alias("_n")
    )
    added_or_removed = F.col("at").isNull() | F.col("_at").isNull()
    replaced = F.col("at") == F.col("_at")
    swapped = (F.abs(F.col("at") - F.col("_at")) == 1) & (F.col("letter") == F.col("_letter"))
    met = rare.join(common, (F.col("entry") == F.col("_entry")) & (F.col("_n") >= times * F.col("n")) & (added_or_removed | replaced | swapped))
    best = met.groupBy("word").agg(F.min(F.struct((-F.col("_n")).alias("less"), F.col("_word").alias("name"))).alias("best"))
    return best.select("word", F.col("best.name").alias("likely_word"), (-F.col("best.less")).alias("likely_count"))
