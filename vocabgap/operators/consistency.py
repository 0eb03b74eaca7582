"""How alike the texts of a group are, without comparing them pair by pair."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def word_weights(texts: DataFrame, keep: list[str], col: str) -> DataFrame:
    """``keep, pos, word, weight``: each text's distinct words, weighed so that the squares of a text add up to 1.

    ``col`` holds a text's words; a text without words gives no rows. Words are counted
    inside the row, by sorting them, so nothing is exchanged. Each step is exploded from an array of
    one, which keeps the optimizer from computing it again for every word.
    """
    once = lambda value: F.explode(F.array(value))
    ordered = texts.where(F.size(col) > 0).select(*keep, once(F.array_sort(col)).alias("_words"))
    begins = lambda i: ~F.get("_words", i).eqNullSafe(F.get("_words", i - 1))
    starts = ordered.select("*", once(F.filter(F.sequence(F.lit(0), F.size("_words") - 1), begins)).alias("_starts"))
    counted = starts.select(*keep, once(F.transform("_starts", lambda start, j: F.struct(
        F.get("_words", start).alias("word"),
        (F.coalesce(F.get("_starts", j + 1), F.size("_words")) - start).cast("double").alias("n"),
    ))).alias("_counts"))
    length = F.sqrt(F.aggregate("_counts", F.lit(0.0), lambda total, c: total + c["n"] * c["n"]))
    spread = counted.select(*keep, length.alias("_length"), F.posexplode("_counts").alias("pos", "_count"))
    return spread.select(*keep, "pos", F.col("_count.word").alias("word"), (F.col("_count.n") / F.col("_length")).alias("weight"))


def mean_similarity(texts: DataFrame, by: list[str], col: str) -> DataFrame:
    """``by, answers, mean_similarity``: the mean cosine of word counts over all pairs of texts of a group.

    The cosines of all pairs add up to the squared length of the summed vectors, less one for
    each text. So a group costs its distinct words, not its pairs, and a large group is added up before it is
    exchanged. Texts without words do not count; groups of fewer than two texts give no row.
    """
    by_word = word_weights(texts, by, col).groupBy(*by, "word").agg(
        F.sum("weight").alias("total"),
        F.sum(F.col("weight") * F.col("weight")).alias("own"),
        F.count_if(F.col("pos") == 0).alias("answers"),
    )
    groups = by_word.groupBy(*by).agg(
        F.sum("answers").alias("answers"), F.sum(F.col("total") * F.col("total") - F.col("own")).alias("shared")
    )
    n = F.col("answers").cast("double")
    return groups.where("answers > 1").select(
        *by, "answers", F.greatest(F.col("shared") / (n * (n - 1)), F.lit(0.0)).alias("mean_similarity")
    )
