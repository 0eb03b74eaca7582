"""From rows of text to rows of words.

``answers`` turns the responses table into one row per non-null answer, tagged
with its corpus. Both corpora come out of a single scan, so every later step
reads the table once. ``tokens`` explodes answers into words map-side: no
exchange happens before the first aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vocabgap.functions.text import words
from vocabgap.sources.stopwords import Stopwords

HUMAN = "human"
LLM = "llm"
CORPORA = (HUMAN, LLM)


def answers(responses: DataFrame, keep: list[str] | tuple[str, ...] = ("id",)) -> DataFrame:
    """One row per non-null answer: ``keep`` columns, ``corpus`` and ``answer``.

    ``human_answer`` gives corpus ``human`` and ``llm_answer`` corpus ``llm``;
    each answer is dropped on its own when null. Repeated rows stay.
    """
    pair = F.array(
        F.struct(F.lit(HUMAN).alias("corpus"), F.col("human_answer").alias("answer")),
        F.struct(F.lit(LLM).alias("corpus"), F.col("llm_answer").alias("answer")),
    )
    return (
        responses.select(*keep, F.inline(pair))
        .where(F.col("answer").isNotNull())
    )


def text_rows(df: DataFrame, corpus: Column | str, text: Column | str, keep: list[str] | tuple[str, ...] = ()) -> DataFrame:
    """Generic ``(keep..., corpus, answer)`` rows from any table holding text."""
    corpus = F.col(corpus) if isinstance(corpus, str) else corpus
    text = F.col(text) if isinstance(text, str) else text
    return df.select(*keep, corpus.alias("corpus"), text.alias("answer")).where(F.col("answer").isNotNull())


def with_words(answer_rows: DataFrame, column: str = "words") -> DataFrame:
    """Add the array of words of ``answer`` (in order, with repeats)."""
    return answer_rows.withColumn(column, words("answer"))


def tokens(answer_rows: DataFrame, keep: list[str] | tuple[str, ...] = ("corpus",)) -> DataFrame:
    """One row per word occurrence: ``keep`` columns and ``word``."""
    return answer_rows.select(*keep, F.explode(words("answer")).alias("word"))


def kept_tokens(answer_rows: DataFrame, stops: Stopwords, keep: list[str] | tuple[str, ...] = ("corpus",)) -> DataFrame:
    """Word occurrences that are not stopwords."""
    return stops.remove_from(tokens(answer_rows, keep))


def kept_word_arrays(answer_rows: DataFrame, stops: Stopwords, key: list[str], column: str = "kept") -> DataFrame:
    """Per answer (identified by ``key``), its non-stopword words in text order.

    With an inline list this is one map-side ``filter``. A list too large to
    inline is removed with a join on exploded words; each answer's kept words
    are then gathered back in position order (a group is one answer, so it is
    bounded by the answer's length).
    """
    if stops.inline:
        return answer_rows.select(*key, stops.keep_in_array(words("answer")).alias(column))
    exploded = answer_rows.select(*key, F.posexplode(words("answer")).alias("pos", "word"))
    kept = stops.remove_from(exploded)
    gathered = kept.groupBy(*key).agg(F.sort_array(F.collect_list(F.struct("pos", "word"))).alias("_pw"))
    with_empty = answer_rows.select(*key).join(gathered, key, "left")
    return with_empty.select(
        *key, F.coalesce(F.transform("_pw", lambda s: s["word"]), F.array().cast("array<string>")).alias(column)
    )
