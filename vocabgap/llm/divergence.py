"""Quality rules by distribution: documents whose letters or common words are unlike their language's.

The reference of a language is taken from all its documents: the shares of the
character classes, and of its most common short words. A document is compared
with both by Jensen-Shannon distance (0: same distribution, 1: nothing shared).
Short texts vary by chance, so each comparison has a least length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vocabgap.llm import text_stats
from vocabgap.llm.text_stats import CLASSES, WORDS

# Common words are the most frequent ones of at most this many letters.
COMMON_WORDS = 40
LONGEST_COMMON_WORD = 4

MIN_CHARS, MAX_CHAR_DISTANCE = 200, 0.25
MIN_WORDS, MAX_WORD_DISTANCE = 100, 0.37

EDGE_MARKS = ".,;:!?\"'()"


def short_words(words: list[str]) -> Counter:
    """Counts of the short words, in lower case and without marks at their ends."""
    stripped = (w.strip(EDGE_MARKS).lower() for w in words if len(w) <= LONGEST_COMMON_WORD + 2)
    return Counter(w for w in stripped if 0 < len(w) <= LONGEST_COMMON_WORD)


def language_references(docs: DataFrame) -> dict[str, dict[str, dict[str, float]]]:
    """For each language, counts of the character classes and of its common words, with ``""`` for all others.

    Counted over all documents. What reaches the driver is one small histogram for
    each language. A null language is a language of its own.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            totals: Counter = Counter()
            for lang, text in zip(frame["lang"], frame["text"]):
                if text:
                    for name, n in zip(CLASSES, text_stats.character_classes(text)):
                        totals[lang, "class", name] += int(n)
                    words = WORDS.findall(text)
                    totals[lang, "word", ""] += len(words)
                    for word, n in short_words(words).items():
                        totals[lang, "word", word] += n
            yield pd.DataFrame([(*key, n) for key, n in totals.items()], columns=["lang", "kind", "item", "n"])

    counts = (
        docs.select(F.coalesce("lang", F.lit("")).alias("lang"), "text")
        .mapInPandas(count, "lang string, kind string, item string, n long")
        .groupBy("lang", "kind", "item").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang", "kind").orderBy(F.col("item") != "", F.desc("n"), "item")
    top = counts.withColumn("_rank", F.row_number().over(order)).where(
        (F.col("kind") == "class") | (F.col("_rank") <= COMMON_WORDS + 1)
    )
    references: dict[str, dict[str, dict[str, float]]] = {}
    for row in top.collect():
        references.setdefault(row["lang"], {"class": {}, "word": {}})[row["kind"]][row["item"]] = float(row["n"])
    for reference in references.values():
        words = reference["word"]
        words[""] = words.get("", 0.0) - sum(n for w, n in words.items() if w)
    return references


def jensen_shannon(p: np.ndarray, q: np.ndarray) -> float:
    """Jensen-Shannon distance of two histograms (base 2, from 0 to 1)."""
    p, q = p / p.sum(), q / q.sum()
    middle = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        terms = np.where(p > 0, p * np.log2(p / middle), 0) + np.where(q > 0, q * np.log2(q / middle), 0)
    return float(np.sqrt(max(0.0, terms.sum() / 2)))


def measure(docs: DataFrame) -> DataFrame:
    """One row of measures for each row of ``docs`` (``doc_id``, ``text``, ``lang``).

    Columns: ``doc_id``, ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``char_distance`` and ``word_distance`` (null below
    the least length), and ``typical`` (false if a distance is too large). Null and
    empty texts have no words and are typical: nothing speaks against them here.
    """
    shared = docs.sparkSession.sparkContext.broadcast(language_references(docs))

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bins = {
            lang: (np.array([r["class"].get(c, 0.0) for c in CLASSES]), sorted(w for w in r["word"] if w), r["word"])
            for lang, r in shared.value.items()
        }
        for frame in batches:
            rows = []
            for doc_id, lang, text in zip(frame["doc_id"], frame["lang"], frame["text"]):
                text = text or ""
                words = WORDS.findall(text)
                char_distance = word_distance = None
                classes, common, counts = bins.get(lang, (None, [], {}))
                if len(text) >= MIN_CHARS:
                    char_distance = jensen_shannon(text_stats.character_classes(text).astype(float), classes)
                if len(words) >= MIN_WORDS and common:
                    own = short_words(words)
                    here = [own[w] for w in common]
                    word_distance = jensen_shannon(
                        np.array([*here, len(words) - sum(here)], dtype=float),
                        np.array([*[counts[w] for w in common], counts[""]], dtype=float),
                    )
                rows.append((
                    doc_id, len(words), sum(map(len, words)), sum(text.count(s) for s in text_stats.SYMBOLS),
                    text_stats.duplicate_lines(text), text_stats.repeated_words(words), char_distance, word_distance,
                ))
            yield pd.DataFrame(rows, columns=names)

    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "char_distance", "word_distance"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, " + ", ".join(f"{n} long" for n in names[1:6]) + ", char_distance double, word_distance double"
    measured = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"), "text").mapInPandas(describe, schema)
    too_far = (F.coalesce("char_distance", F.lit(0.0)) > MAX_CHAR_DISTANCE) | (
        F.coalesce("word_distance", F.lit(0.0)) > MAX_WORD_DISTANCE
    )
    return measured.withColumn("typical", ~too_far)
