"""Language of a text, by multinomial naive Bayes over hashed character n-grams.

Training counts how often each of a fixed number of n-gram buckets occurs in each
language; the counts are summed up by Spark and become a matrix of log
probabilities, which goes to every task. A text's language is the one under which
its n-grams are most likely. A text touches few buckets, so only the log
probabilities of its own n-grams are looked up and added, for many texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocabgap.llm.common import shuffled_key

# N-grams of one to three characters share this many buckets.
BUCKET_BITS = 16
BUCKETS = 1 << BUCKET_BITS
LONGEST = 3

# About how many texts of each language are learned from.
TEXTS_PER_LANGUAGE = 20_000

# Added to every count, so that no n-gram is impossible in a language.
SMOOTHING = 0.1

# Prediction for texts without letters.
UNDETERMINED = "und"

# Characters whose n-grams are looked up together.
CHARACTERS_AT_ONCE = 1 << 20

BLANK = 0x20
_FACTORS = np.array([2654435761, 2246822519, 3266489917], dtype=np.uint32)


def _folded(code: int) -> int:
    """The lower-case form of a letter, and a blank for anything else."""
    c = chr(code)
    return (ord(c.lower()) if len(c.lower()) == 1 else code) if c.isalpha() else BLANK


_PLANE = np.array([_folded(code) for code in range(0x10000)], dtype=np.uint32)


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one array of folded characters, with blanks between them, and the text each character belongs to."""
    gap = " " * (LONGEST - 1)
    codes = np.frombuffer((gap.join(texts) + gap).encode("utf-32-le", "surrogatepass"), dtype="<u4")
    folded = _PLANE[np.minimum(codes, 0xFFFF)]
    beyond = np.flatnonzero(codes > 0xFFFF)
    if len(beyond):
        distinct, which = np.unique(codes[beyond], return_inverse=True)
        folded[beyond] = np.array([_folded(int(code)) for code in distinct], dtype=np.uint32)[which]
    return folded, np.repeat(np.arange(len(texts), dtype=np.int32), [len(text) + len(gap) for text in texts])


def _buckets(letters: np.ndarray) -> Iterator[tuple[slice, list[np.ndarray]]]:
    """For each stretch of places, the buckets of the n-grams that start there; ``BUCKETS`` stands for blanks only."""
    padded = np.append(letters, np.full(LONGEST - 1, BLANK, dtype=np.uint32))
    for first in range(0, len(letters), CHARACTERS_AT_ONCE):
        places = slice(first, min(first + CHARACTERS_AT_ONCE, len(letters)))
        mixed, blank, found = np.uint32(0), True, []
        for n in range(LONGEST):
            following = padded[places.start + n : places.stop + n]
            mixed = (mixed ^ following) * _FACTORS[n]
            blank = blank & (following == BLANK)
            found.append(np.where(blank, BUCKETS, (mixed ^ (mixed >> np.uint32(15))) * _FACTORS[0] >> np.uint32(32 - BUCKET_BITS)))
        yield places, found


def _counts(texts: list[str]) -> np.ndarray:
    """How often each bucket occurs in ``texts``."""
    total = np.zeros(BUCKETS, dtype=np.int64)
    for _, found in _buckets(_letters(texts)[0]):
        for buckets in found:
            total += np.bincount(buckets, minlength=BUCKETS + 1)[:BUCKETS]
    return total


def train(labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """The languages of ``labelled`` (``text``, ``lang``) and, for each, the log probability of every bucket.

    Rows without a text or language are passed over. The first column of the matrix
    is the language's share of all labelled texts. Languages with more than
    ``texts_per_language`` texts are learned from about as many, chosen by their text's hash.
    The model grows with the number of languages only.
    """
    known = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r["lang"]: r["n"] for r in known.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return [], np.zeros((0, BUCKETS + 2))
    languages = sorted(sizes)
    shares = F.create_map(*[F.lit(v) for lang in languages for v in (lang, texts_per_language / sizes[lang])])
    chosen = known.where(F.pmod(shuffled_key("text"), F.lit(1 << 20)) < shares[F.col("lang")] * (1 << 20))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for frame in batches:
            for lang, texts in frame.groupby("lang")["text"]:
                totals[lang] = totals.get(lang, 0) + _counts(texts.tolist())
        for lang, total in totals.items():
            used = np.flatnonzero(total)
            yield pd.DataFrame({"lang": lang, "bucket": used.astype(np.int32), "n": total[used]})

    counted = chosen.mapInPandas(count, "lang string, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((len(languages), BUCKETS), SMOOTHING)
    counts[counted["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy(dtype=int), counted["bucket"].to_numpy(dtype=int)] += counted["n"]
    prior = np.array([sizes[lang] for lang in languages], dtype=float)
    # Last column: n-grams of blanks tell nothing.
    matrix = np.column_stack((np.log(prior / prior.sum()), np.log(counts / counts.sum(axis=1, keepdims=True)), np.zeros(len(languages))))
    return languages, matrix


def _judged(texts: list[str], languages: list[str], matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The most likely language of each text, and its probability."""
    letters, owner = _letters(texts)
    totals = np.repeat(matrix[:, :1], len(texts), axis=1)
    for places, found in _buckets(letters):
        first = owner[places.start]
        own = owner[places] - first
        for of_language, log_probability in zip(totals, matrix[:, 1:]):
            told = np.bincount(own, weights=sum(log_probability.take(buckets) for buckets in found))
            of_language[first : first + len(told)] += told
    best = totals.argmax(axis=0)
    score = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
    some = np.bincount(owner, weights=letters != BLANK, minlength=len(texts)) > 0
    return np.where(some, np.array(languages, dtype=object)[best], UNDETERMINED), np.where(some, score, 0.0)


def identify(docs: DataFrame, labelled: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``: the language of each text, learned from ``labelled``, and its probability.

    ``docs`` has ``text``, and ``labelled`` has ``text`` and ``lang``. Columns of ``docs`` named ``lang_pred``
    or ``score`` are replaced, others passed on. Texts that are null, or have no letter,
    are ``und`` with score 0, and so is every text if no labelled text exists. Equal
    texts get equal results. An empty table gives no rows.
    """
    languages, matrix = train(labelled, texts_per_language)
    model = docs.sparkSession.sparkContext.broadcast((languages, matrix))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, log_probabilities = model.value
        predicted, scores = np.full(len(texts), UNDETERMINED, dtype=object), np.zeros(len(texts))
        given = texts.fillna("").tolist()
        ends = np.cumsum([len(text) for text in given]) // CHARACTERS_AT_ONCE if known else []
        for part in np.unique(ends):
            rows = np.flatnonzero(ends == part)
            predicted[rows], scores[rows] = _judged([given[i] for i in rows], known, log_probabilities)
        return pd.DataFrame({"lang_pred": predicted, "score": scores})

    others = [F.col(c) for c in docs.columns if c not in ("lang_pred", "score")]
    # The prediction gets a name that no column has.
    name = "_" + max([*docs.columns, ""], key=len)
    judged = docs.select(*others, predict("text").alias(name))
    return judged.select(*[c for c in judged.columns if c != name], f"{name}.lang_pred", f"{name}.score")
