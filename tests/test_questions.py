"""Likeness of answers and vocabulary at equal length against plain-Python versions, on rows made up for the tests."""

import itertools
import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from vocabgap.operators.consistency import mean_similarity
from vocabgap.operators.richness import chance_of_absence, vocabulary_growth


def cosine(a, b):
    a, b = Counter(a), Counter(b)
    return sum(n * b[w] for w, n in a.items()) / math.sqrt(sum(n * n for n in a.values()) * sum(n * n for n in b.values()))


def test_mean_similarity_equals_comparing_all_pairs(spark):
    rng = random.Random(5)
    texts = [(q, [rng.choice("abcdef") for _ in range(rng.randrange(9))]) for q in range(12) for _ in range(q)]
    texts += [(50, ["a", "b"]), (50, ["b", "a", "b", "a"]), (51, ["a"]), (51, ["b"]), (52, []), (52, None), (52, ["a"])]
    found = {r["q"]: (r["answers"], r["mean_similarity"]) for r in mean_similarity(
        spark.createDataFrame(texts, "q int, words array<string>"), ["q"], "words").collect()}
    expected = {}
    for q, group in itertools.groupby(texts, key=lambda t: t[0]):
        held = [words for _, words in group if words]
        if len(held) > 1:
            pairs = [cosine(a, b) for a, b in itertools.combinations(held, 2)]
            expected[q] = (len(held), pytest.approx(sum(pairs) / len(pairs), abs=1e-12))
    assert found == expected
    assert found[50][1] == pytest.approx(1) and found[51][1] == 0 and 52 not in found


def test_chance_of_absence_is_exact_for_small_and_very_large_corpora(spark):
    small = [(n, f, k) for n in (1, 5, 17, 40) for f in range(1, n + 1) for k in range(1, n + 1)]
    large = [(10**13, f, k) for f in (1, 3, 1000) for k in (1, 10**9, 5 * 10**12, 10**13 - 1, 10**13)]
    rows = spark.createDataFrame(small + large, "total long, uses long, drawn long")
    for r in rows.withColumn("chance", chance_of_absence(F.col("total"), F.col("uses"), F.col("drawn"))).collect():
        # One factor for each use: the share of places left that are not drawn.
        exact = math.prod((r["total"] - r["drawn"] - i) / (r["total"] - i) for i in range(r["uses"]))
        assert r["chance"] == pytest.approx(max(exact, 0), rel=1e-9, abs=1e-15), r


def test_vocabulary_growth_ends_with_every_word_of_the_smaller_corpus(spark):
    counts = spark.createDataFrame([("human", "a", 3), ("human", "b", 1), ("llm", "a", 30), ("llm", "c", 10)], "corpus string, word string, count long")
    corpora = spark.createDataFrame([("human",), ("llm",)], "corpus string")
    found = {(r["corpus"], r["step"]): (r["words"], r["vocabulary"]) for r in vocabulary_growth(counts, corpora, steps=2).collect()}
    assert found["human", 2] == (4, pytest.approx(2))
    assert found["human", 1] == (2, pytest.approx(1.5))
    assert found["llm", 1] == (2, pytest.approx(2 - 29 * 30 / (39 * 40) + 1 - 1 - 9 * 10 / (39 * 40)))
    silent = vocabulary_growth(counts.where("corpus = 'human'"), corpora, steps=2).collect()
    assert sorted((r["corpus"], r["step"], r["words"], r["vocabulary"]) for r in silent) == [(c, s, 0, 0.0) for c in ("human", "llm") for s in (1, 2)]
