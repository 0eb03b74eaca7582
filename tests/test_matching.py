"""Misspellings, question matching and corpus distance against plain-Python versions, on rows made up for the tests."""

import itertools
import math
import random

import pytest

from vocabgap.operators.misspellings import frequent_neighbours
from vocabgap.operators.similarity import best_matches
from vocabgap.plans.timeline import corpus_distance


def edits(word, letters):
    """Every string that one added, removed or replaced letter, or one swap of neighbours, makes of ``word``."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    added = {a + c + b for a, b in cuts for c in letters}
    removed = {a + b[1:] for a, b in cuts if b}
    replaced = {a + c + b[1:] for a, b in cuts if b for c in letters}
    swapped = {a + b[1] + b[0] + b[2:] for a, b in cuts if len(b) > 1}
    return (added | removed | replaced | swapped) - {word}


def test_frequent_neighbours_equal_trying_every_edit(spark):
    rng = random.Random(2)
    uses = {"".join(rng.choice("abc") for _ in range(rng.randrange(1, 7))): rng.choice([1, 2, 5, 10, 19, 20, 50, 50, 500]) for _ in range(350)}
    words = spark.createDataFrame(list(uses.items()), "word string, n long")
    found = {r["word"]: (r["likely_word"], r["likely_count"]) for r in frequent_neighbours(words, words, 10).collect()}
    expected = {}
    for word, n in uses.items():
        near = [(-uses[v], v) for v in edits(word, "abc") if uses.get(v, 0) >= 10 * n]
        if near:
            expected[word] = (min(near)[1], -min(near)[0])
    assert found == expected and len(found) > 50


def test_no_neighbours_without_words(spark):
    nothing = spark.createDataFrame([], "word string, n long")
    assert frequent_neighbours(nothing, nothing, 10).collect() == []


@pytest.mark.parametrize("threshold", [0.5, 0.8, 1.0])
def test_best_matches_equal_comparing_all_sets(spark, threshold):
    rng = random.Random(4)
    some = lambda: sorted(rng.sample("abcdefghijkl", rng.randrange(0, 11)))
    stored = [(i, some()) for i in rng.sample(range(1000), 150)]
    new = [some() for _ in range(120)] + [s for _, s in stored[:10]] + [[]]
    similarity = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b)) if a and b else 0
    expected = {}
    for s in new:
        near = [(-similarity(s, t), i) for i, t in stored if similarity(s, t) >= threshold]
        if near:
            expected[tuple(s)] = (min(near)[1], -min(near)[0])
    rows = best_matches(
        spark.createDataFrame([(s,) for s in new], "s array<string>"), spark.createDataFrame(stored, "id long, s array<string>"), threshold
    ).collect()
    assert {tuple(r["s"]): (r["match_id"], r["similarity"]) for r in rows} == expected and len(rows) == len(expected)


def test_corpus_distance_by_hand(spark):
    rows = [
        ("equal", "a", 1, 2), ("equal", "b", 3, 6),  # the same shares in corpora of different size
        ("apart", "a", 4, 0), ("apart", "b", 0, 1),  # no common word
        ("half", "a", 1, 1), ("half", "b", 1, 0),  # shares 1/2, 1/2 against 1, 0
        ("one side", "a", 5, 0),
    ]
    counts = spark.createDataFrame(rows, "month string, word string, human_count long, llm_count long")
    found = {r["month"]: (r["human_words"], r["llm_words"], r["distance"]) for r in corpus_distance(counts, ["month"]).collect()}
    half = (0.5 * math.log2(0.5 / 0.75) + 0.5 * math.log2(0.5 / 0.25) + math.log2(1 / 0.75)) / 2
    assert set(found) == {"equal", "apart", "half"}
    assert found["equal"][:2] == (4, 8) and found["equal"][2] == pytest.approx(0, abs=1e-12)
    assert found["apart"] == (4, 1, pytest.approx(1)) and found["half"] == (2, 1, pytest.approx(half))


def test_every_accepted_question_keeps_its_row(spark, sf001):
    from vocabgap.plans.ingest import validated_items
    from vocabgap.plans.similarity import match_new_questions
    from vocabgap.sources.tables import read_table

    rows = match_new_questions(spark, sf001).collect()
    accepted = validated_items(read_table(spark, sf001, "answer_items")).where("reason is null").count()
    assert len(rows) == len({(r["batch_id"], r["pos"]) for r in rows}) == accepted
    assert all((r["match_id"] is None) == (r["similarity"] is None) and (r["similarity"] or 1) >= 0.8 for r in rows)
    assert len(list(itertools.islice((r for r in rows if r["match_id"]), 5))) == 5
