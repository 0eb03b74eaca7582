"""Near-duplicate search and keyword ranking against brute force on built rows."""

import numpy as np
from pyspark.sql import functions as F

from vocabgap.operators import similarity
from vocabgap.operators.graph import cooccurrence_edges, weighted_pagerank
from vocabgap.operators.similarity import answer_pairs, answer_sets, candidate_pairs, connected_components
from vocabgap.operators.tokens import answers
from vocabgap.sources.stopwords import Stopwords

# Made-up answers: copies, near-copies, a chain of near-copies, unrelated text.
BASE = "alpha beta gamma delta epsilon zeta eta theta iota kappa"
ROWS = [
    (1, BASE, BASE),
    (2, BASE + " lambda", "mu nu xi omicron pi rho"),
    (3, "alpha beta gamma delta epsilon zeta eta theta iota", None),
    (4, "mu nu xi omicron pi rho sigma", "alpha beta"),
    (5, "one two three four five six seven eight nine ten", "one two three four five six seven eight nine ten eleven"),
    (6, "one two three four five six seven eight nine ten eleven twelve", "completely different words here now"),
]


def brute_pairs():
    sets = {}
    for id_, h, l in ROWS:
        for c, a in ((0, h), (1, l)):
            if a:
                s = frozenset(a.split())
                if len(s) >= 5:
                    sets[(id_, c)] = s
    keys = sorted(sets)
    out = {}
    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.8:
                out[(a, b)] = j
    return out


def test_pairs_and_components(spark):
    df = spark.createDataFrame(ROWS, "id bigint, human_answer string, llm_answer string")
    sets = answer_sets(answers(df, keep=("id",)), Stopwords.of(spark, []))
    got = {
        ((r.a // 2, r.a % 2), (r.b // 2, r.b % 2)): r.jaccard for r in answer_pairs(sets).collect()
    }
    expected = brute_pairs()
    assert got.keys() == expected.keys()
    assert all(abs(got[k] - expected[k]) < 1e-12 for k in got)
    labels = connected_components(spark, answer_pairs(sets).select("a", "b"))
    comp = {}
    for r in labels.collect():
        comp.setdefault(r.label, set()).add(r.node)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for (a, b) in expected:
        na, nb = find(a[0] * 2 + a[1]), find(b[0] * 2 + b[1])
        parent[max(na, nb)] = min(na, nb)
    groups = {}
    for x in parent:
        groups.setdefault(find(x), set()).add(x)
    assert {frozenset(v) for v in comp.values()} == {frozenset(v) for v in groups.values()}
    assert all(min(v) == k for k, v in comp.items())
    assert frozenset({2, 3, 4, 6}) in {frozenset(v) for v in comp.values()}


def test_no_pair_at_the_threshold_is_missed(spark):
    """Pairs of made-up sets at exactly 0.8: four shared words and one more."""
    n = 60_000
    sets = spark.range(n).select(
        F.explode(F.array(F.lit(0), F.lit(1))).alias("more"), F.col("id"),
    ).select(
        (F.col("id") * 2 + F.col("more")).alias("node"),
        F.transform(F.sequence(F.lit(1), F.lit(4) + F.col("more")), lambda i: F.concat_ws("w", "id", i)).alias("s"),
    )
    found = answer_pairs(sets)
    assert found.where((F.col("b") == F.col("a") + 1) & (F.col("jaccard") == 0.8)).count() == found.count() == n


def test_weighted_pagerank_matches_power_iteration(spark):
    seqs = [["a", "b", "c", "a"], ["b", "c"], ["d"], ["a", "a", "e"]]
    kept = spark.createDataFrame([("human", s) for s in seqs], "corpus string, kept array<string>")
    nodes = kept.select("corpus", F.explode("kept").alias("word")).distinct()
    got = {r.word: r.score for r in weighted_pagerank(spark, nodes, cooccurrence_edges(kept)).collect()}
    vocab = sorted(got)
    idx = {w: i for i, w in enumerate(vocab)}
    n = len(vocab)
    w = np.zeros((n, n))
    for s in seqs:
        for x, y in zip(s, s[1:]):
            if x != y:
                w[idx[x], idx[y]] += 1
                w[idx[y], idx[x]] += 1
    out = w.sum(1)
    s = np.full(n, 1 / n)
    for _ in range(2000):
        s = 0.15 / n + 0.85 * ((s / np.where(out == 0, 1, out)) @ w + s[out == 0].sum() / n)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[v] - s[idx[v]]) < 1e-8 for v in vocab)


def test_sets_that_only_share_common_words_are_no_candidates(spark):
    """Made-up sets from few words, so that every word is in many of them: only similar ones are to be joined."""
    rng = np.random.default_rng(5)
    rows = [(i, sorted({f"w{w}" for w in rng.integers(0, 300, 12 + i % 30)})) for i in range(3_000)]
    rows += [(3_000 + i, sorted({*s, "extra"})) for i, s in rows[:50]]
    sets = spark.createDataFrame(rows, "node long, s array<string>").cache()
    words = [set(s) for _, s in rows]
    similar = {(a, b) for a in range(len(rows)) for b in range(a + 1, len(rows)) if 5 * len(words[a] & words[b]) >= 4 * len(words[a] | words[b])}
    for group_rows in (20_000, 50):
        found = {(r.a, r.b) for r in candidate_pairs(sets, group_rows).collect()}
        assert similar <= found and len(found) < 2 * len(similar)


def test_words_are_exchanged_as_numbers_that_may_collide(spark, monkeypatch):
    """Made-up sets that differ in one word; with one bit of hash, most words share their number with others."""
    monkeypatch.setattr(similarity, "HASH_BITS", 1)
    rng = np.random.default_rng(7)
    rows = [(2 * i, sorted({f"w{w}" for w in rng.integers(0, 5_000, 20)})) for i in range(500)]
    rows += [(node + 1, [*s, "x"]) for node, s in rows]
    sets = spark.createDataFrame(rows, "node long, s array<string>")
    assert similarity.rare_words(sets).schema["s"].dataType.simpleString() == "array<bigint>"
    found = {(r.a, r.b) for r in answer_pairs(sets).collect()}
    assert found == {(2 * i, 2 * i + 1) for i in range(500)}
