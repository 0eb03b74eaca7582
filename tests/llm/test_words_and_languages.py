"""Spelling variants, languages and periodic runs against plain-Python versions, on rows made up for the tests."""

import random
import re

import numpy as np
import pytest

from vocabgap.llm import language, periodic_runs, spelling

RUNS = re.compile("[A-Za-zÀ-ÿ]+")
CLASHING = "doc_id long, text string, lang string, lang_pred int, score string, runs string, word string, n string, starts int"


def table(spark, texts, langs=None):
    """Documents with extra columns whose names the operators use themselves."""
    rows = [(i, text, langs[i] if langs else None, 1, "x", None, "y", None, 2) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, CLASHING).repartition(3)


# Periodic runs


def all_runs(words, least):
    """Every run by trying every period at every place."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            if at > start and at - start >= period and at + period - start >= least:
                found.setdefault((start, at + period), period)
            at += 1
    return sorted((start, period, end - start) for (start, end), period in found.items())


def made_up_words(rng):
    words = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randrange(1, 80))]
    if rng.random() < 0.5:
        words = (words[: rng.randrange(1, 20)] * 30)[: rng.randrange(1, 80)]
        words[rng.randrange(len(words))] = 5
    return words


@pytest.mark.parametrize("least", [1, 12])
def test_runs_of_words_equal_trying_every_period(least):
    rng = random.Random(least)
    for _ in range(1500):
        words = made_up_words(rng)
        start, length, period = periodic_runs.word_runs(np.array(words), least)
        assert list(zip(start.tolist(), period.tolist(), length.tolist())) == all_runs(words, least), words


def test_runs_stay_within_their_text_and_are_cut_to_one_period(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 100)
    rng = random.Random(3)
    texts = [None, "", " \n\t", "one", "a b " * 6, "a b " * 6, "a b " * 5000, "x" * 10_000]
    texts += [" ".join("abcdef"[w] for w in made_up_words(rng)) for _ in range(60)]
    rows = {r["doc_id"]: r for r in periodic_runs.periodic_runs(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        row = rows[doc_id]
        runs = list(zip(row["starts"], row["periods"], row["lengths"]))
        if len(words) < 1000:
            assert runs == all_runs(words, 12)
        repeated = {i for start, period, length in runs for i in range(start + period, start + length)}
        assert row["n_words"] == len(words)
        assert row["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in repeated)
    assert rows[6]["collapsed"] == "a b" and rows[4]["collapsed"] == "a b"


def test_periodic_runs_of_an_empty_table(spark):
    assert periodic_runs.periodic_runs(table(spark, [])).collect() == []


# Spelling variants


def one_letter_apart(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    longer, shorter = sorted((a, b), key=len, reverse=True)
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def variants_by_comparing_all(uses):
    near = {a: [b for b in uses if one_letter_apart(a, b)] for a in uses}
    best = {a: min(found, key=lambda b: (-uses[b], b)) for a, found in near.items() if found}
    forms = {a: b for a, b in best.items() if uses[b] >= 10 * uses[a]}
    rows = set()
    for word, n in uses.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.add((word, form, root, n, len(near[word]), uses.get(form)))
    return rows


def test_variants_equal_comparing_all_words(spark):
    rng = random.Random(5)
    words = {"".join(rng.choice("aabéÿ") for _ in range(rng.randrange(1, 7))) for _ in range(400)} | {"", "a", "aaaaaaa"}
    uses = {word: rng.choice([1, 2, 9, 10, 99, 100, 1000, 12_000]) for word in words}
    given = spark.createDataFrame([(w, n, "x") for w, n in uses.items()] + [(None, 3, "x"), ("b" * 9, None, "x")], "word string, n int, root string")
    found = spelling.spelling_variants(given.repartition(5)).collect()
    assert {tuple(r) for r in found} == variants_by_comparing_all(uses) and len(found) == len(uses)


def test_word_uses_lower_only_plain_letters(spark, monkeypatch):
    monkeypatch.setattr(spelling, "WORDS_AT_ONCE", 2)
    texts = [None, "", "12 -", "ÉCOLIERS Écoliers écoliers", "Letters,lettersāLETTERS", "shorts shorts", "onlyonce", "eastern×eastern " * 2, "\U0001d41alphabet alphabet"]
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for text in texts for w in RUNS.findall(text or "")]
    expected = {w: words.count(w) for w in words if len(w) >= 7 and words.count(w) >= 2}
    assert {r["word"]: r["n"] for r in spelling.word_uses(table(spark, texts)).collect()} == expected
    assert expected["Écoliers"] == 2


def test_spelling_variants_of_an_empty_table(spark):
    assert spelling.spelling_variants(spelling.word_uses(table(spark, []))).collect() == []


# Languages


def made_up_language(rng, syllables, words):
    return " ".join("".join(rng.choice(syllables) for _ in range(rng.randrange(1, 4))) for _ in range(words)).capitalize()


def made_up_corpus(count, words):
    rng = random.Random(words)
    kinds = {"aa": ["ka", "to", "ri", "mo"], "bb": ["sch", "ung", "ei", "ter"], "cc": ["да", "не", "ро", "ти"]}
    langs = [rng.choice(list(kinds)) for _ in range(count)]
    return [made_up_language(rng, kinds[lang], words) for lang in langs], langs


def test_held_out_texts_get_their_language(spark):
    texts, langs = made_up_corpus(300, 12)
    odd = [None, "", "12 + 3", "中", "\U00010400\U00010401"]
    labelled = table(spark, texts + odd + ["no label"], langs + ["aa"] * len(odd) + [None])
    new, truth = made_up_corpus(200, 7)
    rows = {r["doc_id"]: r for r in language.identify(table(spark, new + odd), labelled).collect()}
    assert len(rows) == len(new) + len(odd) and all(0 <= r["score"] <= 1 for r in rows.values())
    assert sum(rows[i]["lang_pred"] == lang for i, lang in enumerate(truth)) / len(truth) > 0.98
    assert [rows[len(new) + i]["lang_pred"] == "und" for i in range(len(odd))] == [True, True, True, False, False]


def test_probabilities_equal_a_plain_naive_bayes(spark, monkeypatch):
    monkeypatch.setattr(language, "CHARACTERS_AT_ONCE", 64)
    texts, langs = made_up_corpus(60, 5)
    names, matrix = language.train(table(spark, texts, langs))
    assert names == sorted(set(langs))
    grams = {}
    for text, lang in zip(texts, langs):
        padded = "".join(c.lower() if c.isalpha() else " " for c in text) + "  "
        for n in (1, 2, 3):
            for at in range(len(text)):
                gram = padded[at : at + n]
                if gram.strip():
                    grams.setdefault(lang, {}).setdefault(gram, 0)
                    grams[lang][gram] += 1
    for i, lang in enumerate(names):
        total = sum(grams[lang].values())
        assert np.isclose(np.exp(matrix[i, 1:-1]).sum(), 1) and np.isclose(np.exp(matrix[i, 0]), langs.count(lang) / len(langs))
        counts = np.exp(matrix[i, 1:-1]) * (total + language.SMOOTHING * language.BUCKETS) - language.SMOOTHING
        assert np.isclose(counts.sum(), total) and np.isclose(counts.max(), max(grams[lang].values()), atol=2)


def test_languages_without_labels_or_texts(spark):
    nothing = table(spark, [])
    assert language.identify(nothing, nothing).collect() == []
    rows = language.identify(table(spark, ["some text"]), nothing).collect()
    assert [(r["lang_pred"], r["score"]) for r in rows] == [("und", 0.0)]


# Columns named like those that operators add


def test_other_columns_pass_through_unchanged(spark, scratch):
    from pyspark.sql import functions as F

    from vocabgap.llm import quality, sharding, suffix_dedup

    passage = " ".join(f"word{i}" for i in range(40))
    names = "doc_id long, text string, kept int, starts int, ends int, row string, slot int, shard int, _unfit int, _id int, old_shard int, lang string"
    rows = [(i, f"start {i} {passage} end {i}", 1, 2, 3, "x", 5, 6, i % 2, 8, 9, "en") for i in range(12)]
    docs = spark.createDataFrame(rows, names)
    cut = suffix_dedup.texts_without_repeats(docs)
    assert cut.columns == docs.columns
    found = sorted(map(tuple, cut.collect()))
    assert [r[2:] for r in found] == [r[2:] for r in rows] and found[0][1] == rows[0][1] and len(found[5][1]) < 100
    placed = sharding.reshard(docs.select("doc_id", "text", (F.col("doc_id") % 2).cast("int").alias("stored_in")), "stored_in", 4)
    sharding.rewrite_shards(docs, placed, scratch + "/shards")
    assert spark.read.parquet(scratch + "/shards").where("slot = 5 and _id = 8").count() > 0
    labels = docs.select("doc_id", "_unfit")
    assert quality.judge(docs, labels, F.col("_unfit") == 1, ["lang"]).count() == len(rows)


# Pages that never end a tag


@pytest.mark.parametrize("page", ["<a " * 300_000, '<a "' * 250_000 + '"', "<!x " * 200_000, "<div>" * 100_000 + "</p>" * 100_000, "<p>same</p>" * 40_000])
def test_odd_pages_take_seconds(page):
    import time

    from vocabgap.llm import html_text

    start = time.monotonic()
    lines = html_text.page_lines(page)
    html_text.without_template(lines, lines)
    assert time.monotonic() - start < 10


def test_shared_lines_are_a_longest_common_sequence():
    from vocabgap.llm import html_text

    rng = random.Random(8)
    for _ in range(300):
        a, b = rng.sample("abcdefghij", 7), rng.sample("abcdefghij", 7)
        longest = [[0] * 8 for _ in range(8)]
        for i in range(7):
            for j in range(7):
                longest[i + 1][j + 1] = longest[i][j] + 1 if a[i] == b[j] else max(longest[i][j + 1], longest[i + 1][j])
        shared = sorted(html_text.shared_lines(a, b))
        at = [b.index(a[i]) for i in shared]
        assert len(shared) == longest[7][7] and at == sorted(at)
    assert html_text.shared_lines(["x"] * 3, ["x"] * 2) == {0, 1} and html_text.shared_lines([], ["x"]) == set()
