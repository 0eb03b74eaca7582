"""Each corpus operator against a plain-Python statement of its result, on rows made up for the tests."""

import itertools
import os
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from vocabgap.llm import (
    divergence, edits, html_text, jobs, mixing, near_dup, packing, quality, sharding, simhash, suffix_dedup, suffixes, text_stats, url_filter,
)
from vocabgap.operators import staging

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size long, node string"


def made_up_texts(seed=1):
    """Random prose with exact and near copies, a shared passage, and odd texts."""
    rng = random.Random(seed)
    prose = lambda n: " ".join(rng.choice("ab cde fghi jklmn é opq rst uvw xyz the of and".split()) + rng.choice(["", "", ",", "x", str(rng.randrange(99))]) for _ in range(n))
    texts = [None, "", "   \n", "one", "One", "two three", "a" * 400, "😀" * 60, "\x00" * 150]
    base, passage = prose(120), prose(40)
    texts += [base, base, base.upper()] + [base.replace(" ", "  ", 2) + f" tail {i}" for i in range(6)]
    texts += [prose(30) + " " + passage + " " + prose(30) for _ in range(8)] + [prose(rng.randrange(1, 200)) for _ in range(25)]
    texts.append(prose(6000))
    return texts


@pytest.fixture(scope="module")
def rows():
    return [(10 * i, text, ["en", "de", None][i % 3], ["s", "t", None, "s"][i % 4], 1, 7, "x") for i, text in enumerate(made_up_texts())]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_is_an_exact_round_trip(docs, rows, nothing):
    from tokenizers import Tokenizer

    encode = Tokenizer.from_file(tokenizer()).encode
    pieces = packing.pack(docs, tokenizer(), length=256, open_sequences=4).collect()
    for doc_id, text, *_ in rows:
        own = sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(bytes(p["ids"]) for p in own), "<u4").tolist()
        assert ids == [*encode(text or "", add_special_tokens=False).ids, 2]
        assert [p["start"] for p in own] == list(itertools.accumulate([0, *[p["length"] for p in own[:-1]]]))
    lengths = []
    for _, group in itertools.groupby(sorted(pieces, key=lambda p: (p["sequence_id"], p["offset"])), key=lambda p: p["sequence_id"]):
        end = 0
        for p in group:
            assert p["offset"] == end
            end += p["length"]
        lengths.append(end)
    assert max(lengths) == 256 and sum(n < 256 for n in lengths) <= 1
    assert packing.pack(nothing, tokenizer()).count() == 0


def test_word_by_word_ids_equal_those_of_the_whole_text():
    """Texts made up for the test: every kind of white space and separator, and letters that normalise to letter and mark."""
    encoder = packing.WordTokenizer(tokenizer())
    between = [chr(c) for c in range(0x3001) if chr(c).isspace()] + ["\x00", "\x1b", "\u200b", "\ufeff"]
    texts = [f"one{c}two{c}{c} {c}." for c in between] + [f"{c}{mark} x{c}{mark}" for c in "\u095e\u0130\u00e9\u0661\u00b2a7" for mark in ".,"]
    for text, ids in zip(texts, encoder.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == [*encoder.tokenizer.encode(text, add_special_tokens=False).ids, 2], ascii(text)


def test_words_are_remembered_by_one_task_only():
    first = packing.WordTokenizer(tokenizer())
    assert len(list(first.encode(["some made up words"]))) == 1 and first.ids
    later = packing.WordTokenizer(tokenizer())
    assert later.tokenizer is first.tokenizer and not later.ids


def test_long_texts_reach_python_in_small_batches(spark):
    def count(batches):
        for frame in batches:
            yield pd.DataFrame({"bytes": [frame["text"].str.len().sum()]})

    texts = spark.range(3000, numPartitions=1).select(F.repeat(F.lit("made up "), 1000).alias("text"))
    before = spark.conf.get(staging.BATCH_SETTING)
    sizes = [r["bytes"] for r in staging.written(texts.mapInPandas(count, "bytes long"), "sizes").collect()]
    assert sum(sizes) == 3000 * 8000 and max(sizes) <= 1.1 * staging.BATCH_BYTES
    assert spark.conf.get(staging.BATCH_SETTING) == before


def test_transfers_move_the_fewest_bytes():
    for sizes, capacities in [([10, 0, 5], [5, 5, 5]), ([7, 7], [5, 5, 4]), ([3, 3, 3], [9]), ([0, 0], [0, 0])]:
        flow = sharding.cheapest_transfers(sizes, capacities)
        assert [sum(n for (i, _), n in flow.items() if i == k) for k in range(len(sizes))] == sizes
        assert all(sum(n for (_, j), n in flow.items() if j == k) <= c for k, c in enumerate(capacities))
        stay = sum(min(a, b) for a, b in zip(sizes, capacities))
        assert sum(n for (i, j), n in flow.items() if i != j) == sum(sizes) - stay
    with pytest.raises(ValueError):
        sharding.cheapest_transfers([5], [4])


def test_resharding_balances_bytes_and_rewrites_only_changed_shards(spark, scratch, nothing):
    rng = random.Random(3)
    made = [(i, "x" * rng.randrange(50), 0 if i % 3 else i % 5) for i in range(3000)]
    docs = spark.createDataFrame(made, "doc_id long, text string, old int")
    placed = sharding.reshard(docs, "old", 5)
    found = placed.toPandas()
    assert sorted(found.doc_id) == list(range(3000))
    totals = found.groupby("shard")["size"].sum()
    assert len(totals) == 5 and totals.max() - totals.min() <= 100
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard").slot)
    path = os.path.join(scratch, "shards")
    changed = sharding.rewrite_shards(docs, placed, path)
    written = spark.read.parquet(path).select("doc_id", "shard").toPandas().set_index("doc_id").shard
    want = found[found.shard.isin(changed)].set_index("doc_id").shard
    assert written.sort_index().tolist() == want.sort_index().tolist()
    assert sharding.reshard(nothing.withColumn("old", F.lit(0)), "old", 4).count() == 0


def test_balanced_shards_lists_documents_as_written(spark, scratch, monkeypatch):
    rows = [(i, None if i == 7 else f"text {i} é" * (i % 9), "abc"[i % 3]) for i in range(400)]
    rows += [(500, "twice", "a"), (500, "twice", "a"), (500, "again", "b")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(f"{scratch}/documents.parquet")
    paths = []
    rewrite = sharding.rewrite_shards
    monkeypatch.setattr(sharding, "rewrite_shards", lambda docs, placed, path, key: paths.append(path) or rewrite(docs, placed, path, key))
    found = jobs.balanced_shards(spark, scratch).toPandas()
    texts = [(i, (text or "").encode()) for i, text, _ in rows]
    assert sorted(zip(found["doc_id"], found["size"], found["text_crc32"])) == sorted((i, len(t) + 1, zlib.crc32(t)) for i, t in texts)
    assert all(sorted(g) == list(range(len(g))) for _, g in found.groupby("shard").slot)
    stored = spark.read.parquet(*paths).toPandas()
    crc = stored["text"].map(lambda text: zlib.crc32((text or "").encode()))
    in_changed = found[found["shard"].isin(stored["shard"])]
    assert len(stored) and sorted(zip(stored["shard"], crc)) == sorted(zip(in_changed["shard"], in_changed["text_crc32"]))
    assert (found["shard"] != found["old_shard"]).sum() <= len(stored)


def test_url_rules(spark):
    rules = [("allow", "org/"), ("block", "a.org/es/"), ("allow", "a.org/es/ok"), ("block", "com/1")]
    urls = [None, "", "a.org/es/", "http://A.org/es/x", "http://b.a.org/es/ok?q", "http://xa.org/es/", "http://a.org", "http://a.org?x/es/",
            "https://c.com/12#a", "https://c.com/21", "x://y://a.org/es/", "http://a.org/es/x", "http://org/", "ftp://com/1\n2"]
    got = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules).collect()
    for row in got:
        url = urls[row["page_id"]] or ""
        rest = url.split("://", 1)[1] if "://" in url else ""
        host = re.split(r"[/?#]", rest)[0]
        path = re.split(r"[?#]", rest[len(host):])[0]
        host = host.lower()
        fits = [(len(r), r, v) for v, r in rules if ("." + host).endswith("." + r[: r.index("/")]) and path.startswith(r[r.index("/"):])]
        _, rule, verdict = max(fits, default=(0, None, "allow"))
        assert (row["host"], row["path"], row["rule"], row["verdict"]) == (host, path, rule, verdict)


def test_cascade_is_exact_for_its_universe(spark):
    keys = spark.range(20_000).select(F.concat(F.lit("k"), "id").alias("key"))
    listed = keys.where("key like '%7'")
    cascade = url_filter.BloomCascade.build(listed, keys, bits_per_key=4)
    assert len(cascade.levels) > 2
    member = cascade.members(spark, F.array("key"))[0]
    assert keys.where(member != F.col("key").like("%7")).count() == 0


def test_mixture_meets_its_targets(docs, rows, nothing):
    weights = F.element_at(F.array(F.lit(3), F.lit(1), F.lit(2)), (F.col("source_rank") % 3 + 1).cast("int"))
    found = mixing.queue(docs, weights).toPandas()
    sizes = {r[0]: len(WORDS.findall(r[1] or "")) for r in rows}
    assert dict(zip(found.doc_id, found["size"])) == sizes
    assert (found.taken <= 2 * found["size"]).all()
    source = found.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert (abs(source.taken - source.target) <= 1).all() and (source.target <= 2 * source["size"]).all()
    assert abs(source.target.sum() - 1.5 * sum(sizes.values())) < 1e-6
    assert mixing.queue(docs, weights).toPandas().set_index("doc_id").taken.to_dict() == found.set_index("doc_id").taken.to_dict()
    mixed = mixing.mixture(docs, weights)
    assert mixed.columns == docs.columns and mixed.count() >= (found.taken > 0).sum()
    assert mixing.queue(nothing, weights).count() == 0


def test_quality_classifier_on_held_out_documents(spark):
    """Made-up clean and abusive texts; half of them carry labels."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(200)]
    made = [(i, " ".join(rng.choices(words, k=60) + (["insult"] if i % 4 == 0 else [])), f"s{i % 5}", "en") for i in range(400)]
    docs = spark.createDataFrame([*made, (900, None, None, None), (901, "", "s1", "en")], "doc_id long, text string, source string, lang string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 200)] + [(950, None)], "doc_id long, bad int")
    found = quality.judge(docs, labels, F.col("bad") == 1, ["source", "lang"]).toPandas().set_index("doc_id")
    held_out = found[(found.index >= 200) & (found.index < 400)]
    assert len(found) == 402 and (held_out.kept == (held_out.index % 4 != 0)).mean() > 0.95


def test_only_telling_features_are_fetched_for_fitting(spark, monkeypatch):
    """Made-up texts of which only one word goes with the label."""
    docs = spark.createDataFrame([(i, f"common {'insult' if i % 4 == 0 else 'word'} only{i}") for i in range(200)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, bad int")
    fetched = []
    monkeypatch.setattr(quality, "fit", lambda rows, unfit: fetched.extend(zip(rows, unfit)))
    quality.train(docs, labels, F.col("bad") == 1)
    number = lambda word: zlib.crc32(word.encode()) % quality.FEATURES
    assert len(fetched) == 200
    for found, bad in fetched:
        assert number("insult" if bad else "word") in found and number("common") not in found and len(found) < 4


def test_sparse_sites_shrink_towards_the_corpus(spark):
    scores = [("big", "a", 0.9)] * 200 + [("fair", "a", 0.1)] * 200 + [("tiny", "a", 0.9)]
    rates = {r["site"]: r["rate"] for r in quality.shrunken_rates(spark.createDataFrame(scores, "site string, part string, p_text double"), ["site", "part"]).collect()}
    assert rates["fair"] < rates["tiny"] < rates["big"]


def brute_groups(rows):
    sets = {}
    for doc_id, text, *_ in rows:
        words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = set(zip(*[words[i:] for i in range(5)])) if len(words) >= 5 else {tuple(words)} - {()}
    group = {d: d for d in sets}
    for a, b in itertools.combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 75 * len(sets[a] | sets[b]) and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(s), group[d], group[d] == d) for d, s in sets.items()}


def test_near_duplicates_equal_brute_force(docs, rows, nothing, monkeypatch):
    monkeypatch.setattr(near_dup, "LEAF_DOCUMENTS", 3)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_dup.near_duplicates(docs).collect()}
    assert found == brute_groups(rows)
    assert near_dup.near_duplicates(nothing).count() == 0


def brute_removal(rows):
    seen, result = set(), {}
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data, covered = (text or "").encode(), set()
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                covered.update(range(i, i + 100))
            seen.add(data[i : i + 100])
        result[doc_id] = bytes(b for i, b in enumerate(data) if i not in covered)
    return result


@pytest.mark.parametrize("shard_runs", [4000, 1])
def test_repeated_passages_equal_brute_force(docs, rows, nothing, shard_runs, monkeypatch):
    """Also with every run of an anchor in a shard of its own, so that all matches are found across shards."""
    spans = suffix_dedup.repeated_spans
    monkeypatch.setattr(suffix_dedup, "repeated_spans", lambda d: spans(d, shard_runs))
    assert {r["doc_id"]: bytes(r["kept"]) for r in suffix_dedup.without_repeats(docs).collect()} == brute_removal(rows)
    assert suffix_dedup.without_repeats(nothing).count() == 0


def test_suffix_groups_hold_equal_passages():
    text = b"abcab" * 60 + bytes(range(200)) + b"abcab" * 50
    rank = suffixes.equal_passages(text)
    same = {}
    for i in range(len(text) - 99):
        same.setdefault(text[i : i + 100], set()).add(int(rank[i]))
    assert all(len(r) == 1 for r in same.values()) and len({min(r) for r in same.values()}) == len(same)


def test_quality_measures_equal_plain_counts(docs, rows, nothing):
    for row in divergence.measure(docs).collect():
        text = next(r[1] for r in rows if r[0] == row["doc_id"]) or ""
        words = WORDS.findall(text)
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)} if len(words) < 1000 else None
        lines = [line for line in text.split("\n") if WORDS.search(line)]
        assert row["n_words"] == len(words) and row["word_chars"] == sum(map(len, words))
        assert row["n_symbols"] == len(re.findall(r"[#*$%&|<>]", text)) and row["n_dup_lines"] == len(lines) - len(set(lines))
        assert repeated is None or row["n_repeat_words"] == len(repeated)
    assert divergence.measure(nothing).count() == 0
    assert text_stats.repeated_words("a b c d e a b c d e".split()) == 10
    assert divergence.jensen_shannon(np.array([1.0, 0]), np.array([0, 1.0])) == 1 and divergence.jensen_shannon(np.ones(3), np.ones(3)) == 0


def test_fingerprints_and_radius_search(spark, docs, rows):
    prints = simhash.fingerprints(docs, ["doc_id"], "text")
    by_text = {}
    for row in prints.collect():
        by_text.setdefault(next(r[1] for r in rows if r[0] == row["doc_id"]), set()).add(row["fingerprint"])
    assert all(len(p) == 1 for p in by_text.values()) and by_text[None] == by_text[""] == {0}
    rng = random.Random(2)
    values = [rng.getrandbits(64) - (1 << 63) for _ in range(60)]
    near = [v ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for v in values]
    table = spark.createDataFrame([(v,) for v in values + near + values[:5]] + [(None,)], "fingerprint long")
    found = {(r["query"], r["match"]) for r in simhash.within_radius(table, table, 3).collect()}
    everything = set(values + near)
    assert found == {(a, b) for a in everything for b in everything if bin((a ^ b) & (2**64 - 1)).count("1") <= 3}


def test_last_quarter_comes_from_the_next_document(docs, rows, monkeypatch):
    monkeypatch.setattr(edits, "ID_RANGE", 70)
    found = {r["doc_id"]: r["edited"] for r in edits.with_last_quarter_replaced(docs).collect()}
    for i, (doc_id, text, *_) in enumerate(rows):
        text, following = text or "", rows[(i + 1) % len(rows)][1] or ""
        n = len(text) // 4
        assert found[doc_id] == text[: len(text) - n] + following[:n]


def test_main_text_of_pages(spark):
    """Pages made up for the test: one with an article, two that share a template without one."""
    article = "<body><nav>Home</nav><article><h1>T &amp;  t</h1><p>One <b>t</b>wo<p>Three<div class='comments'>me</div></article><footer>f</footer>"
    plain = "<body><div>Site name</div><div>{}</div><form>Send</form><div>All rights</div>"
    pages = [(1, "http://a.x/1", article), (2, "http://b.x/1", plain.format("First")), (3, "http://b.x/2", plain.format("Second")),
             (4, None, None), (5, "http://b.y/", ""), (6, "http://b.z/", "<p>open &lt;tag<script>x</script> end")]
    found = {r["page_id"]: r["text"] for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert found == {1: "T & t\nOne two\nThree", 2: "First", 3: "Second", 4: "", 5: "", 6: "open <tag end"}


@pytest.mark.parametrize("wrapper", [
    "form id='page'", "div class='content has-sidebar'", "div class='no-sidebar'", "div class='share-enabled'", "div class='sidebar-layout'",
])
def test_wrapped_articles_are_main_text(wrapper):
    """Pages made up for the test: an article inside a form or an element named like a frame."""
    parts = "<nav><article>Menu</article></nav>{}<div id='comments'><article>Nice</article></div><aside><article>Ad</article></aside><footer>f</footer>"
    found = lambda body: html_text.without_template(html_text.page_lines(f"<body><{wrapper}>{parts.format(body)}</{wrapper.split()[0]}>"), None)
    assert found("<article><h1>Title</h1><div class='related'><article>More</article></div><p>Text</article>") == ["Title", "Text"]
    assert found("<main><p>Text</main>") == ["Text"]


def test_teasers_do_not_replace_the_main_text():
    """Pages made up for the test: articles in a section named like a frame, beside the content."""
    teaser = "<div class='related'><article>More</article></div>"
    lines = lambda body: html_text.without_template(html_text.page_lines(body), None)
    assert lines(f"<article>Text</article>{teaser}") == ["Text"]
    assert "Text" in lines(f"<div>Text</div>{teaser}")
