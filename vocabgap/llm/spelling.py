"""Groups of spelling variants: words one letter apart, found by permuterm rotations.

A word is closed by a terminator and written in all its rotations. Two words
that differ in one letter have a rotation each that ends at that letter, and what comes
before it is the same. If one word has a letter more, the rotation that ends at it
begins with a whole rotation of the other. So each rotation enters the sorted list
twice: whole, and without its last letter. Equal entries lie side by side, and
one pass over them finds every neighbour.

An entry without its last letter belongs to at most one word per letter, so the
groups of equal entries are bounded by the alphabet, however many words there are.
A pair of words meets in exactly one group, so counts need no removal of repeats.
"""

from __future__ import annotations

import itertools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vocabgap.operators.staging import written

# Shorter or rarer words are not compared.
LEAST_LENGTH = 7
LEAST_USES = 2

# A word is a variant of a neighbour that is at least so many times as frequent.
MORE_FREQUENT = 10

# Different words that a task counts before it passes the counts on.
WORDS_AT_ONCE = 500_000

TERMINATOR = "$"

# For each Latin-1 character: A to Z in lower case, other letters (from U+00C0 on) as they are, all else as a blank.
_LETTERS = bytes(
    code + 32 if 65 <= code <= 90 else code if 97 <= code <= 122 or code >= 0xC0 else 32 for code in range(256)
)


def letter_words(text: str | None) -> list[bytes]:
    """The runs of Latin letters (A to Z, U+00C0 to U+00FF) in ``text`` as Latin-1, with A to Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(_LETTERS).split()


def word_uses(docs: DataFrame) -> DataFrame:
    """``word`` and ``n``: how often each word of at least seven letters occurs in all texts, if it does at least twice.

    ``docs`` has ``text``. Null and empty texts have no words; repeated rows count again.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        uses: Counter[bytes] = Counter()
        for frame in batches:
            for text in frame["text"]:
                uses.update([word for word in letter_words(text) if len(word) >= LEAST_LENGTH])
                if len(uses) >= WORDS_AT_ONCE:
                    yield table(uses)
                    uses.clear()
        if uses:
            yield table(uses)

    def table(uses: Counter[bytes]) -> pd.DataFrame:
        return pd.DataFrame({"word": [word.decode("latin-1") for word in uses], "n": list(uses.values())})

    counted = docs.select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_USES)


def _entries(words: DataFrame) -> DataFrame:
    """``entry``, ``letter`` and ``less``: each rotation whole (without a letter), and cut before its last letter.

    ``less`` is the word's number of uses, negated. The word itself can be read from entry and letter.
    """
    length = F.length("word")
    rotation = lambda i: F.concat(F.substr("word", i + 1), F.lit(TERMINATOR), F.substr("word", F.lit(1), i))
    rotated = words.select(
        length.alias("length"), (-F.col("n")).alias("less"), F.explode(F.transform(F.sequence(F.lit(0), length), rotation)).alias("rotation")
    )
    last = F.substr("rotation", F.col("length") + 1)
    whole = F.struct(F.col("rotation").alias("entry"), F.lit("").alias("letter"))
    cut = F.struct(F.substr("rotation", F.lit(1), F.col("length")).alias("entry"), last.alias("letter"))
    return rotated.select("less", F.inline(F.when(last == TERMINATOR, F.array(whole)).otherwise(F.array(whole, cut))))


def _met(entries: list[str], letters: list[str], less: list[int]) -> Iterator[tuple[str, int, int, str]]:
    """For each word in a group of equal entries: how many neighbours it meets there, and the most frequent one.

    ``entries`` holds several groups, each in the order of uses and letters. Yields word, number, and the neighbour's ``less`` and name.
    """
    first = 0
    while first < len(entries):
        entry, end = entries[first], first + 1
        while end < len(entries) and entries[end] == entry:
            end += 1
        ends, begins = entry.split(TERMINATOR)
        cut = [(less[i], letters[i]) for i in range(first, end) if letters[i]]
        whole = [(less[i], begins + ends) for i in range(first, end) if not letters[i]]
        # A letter added to a row of equal letters counts as added at the row's beginning.
        added = [(n, begins + letter + ends) for n, letter in cut if entry[-1] != letter]
        if whole and added:
            yield whole[0][1], len(added), *added[0]
            for _, name in added:
                yield name, 1, *whole[0]
        if len(cut) > 1:
            named = [(n, begins + letter + ends) for n, letter in cut[:2]]
            for i, (_, letter) in enumerate(cut):
                yield begins + letter + ends, len(cut) - 1, *named[i == 0]
        first = end


def neighbours(words: DataFrame) -> DataFrame:
    """``word``, ``n_near`` (how many words are one letter apart) and ``best`` (the one with most uses), where there are any.

    ``best`` is a structure of ``less``, the negated number of uses, and ``name``.
    """

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = pd.DataFrame({"entry": [], "letter": [], "less": []}, dtype=object)
        for frame in itertools.chain(batches, [None]):
            if frame is None:
                frame, whole_groups = rest, len(rest)
            else:
                # The last group may go on in the next batch.
                frame = pd.concat([rest, frame], ignore_index=True) if len(rest) else frame
                entry = frame["entry"].to_numpy()
                whole_groups = int((entry != entry[-1]).sum()) if len(entry) else 0
                rest = frame.iloc[whole_groups:]
            entry = frame["entry"].to_numpy()[:whole_groups]
            equal = entry[1:] == entry[:-1]
            shared = np.flatnonzero(np.append(equal, False) | np.append(False, equal)) if whole_groups else []
            met = list(_met(*[frame[c].to_numpy()[shared].tolist() for c in ("entry", "letter", "less")])) if len(shared) else []
            if met:
                yield pd.DataFrame(met, columns=["word", "near", "less", "name"])

    entries = _entries(words).repartition("entry").sortWithinPartitions("entry", "less", "letter")
    met = entries.select("entry", "letter", "less").mapInPandas(scan, "word string, near long, less long, name string")
    return met.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct("less", "name")).alias("best"))


def spelling_variants(words: DataFrame, more_frequent: int = MORE_FREQUENT) -> DataFrame:
    """The form that each word is a variant of, and the root at which its forms end.

    ``words`` has distinct ``word`` (without ``$``) and ``n``, its number of uses; other columns are
    not passed on. Two words are near if they differ by one added, missing or replaced
    letter. Returns ``word``, ``form`` (its near word with most uses, ties by name, if it
    has at least ``more_frequent`` times the word's uses; else null), ``root`` (reached by
    following forms; the word itself without a form), ``n``, ``n_near`` and ``form_n``. Rows with a null
    are left out. An empty table gives no rows.
    """
    given = written(words.select("word", F.col("n").cast("long").alias("n")).where("word is not null and n is not null"), "word-uses")
    common = -F.col("best.less") >= more_frequent * F.col("n")
    variants = written(given.join(neighbours(given), "word", "left").select(
        "word", F.when(common, F.col("best.name")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    ), "spelling-variants")
    # Uses grow with every step, so chains are short; each pass doubles the steps taken.
    leads, moved = variants.where("form is not null").select("word", F.col("form").alias("root")), True
    while moved:
        onward = leads.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        passed = written(leads.join(onward, "root", "left").select("word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("_moved")), "word-roots")
        leads, moved = passed.select("word", "root"), not passed.where("_moved").isEmpty()
    return variants.join(leads, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
