"""Stretches of a text that repeat the same words over and over, found through a dictionary of basic factors.

The dictionary names, for each power of two, all stretches of that many words that
occur again in their text, so that equal stretches have equal names. A stretch
that repeats with a period between L and 2L words holds the same L words again
one period further on. The places where L words occur again within twice that
distance are therefore all periods there can be; they form an arithmetic
progression, of which only places that cannot be extended to the left are kept.
Each proposed period is then extended to the right by comparing names, the
longest first.

Texts are searched many at a time: names are given per text, so nothing matches
across texts, and numpy works on one long array.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

# A stretch counts from this many words on, if it also holds its period twice.
LEAST_WORDS = 12

# Texts are searched together until they have this many words.
WORDS_AT_ONCE = 200_000


def _repeated(keys: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names and places of the keys that occur twice or more, by name and then by place (``places`` ascend)."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    name = np.cumsum(np.append(True, ordered[1:] != ordered[:-1])) - 1
    again = np.bincount(name)[name] > 1
    return name[again], places[order[again]]


def _proposals(words: np.ndarray, name: np.ndarray, place: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and periods (``length`` to ``2 * length - 1``) at which a stretch may begin that repeats with the period."""
    before = np.append(-1, words[:-1])
    stride = 3 * len(words)
    spots = name * stride + place
    first, end = np.searchsorted(spots, spots + length), np.searchsorted(spots, spots + 2 * length)
    near = np.flatnonzero(end > first)
    begins = near[before[place[near]] != before[place[first[near]]]]
    # All later members of the progression follow the same word: the last one of its difference.
    more = near[end[near] > first[near] + 1]
    more = more[before[place[more]] != before[place[first[more] + 1]]]
    counts = end[more] - first[more] - 1
    source = np.repeat(more, counts)
    later = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts) + first[source] + 1
    start = place[np.concatenate((begins, source))]
    return start, place[np.concatenate((first[begins], later))] - start


def word_runs(words: np.ndarray, least: int = LEAST_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, lengths and periods of all runs in ``words`` (whole numbers from 0), by start and period.

    A run is a stretch of at least ``least`` words, and of at least two periods, in
    which words one period apart are equal; it cannot be extended, and no smaller period fits it.
    """
    if len(words) < 2:
        return (np.zeros(0, np.int64),) * 3
    levels, starts, periods, length = [], [], [], 1
    name, place = _repeated(words, np.arange(len(words)))
    while len(name):
        if 2 * length <= len(words):
            found = _proposals(words, name, place, length)
            starts.append(found[0])
            periods.append(found[1])
        names = np.full(len(words) + 1, -1, dtype=np.int32)
        names[place] = name
        levels.append((length, names))
        place = np.sort(place)
        place = place[place + length < len(words)]
        place = place[names[place + length] >= 0]
        name, place = _repeated(names[place].astype(np.int64) * len(words) + names[place + length], place) if len(place) else (place, place)
        length *= 2
    if not levels:
        return (np.zeros(0, np.int64),) * 3
    start, period = np.concatenate(starts), np.concatenate(periods)
    left, right = start.copy(), start + period
    for length, names in reversed(levels):
        equal = (names[left] == names[right]) & (names[left] >= 0)
        left += length * equal
        right += length * equal
    runs = np.flatnonzero((right - start >= 2 * period) & (right - start >= least))
    runs = runs[np.lexsort((period[runs], right[runs], start[runs]))]
    start, end, period = start[runs], right[runs], period[runs]
    # A stretch found with several periods has the smallest; the others are its multiples.
    own = np.append(True, (start[1:] != start[:-1]) | (end[1:] != end[:-1]))[: len(start)]
    start, end, period = start[own], end[own], period[own]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _searched(doc_ids: list[int], texts: list[list[bytes]]) -> pd.DataFrame:
    """Runs of several texts, given as their UTF-8 words, and what is left of each."""
    sizes = np.array([len(words) for words in texts])
    first = np.cumsum(sizes) - sizes
    # A word is named after its last place in its text.
    names = [np.fromiter(map(dict(zip(words, range(at, at + len(words)))).__getitem__, words), np.int64, len(words)) for at, words in zip(first.tolist(), texts)]
    start, length, period = word_runs(np.concatenate(names))
    edges = np.zeros(sizes.sum() + 1, dtype=np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    kept = np.cumsum(edges) == 0
    owner = np.searchsorted(first, start, side="right") - 1
    cuts = np.searchsorted(owner, np.arange(1, len(texts)))
    start = start - first[owner]
    left = []
    for at, words, runs in zip(first, texts, np.bincount(owner, minlength=len(texts))):
        left.append(b" ".join(words if not runs else [words[i] for i in np.flatnonzero(kept[at : at + len(words)])]).decode())
    return pd.DataFrame({
        "doc_id": doc_ids, "n_words": sizes, "starts": np.split(start, cuts), "lengths": np.split(length, cuts), "periods": np.split(period, cuts), "collapsed": left,
    })


def periodic_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut back to its first period.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are not passed on. Returns
    ``doc_id``, ``n_words``, ``starts``, ``lengths`` and ``periods`` (of the runs, by start and
    period, in words), and ``collapsed``: the remaining words joined by single
    spaces. Null, empty and blank texts have no words, no runs and an empty
    ``collapsed``. Rows that repeat a ``doc_id`` are searched each for itself. An
    empty table gives no rows.
    """

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in batches:
            ids, texts, waiting = [], [], 0
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids.append(doc_id)
                # Bytes are split at space, tab, newline, vertical tab, form feed and carriage return only.
                texts.append((text or "").encode().split())
                waiting += len(texts[-1])
                if waiting >= WORDS_AT_ONCE:
                    yield _searched(ids, texts)
                    ids, texts, waiting = [], [], 0
            if ids:
                yield _searched(ids, texts)

    longs = ", ".join(f"{name} array<long>" for name in ("starts", "lengths", "periods"))
    return docs.select("doc_id", "text").mapInPandas(search, f"doc_id long, n_words long, {longs}, collapsed string")
