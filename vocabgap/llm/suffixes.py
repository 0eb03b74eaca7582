"""Byte-level work on one text or one shard of passages, in numpy: anchors, suffix ranks and spans."""

from __future__ import annotations

import numpy as np

# A repeated passage has at least this many bytes.
PASSAGE_BYTES = 100
GRAM_BYTES = 24
GRAMS = PASSAGE_BYTES - GRAM_BYTES + 1

_random = np.random.default_rng(19990401)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_ODD = _random.integers(1, 2**63, 5, dtype=np.uint64) | np.uint64(1)
_PAIR = _random.integers(1, 2**63, 2, dtype=np.uint64) | np.uint64(1)
_HIGH_HALF = np.uint64(0xFFFFFFFF00000000)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the 24 bytes that start at each place."""
    eight = _BYTE_VALUES[data]
    for i, step in enumerate((1, 2, 4)):
        eight = eight[:-step] * _ODD[i] + eight[step:]
    grams = (eight[:-16] * _ODD[3] + eight[8:-8]) * _ODD[4] + eight[16:]
    grams = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return grams ^ (grams >> np.uint64(32))


def passage_hashes(data: np.ndarray) -> np.ndarray:
    """Two hashes, as signed numbers, of the 100 bytes that start at each place."""
    found = []
    for factor in _PAIR:
        long, width = _BYTE_VALUES[data], 1
        while width < 64:
            long = (long[:-width] * factor) ^ (long[width:] + (long[width:] >> np.uint64(29)))
            width, factor = 2 * width, factor * factor + np.uint64(2)
        # The last 64 bytes overlap the first.
        mixed = (long[: len(data) - PASSAGE_BYTES + 1] * factor) ^ long[PASSAGE_BYTES - 64 :]
        found.append(((mixed ^ (mixed >> np.uint64(32))) * factor).view(np.int64))
    return np.stack(found)


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the anchors of ``text``, first and last starts of their runs, and the anchors' places.

    The anchor of a 100-byte string is its 24-byte gram of least hash, the first
    one among equals, so equal strings have equal anchors at the same place.
    Consecutive strings with the same anchor form a run.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    if len(data) < PASSAGE_BYTES:
        return (np.zeros(0, np.int64),) * 4
    hashes = _gram_hashes(data)
    least = (hashes & _HIGH_HALF) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while 2 * width <= GRAMS:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(least) - (GRAMS - width)], least[GRAMS - width :])
    at = (least & ~_HIGH_HALF).astype(np.int64)
    first = np.flatnonzero(np.diff(at, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    return hashes[at[first]].view(np.int64), first, last, at[first]


def equal_passages(text: bytes) -> np.ndarray:
    """For each place of ``text``, a number that is equal for places followed by the same 100 bytes.

    Places are sorted by their first 8 bytes and then refined by doubling as in
    Larsson and Sadakane's suffix sorting: a place's rank, and the rank of what
    follows the part already sorted, give its rank at twice the depth. Only groups
    that still hold several places are sorted again. The sorting ends at 100 bytes, so places of
    one final group are neighbours in the suffix array whose common prefix has at least that length.
    Places closer than 100 bytes to the end get distinct negative numbers.
    """
    places = len(text) - PASSAGE_BYTES + 1
    if places <= 0:
        return -1 - np.arange(len(text))
    padded = np.frombuffer(text + bytes(8), dtype=np.uint8)
    start = np.zeros(len(text), dtype=np.uint64)
    for i in range(8):
        start = (start << np.uint64(8)) | padded[i : i + len(text)]
    order = np.argsort(start, kind="stable")
    heads = np.flatnonzero(np.append(True, start[order][1:] != start[order][:-1]))
    rank = np.empty(len(text), dtype=np.int64)
    rank[order] = np.repeat(heads, np.diff(np.append(heads, len(text))))
    depth = 8
    while depth < PASSAGE_BYTES:
        step = min(depth, PASSAGE_BYTES - depth)
        sizes = np.bincount(rank, minlength=len(text))
        open_places = np.flatnonzero(sizes[rank] > 1)
        following = open_places + step
        beyond = np.where(following < len(text), rank[np.minimum(following, len(text) - 1)], -1)
        order = np.lexsort((beyond, rank[open_places]))
        group, follower = rank[open_places][order], beyond[order]
        new_group = np.append(True, group[1:] != group[:-1])
        new_head = new_group | np.append(True, follower[1:] != follower[:-1])
        index = np.arange(len(order))
        group_start = np.maximum.accumulate(np.where(new_group, index, 0))
        head = np.maximum.accumulate(np.where(new_head, index, 0))
        refined = rank.copy()
        refined[open_places[order]] = group + head - group_start
        rank, depth = refined, depth + step
    rank[places:] = -1 - np.arange(len(text) - places)
    return rank


def merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as sorted spans that do not touch."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    opens = np.append(True, starts[1:] > reach[:-1])
    return starts[opens], reach[np.append(np.flatnonzero(opens)[1:] - 1, len(starts) - 1)]
