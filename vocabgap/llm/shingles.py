"""Word-shingle sets of texts and their minwise signatures, in numpy inside a task."""

from __future__ import annotations

import hashlib

import numpy as np

SHINGLE_WORDS = 5
SIGNATURE_TOKENS = 48

_random = np.random.default_rng(20240229)
_BYTE_VALUES = _random.integers(1, 2**63, 256, dtype=np.uint64)
_PLACES = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_TOKEN_FACTORS = _random.integers(1, 2**32, SIGNATURE_TOKENS, dtype=np.uint32) | np.uint32(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_SPACES = np.zeros(256, dtype=bool)
_SPACES[[32, *range(9, 14)]] = True


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def word_hashes(text: str | None) -> np.ndarray:
    """A 64-bit hash of each word of ``text``, with A-Z in lower case; words are split at ASCII white space."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass").lower(), dtype=np.uint8)
    if not len(data):
        return np.zeros(0, np.uint64)
    inside = ~_SPACES[data]
    steps = np.diff(np.concatenate(([False], inside, [False])).astype(np.int8))
    starts, ends = np.flatnonzero(steps == 1), np.flatnonzero(steps == -1)
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Each byte's value is weighted by its place in its word, and values are summed word by word.
    lengths = ends - starts
    places = np.arange(len(data)) - np.repeat(np.append(starts, len(data)), np.diff(np.concatenate(([0], starts[1:], [len(data), len(data)]))))
    weights = np.multiply.accumulate(np.full(int(max(lengths.max(), places.max()) + 1), _BASE, dtype=np.uint64))
    values = np.where(inside, _BYTE_VALUES[data] * weights[places], np.uint64(0))
    return _mixed(np.add.reduceat(values, starts) + lengths.astype(np.uint64))


def shingle_set(text: str | None) -> np.ndarray:
    """The distinct five-word shingles of ``text`` as sorted 64-bit hashes.

    A text of fewer words has one shingle, the whole sequence; a text without words has none.
    """
    words = word_hashes(text)
    if not len(words):
        return words
    size = min(SHINGLE_WORDS, len(words))
    count = len(words) - size + 1
    total = np.full(count, size, dtype=np.uint64)
    for i in range(size):
        total = _mixed(total + words[i : i + count] * _PLACES[i])
    return np.unique(total)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each of 48 hash functions, the least value over the set; two sets agree on a token as often as they overlap.

    Shingles are random numbers already, so a multiplication of their upper halves is enough to order them anew.
    """
    halves = (shingles >> np.uint64(32)).astype(np.uint32)
    return np.array([(halves * factor).min() for factor in _TOKEN_FACTORS], dtype="<u4")


def digest(shingles: np.ndarray) -> bytes:
    """128 bits that identify a shingle set."""
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the Jaccard similarity of two sorted sets is at least ``percent`` hundredths."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


def similar_places(asked: list[np.ndarray], held: list[np.ndarray], percent: int) -> list[np.ndarray]:
    """For each set in ``asked``, the places of the sets in ``held`` with a Jaccard similarity of at least ``percent`` hundredths."""
    sizes = np.array([len(s) for s in held])
    shingles, owners = np.concatenate(held), np.repeat(np.arange(len(held)), sizes)
    order = np.argsort(shingles, kind="stable")
    shingles, owners = shingles[order], owners[order]
    found = []
    for own in asked:
        starts = np.searchsorted(shingles, own, "left")
        counts = np.searchsorted(shingles, own, "right") - starts
        places = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        shared = np.bincount(owners[places], minlength=len(held))
        found.append(np.flatnonzero(100 * shared >= percent * (len(own) + sizes - shared)))
    return found
