"""Statistics of one text, computed in numpy inside a task: character classes, words, repetition."""

from __future__ import annotations

import re

import numpy as np

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 5

CLASSES = ["lower", "upper", "letter", "digit", "space", "symbol", "mark"]


def _class_of(code: int) -> int:
    """Index in ``CLASSES``: letters without case are ``letter``, all other characters ``mark``."""
    c = chr(code)
    if c.isspace():
        return 4
    if c.islower():
        return 0
    if c.isupper():
        return 1
    if c.isalpha():
        return 2
    if c.isdecimal():
        return 3
    return 5 if c in SYMBOLS else 6


# Classes of the basic multilingual plane; what lies beyond counts as marks.
_PLANE = np.array([_class_of(code) for code in range(0x10000)], dtype=np.uint8)
_ODD = np.array([2654435761, 2246822519, 3266489917, 668265263, 374761393], dtype=np.uint64)


def character_classes(text: str) -> np.ndarray:
    """How many characters of ``text`` fall in each class."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    return np.bincount(_PLANE[np.minimum(codes, 0xFFFF)], minlength=len(CLASSES))


def repeated_words(words: list[str]) -> int:
    """Words that lie in a window of five words which the text holds twice or more."""
    if len(words) <= REPEAT_WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), dtype=np.int64, count=len(words)).view(np.uint64)
    windows = len(words) - REPEAT_WINDOW + 1
    mixed = np.zeros(windows, dtype=np.uint64)
    for i, odd in enumerate(_ODD):
        mixed = (mixed ^ (hashes[i : i + windows] * odd)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    _, which, counts = np.unique(mixed, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(counts[which] > 1)
    if not len(starts):
        return 0
    edges = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + REPEAT_WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def duplicate_lines(text: str) -> int:
    """Lines with at least one word that equal an earlier line."""
    lines = [line for line in text.split("\n") if WORDS.search(line)]
    return len(lines) - len(set(lines))
