"""Column expressions for cleaning and tokenising answer text.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation and never leaves the JVM.

The word rule used throughout the project:

1. lowercase the text with Unicode case mapping;
2. split it at the delimiters below;
3. each piece gives its first run of ASCII letters ``a-z``, or nothing.

So ``don't`` gives ``don``, ``well-known`` gives ``well``, ``3rd`` gives ``rd``,
``http://a.com/x`` gives ``http`` and ``más`` gives ``m``. Steps 2 and 3 fuse into
one regular expression: a run of letters, then the rest of its piece, which is
consumed so that the piece gives no second word.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters that separate pieces of text: space, double quote, comma, both
# parentheses, asterisk, tab, newline and carriage return.
TOKEN_DELIMITERS = ' ",()*\t\n\r'

# The same set written for a regular expression character class (Java and RE2).
_DELIMITER_CLASS = ' ",()*\\t\\n\\r'

# One match per piece that holds a letter: group 1 is the first a-z run, the
# tail consumes the remainder of the piece up to the next delimiter.
WORD_PATTERN = "([a-z]+)[^" + _DELIMITER_CLASS + "]*"

# Pattern that splits a lowercased text into raw pieces.
PIECE_SPLIT_PATTERN = "[" + _DELIMITER_CLASS + "]"

# Unicode White_Space (25 characters) plus the four separators U+001C..U+001F:
# exactly the characters Python's str.isspace accepts. Zero-width space is not
# whitespace.
WHITESPACE_CHARS = "".join(
    chr(c)
    for c in (
        0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x1C, 0x1D, 0x1E, 0x1F, 0x20, 0x85, 0xA0,
        0x1680, 0x2000, 0x2001, 0x2002, 0x2003, 0x2004, 0x2005, 0x2006, 0x2007,
        0x2008, 0x2009, 0x200A, 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)

# Epoch values at or above this are milliseconds, below it seconds.
MILLIS_THRESHOLD = 100_000_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(text: Column | str) -> Column:
    """array<string> of the words of ``text`` in order, with repeats.

    Null text gives null; text without words gives an empty array.
    """
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(WORD_PATTERN), 1)


def pieces(text: Column | str) -> Column:
    """array<string> of the non-empty pieces of lowercased ``text``."""
    return F.array_remove(F.split(F.lower(_col(text)), PIECE_SPLIT_PATTERN), "")


def first_letter_run(piece: Column | str) -> Column:
    """The first run of a-z in ``piece``; null when it has none."""
    return F.regexp_substr(_col(piece), F.lit("[a-z]+"))


def flatten_whitespace(text: Column | str) -> Column:
    """Replace every newline and tab with one space; runs are kept, CR stays."""
    return F.translate(_col(text), "\n\t", "  ")


def strip_whitespace(text: Column | str) -> Column:
    """Remove Unicode whitespace (see WHITESPACE_CHARS) from both ends."""
    return F.btrim(_col(text), F.lit(WHITESPACE_CHARS))


def clean_answer(text: Column | str) -> Column:
    """Answer as written to a corpus file: flattened, then stripped."""
    return strip_whitespace(flatten_whitespace(text))


def is_blank(text: Column | str) -> Column:
    """True for text made only of whitespace (the empty string included)."""
    return strip_whitespace(text) == F.lit("")


def first_field(line: Column | str, sep: str = "\t") -> Column:
    """Text before the first ``sep``, or the whole line when it has none."""
    return F.substring_index(_col(line), sep, 1)


def epoch_month(ts: Column | str) -> Column:
    """UTC calendar month ``yyyy-MM`` of an epoch value.

    Values of 10^11 or more are milliseconds, smaller ones seconds. The month is
    computed from the day number, so it does not depend on the session time zone.
    Values outside the years 1 to 9999, such as nanoseconds, have no month (null).
    """
    ts = _col(ts)
    seconds = F.when(ts >= F.lit(MILLIS_THRESHOLD), F.floor(ts / 1000)).otherwise(ts)
    day = F.floor(seconds / 86400)
    known = F.when(day.between(-719162, 2932896), day).try_cast("int")
    return F.date_format(F.date_from_unix_date(known), "yyyy-MM")
