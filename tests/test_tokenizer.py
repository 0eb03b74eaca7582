"""The word rule on hand-picked cases, against a plain-Python statement of it."""

import re

import pytest

from vocabgap.functions.text import clean_answer, epoch_month, words

CASES = [
    ("Hello, WORLD!", ["hello", "world"]),
    ("don't I'm it's", ["don", "i", "it"]),
    ("well-known and/or end.Next", ["well", "and", "end"]),
    ("http://a.com/x", ["http"]),
    ("mp3 3rd 2024 ...", ["mp", "rd"]),
    ('f(x)*y "q",z', ["f", "x", "y", "q", "z"]),
    ("más él año información último", ["m", "l", "a", "informaci", "ltimo"]),
    ("one. \\nTwo \\n one.\\nThree", ["one", "ntwo", "n", "one"]),
    ("a\tb\nc\rd", ["a", "b", "c", "d"]),
    ("x\fy", ["x"]),
    ("", []),
    # Full Unicode lowercasing turns a dotted capital I into i + combining dot.
    ("İzmel", ["i"]),
    ("ＡＢＣ 漢字 a", ["a"]),
]


def python_words(text: str) -> list[str]:
    out = []
    for piece in re.split(r'[ ",()*\t\n\r]', text.lower()):
        m = re.search("[a-z]+", piece)
        if m:
            out.append(m.group(0))
    return out


@pytest.mark.parametrize("text,expected", CASES)
def test_python_statement_agrees(text, expected):
    assert python_words(text) == expected


def test_spark_words(spark):
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(CASES)], "i int, t string")
    got = {r.i: r.w for r in df.select("i", words("t").alias("w")).collect()}
    for i, (_, expected) in enumerate(CASES):
        assert got[i] == expected, CASES[i]


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "t string")
    assert df.select(words("t").alias("w")).first().w is None


def test_random_texts_match_python(spark):
    import random

    random.seed(3)
    alphabet = list("abcXYZ 019\"',()*-./\\\t\n\r\fñé漢") + ["İ", " ", "​"]
    texts = ["".join(random.choice(alphabet) for _ in range(random.randint(0, 30))) for _ in range(500)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.w for r in df.select("i", words("t").alias("w")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == python_words(t), repr(t)


def test_clean_answer(spark):
    # Made-up answers with every kind of edge whitespace.
    cases = [
        ("  see\thttp://x.org/cat\nwell-known \\n 42 ", "see http://x.org/cat well-known \\n 42"),
        (" \n\t ", ""),
        ("　x　", "x"),
        ("a\r\nb", "a\r b"),
        ("​x", "​x"),
        ("\x1cx\x1f", "x"),
    ]
    df = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "i int, t string")
    got = {r.i: r.c for r in df.select("i", clean_answer("t").alias("c")).collect()}
    for i, (t, expected) in enumerate(cases):
        assert got[i] == expected
        assert got[i] == t.replace("\n", " ").replace("\t", " ").strip()


def test_epoch_month(spark):
    df = spark.createDataFrame([(1700000000,), (1700000000000,), (None,), (0,), (-1,)], "ts bigint")
    got = [r.m for r in df.select(epoch_month("ts").alias("m")).collect()]
    assert got == ["2023-11", "2023-11", None, "1970-01", "1969-12"]
