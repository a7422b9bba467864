"""Token profiles: hand-traced cases, the length cap and a round-trip property."""

from __future__ import annotations

import string

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainloom.functions import text as T

# Input, lossless tokens, compat tokens; tokens separated by single spaces.
CASES = [
    ("Hello, world!", "Hello , world !", "Hello world"),
    ("don't stop", "don ' t stop", "don t stop"),
    ("(hello) x", "( hello ) x", "( ello x"),
    ("R.W.A", "R.W.A", "R.W.A"),
    ("R.W.A is", "R.W. A is", "R.W. is"),
    ("U.S.A. now", "U.S.A. now", "U.S.A. now"),
    ("e.g.this", "e.g . this", "e.g this"),
    ("a.b c", "a . b c", "a b c"),
    ("file.v2 ok", "file.v2 ok", "file.v2 ok"),
    ("v1.2", "v1 . 2", "v1 2"),
    ("7.431,25 8,- 2nd", "7.431,25 8,- 2nd", "7.431,25 8,- 2nd"),
    ("1.e5 1.ab", "1.e5 1 . ab", "1.e5 1 ab"),
    ("7e-0.4", "7e - 0.4", "7e 0.4"),
    ("-5", "- 5", "-"),
    ("@bob_1 #tag$ #123", "@bob_1 #tag$ # 123", "@bob_1 #tag$ # 23"),
    ("wait... what?!", "wait ... what ?!", "wait .. what !"),
    ("q @%*&$ r", "q @%*&$ r", "q @%*&$ r"),
    ("x .@bob", "x .@ bob", "x .@ ob"),
    ("http://ex.com/a", "http : // ex . com / a", "http // x com a"),
    ("me@ex.org", "me @ex . org", "me ex org"),
    ("snake_case", "snake _ case", "snake case"),
    ("één café", "één café", "één café"),
    ("a.b.é", "a.b . é", "a.b é"),
    ("a \fb", "a b", "a \f"),
    ("a  b", "a b", "a b"),
    ("<END>", "< END >", "< ND"),
    ("", "", ""),
]


def _split(expected: str) -> list[str]:
    return expected.split(" ") if expected else []


@pytest.fixture(scope="module")
def tokenized(spark):
    df = spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "i int, text string")
    rows = df.select("i", T.lossless_tokens(F.col("text")).alias("lo"), T.compat_tokens(F.col("text")).alias("co"))
    return {r["i"]: (r["lo"], r["co"]) for r in rows.collect()}


@pytest.mark.parametrize("i", range(len(CASES)), ids=[repr(c[0]) for c in CASES])
def test_hand_traced_cases(tokenized, i):
    text, lossless, compat = CASES[i]
    assert tokenized[i][0] == _split(lossless)
    assert tokenized[i][1] == _split(compat)


def test_length_cap(spark):
    word = "x" * 600
    df = spark.createDataFrame([(word,)], "text string")
    lossless = T.cap_tokens(T.lossless_tokens(F.col("text")), 255)
    compat = T.cap_tokens(T.compat_tokens(F.col("text")), 255, consume_next=True)
    row = df.select(lossless.alias("lo"), compat.alias("co")).first()
    assert [len(t) for t in row["lo"]] == [255, 255, 90]
    assert "".join(row["lo"]) == word
    assert [len(t) for t in row["co"]] == [255, 255, 88]


_ALPHABET = string.ascii_letters + string.digits + " .,;:!?'\"()[]{}@#$%&*+-/<=>_|~^`\\" + "éü€😀"


@settings(max_examples=60, deadline=None)
@given(st.lists(st.text(alphabet=_ALPHABET, max_size=40), min_size=1, max_size=20))
def test_lossless_tokens_keep_every_visible_character(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", T.lossless_tokens(F.col("text")).alias("tokens")).collect()
    for r in rows:
        assert "".join(r["tokens"]) == r["text"].replace(" ", "")
        assert all(t != "" for t in r["tokens"])
