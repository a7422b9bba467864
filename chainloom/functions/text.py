"""Tokenizer and sequence column functions.

Everything here returns a ``Column`` built from JVM-side functions
(``regexp_extract_all``, higher-order array functions), so tokenizing stays in
the executors and never round-trips through Python.

Two token profiles are offered:

``lossless``
    Every word, abbreviation, number, handle, punctuation run and symbol run,
    with white space dropped.
``compat``
    The tokens a byte-at-a-time loader stores when it ends each token by
    consuming the character that follows it: a full stop after a word, or the
    first letter after a bracket, is lost.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END = "<END>"
BEG = "<BEG>"

# Character classes of the token grammar, in Java regular-expression syntax.
ASCII_LETTER = "[A-Za-z]"
NON_ASCII = r"[^\x00-\x7F]"
LETTER = r"[A-Za-z\x{80}-\x{10FFFF}]"
ALNUM = r"[0-9A-Za-z\x{80}-\x{10FFFF}]"
HANDLE_CHAR = r"[0-9A-Za-z_$\x{80}-\x{10FFFF}]"
SYMBOL = r"[\x01-\x08\x0B\x0E-\x1F#$%&*+\-/<=>\\^_`|~\x7F]"

# A number continues through a dot or comma before a digit, a sign, or a
# single letter followed by a digit.
NUMBER_TAIL = (
    ALNUM + "*+(?:[.,](?:[0-9+\\-]|" + ASCII_LETTER + "[0-9])" + ALNUM + "*+)*+"
)

# One token: the alternatives are tried in this order at each position.
TOKEN_PATTERN = "".join(
    [
        # word, versioned word (file.v2) or abbreviation (U.S.A.)
        LETTER + ALNUM + "*+(?:"
        + "\\." + ASCII_LETTER + "[0-9]" + NUMBER_TAIL
        + "|(?:\\." + ASCII_LETTER + "){2,}\\z"
        + "|(?:\\." + ASCII_LETTER + ")+(?=\\.(?:" + ASCII_LETTER + LETTER + "|" + NON_ASCII + "))"
        + "|(?:\\." + ASCII_LETTER + ")+\\."
        + ")?",
        # number
        "|[0-9]" + NUMBER_TAIL,
        # handle or hashtag
        "|[#@]" + LETTER + HANDLE_CHAR + "*+",
        # punctuation turning into a symbol run at @ or #
        "|[.,?!]?[#@]" + SYMBOL + "*+",
        # punctuation run
        "|[.,?!]++",
        # single quote, colon, semicolon or bracket
        "|['\":;(){}\\[\\]]",
        # symbol run, never starting with a backspace
        "|(?!\\x08)" + SYMBOL + "++",
    ]
)

# The compat scanner: a plain white-space run is skipped; otherwise group 1 is
# a white-space run holding a form feed or backspace, or a token, and the one
# character after it is consumed.
COMPAT_PATTERN = (
    r"[ \t\n\r]++(?![\f\x08])|([ \t\n\r\f\x08]++|" + TOKEN_PATTERN + r")(?s:.)?"
)

PROFILES = ("lossless", "compat")


def lossless_tokens(text: Column) -> Column:
    """Tokens of ``text`` with white space dropped; ``[]`` for an empty text."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def compat_tokens(text: Column) -> Column:
    """Tokens as stored by a loader that consumes the character after each token."""
    return F.array_remove(F.regexp_extract_all(text, F.lit(COMPAT_PATTERN), 1), "")


def tokens(text: Column, profile: str = "lossless") -> Column:
    """Tokens of ``text`` under ``profile`` (``lossless`` or ``compat``)."""
    if profile == "lossless":
        return lossless_tokens(text)
    if profile == "compat":
        return compat_tokens(text)
    raise ValueError(f"unknown token profile {profile!r}; expected one of {PROFILES}")


def cap_tokens(token_array: Column, max_len: int = 255, consume_next: bool = False) -> Column:
    """Cut every token longer than ``max_len`` characters into consecutive pieces.

    With ``consume_next`` the character after each full-length piece is lost,
    as in the compat profile.
    """
    if max_len < 1:
        raise ValueError("max_len must be at least 1")
    if consume_next:
        pattern, group = f"(?s)(.{{1,{max_len}}}).?", 1
    else:
        pattern, group = f"(?s).{{1,{max_len}}}", 0
    return F.flatten(
        F.transform(
            token_array,
            lambda t: F.when(F.length(t) <= max_len, F.array(t)).otherwise(
                F.regexp_extract_all(t, F.lit(pattern), group)
            ),
        )
    )


def pad(token_array: Column) -> Column:
    """One ``<END>`` sentinel before and one after the tokens."""
    return F.concat(F.array(F.lit(END)), token_array, F.array(F.lit(END)))
