"""Column functions for n-gram occurrences and their string keys.

An n-gram is keyed by its tokens joined with ``SEP`` (U+0000). No token can
contain that character: the tokenizer never matches it. String keys hash and
compare faster than ``array<string>`` keys in Spark's aggregation and join
operators, and the array form is rebuilt only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEP = "\u0000"
MAX_N = 4


def gram_key(gram: Column) -> Column:
    """The string key of an ``array<string>`` gram."""
    return F.array_join(gram, SEP)


def key_gram(key: Column) -> Column:
    """The ``array<string>`` gram of a string key."""
    return F.split(key, SEP, -1)


def key_length(key: Column) -> Column:
    """Number of tokens in a key."""
    return (F.length(key) - F.length(F.replace(key, F.lit(SEP), F.lit(""))) + 1).cast("int")


def key_last(key: Column) -> Column:
    """Last token of a key."""
    return F.substring_index(key, SEP, -1)


def key_first(key: Column) -> Column:
    """First token of a key."""
    return F.substring_index(key, SEP, 1)


def key_prefix(key: Column, n: Column) -> Column:
    """Key of the gram without its last token (empty string for a unigram)."""
    return F.call_function("substring_index", key, F.lit(SEP), (n - 1).cast("int"))


def reverse_key(key: Column) -> Column:
    """Key of the gram with its tokens in reverse order."""
    return gram_key(F.reverse(key_gram(key)))


def occurrences(seq: Column, max_n: int = MAX_N) -> Column:
    """Every n-gram occurrence of ``seq`` as ``array<struct<pos, n, key>>``.

    At each 1-based position ``pos`` the grams ``seq[pos-n+1 .. pos]`` for
    ``n = 1 .. min(pos, max_n)`` are emitted, so grams never cross records.
    A sequence of length ``L >= max_n`` yields ``max_n * L - max_n * (max_n - 1) / 2``
    occurrences.
    """
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(seq)),
            lambda i: F.transform(
                F.sequence(F.lit(1), F.least(i, F.lit(max_n))),
                lambda n: F.struct(
                    i.alias("pos"),
                    n.alias("n"),
                    F.array_join(F.slice(seq, i - n + 1, n), SEP).alias("key"),
                ),
            ),
        )
    )


def occurrence_keys(seq: Column, max_n: int = MAX_N) -> Column:
    """Keys of every n-gram occurrence of ``seq`` (see :func:`occurrences`)."""
    return F.flatten(
        F.transform(
            F.sequence(F.lit(1), F.size(seq)),
            lambda i: F.transform(
                F.sequence(F.lit(1), F.least(i, F.lit(max_n))),
                lambda n: F.array_join(F.slice(seq, i - n + 1, n), SEP),
            ),
        )
    )


def history_keys(seq: Column, max_context: int = MAX_N - 1) -> Column:
    """For positions ``i = 2 .. size(seq)``: ``struct<pos, token, h1, h2, h3>``.

    ``h_j`` is the key of the ``j`` tokens before position ``i`` (null when
    fewer than ``j`` precede it), so a scorer can look up the counts of each
    history and of the history extended by ``token``.
    """
    return F.transform(
        F.sequence(F.lit(2), F.greatest(F.size(seq), F.lit(2))),
        lambda i: F.struct(
            i.alias("pos"),
            F.element_at(seq, i).alias("token"),
            *[
                F.when(i - j >= 1, F.array_join(F.slice(seq, F.greatest(i - j, F.lit(1)), j), SEP)).alias(
                    f"h{j}"
                )
                for j in range(1, max_context + 1)
            ],
        ),
    )
