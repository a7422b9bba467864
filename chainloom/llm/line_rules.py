"""Quality rules that judge lines first and documents by what is left.

Each line is held against rules for symbols, shouting, navigation and
boilerplate. Lines that fail go, and a document that loses too much of its text
goes with them, as does one that is short or repeats itself. Everything is
an expression on the row: no text is shuffled and no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: A document must keep this share of its words, in percent.
KEEP_PERCENT = 70
#: Notices that say nothing about the text they stand by; a line with one goes when it is short.
BOILERPLATE = (
    r"(?i)(all rights reserved|licensed under|released under the|terms of (use|service)|privacy policy"
    r"|cookie policy|we use cookies|enable javascript|subscribe to our|click here|sign up|log in)"
)
BOILERPLATE_WORDS = 20

SEPARATOR = r"(?<![^\s])[|»›•·>/](?![^\s])"


def line_fails(line: Column, words: Column) -> Column:
    """Whether a line of so many words breaks a rule.

    Symbols: over three for ten words. Shouting: over one run of exclamation
    marks for five words. Navigation: over one lone separator for five words.
    """
    symbols = F.length(line) - F.length(F.translate(line, SYMBOLS, ""))
    return (
        (10 * symbols > 3 * words)
        | (5 * F.regexp_count(line, F.lit("!{2,}")) > words)
        | (5 * F.regexp_count(line, F.lit(SEPARATOR)) > words)
        | ((words < BOILERPLATE_WORDS) & line.rlike(BOILERPLATE))
    )


def judge_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs``' ids with their measures, verdicts and cleaned texts.

    ``word_chars`` counts code points in words, ``n_symbols`` the characters
    of ``SYMBOLS``, ``n_dup_lines`` the lines with a word that equal an earlier
    one, and ``n_repeat_words`` the words inside a window of three words that
    occurs twice or more. ``base_failed`` marks texts of fewer than 50 words
    and those with more than half their words in repeated windows.
    ``words_left`` counts the words of the lines that pass the rules, which
    make up ``clean_text``; ``kept`` is true when the base rules hold and 70%
    of the words are left.

    Null is a text without words, and not kept; its clean text is null.
    Repeated rows give repeated results. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_raw"), F.coalesce(F.col(text_col), F.lit("")).alias("_text"))
    split = rows.select(
        "_id",
        "_raw",
        "_text",
        F.regexp_extract_all("_text", F.lit(f"({WORD})"), F.lit(1)).alias("_words"),
        F.expr("filter(split(_text, '\n'), l -> l rlike r'[^\\x20\\x09-\\x0D]')").alias("_lines"),
    )
    windows = split.withColumn("n_words", F.size("_words").cast("long")).withColumn(
        "_windows",
        F.expr(
            "if(n_words < 3, cast(array() as array<bigint>),"
            " transform(sequence(0, cast(n_words as int) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])))"
        ),
    )
    # Windows that occur twice stand side by side once sorted; their places, sorted again, give the words they cover.
    sorted_ = windows.withColumn(
        "_sorted",
        F.expr(
            "if(size(array_distinct(_windows)) = size(_windows), cast(array() as array<struct<h:bigint,i:int>>),"
            " array_sort(transform(_windows, (h, i) -> struct(h, i))))"
        ),
    )
    places = sorted_.withColumn(
        "_places",
        F.expr(
            "array_sort(transform(filter(_sorted, (x, k) -> x.h <=> get(_sorted, k - 1).h or x.h <=> get(_sorted, k + 1).h), x -> x.i))"
        ),
    )
    counted = F.transform("_lines", lambda x: F.struct(x.alias("l"), F.regexp_count(x, F.lit(WORD)).cast("long").alias("w")))
    passed = places.withColumn("_passed", F.filter(counted, lambda x: ~line_fails(x["l"], x["w"])))
    measured = passed.select(
        F.col("_id").alias(id_col),
        "n_words",
        F.length(F.translate("_text", " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
        (F.length("_text") - F.length(F.translate("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr("aggregate(_places, struct(-3 as p, 0L as n), (a, p) -> struct(p, a.n + least(3, p - a.p)), a -> a.n)").alias("n_repeat_words"),
        F.expr("aggregate(_passed, 0L, (a, x) -> a + x.w)").alias("words_left"),
        F.when(F.col("_raw").isNotNull(), F.array_join("_passed.l", "\n")).alias("clean_text"),
    )
    base = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return measured.withColumn("base_failed", base).withColumn(
        "kept", ~F.col("base_failed") & (100 * F.col("words_left") >= KEEP_PERCENT * F.col("n_words"))
    )
