"""N-gram occurrences and counts.

Plan shape: tokenizing, padding and expanding occurrences run in one narrow
stage. Counting is one hash aggregation on a string key, with partial
aggregation before the shuffle, which absorbs hot grams such as ``<END>``.
Reverse counts are not recomputed: padding is symmetric, so the reverse count
of ``g`` is the forward count of ``reverse(g)``, and they are a projection of
the forward counts.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chainloom.functions import grams as G
from chainloom.functions import text as T
from chainloom.operators.ids import bits_for, pack_order


def tokenize_records(
    records: DataFrame,
    text_col: str = "text",
    profile: str = "lossless",
    max_len: int | None = None,
    out_col: str = "tokens",
) -> DataFrame:
    """Add ``out_col``: the tokens of ``text_col`` (``[]`` for a null text)."""
    toks = T.tokens(F.coalesce(F.col(text_col), F.lit("")), profile)
    if max_len is not None:
        toks = T.cap_tokens(toks, max_len, consume_next=profile == "compat")
    return records.withColumn(out_col, toks)


def with_padded(df: DataFrame, tokens_col: str = "tokens", out_col: str = "padded") -> DataFrame:
    """Add ``out_col``: ``<END>``, the tokens, ``<END>``."""
    return df.withColumn(out_col, T.pad(F.col(tokens_col)))


def expand_ngrams(df: DataFrame, seq_col: str = "padded", max_n: int = G.MAX_N) -> DataFrame:
    """One row per occurrence: ``ord, pos, n, gram``."""
    return df.select("ord", F.inline(G.occurrences(F.col(seq_col), max_n))).select(
        "ord",
        F.col("pos").cast("int").alias("pos"),
        F.col("n").cast("int").alias("n"),
        G.key_gram(F.col("key")).alias("gram"),
    )


def forward_key_counts(df: DataFrame, seq_col: str = "padded", max_n: int = G.MAX_N) -> DataFrame:
    """``(key, n, cnt)``: occurrences of each distinct left-to-right gram."""
    return (
        df.select(F.explode(G.occurrence_keys(F.col(seq_col), max_n)).alias("key"))
        .groupBy("key")
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("n", G.key_length(F.col("key")))
    )


@dataclass(frozen=True)
class OrderBounds:
    """Ranges that decide whether first-seen keys pack into one long."""

    min_ord: int
    max_ord: int
    max_len: int

    def ord_bits(self) -> int:
        return bits_for(self.max_ord - self.min_ord)

    def pos_bits(self) -> int:
        return bits_for(self.max_len + 1)

    def gram_bits(self, max_n: int = G.MAX_N) -> list[int]:
        """Bits of the parts of a gram's first-seen key after the ord: direction, end position, length."""
        return [1, self.pos_bits(), bits_for(max_n)]


def order_bounds(df: DataFrame, seq_col: str = "padded", ord_col: str = "ord") -> OrderBounds:
    """The ord range and the longest sequence, from one small aggregation."""
    row = df.agg(
        F.min(ord_col).alias("lo"), F.max(ord_col).alias("hi"), F.max(F.size(seq_col)).alias("len")
    ).first()
    if row is None or row["lo"] is None:
        return OrderBounds(0, 0, 2)
    return OrderBounds(int(row["lo"]), int(row["hi"]), int(row["len"] or 2))


def first_seen(parts: list[tuple[Column, int]]) -> Column:
    """A sortable first-seen key: a packed long when it fits, else a struct."""
    if sum(bits for _, bits in parts) <= 63:
        return pack_order(parts)
    return F.struct(*[c.cast("long").alias(f"k{i}") for i, (c, _) in enumerate(parts)])


def absolute_first(first: Column, bounds: OrderBounds, bits: list[int]) -> Column:
    """A first-seen key as ``ord, rest``, comparable between sets of records with other bounds.

    ``bits`` are those of the parts after the ord, as given to :func:`first_seen`.
    """
    low = sum(bits)
    if bounds.ord_bits() + low <= 63:
        ord_, rest = F.shiftright(first, low), first.bitwiseAND(F.lit((1 << low) - 1))
    else:
        ord_, rest = first["k0"], pack_order([(first[f"k{i + 1}"], width) for i, width in enumerate(bits)])
    return F.struct((ord_ + F.lit(bounds.min_ord)).cast("long").alias("ord"), rest.cast("long").alias("rest"))


def forward_counts_first_seen(
    df: DataFrame,
    bounds: OrderBounds,
    seq_col: str = "padded",
    ord_col: str = "ord",
    max_n: int = G.MAX_N,
    by: Sequence[str] = (),
) -> DataFrame:
    """``(key, n, cnt, fwd_first, rev_first)`` over the sequences of ``df``, apart for each value of ``by``.

    ``fwd_first`` orders a gram's first occurrence as a node id would be
    given: by record, forward before reverse, end position, longer first.
    ``rev_first`` is the same for the mirrored reverse gram, whose end
    position in the reversed sequence is ``len - pos + n``.
    """
    ob, (_, pb, nb) = bounds.ord_bits(), bounds.gram_bits(max_n)
    occ = df.select(
        *by,
        (F.col(ord_col) - F.lit(bounds.min_ord)).alias("_o"),
        F.size(seq_col).alias("_len"),
        F.inline(G.occurrences(F.col(seq_col), max_n)),
    )
    longer_first = F.lit(max_n) - F.col("n")
    fwd = first_seen([(F.col("_o"), ob), (F.lit(0), 1), (F.col("pos"), pb), (longer_first, nb)])
    rev = first_seen(
        [(F.col("_o"), ob), (F.lit(1), 1), (F.col("_len") - F.col("pos") + F.col("n"), pb), (longer_first, nb)]
    )
    return (
        occ.groupBy(*by, "key")
        .agg(
            F.count(F.lit(1)).alias("cnt"),
            F.min(fwd).alias("fwd_first"),
            F.min(rev).alias("rev_first"),
        )
        .withColumn("n", G.key_length(F.col("key")))
    )


def mirror(counts: DataFrame, forward: bool = True, reverse: bool = True) -> DataFrame:
    """Forward key counts as ``(dir, key, n, cnt[, first])`` rows for the wanted directions.

    A reverse row lists the gram's tokens from the later to the earlier one.
    """
    has_first = "fwd_first" in counts.columns
    out = []
    if forward:
        cols = [F.lit(1).alias("dir"), "key", "n", "cnt"]
        if has_first:
            cols.append(F.col("fwd_first").alias("first"))
        out.append(counts.select(*cols))
    if reverse:
        cols = [F.lit(-1).alias("dir"), G.reverse_key(F.col("key")).alias("key"), "n", "cnt"]
        if has_first:
            cols.append(F.col("rev_first").alias("first"))
        out.append(counts.select(*cols))
    if not out:
        raise ValueError("at least one direction is needed")
    result = out[0]
    for part in out[1:]:
        result = result.unionByName(part)
    return result.withColumn("dir", F.col("dir").cast("int"))


def counts_as_grams(counts: DataFrame, reverse: bool = False) -> DataFrame:
    """``(n, gram, cnt)`` from forward key counts, optionally mirrored."""
    key = G.reverse_key(F.col("key")) if reverse else F.col("key")
    return counts.select(
        F.col("n").cast("int").alias("n"), G.key_gram(key).alias("gram"), F.col("cnt").cast("long").alias("cnt")
    )


def token_counters_from_forward(counts: DataFrame) -> DataFrame:
    """``(ttext, rcnt, ncnt)`` over both directions of a set of forward counts.

    A forward gram ends in its last token; its mirrored reverse gram ends in
    the forward gram's first token.
    """
    ends = counts.select(
        F.explode(F.array(G.key_last(F.col("key")), G.key_first(F.col("key")))).alias("ttext"), "cnt"
    )
    return ends.groupBy("ttext").agg(
        F.sum("cnt").cast("long").alias("rcnt"), F.count(F.lit(1)).cast("long").alias("ncnt")
    )


def token_counters_from_rows(rows: DataFrame) -> DataFrame:
    """``(ttext, rcnt, ncnt)`` from ``(dir, key, cnt)`` rows, each ending in its last token."""
    return (
        rows.groupBy(G.key_last(F.col("key")).alias("ttext"))
        .agg(F.sum("cnt").cast("long").alias("rcnt"), F.count(F.lit(1)).cast("long").alias("ncnt"))
    )


def count_spectrum(counts: DataFrame) -> DataFrame:
    """Count of counts per direction and length.

    Mirroring maps forward grams one-to-one onto reverse grams with the same
    length and count, so both directions share one spectrum.
    """
    spectrum = counts.groupBy("n", "cnt").agg(F.count(F.lit(1)).alias("grams"))
    return spectrum.select(
        F.explode(F.array(F.lit(1), F.lit(-1))).alias("dir"), "n", "cnt", "grams"
    ).select(
        F.col("dir").cast("int"), F.col("n").cast("int"), F.col("cnt").cast("long"), F.col("grams").cast("long")
    )


def trie_edges(counts: DataFrame) -> DataFrame:
    """``(gram, parent, last, myval)``: each gram hangs from the gram without its last token."""
    gram = G.key_gram(F.col("key"))
    return counts.select(
        gram.alias("gram"),
        F.slice(gram, 1, F.col("n") - 1).alias("parent"),
        G.key_last(F.col("key")).alias("last"),
        F.col("cnt").cast("long").alias("myval"),
    )


def keep_known_grams(counts: DataFrame, vocabulary: DataFrame, max_n: int = G.MAX_N) -> DataFrame:
    """The counts of grams whose every token is a ``vocabulary.ttext``.

    Grams are counted over the unmodified sequences first, so removing a
    gram never makes the neighbours of an unknown token adjacent. The tokens are
    looked up place by place, each time for the grams that are left; past its end, a
    gram of fewer than ``max_n`` tokens shows its last one again.
    """
    texts = vocabulary.select(F.col("ttext").alias("_tok"))
    for place in range(1, max_n + 1):
        token = F.element_at(G.key_gram(F.col("key")), F.least(F.lit(place), F.col("n")))
        counts = counts.join(texts, token == F.col("_tok"), "left_semi")
    return counts
