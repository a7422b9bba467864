"""Folding a batch of records into a stored model.

The row-at-a-time upserts of a chain loader only ever add, so a whole batch
collapses into one pass: tokenize, count forward grams (with the first-seen
key that orders new ids), mirror for the reverse direction, and merge with the
stored counts in one full outer join. New tokens, nodes and posts get dense
ids that continue the stored ones in first-seen order. Token counters rise by
the batch's occurrences (``rcnt``) and new nodes (``ncnt``). Nothing already
stored is renumbered.

What records bring (:class:`Changes`) does not depend on the model, so it can
also be written by itself and merged later, many batches at once.

Modes select the branches, as bits: 1 forward chain, 2 reverse chain, 4 posts
and positions. Mode 0 is plain text with both chains.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chainloom.functions import grams as G
from chainloom.functions.text import END
from chainloom.operators import ngrams as NG
from chainloom.operators.ids import dense_ids
from chainloom.operators.ngrams import first_seen
from chainloom.session import discard, materialize
from chainloom.sources.store import Model
from chainloom.sources.tables import spread


#: Grams beyond which they are sorted and linked in pieces, one after the other.
PIECE_ROWS = 1 << 22
#: Most pieces that grams are sorted in. Each one reads all of them.
SORT_PIECES = 4


@dataclass(frozen=True)
class ModeSpec:
    """What one load mode trains and stores."""

    forward: bool
    reverse: bool
    posts: bool
    closed_vocab: bool = False
    valid_only: bool = False


MODES = {
    0: ModeSpec(forward=True, reverse=True, posts=False),
    1: ModeSpec(forward=True, reverse=False, posts=False),
    2: ModeSpec(forward=False, reverse=True, posts=False, closed_vocab=True),
    3: ModeSpec(forward=True, reverse=True, posts=False),
    4: ModeSpec(forward=False, reverse=False, posts=True),
    5: ModeSpec(forward=True, reverse=False, posts=True),
    6: ModeSpec(forward=False, reverse=True, posts=True, valid_only=True),
    7: ModeSpec(forward=True, reverse=True, posts=True),
}


@dataclass
class Changes:
    """What records add to a model, whatever it holds. A branch that the mode leaves out is None.

    ``grams`` has ``key, n, cnt, fwd_first, rev_first``, ``tokens`` has
    ``ttext, first``, ``posts`` has ``post_id, post_date, last_ord, first_ord``
    and ``positions`` has ``post_id, rnk, ttext, ord``. No gram has more than ``max_n`` tokens.
    """

    grams: DataFrame | None = None
    tokens: DataFrame | None = None
    posts: DataFrame | None = None
    positions: DataFrame | None = None
    max_n: int = G.MAX_N


def _max_seq(df: DataFrame, col: str = "seq") -> int:
    value = df.agg(F.max(col).alias("m")).first()["m"]
    return int(value) if value is not None else 0


def prepare_records(
    records: DataFrame, profile: str = "lossless", max_len: int | None = None
) -> DataFrame:
    """Tokenized and padded records; the frame several branches share."""
    return NG.with_padded(NG.tokenize_records(records, profile=profile, max_len=max_len))


def first_tokens(records: DataFrame, bounds: NG.OrderBounds, by: Sequence[str] = ()) -> DataFrame:
    """``ttext, first`` for each token text of ``records``: where it is seen first, by ``(ord, position)``."""
    occ = records.select(
        *by, (F.col("ord") - F.lit(bounds.min_ord)).alias("_o"), F.posexplode("tokens").alias("pos", "ttext")
    )
    key = first_seen([(F.col("_o"), bounds.ord_bits()), (F.col("pos"), bounds.pos_bits())])
    return occ.groupBy(*by, "ttext").agg(F.min(key).alias("first"))


def new_tokens(token: DataFrame, firsts: DataFrame, written: list[DataFrame] | None = None) -> DataFrame:
    """The texts of ``firsts`` missing from ``token``, with dense ids in first-seen order and counters of zero."""
    unseen = firsts.join(token.select("ttext"), "ttext", "left_anti")
    zero = F.lit(0).cast("long")
    return dense_ids(unseen, "first", start=_max_seq(token) + 1, written=written).select("seq", "ttext", zero.alias("rcnt"), zero.alias("ncnt"))


def new_vocabulary(token: DataFrame, records: DataFrame, bounds: NG.OrderBounds) -> DataFrame:
    """Token texts of ``records`` missing from ``token``, with dense ids in first-seen order."""
    return new_tokens(token, first_tokens(records, bounds))


@dataclass
class FoldResult:
    """Tables a fold changed, ready to publish, and the intermediate tables that they are read from.

    A table in several pieces is a list of them.
    """

    changed: dict[str, DataFrame | list[DataFrame]]
    written: list[DataFrame]

    def release(self) -> None:
        """Delete the intermediate tables, once the changed ones are written."""
        discard(*self.written)
        self.written.clear()


def merge_grams(stored: DataFrame, counts: DataFrame, forward: bool = True, reverse: bool = True) -> DataFrame:
    """Stored grams full-outer-joined with the forward counts of a batch, in the wanted directions.

    Columns: ``dir, key, n, seq`` (null for a new gram), the other stored
    columns, ``old`` stored count, ``add`` batch count and ``first``
    (first-seen key, null for stored-only).

    Both directions are matched on the forward form of a gram. The counts
    already lie together by it, so only the stored grams are shuffled.
    """
    own = [c for c in ("par", "tok", "sumval") if c in stored.columns]
    form = F.when(F.col("dir") == 1, F.col("key")).otherwise(G.reverse_key(F.col("key")))
    s = stored.select(
        form.alias("_stored"), F.col("dir").alias("_sdir"), F.col("n").alias("_sn"), "seq", *own, F.col("myval").alias("old")
    )
    sides = [
        F.struct(F.lit(way).alias("_ddir"), F.col(first).alias("first"))
        for way, first, wanted in ((1, "fwd_first", forward), (-1, "rev_first", reverse))
        if wanted
    ]
    d = counts.select(F.col("key").alias("_new"), F.col("n").alias("_dn"), F.col("cnt").alias("add"), F.inline(F.array(*sides)))
    same = (F.col("_stored") == F.col("_new")) & (F.col("_sdir") * F.col("_ddir") > 0)
    way, form = F.coalesce("_sdir", "_ddir"), F.coalesce("_stored", "_new")
    return s.join(d, same, "full_outer").select(
        way.cast("int").alias("dir"),
        F.when(way == 1, form).otherwise(G.reverse_key(form)).alias("key"),
        F.coalesce("_sn", "_dn").alias("n"),
        "seq",
        *own,
        F.coalesce("old", F.lit(0)).cast("long").alias("old"),
        F.coalesce("add", F.lit(0)).cast("long").alias("add"),
        "first",
    )


def number_grams(
    merged: DataFrame, stored: DataFrame, greatest: int | None = None, written: list[DataFrame] | None = None
) -> DataFrame:
    """``merged`` with ``is_new``, and with a ``seq`` for new grams: dense, after ``greatest``, in first-seen order.

    ``stored`` holds the grams that were merged; ``greatest`` is theirs by default.
    The result is written in the order of ``seq``.
    """
    own, held = stored.agg(F.max("seq"), F.count("seq")).first()
    greatest = own if greatest is None else greatest
    # Written first: to sort by range takes two passes, and the counts' shuffle files can go.
    merged = materialize(merged.withColumn("is_new", F.col("seq").isNull()), "merged-grams")
    start, placed = (greatest or 0) + 1 - held, []
    for piece in sort_pieces(merged):
        tables: list[DataFrame] = []
        placed.append(dense_ids(piece, ["is_new", "seq", "first"], start=start, id_col="_place", drop=["first"], written=tables))
        start += tables[0].count()
        if written is not None:
            written.extend(tables)
    discard(merged)
    return reduce(DataFrame.unionByName, placed).withColumn("seq", F.coalesce("seq", "_place")).drop("_place")


def sort_pieces(merged: DataFrame) -> list[DataFrame]:
    """``merged`` in consecutive pieces by ``is_new, seq, first``, of about equal size.

    A sort takes as much disk as its rows. Sorted one after the other, only one piece takes it at a time.
    """
    first = merged.schema["first"].dataType
    leading = F.col("first")[first.names[0]] if isinstance(first, StructType) else F.col("first")
    place = F.coalesce("seq", leading, F.lit(-(1 << 63)))
    pieces = []
    for is_new, rows in sorted(merged.groupBy("is_new").count().collect()):
        part = merged.filter(F.col("is_new") == is_new)
        number = min(SORT_PIECES, -(-rows // PIECE_ROWS))
        shares = [i / number for i in range(1, number)]
        cuts = sorted(set(part.agg(F.percentile_approx(place, shares)).first()[0])) if shares else []
        for low, high in zip([None, *cuts], [*cuts, None]):
            above = F.lit(True) if low is None else place > low
            pieces.append(part.filter(above if high is None else above & (place <= high)))
    return pieces if len(pieces) > 2 else [merged]


def _train_grams(model: Model, changes: Changes, spec: ModeSpec, token_all: DataFrame, written: list[DataFrame]):
    """The new node table, in pieces, and counter increments for the chain branches."""
    counts = changes.grams
    if spec.closed_vocab:
        counts = NG.keep_known_grams(counts, model.token, changes.max_n)
    stored = model.nodes_with_grams()
    grams = number_grams(merge_grams(stored, counts, spec.forward, spec.reverse), stored, written=written)
    touched = grams.filter("add > 0")
    # Every prefix of a gram in the batch is itself in the batch, so parents
    # are looked up among the batch's grams only, never the whole model.
    parents = touched.filter(F.col("n") < changes.max_n).select("dir", "n", F.col("key").alias("_prefix"), F.col("seq").alias("par"))
    fresh = grams.filter("is_new").select("dir", "n", "key", "seq", F.col("add").alias("myval"))
    tokens_by_text = token_all.select(F.col("ttext").alias("_last"), F.col("seq").alias("tok"))

    def with_tokens(nodes: DataFrame) -> DataFrame:
        return nodes.join(tokens_by_text, "_last", "left").select(
            "dir", "n", "key", "seq", "par", "tok", "myval", F.lit(0).cast("long").alias("sumval")
        )

    def with_parents(longer: DataFrame, parents: DataFrame) -> DataFrame:
        return (
            longer.select("dir", "n", G.key_prefix(F.col("key"), F.col("n")).alias("_prefix"), G.key_last(F.col("key")).alias("_last"), "seq", "myval")
            .join(parents.drop("n"), ["dir", "_prefix"], "left")
            .select("dir", "n", F.concat("_prefix", F.lit(G.SEP), "_last").alias("key"), "seq", "par", "myval", "_last")
        )

    single = fresh.filter("n = 1").select("dir", "n", "key", "seq", F.col("dir").cast("long").alias("par"), "myval", F.col("key").alias("_last"))
    kept = grams.filter("not is_new").select(
        "dir", "n", "key", "seq", "par", "tok", (F.col("old") + F.col("add")).alias("myval"), "sumval"
    )
    ends = touched.groupBy(G.key_last(F.col("key")).alias("ttext")).agg(
        F.sum("add").alias("_radd"), F.count_if("is_new").alias("_nadd")
    )
    if sum(table.count() for table in written) <= PIECE_ROWS:
        return [kept.unionByName(with_tokens(single.unionByName(with_parents(fresh.filter("n > 1"), parents))))], ends
    # Both sides of the look-up are shuffled whole, so each direction and length has its own, after the one before is written.
    ways = [way for way, wanted in ((1, spec.forward), (-1, spec.reverse)) if wanted]
    longer = [
        with_tokens(with_parents(fresh.filter(f"dir = {way} and n = {n}"), parents.filter(f"dir = {way} and n = {n - 1}")))
        for way in ways
        for n in range(2, changes.max_n + 1)
    ]
    return [kept.unionByName(with_tokens(single)), *longer], ends


def last_posts(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``post_id, post_date, last_ord, first_ord``: each post's date by its last line, and the ords of its last and first."""
    return valid.groupBy(*by, "post_id").agg(
        F.max_by("post_date", "ord").alias("post_date"), F.max("ord").alias("last_ord"), F.min("ord").alias("first_ord")
    )


def upsert_posts(posts: DataFrame, last: DataFrame) -> DataFrame:
    """Posts after a batch, of which ``last`` holds what :func:`last_posts` gives.

    The last valid line by ord sets the date, even when that date is earlier.
    Stored posts keep their ``seq``; new posts continue after the greatest
    stored ``seq`` in order of their first valid line.
    """
    batch = last.select("post_id", F.col("post_date").alias("_date"), "last_ord", "first_ord")
    joined = posts.filter("post_id is not null").join(batch, "post_id", "full_outer")
    date = F.when(F.col("last_ord").isNull(), F.col("post_date")).otherwise(F.col("_date"))
    kept = joined.filter("seq is not null").select("seq", "post_id", date.alias("post_date"))
    fresh = dense_ids(
        joined.filter("seq is null").select("post_id", F.col("_date").alias("post_date"), "first_ord"),
        "first_ord",
        start=_max_seq(posts) + 1,
    )
    return kept.unionByName(fresh.select("seq", "post_id", "post_date")).unionByName(posts.filter("post_id is null"))


def ranked_latest_tokens(valid: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """``post_id, rnk, ttext, ord``: per rank, the token of the latest line reaching that rank.

    Loading line by line overwrites ranks 1..k+1 of a post each time, so a
    rank keeps the token of the last line long enough to reach it, and a
    shorter revision leaves the tail of an earlier, longer one. ``max_by``
    aggregates partially before the shuffle, so a post with many revisions
    is combined map-side rank by rank.
    """
    exploded = valid.select(
        *by, "post_id", "ord", F.posexplode(F.array_append("tokens", F.lit(END))).alias("pos", "ttext")
    )
    return exploded.groupBy(*by, "post_id", (F.col("pos") + 1).cast("int").alias("rnk")).agg(
        F.max_by("ttext", "ord").alias("ttext"), F.max("ord").alias("ord")
    )


def upsert_positions(posts_token: DataFrame, ranked: DataFrame, posts_out: DataFrame, token_all: DataFrame) -> DataFrame:
    """Positions after a batch: ranks 1..k+1 of each updated post are overwritten.

    Higher stored ranks (the tail of a longer earlier version) stay.
    """
    filled = (
        ranked.join(posts_out.select("post_id", F.col("seq").alias("post_seq")), "post_id")
        .join(token_all.select("ttext", F.col("seq").alias("_tok")), "ttext", "left")
        .select("post_seq", "rnk", "_tok", F.lit(True).alias("_set"))
    )
    stored = posts_token.dropDuplicates(["post_seq", "rnk"])
    return stored.join(filled, ["post_seq", "rnk"], "full_outer").select(
        "post_seq", "rnk", F.when(F.col("_set"), F.col("_tok")).otherwise(F.col("tok_id")).alias("tok_id")
    )


def changes_of(recs: DataFrame, mode: int, max_n: int = G.MAX_N, by: Sequence[str] = ()) -> tuple[Changes, NG.OrderBounds]:
    """What prepared records bring under a load mode, apart for each value of the columns ``by``.

    The bounds tell what the first-seen keys mean (:func:`chainloom.operators.ngrams.absolute_first`).
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {sorted(MODES)}")
    spec = MODES[mode]
    train = recs.filter("key_ok") if spec.valid_only else recs
    valid = recs.filter("key_ok") if spec.posts else None
    bounds = NG.order_bounds(recs)
    changes = Changes(max_n=max_n)
    if spec.forward or spec.reverse:
        changes.grams = NG.forward_counts_first_seen(train, bounds, max_n=max_n, by=by)
    if not spec.closed_vocab:
        changes.tokens = first_tokens(train if spec.forward or spec.reverse else valid, bounds, by)
    if valid is not None:
        changes.posts = last_posts(valid, by)
        changes.positions = ranked_latest_tokens(valid, by)
    return changes, bounds


def apply_changes(model: Model, changes: Changes, mode: int) -> FoldResult:
    """The tables of ``model`` that ``changes`` alter, unwritten.

    A changed ``grams`` table holds every node, so it serves as the node table too.
    """
    written: list[DataFrame] = []
    changed: dict[str, DataFrame | list[DataFrame]] = {}
    token_all = model.token
    if changes.tokens is not None:
        token_all = model.token.unionByName(new_tokens(model.token, changes.tokens, written))
    if changes.grams is not None:
        pieces, ends = _train_grams(model, changes, MODES[mode], token_all, written)
        changed["grams"] = pieces
        changed["node"] = [piece.select("seq", "par", "tok", "myval", "sumval") for piece in pieces]
        token_all = token_all.join(ends, "ttext", "left").select(
            "seq",
            "ttext",
            (F.col("rcnt") + F.coalesce("_radd", F.lit(0))).cast("long").alias("rcnt"),
            (F.col("ncnt") + F.coalesce("_nadd", F.lit(0))).cast("long").alias("ncnt"),
        )
    changed["token"] = token_all
    if changes.posts is not None:
        changed["posts"] = upsert_posts(model.posts, changes.posts)
        positions = upsert_positions(model.posts_token, changes.positions, changed["posts"], token_all)
        changed["posts_token"] = by_token(positions)
    return FoldResult(changed=changed, written=written)


def by_token(positions: DataFrame) -> DataFrame:
    """Positions side by side by token, so that a search reads only the files and row groups of its terms."""
    order = ["tok_id", "post_seq", "rnk"]
    return positions.repartitionByRange(*order).sortWithinPartitions(*order)


def fold(
    model: Model,
    records: DataFrame,
    mode: int,
    profile: str = "lossless",
    max_len: int | None = None,
    max_n: int = G.MAX_N,
) -> FoldResult:
    """Fold ``records`` into ``model`` under load ``mode`` (0-7).

    ``records`` has ``ord`` and ``text``; keyed modes also need ``post_id``,
    ``post_date`` and ``key_ok``. Returns the changed tables, unwritten.
    """
    tokens = materialize(prepare_records(records, profile, max_len).drop("text", "padded"), "tokens")
    changes, _ = changes_of(NG.with_padded(spread(tokens)), mode, max_n)
    result = apply_changes(model, changes, mode)
    result.written.append(tokens)
    return result


def version_grams(model: Model) -> DataFrame:
    """``(dir, gram, cnt)`` for every non-seed gram of ``model``."""
    return model.flat_grams().select(
        F.col("dir").cast("int").alias("dir"),
        G.key_gram(F.col("key")).alias("gram"),
        F.col("myval").cast("long").alias("cnt"),
    )
