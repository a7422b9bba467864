"""Changes that wait beside the model, and how they are merged or taken back.

A micro-batch writes only what it brings (:class:`~chainloom.operators.model.Changes`),
so its cost follows its own size, not the model's. It is a version of its own:
whoever opens the newest version gets the model with all waiting changes merged
in, once, as that version's tables. The changes stay on disk, apart for each
load batch, so batches can be taken back later without reading the feed again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions import grams as G
from chainloom.operators import ngrams as NG
from chainloom.operators.model import Changes, apply_changes, changes_of
from chainloom.session import discard, materialize
from chainloom.sources.store import Model, ModelStore
from chainloom.sources.tables import spread

PARTS = ("grams", "tokens", "posts", "positions")


def append_changes(
    store: ModelStore, recs: DataFrame, mode: int, tags: str | Sequence[str], quarantine: DataFrame | None = None
) -> None:
    """Write what prepared records bring as the next version of ``store``, and nothing else.

    Records with a ``batch_no`` are kept apart by it. Several tags, one for each
    batch, give as many versions, which share one folder.
    """
    by = ["batch_no"] if "batch_no" in recs.columns else []
    tokens = materialize(recs.drop("text", "padded"), "tokens")
    changes, bounds = changes_of(NG.with_padded(spread(tokens)), mode, by=by)
    if changes.grams is not None:
        firsts = {name: NG.absolute_first(F.col(name), bounds, bounds.gram_bits()) for name in ("fwd_first", "rev_first")}
        changes.grams = changes.grams.withColumns(firsts)
    if changes.tokens is not None:
        changes.tokens = changes.tokens.withColumn("first", NG.absolute_first(F.col("first"), bounds, [bounds.pos_bits()]))
    tables = {name: getattr(changes, name) for name in PARTS if getattr(changes, name) is not None}
    store.append(tables, mode, [tags] if isinstance(tags, str) else tags, quarantine)
    discard(tokens)


def read_changes(spark: SparkSession, waiting: Sequence, earlier: Sequence = (), without: Sequence[int] = ()) -> Changes:
    """The changes of the versions ``waiting`` (their manifest rows) as one, less the load batches ``without``.

    The lines of a feed may come in any order. A post's date and tokens are those
    of its last line, which ``earlier`` versions may have brought already; then
    the model has them, and they are not changed.
    """

    def read(name: str, rows: Sequence) -> DataFrame | None:
        # Batches that came together share their folder, and are merged together.
        paths = dict.fromkeys(f"{r['changes']}/{name}" for r in rows if name in r["parts"])
        if not paths:
            return None
        table = spark.read.parquet(*paths)
        return table.filter(~F.col("batch_no").isin(list(without))) if without and "batch_no" in table.columns else table

    def read_both(name: str) -> DataFrame | None:
        new = read(name, waiting)
        if new is None:
            return None
        new = new.withColumn("_new", F.lit(True))
        old = read(name, earlier)
        return new if old is None else new.unionByName(old.withColumn("_new", F.lit(False)))

    changes = Changes()
    grams, tokens, posts, positions = read("grams", waiting), read("tokens", waiting), read_both("posts"), read_both("positions")
    if grams is not None:
        changes.grams = (
            grams.groupBy("key")
            .agg(F.sum("cnt").alias("cnt"), F.min("fwd_first").alias("fwd_first"), F.min("rev_first").alias("rev_first"))
            .withColumn("n", G.key_length(F.col("key")))
        )
    if tokens is not None:
        changes.tokens = tokens.groupBy("ttext").agg(F.min("first").alias("first"))
    if posts is not None:
        changes.posts = (
            posts.groupBy("post_id")
            .agg(
                F.max_by(F.struct("post_date", "_new"), "last_ord").alias("last"),
                F.max("last_ord").alias("last_ord"),
                F.min("first_ord").alias("first_ord"),
            )
            .filter("last._new")
            .select("post_id", "last.post_date", "last_ord", "first_ord")
        )
        changes.positions = (
            positions.groupBy("post_id", "rnk")
            .agg(F.max_by(F.struct("ttext", "_new"), "ord").alias("last"), F.max("ord").alias("ord"))
            .filter("last._new")
            .select("post_id", "rnk", "last.ttext", "ord")
        )
    return changes


def stream_of(tag: str) -> str:
    """The stream that a micro-batch's tag names."""
    return tag.rsplit(":", 1)[0]


def merge_waiting(store: ModelStore, model: Model, waiting: Sequence, earlier: Sequence) -> Model:
    """The model with the waiting changes merged in, written as the tables of the last of their versions."""
    mode = waiting[-1]["mode"]
    streams = {stream_of(r["tag"]) for r in waiting}
    changes = read_changes(store.spark, waiting, [r for r in earlier if stream_of(r["tag"]) in streams])
    result = apply_changes(model, changes, mode)
    try:
        return store.publish(model, result.changed, f"merge:{waiting[-1]['tag']}", version=waiting[-1]["version"])
    finally:
        result.release()


def take_back(store: ModelStore, base: Model | None, batches: Sequence[int]) -> Model:
    """The model as if the load batches had never come, as a new version.

    ``base`` is the model that the store's first changes were made to, where the
    store has no version before them. Batches taken back before stay out, and
    numbers that no change has do no harm. A load that wrote its tables directly
    after the changes cannot be told apart from them, and is an error.
    """
    rows = store.rows()
    logged = [r for r in rows if r["changes"]]
    if not logged:
        raise ValueError("the store has no changes that could be taken back")
    before = [r for r in rows if not r["changes"] and r["version"] < logged[0]["version"]]
    after = [r for r in rows if not r["changes"] and r["version"] >= logged[0]["version"]]
    if any(not r["tag"].startswith(("merge:", "without:")) for r in after):
        raise ValueError("a later load wrote its tables directly; its lines cannot be kept apart from the changes")
    gone = sorted({int(b) for b in batches}.union(*(r["without"] or () for r in after)))
    model = store.open(before[-1]) if before else base
    if model is None:
        raise ValueError("the model that the first changes were made to is needed")
    result = apply_changes(model, read_changes(store.spark, logged, without=gone), logged[-1]["mode"])
    try:
        return store.publish(model, result.changed, f"without:{','.join(map(str, gone))}", without=gone)
    finally:
        result.release()
