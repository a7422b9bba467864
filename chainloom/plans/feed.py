"""Jobs over the keyed feed (``post_feed``) and the single-byte feed (``legacy_bytes``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.operators import feed as FD
from chainloom.operators import ngrams as NG
from chainloom.operators import posts as PO
from chainloom.operators import records as R
from chainloom.operators.model import last_posts, merge_grams, new_vocabulary, number_grams, ranked_latest_tokens, upsert_positions, upsert_posts
from chainloom.plans.common import load
from chainloom.session import materialize, new_work_path
from chainloom.sources.store import source_model
from chainloom.sources.tables import read_table, spread


def feed(spark: SparkSession, tables_dir: str, spread_rows: bool = True) -> DataFrame:
    """The raw keyed feed."""
    return load(spark, tables_dir, "post_feed", spread_rows)


def keyed_records(spark: SparkSession, tables_dir: str, reuse: bool = False) -> DataFrame:
    """Well-formed keyed records, tokenized and padded, with cast keys and ``batch_no``.

    With ``reuse`` the records are tokenized once and written as a table
    under the checkpoint folder, for jobs that read them in several branches.
    """
    recs = NG.with_padded(NG.tokenize_records(R.keyed_records(feed(spark, tables_dir))))
    return NG.with_padded(spread(materialize(recs.drop("text", "padded"), "keyed-records"))) if reuse else recs


def valid_posts(spark: SparkSession, tables_dir: str, reuse: bool = False) -> DataFrame:
    """Keyed records whose id and date both cast."""
    return keyed_records(spark, tables_dir, reuse).filter(F.col("key_ok"))


def split_post_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, id_field, date_field, text, n_fields`` for every raw keyed line."""
    return R.split_post_fields(feed(spark, tables_dir, spread_rows=False))


def decode_latin1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, text``: every byte of a single-byte feed line read as one character."""
    raw = read_table(spark, tables_dir, "legacy_bytes")
    return raw.select("ord", F.decode(F.col("raw"), "ISO-8859-1").alias("text"))


def skip_lines(spark: SparkSession, tables_dir: str, start: int = 1000) -> DataFrame:
    """``ord, line`` of the lines ranked ``start`` or later by ord."""
    return R.skip_lines(feed(spark, tables_dir, spread_rows=False), start).select("ord", "line")


def validate_records_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, status``: the stop rule of a keyed load."""
    return R.validate_stop(feed(spark, tables_dir, spread_rows=False))


def validate_records_skip(spark: SparkSession, tables_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """``ord, n_fields, ok, reason``; lines with too few fields are written to a quarantine table."""
    lines = feed(spark, tables_dir, spread_rows=False)
    target = quarantine_dir or new_work_path(spark, "quarantine")
    R.short_lines(lines).write.mode("errorifexists").parquet(target)
    return R.validate_skip(lines)


def cast_post_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, post_id, post_date, key_ok`` for well-formed keyed lines."""
    return R.cast_post_keys(feed(spark, tables_dir))


def ingest_stats(spark: SparkSession, tables_dir: str, start: int = 0) -> DataFrame:
    """``total, skipped, loaded`` for a keyed load resumed at ``start`` under the stop rule."""
    return R.ingest_stats(feed(spark, tables_dir, spread_rows=False), start)


def quarantine_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_no, reason, lines, first_ord``: what is wrong with the feed, per batch."""
    return R.quarantine_report(feed(spark, tables_dir))


def post_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``post_id, revisions, first_ord, last_ord, last_date, last_len`` per post."""
    return FD.revision_history(valid_posts(spark, tables_dir))


def date_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, post_id, post_date, prev_max``: lines dated before a date already loaded."""
    valid = R.keyed_records(feed(spark, tables_dir)).filter(F.col("key_ok"))
    return FD.date_regressions(valid, read_table(spark, tables_dir, "post_registry"))


def resent_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, first_ord``: lines repeating an earlier line byte for byte."""
    return FD.resent_lines(feed(spark, tables_dir))


def record_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: records, tokens, longest record, empty records, over-long tokens."""
    return FD.record_length_stats(keyed_records(spark, tables_dir))


def approx_record_length_quantiles(
    spark: SparkSession, tables_dir: str, qs: tuple[float, ...] = (0.5, 0.9, 0.99, 0.999)
) -> DataFrame:
    """``q, value``: approximate quantiles of tokens per keyed record (rank error under 0.1%)."""
    est = keyed_records(spark, tables_dir).agg(
        F.percentile_approx(F.size("tokens"), list(qs), 10000).alias("v")
    )
    return est.select(
        F.posexplode("v").alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("long"),
    )


def approx_distinct_tokens_per_batch(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """``batch_no, approx_tokens``: HyperLogLog++ estimate of distinct tokens per batch."""
    recs = keyed_records(spark, tables_dir)
    counted = recs.select("batch_no", F.explode_outer("tokens").alias("t")).groupBy("batch_no").agg(
        F.approx_count_distinct("t", rsd).alias("approx_tokens")
    )
    return counted.select(F.col("batch_no").cast("int"), F.col("approx_tokens").cast("long"))


def rank_post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, post_id, rnk, ttext`` for every valid line."""
    return PO.rank_post_tokens(valid_posts(spark, tables_dir))


def encode_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, pos, ttext, tok_id`` for token occurrences known to the stored vocabulary."""
    return PO.encode_tokens(keyed_records(spark, tables_dir), read_table(spark, tables_dir, "lex_entries"))


def closed_vocab_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``n, gram, cnt``: reverse grams of keyed texts whose tokens are all known."""
    counts = NG.forward_key_counts(keyed_records(spark, tables_dir))
    known = NG.keep_known_grams(counts, read_table(spark, tables_dir, "lex_entries"))
    return NG.counts_as_grams(known, reverse=True)


def assign_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ttext, seq``: stored tokens keep their ids; new texts continue in first-seen order."""
    recs = keyed_records(spark, tables_dir)
    token = read_table(spark, tables_dir, "lex_entries")
    fresh = new_vocabulary(token, recs, NG.order_bounds(recs))
    return token.select("ttext", "seq").unionByName(fresh.select("ttext", "seq"))


def _merged(spark: SparkSession, tables_dir: str):
    model = source_model(spark, tables_dir)
    recs = keyed_records(spark, tables_dir, reuse=True)
    return model, merge_grams(model.flat_grams(), NG.forward_counts_first_seen(recs, NG.order_bounds(recs)))


def assign_node_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dir, gram, seq``: stored grams keep their node; new ones continue in first-seen order."""
    model, merged = _merged(spark, tables_dir)
    greatest = model.node.agg(F.max("seq")).first()[0]
    return number_grams(merged.select("dir", "key", "seq", "first"), model.flat_grams(), greatest).select(
        F.col("dir").cast("int"), F.split("key", "\u0000", -1).alias("gram"), "seq"
    )


def merge_ngram_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dir, gram, cnt, is_new``: stored counts plus the feed's occurrences."""
    _, merged = _merged(spark, tables_dir)
    return merged.select(
        F.col("dir").cast("int"),
        F.split("key", "\u0000", -1).alias("gram"),
        (F.col("old") + F.col("add")).cast("long").alias("cnt"),
        F.col("seq").isNull().alias("is_new"),
    )


def merge_token_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ttext, rcnt, ncnt`` for tokens ending a new occurrence, at end of batch."""
    model, merged = _merged(spark, tables_dir)
    ends = (
        merged.filter(F.col("add") > 0)
        .groupBy(F.substring_index("key", "\u0000", -1).alias("ttext"))
        .agg(F.sum("add").alias("rcnt"), F.count_if(F.col("seq").isNull()).alias("_new"))
    )
    return (
        ends.join(model.token.select("ttext", F.col("rcnt").alias("_r"), F.col("ncnt").alias("_n")), "ttext", "left")
        .select(
            "ttext",
            (F.coalesce("_r", F.lit(0)) + F.col("rcnt")).cast("long").alias("rcnt"),
            (F.coalesce("_n", F.lit(0)) + F.col("_new")).cast("long").alias("ncnt"),
        )
    )


def upsert_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ttext, rcnt, ncnt``: the vocabulary after adding valid posts' texts with zero counters."""
    valid = valid_posts(spark, tables_dir)
    token = read_table(spark, tables_dir, "lex_entries")
    fresh = new_vocabulary(token, valid, NG.order_bounds(valid))
    return token.select("ttext", "rcnt", "ncnt").unionByName(fresh.select("ttext", "rcnt", "ncnt"))


def upsert_posts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``post_id, seq, post_date`` after upserting the valid lines; the last line wins."""
    posts = source_model(spark, tables_dir).posts
    valid = R.keyed_records(feed(spark, tables_dir)).filter(F.col("key_ok"))
    return upsert_posts(posts, last_posts(valid)).filter(F.col("post_id").isNotNull()).select("post_id", "seq", "post_date")


def upsert_post_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``post_seq, rnk, tok_id`` after each valid line in turn has overwritten its post's ranks."""
    model = source_model(spark, tables_dir)
    recs = keyed_records(spark, tables_dir, reuse=True)
    valid = recs.filter("key_ok")
    token_all = model.token.unionByName(new_vocabulary(model.token, recs, NG.order_bounds(recs)))
    posts_out = upsert_posts(model.posts, last_posts(valid))
    return upsert_positions(model.posts_token, ranked_latest_tokens(valid), posts_out, token_all)


def growth_by_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: records, forward occurrences, and tokens and forward grams new to the model."""
    model = source_model(spark, tables_dir)
    stored_fwd = model.flat_grams().filter(F.col("dir") == 1).select("key")
    return FD.growth_by_batch(keyed_records(spark, tables_dir, reuse=True), model.token, stored_fwd)


def _split_last_batch(spark: SparkSession, tables_dir: str):
    recs = keyed_records(spark, tables_dir, reuse=True)
    last = recs.agg(F.max("batch_no").alias("b")).first()["b"]
    return recs.filter(F.col("batch_no") < last), recs.filter(F.col("batch_no") == last), last


def next_token_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``context_len, predictions, correct`` on the last batch, trained on the earlier ones."""
    from chainloom.operators.chain import next_token_accuracy as evaluate

    train, test, _ = _split_last_batch(spark, tables_dir)
    return evaluate(NG.forward_key_counts(train), test)


def heldout_perplexity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``batch_no, positions, log_likelihood, perplexity`` of the last batch."""
    from chainloom.operators.chain import heldout_perplexity as evaluate

    train, test, last = _split_last_batch(spark, tables_dir)
    return evaluate(NG.forward_key_counts(train), test).select(
        F.lit(last).cast("int").alias("batch_no"), "*"
    )



def model_version_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dir, gram, old_cnt, new_cnt`` for grams whose count a full keyed load changes.

    Counts only rise, so the changed grams are exactly those the load
    touches; the stored-only grams of the merge never appear.
    """
    _, merged = _merged(spark, tables_dir)
    return merged.filter(F.col("add") > 0).select(
        F.col("dir").cast("int"),
        F.split("key", "\u0000", -1).alias("gram"),
        F.col("old").cast("long").alias("old_cnt"),
        (F.col("old") + F.col("add")).cast("long").alias("new_cnt"),
    )
