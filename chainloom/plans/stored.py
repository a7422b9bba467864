"""Jobs over the stored model: chains, post index, integrity, export and versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.functions.text import END
from chainloom.operators import chain as CH
from chainloom.operators import posts as PO
from chainloom.operators.stored import stored_grams
from chainloom.plans.corpus import padded_lines
from chainloom.session import materialize, new_work_path
from chainloom.sources.export import export_tsv
from chainloom.sources.store import ModelStore, source_model
from chainloom.sources.tables import read_table


def grams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored trie as flat grams (``dir, n, key, gram, seq, par, tok, myval, path_min``)."""
    model = source_model(spark, tables_dir)
    # Written once: most jobs read it several times.
    return materialize(stored_grams(model.token, model.node), "stored-grams")


def transition_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dir, context, next, cnt, context_total, prob`` for every stored context and child."""
    return CH.transition_probabilities(grams(spark, tables_dir))


def top_next_tokens(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """``context, rank, next, cnt``: the commonest next tokens after each forward context."""
    return CH.top_children(grams(spark, tables_dir), 1, k, "next")


def top_previous_tokens(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """``context, rank, previous, cnt``: the commonest previous tokens, from the reverse chain."""
    return CH.top_children(grams(spark, tables_dir), -1, k, "previous")


def context_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``dir, context, children, total, entropy``: next-token entropy of every stored context."""
    return CH.context_entropy(grams(spark, tables_dir))


def model_symmetry_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``gram, fwd_cnt, rev_cnt`` where a forward count differs from its mirror's."""
    return CH.symmetry_check(grams(spark, tables_dir))


def prune_model_min_count(spark: SparkSession, tables_dir: str, min_count: int = 2) -> DataFrame:
    """``dir, gram, myval`` of the nodes kept when rare grams and their extensions are dropped."""
    return CH.prune_min_count(grams(spark, tables_dir), min_count)


def tokens_reachable_from_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ttext, steps``: tokens reachable from ``<END>`` along forward bigrams."""
    return CH.reachable_from(grams(spark, tables_dir), END)


def chain_stationary_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ttext, prob``: long-run token probabilities of the forward bigram chain."""
    return CH.stationary_distribution(grams(spark, tables_dir))


def generate_text_from_chain(spark: SparkSession, tables_dir: str, count: int = 100, seed: int = 7) -> DataFrame:
    """``sample_id, tokens``: records sampled from the stored forward model."""
    return CH.generate_text(grams(spark, tables_dir), count=count, seed=seed)


def score_lines_mle(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, n_scored, logprob`` of each plain line under the stored forward counts."""
    return CH.score_mle(padded_lines(spark, tables_dir), grams(spark, tables_dir))


def score_lines_backoff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ord, n_scored, logprob, backoffs, unseen`` under stupid back-off."""
    return CH.score_backoff(padded_lines(spark, tables_dir), grams(spark, tables_dir))


def check_integrity(spark: SparkSession, tables_dir: str, report_dir: str | None = None) -> DataFrame:
    """``rule, violations`` for all twelve rules; offending rows are written to a report folder."""
    model = source_model(spark, tables_dir)
    violations = CH.integrity_violations(model.token, model.node, model.posts, model.posts_token)
    target = report_dir or new_work_path(spark, "integrity")
    violations.write.mode("errorifexists").partitionBy("rule").parquet(target)
    return CH.integrity_summary(spark.read.schema("detail string, rows bigint, rule string").parquet(target))


def export_nodes_tsv(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``line``: the node table as tab-separated text with a header, read back from the export."""
    nodes = read_table(spark, tables_dir, "chain_nodes").select("seq", "par", "tok", "myval", "sumval")
    target = out_dir or new_work_path(spark, "export-nodes")
    export_tsv(nodes, target)
    return spark.read.text(target, lineSep="\n").select(F.col("value").alias("line"))


def publish_model_version(spark: SparkSession, tables_dir: str, store_root: str | None = None) -> DataFrame:
    """``table_name, row_count`` of the four stored tables written as a new version and read back."""
    base = source_model(spark, tables_dir)
    store = ModelStore(spark, store_root or new_work_path(spark, "store"))
    version = store.publish(
        base,
        {"token": base.token, "node": base.node, "posts": base.posts, "posts_token": base.posts_token},
        tag="publish",
    )
    published = store.latest()
    assert published is not None and published.version == version.version
    parts = [
        published.token.select(F.lit("token").alias("table_name")),
        published.node.select(F.lit("node").alias("table_name")),
        published.posts.select(F.lit("posts").alias("table_name")),
        published.posts_token.select(F.lit("posts_token").alias("table_name")),
    ]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    return rows.groupBy("table_name").agg(F.count(F.lit(1)).cast("long").alias("row_count"))


def _index(spark: SparkSession, tables_dir: str):
    model = source_model(spark, tables_dir)
    return model.posts, model.posts_token, model.token


def current_post_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``post_id, post_date, tokens, n_tail``: each stored post's current text."""
    return PO.current_post_text(*_index(spark, tables_dir))


def _texts_with(spark: SparkSession, tables_dir: str, terms: list[str]) -> DataFrame:
    """Current texts of the stored posts that hold all ``terms``; the others have an empty text."""
    posts, posts_token, token = _index(spark, tables_dir)
    return PO.current_post_text(posts, PO.positions_of_posts_with(posts_token, token, terms), token)


def _frequent_terms(spark: SparkSession, tables_dir: str, k: int) -> DataFrame:
    """The ``k`` stored token texts with the highest ``rcnt`` (ties by text), seeds excluded."""
    token = read_table(spark, tables_dir, "lex_entries")
    return (
        token.filter(F.col("seq") > 2)
        .orderBy(F.col("rcnt").desc(), F.col("ttext").asc())
        .limit(k)
        .select("ttext")
    )


ABSENT_TERM = "∅absent"


def token_postings(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """``ttext, post_id, rnk`` for every stored position of a term.

    By default the terms are the 50 most frequent stored texts and one text
    the vocabulary lacks.
    """
    if terms is None:
        chosen = _frequent_terms(spark, tables_dir, 50).unionByName(PO.terms_frame(spark, [ABSENT_TERM]))
    else:
        chosen = PO.terms_frame(spark, terms)
    return PO.token_postings(*_index(spark, tables_dir), chosen)


def postings_at_rank(
    spark: SparkSession, tables_dir: str, terms: list[str] | None = None, rank: int = 1
) -> DataFrame:
    """``ttext, post_id`` for stored positions of a term at ``rank``."""
    if terms is None:
        chosen = _frequent_terms(spark, tables_dir, 50).unionByName(PO.terms_frame(spark, [ABSENT_TERM]))
    else:
        chosen = PO.terms_frame(spark, terms)
    return PO.token_postings(*_index(spark, tables_dir), chosen, rank=rank).select("ttext", "post_id")


def _top_texts(spark: SparkSession, tables_dir: str, k: int) -> list[str]:
    return [r["ttext"] for r in _frequent_terms(spark, tables_dir, k).collect()]


def _sample_phrase(spark: SparkSession, tables_dir: str, length: int) -> list[str]:
    """A phrase of ``length`` tokens from the current text of the post with the least seq that has one."""
    texts = current_post_text(spark, tables_dir)
    row = (
        texts.filter(F.size("tokens") >= length + 1)
        .orderBy("post_id")
        .select(F.slice("tokens", 2, length).alias("p"))
        .first()
    )
    return list(row["p"]) if row else [END]


def phrase_search(spark: SparkSession, tables_dir: str, phrase: list[str] | None = None) -> DataFrame:
    """``post_id, start`` for each occurrence of ``phrase`` in current post texts."""
    words = phrase or _sample_phrase(spark, tables_dir, 2)
    return PO.phrase_search(_texts_with(spark, tables_dir, words), words)


def posts_with_all_terms(spark: SparkSession, tables_dir: str, terms: list[str] | None = None) -> DataFrame:
    """``post_id, hits`` for posts whose current text holds every term."""
    words = terms or _top_texts(spark, tables_dir, 2)
    return PO.posts_with_all_terms(_texts_with(spark, tables_dir, words), words)


def keyword_in_context(spark: SparkSession, tables_dir: str, term: str | None = None) -> DataFrame:
    """``post_id, rnk, left, right`` for each occurrence of ``term`` in current post texts."""
    word = term or _top_texts(spark, tables_dir, 1)[0]
    return PO.keyword_in_context(_texts_with(spark, tables_dir, [word]), word)


def posts_per_token(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``ttext, posts, occurrences`` over current post texts."""
    return PO.posts_per_token(*_index(spark, tables_dir))
