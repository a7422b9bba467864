"""Hand-derived results of the loader on small made-up inputs.

The expected values were traced by hand from the loader's rules: a keyed
feed of three lines, and one case per edge rule (empty record, depth,
shorter revision, reload, closed vocabulary, bad keys, short lines, resume).
"""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from chainloom.functions import grams as G
from chainloom.operators import ngrams as NG
from chainloom.operators import records as R
from chainloom.operators.model import fold
from chainloom.sources.store import ModelStore, init_model

KEYED = [
    "51\t2023-05-06 07:08:09\twind moves sand",
    "52\t2023-05-07 07:08:09\tsand moves",
    "51\t2023-05-01 07:08:09\train",
]


def feed(spark, lines, first_ord=0):
    rows = [(first_ord + i, 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "ord long, batch_no int, line string")


def fresh_store(spark):
    store = ModelStore(spark, tempfile.mkdtemp(prefix="store-"))
    seed = init_model(spark)
    tables = {"token": seed.token, "node": seed.node, "posts": seed.posts, "posts_token": seed.posts_token}
    return store, store.publish(seed, tables, "seed")


def load(spark, store, model, records, mode, profile="lossless", tag="load"):
    result = fold(model, records, mode, profile=profile)
    try:
        return store.publish(model, result.changed, tag)
    finally:
        result.release()


@pytest.fixture(scope="module")
def mode7(spark):
    store, seed = fresh_store(spark)
    model = load(spark, store, seed, R.keyed_records(feed(spark, KEYED)), 7)
    return store, model


def test_keyed_mode7_table_sizes(mode7):
    _, m = mode7
    # Seeds and four words; seeds and 23 grams each way; two posts of four and three positions.
    assert (m.token.count(), m.node.count(), m.posts.count(), m.posts_token.count()) == (7, 49, 2, 7)
    # Padded records of 5, 4 and 3 tokens have 14, 10 and 6 grams each way.
    assert m.node.agg(F.sum("myval")).first()[0] == 60


def test_keyed_mode7_per_length(mode7):
    _, m = mode7
    rows = m.flat_grams().groupBy("dir", "n").agg(F.count("*").alias("d"), F.sum("myval").alias("o")).collect()
    got = {(r["dir"], r["n"]): (r["d"], r["o"]) for r in rows}
    expected = {1: (5, 12), 2: (9, 9), 3: (6, 6), 4: (3, 3)}
    assert got == {(direction, n): value for direction in (1, -1) for n, value in expected.items()}


def test_keyed_mode7_token_ids_and_counters(mode7):
    _, m = mode7
    got = {r["ttext"]: (r["seq"], r["rcnt"], r["ncnt"]) for r in m.token.collect()}
    assert got == {
        "": (0, 0, 0),
        "<END>": (1, 28, 18),
        "<BEG>": (2, 0, 0),
        "wind": (3, 6, 6),
        "moves": (4, 11, 9),
        "sand": (5, 11, 9),
        "rain": (6, 4, 4),
    }


def test_keyed_mode7_node_ids(mode7):
    _, m = mode7
    grams = {(r["dir"], r["key"].replace(G.SEP, " ")): r["seq"] for r in m.flat_grams().collect()}
    par = {r["seq"]: r["par"] for r in m.node.collect()}
    # At each position the longest gram comes first; the reverse chain follows the record's forward one.
    first = ["<END>", "<END> wind", "wind", "<END> wind moves", "wind moves", "moves", "<END> wind moves sand"]
    assert [grams[(1, gram)] for gram in first] == [2, 3, 4, 5, 6, 7, 8]
    assert [par[i] for i in range(2, 9)] == [1, 2, 1, 3, 4, 1, 5]
    assert grams[(-1, "<END>")] == 15 and par[15] == -1


def test_keyed_mode7_positions(mode7):
    _, m = mode7
    texts = {r["seq"]: r["ttext"] for r in m.token.collect()}
    posts = {r["seq"]: (r["post_id"], str(r["post_date"])) for r in m.posts.collect()}
    assert posts == {1: (51, "2023-05-01 07:08:09"), 2: (52, "2023-05-07 07:08:09")}
    rows = sorted((r["post_seq"], r["rnk"], texts[r["tok_id"]]) for r in m.posts_token.collect())
    assert [t for p, _, t in rows if p == 1] == ["rain", "<END>", "sand", "<END>"]
    assert [t for p, _, t in rows if p == 2] == ["sand", "moves", "<END>"]


def test_keyed_mode4_posts_only(spark):
    store, seed = fresh_store(spark)
    m = load(spark, store, seed, R.keyed_records(feed(spark, KEYED)), 4)
    assert (m.token.count(), m.node.count(), m.posts.count(), m.posts_token.count()) == (7, 3, 2, 7)
    assert m.token.agg(F.sum("rcnt")).first()[0] == 0


def test_reload_doubles_counts_only(spark, mode7):
    store, first = mode7
    again = load(spark, store, first, R.keyed_records(feed(spark, KEYED, first_ord=10)), 7, tag="again")
    assert again.node.agg(F.sum("myval")).first()[0] == 120
    assert tuple(again.token.agg(F.sum("rcnt"), F.sum("ncnt")).first()) == (120, 46)
    assert again.node.count() == 49 and again.token.count() == 7
    assert sorted(map(tuple, again.posts.select("seq", "post_id").collect())) == [(1, 51), (2, 52)]


def test_grams_deeper_than_usual_are_read_back(spark):
    store, seed = fresh_store(spark)
    result = fold(seed, spark.createDataFrame([(0, "a b c d e")], "ord long, text string"), 0, max_n=6)
    model = store.publish(seed, {k: v for k, v in result.changed.items() if k != "grams"}, "deep")
    result.release()
    # Seven padded tokens: 6 distinct single tokens, then 6, 5, 4, 3 and 2 longer grams, each way.
    assert model.flat_grams().count() == 2 * 26


def test_a_killed_load_does_not_block_the_next(spark):
    store, seed = fresh_store(spark)
    records = spark.createDataFrame([(0, "a b")], "ord long, text string")
    broken = {"token": seed.token, "node": seed.node.select(F.raise_error(F.lit("killed")).cast("long").alias("seq"))}
    with pytest.raises(Exception, match="killed"):
        store.publish(seed, broken, "first")
    assert load(spark, store, seed, records, 0, tag="first").token.count() == 5


def test_empty_record(spark):
    store, seed = fresh_store(spark)
    recs = spark.createDataFrame([(0, "")], "ord long, text string")
    m = load(spark, store, seed, recs, 0)
    grams = {(r["dir"], r["key"]): r["myval"] for r in m.flat_grams().collect()}
    for d in (1, -1):
        assert grams[(d, "<END>")] == 2
        assert grams[(d, f"<END>{G.SEP}<END>")] == 1
    end = m.token.filter(F.col("ttext") == "<END>").first()
    assert (end["rcnt"], end["ncnt"]) == (6, 4)


def test_depth(spark):
    recs = NG.with_padded(NG.tokenize_records(spark.createDataFrame([(0, "a b c d e")], "ord long, text string")))
    occ = NG.expand_ngrams(recs)
    assert occ.count() == 22
    assert occ.agg(F.max("n")).first()[0] == 4


def test_shorter_revision_keeps_old_tail(spark):
    store, seed = fresh_store(spark)
    lines = ["7\t2021-05-05 10:00:00\ta b c", "7\t2021-01-01 00:00:00\tz"]
    m = load(spark, store, seed, R.keyed_records(feed(spark, lines)), 4)
    posts = m.posts.collect()
    assert len(posts) == 1 and posts[0]["seq"] == 1
    assert str(posts[0]["post_date"]) == "2021-01-01 00:00:00"
    texts = {r["seq"]: r["ttext"] for r in m.token.collect()}
    ranks = sorted((r["rnk"], texts[r["tok_id"]]) for r in m.posts_token.collect())
    assert [t for _, t in ranks] == ["z", "<END>", "c", "<END>"]


def test_closed_vocabulary(spark):
    store, seed = fresh_store(spark)
    known = load(spark, store, seed, spark.createDataFrame([(0, "a b")], "ord long, text string"), 0)
    before = {(r["dir"], r["key"]): r["myval"] for r in known.flat_grams().collect()}
    m = load(spark, store, known, R.keyed_records(feed(spark, ["1\t2020-01-01\ta q b"], 5)), 2, tag="closed")
    after = {(r["dir"], r["key"]): r["myval"] for r in m.flat_grams().collect()}
    added = {k: after[k] - before.get(k, 0) for k in after if after[k] != before.get(k, 0)}
    s = G.SEP
    assert added == {(-1, "<END>"): 2, (-1, "a"): 1, (-1, "b"): 1, (-1, f"<END>{s}b"): 1, (-1, f"a{s}<END>"): 1}
    assert m.token.count() == known.token.count()


def test_bad_keys_still_train(spark):
    store, seed = fresh_store(spark)
    lines = ["x\t2020-01-01 10:00:00\tp q", "5\tnope\tr s"]
    m = load(spark, store, seed, R.keyed_records(feed(spark, lines)), 7)
    assert m.posts.count() == 0 and m.posts_token.count() == 0
    assert m.node.agg(F.sum("myval")).first()[0] == 2 * 2 * (4 * 2 + 2)


def test_short_line_stops_load(spark):
    lines = feed(spark, ["1\t2020-01-01\ta", "only one field", "2\t2020-01-01\tb"])
    status = {r["ord"]: r["status"] for r in R.validate_stop(lines).collect()}
    assert status == {0: "loaded", 1: "rejected", 2: "unread"}
    assert tuple(R.ingest_stats(lines, 0).first()) == (1, 0, 1)


def test_resume_skips_loaded_lines(spark):
    store, seed = fresh_store(spark)
    lines = R.skip_lines(feed(spark, KEYED), 1)
    m = load(spark, store, seed, R.keyed_records(lines), 7)
    assert sorted((r["post_id"], r["seq"]) for r in m.posts.collect()) == [(51, 2), (52, 1)]
    assert tuple(R.ingest_stats(feed(spark, KEYED), 1).first()) == (3, 1, 2)


def test_keys_do_not_end_in_a_line_break(spark):
    lines = feed(spark, ["12\r\t2020-01-01\ta", "12\t2020-01-01\r\ta", "12\t2020-01-01\ta"])
    assert [r["key_ok"] for r in R.cast_post_keys(lines).orderBy("ord").collect()] == [False, False, True]
