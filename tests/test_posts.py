"""Laws of the jobs on stored posts: index look-ups, upkeep, answers and the language model. All posts are made up."""

from __future__ import annotations

import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from chainloom.operators import index as IX
from chainloom.operators import model as M
from chainloom.operators import records as R
from chainloom.operators.model import fold, prepare_records, version_grams
from chainloom.operators.replies import generate_replies
from chainloom.operators.stored import stored_grams
from chainloom.sources.store import ModelStore, init_model
from chainloom.streaming.log import append_changes, take_back

WORDS = ["a", "b", "c", "d", "the", "x1"]


def lines(spark, count=60, seed=4):
    rng = random.Random(seed)
    rows = [
        (i, i // 15, f"{rng.randrange(9)}\t2024-0{1 + i % 9}-01\t{' '.join(rng.choice(WORDS) for _ in range(rng.randrange(7)))}")
        for i in range(count)
    ]
    return spark.createDataFrame(rows, "ord long, batch_no int, line string")


def new_store(spark):
    return ModelStore(spark, tempfile.mkdtemp(prefix="posts-store-"))


@pytest.fixture(scope="module")
def model(spark):
    seed, store = init_model(spark), new_store(spark)
    result = fold(seed, R.keyed_records(lines(spark)), 7)
    return store.publish(store.publish(seed, vars_of(seed), "seed"), result.changed, "feed")


def vars_of(model):
    return {"token": model.token, "node": model.node, "posts": model.posts, "posts_token": model.posts_token}


def counts(model):
    return {(r["dir"], tuple(r["gram"])): r["cnt"] for r in version_grams(model).collect() if r["cnt"]}


def check_counters(model):
    """``rcnt`` and ``ncnt`` match the nodes, and every node hangs from a stored one."""
    nodes = [r for r in model.node.collect() if r["seq"] not in (0, 1, -1)]
    sums, kinds = Counter(), Counter()
    for r in nodes:
        sums[r["tok"]] += r["myval"]
        kinds[r["tok"]] += 1
    assert {r["par"] for r in nodes} <= {r["seq"] for r in nodes} | {1, -1}
    assert all((r["rcnt"], r["ncnt"]) == (sums[r["seq"]], kinds[r["seq"]]) for r in model.token.collect())


def test_look_ups_open_only_the_files_of_their_terms(spark, model):
    path = tempfile.mkdtemp(prefix="index-") + "/index"
    IX.write_index(model.posts_token, path, files=6)
    texts = {r["seq"]: r["ttext"] for r in model.token.collect()}
    every = [(texts[r["tok_id"]], r["post_seq"], r["rnk"]) for r in IX.read_index(spark, path).collect()]
    assert sorted(every) == sorted((texts[r["tok_id"]], r["post_seq"], r["rnk"]) for r in model.posts_token.collect())
    for term in ["a", "<END>", "unknown"]:
        for rank in (None, 2):
            found = IX.look_up(spark, path, model.token, [term], rank)
            assert sorted(map(tuple, found.collect())) == sorted(x for x in every if x[0] == term and rank in (None, x[2]))
    for rank in (None, 2):
        opened = IX.look_up(spark, path, model.token, ["a"], rank).inputFiles()
        assert 0 < len(opened) < 4 and len(spark.read.parquet(f"{path}/by_post").inputFiles()) == 6


def test_batches_taken_back_in_any_order(spark):
    store, other = new_store(spark), new_store(spark)
    feed, seed = lines(spark), init_model(spark)
    for target, cuts in ((store, (0, 20, 60)), (other, (0, 7, 33, 60))):
        for low, high in zip(cuts, cuts[1:]):
            part = feed.filter((F.col("ord") >= low) & (F.col("ord") < high))
            append_changes(target, prepare_records(R.keyed_records(part)), 7, f"stream:s:{low}")
    one = take_back(store, seed, [3, 1, 99])
    take_back(other, seed, [1])
    two = take_back(other, seed, [3])
    rest = fold(seed, R.keyed_records(feed.filter("batch_no not in (1, 3)")), 7)
    left = new_store(spark).publish(seed, rest.changed, "rest")
    check_counters(one)
    for table in ("token", "posts", "posts_token"):
        rows = [sorted(map(tuple, getattr(m, table).collect()), key=str) for m in (one, two, left)]
        assert rows[0] == rows[1] == rows[2]
    assert counts(one) == counts(two) == counts(left)
    assert counts(take_back(store, seed, [0, 2])) == {}


def test_every_drawn_token_follows_its_history(spark, model):
    grams = stored_grams(model.token, model.node)
    known = counts(model)
    posts = spark.createDataFrame([(i, ["zzz", "the", "b"]) for i in range(200)] + [(900, ["zzz"]), (901, [])], "post_id long, tokens array<string>")
    replies = {r["post_id"]: r for r in generate_replies(posts, grams, max_tokens=12).collect()}
    assert len(replies) == 202
    assert tuple(replies[900])[1:] == tuple(replies[901])[1:] == (None, None, [])
    followers = defaultdict(set)
    for d, gram in known:
        followers[(d, gram[:-1])].add(gram[-1])

    def steps(near, tokens, direction):
        for token in tokens:
            history = next(h for h in (tuple(near[-k:]) for k in (3, 2, 1) if len(near) >= k) if followers[(direction, h)])
            assert token in followers[(direction, history)]
            near = [*near, token]

    rarest = min(["the", "b"], key=lambda t: known[(1, (t,))])
    for reply in (replies[i] for i in range(200)):
        at = reply["keyword_pos"] - 1
        assert reply["keyword"] == reply["reply"][at] == rarest
        steps([rarest], reply["reply"][:at][::-1], -1)
        steps(reply["reply"][: at + 1], reply["reply"][at + 1 :], 1)
    # Single steps follow the counts.
    drawn = Counter((reply["reply"] + ["<END>"])[reply["keyword_pos"]] for reply in replies.values() if reply["keyword"] and reply["keyword_pos"] == 1)
    shares = {t: known[(1, (rarest, t))] / sum(known[(1, (rarest, f))] for f in followers[(1, (rarest,))]) for t in followers[(1, (rarest,))]}
    assert all(abs(drawn[t] / drawn.total() - share) < 5 * (share / drawn.total()) ** 0.5 for t, share in shares.items())


def test_a_load_in_pieces_gives_the_same_model(spark, model, monkeypatch):
    """Sorted and linked piece by piece, new grams get the ids and parents that one pass gives them."""
    records = R.keyed_records(lines(spark, seed=5))

    def load():
        result = fold(model, records, 7)
        pieces = len(result.changed["grams"])
        after = new_store(spark).publish(model, result.changed, "more")
        result.release()
        return pieces, sorted(map(tuple, after.node.collect())), sorted(map(tuple, after.token.collect()))

    whole = load()
    monkeypatch.setattr(M, "PIECE_ROWS", 50)
    assert len(M.sort_pieces(merged_grams(spark))) == 1 + M.SORT_PIECES
    pieces = load()
    assert whole[0] == 1 and pieces[0] == 7
    assert pieces[1:] == whole[1:]


def merged_grams(spark):
    """40 stored grams and 1,000 new ones."""
    return spark.range(1040).selectExpr("id >= 40 as is_new", "if(id < 40, id, null) as seq", "if(id < 40, null, struct(id as ord, 0L as rest)) as first")
