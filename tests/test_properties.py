"""Jobs whose result has no exact SQL statement, checked against brute force or their laws.

Small inputs are built in the tests; the stored-model jobs also run on the
sf0.001 tables.
"""

from __future__ import annotations

import math
from collections import Counter, deque

import pytest
from pyspark.sql import functions as F

from chainloom.functions import grams as G
from chainloom.operators import ngrams as NG
from chainloom.operators import records
from chainloom.plans import corpus, feed, stored

END = "<END>"
# Made-up training and test lines, with a repeated line, an empty line and an unseen word.
TRAIN = ["a b c a b", "a b c a b", "b c d", "", "c a b d d"]
TEST = ["a b c d", "a x b", "", "d d d"]


def padded(line):
    return [END, *line.split(), END] if line else [END, END]


def brute_counts(lines):
    counts = Counter()
    for line in lines:
        s = padded(line)
        for i in range(1, len(s) + 1):
            for n in range(1, min(i, 4) + 1):
                counts[tuple(s[i - n : i])] += 1
    return counts


def lines_frame(spark, lines):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(lines)], "ord long, text string")
    return NG.with_padded(NG.tokenize_records(df))


def grams_frame(spark, counts):
    rows = [(1, len(g), G.SEP.join(g), c) for g, c in counts.items()]
    return spark.createDataFrame(rows, "dir int, n int, key string, myval long")


def stored_bigrams(spark, small):
    g = stored.grams(spark, small).filter((F.col("dir") == 1) & (F.col("n") == 2) & (F.col("myval") > 0))
    return [tuple(r["gram"]) + (r["myval"],) for r in g.collect()]


def test_reachable_tokens_equal_breadth_first_search(spark, small):
    edges = {}
    for a, b, _ in stored_bigrams(spark, small):
        edges.setdefault(a, set()).add(b)
    steps, queue = {}, deque([(END, 0)])
    while queue:
        node, d = queue.popleft()
        for nxt in edges.get(node, ()):
            if nxt not in steps:
                steps[nxt] = d + 1
                queue.append((nxt, d + 1))
    got = {r["ttext"]: r["steps"] for r in stored.tokens_reachable_from_start(spark, small).collect()}
    assert got == steps


def test_stationary_distribution_is_a_fixed_point(spark, small):
    pi = {r["ttext"]: r["prob"] for r in stored.chain_stationary_distribution(spark, small).collect()}
    assert sum(pi.values()) == pytest.approx(1.0, abs=1e-9)
    out, totals = {}, Counter()
    for a, b, c in stored_bigrams(spark, small):
        totals[a] += c
    moved = Counter()
    for a, b, c in stored_bigrams(spark, small):
        moved[b] += pi.get(a, 0.0) * c / totals[a]
    spread = (1.0 - sum(moved.values())) / len(pi)
    for t, p in pi.items():
        out[t] = moved[t] + spread
    assert sum(abs(out[t] - pi[t]) for t in pi) < 1e-6


def test_generated_samples_follow_the_chain(spark, small):
    grams = stored.grams(spark, small).filter(F.col("dir") == 1)
    counts = {tuple(r["gram"]): r["myval"] for r in grams.collect()}
    contexts = {g[:-1] for g in counts if len(g) >= 2}
    rows = stored.generate_text_from_chain(spark, small, count=20, seed=3).collect()
    assert sorted(r["sample_id"] for r in rows) == list(range(1, 21))
    for r in rows:
        hist = [END]
        assert len(r["tokens"]) <= 50
        for t in list(r["tokens"]) + ([END] if len(r["tokens"]) < 50 else []):
            h = next(tuple(hist[-j:]) for j in range(min(3, len(hist)), 0, -1) if tuple(hist[-j:]) in contexts)
            assert counts.get(h + (t,), 0) > 0
            hist.append(t)
    other = stored.generate_text_from_chain(spark, small, count=20, seed=4).collect()
    assert sorted(map(tuple, (r["tokens"] for r in rows))) != sorted(map(tuple, (r["tokens"] for r in other)))


def test_approximate_jobs_within_their_bounds(spark, small):
    exact = corpus.forward_ngram_counts(spark, small)
    distinct = {r["n"]: r["c"] for r in exact.groupBy("n").agg(F.count("*").alias("c")).collect()}
    for r in corpus.approx_distinct_ngrams(spark, small).collect():
        assert abs(r["approx_distinct"] - distinct[r["n"]]) <= 0.05 * distinct[r["n"]]

    totals = {r["n"]: r["t"] for r in exact.groupBy("n").agg(F.sum("cnt").alias("t")).collect()}
    counts = {tuple(r["gram"]): r["cnt"] for r in exact.collect()}
    phi = 0.001
    heavy = {tuple(r["gram"]): r["est_cnt"] for r in corpus.approx_heavy_ngrams(spark, small, phi).collect()}
    for g, c in counts.items():
        if c >= phi * totals[len(g)]:
            assert g in heavy
    for g, est in heavy.items():
        assert counts[g] >= phi * totals[len(g)] / 2
        assert abs(est - counts[g]) <= 0.1 * phi * totals[len(g)]

    recs = feed.keyed_records(spark, small)
    lengths = sorted(r[0] for r in recs.select(F.size("tokens")).collect())
    for r in feed.approx_record_length_quantiles(spark, small).collect():
        lo = sum(1 for k in lengths if k < r["value"])
        hi = sum(1 for k in lengths if k <= r["value"])
        target = r["q"] * len(lengths)
        assert lo - 0.01 * len(lengths) <= target <= hi + 0.01 * len(lengths)

    per_batch = recs.select("batch_no", F.explode("tokens").alias("t")).groupBy("batch_no").agg(
        F.countDistinct("t").alias("c")
    )
    exact_tokens = {r["batch_no"]: r["c"] for r in per_batch.collect()}
    for r in feed.approx_distinct_tokens_per_batch(spark, small).collect():
        assert abs(r["approx_tokens"] - exact_tokens.get(r["batch_no"], 0)) <= 0.05 * max(exact_tokens.get(r["batch_no"], 0), 1)


def test_the_resume_point_is_the_ord_of_its_rank(spark, monkeypatch):
    monkeypatch.setattr(records, "RANGES", 3)
    ords = [-7, -2, 0, 1, 5, 6, 40, 1000, 10**12]
    feed = spark.createDataFrame([(n,) for n in reversed(ords)], "ord long")
    assert [records.resume_threshold(feed, n) for n in (0, 1, 4, 7, 8, 9)] == [-7, -2, 5, 1000, 10**12, None]
    assert records.resume_threshold(feed.limit(0), 3) is None
