"""Physical plans: no Python in the hot path, no single-task shuffle, pruned scans."""

from __future__ import annotations

import pytest

from chainloom.plans import corpus, feed, stored

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")

JOBS = [
    corpus.tokenize_lossless,
    corpus.tokenize_compat,
    corpus.expand_ngrams,
    corpus.forward_ngram_counts,
    corpus.reverse_ngram_counts,
    corpus.token_counters,
    corpus.ngram_count_spectrum,
    feed.cast_post_keys,
    feed.post_revision_history,
    feed.date_regressions,
    feed.closed_vocab_ngrams,
    stored.transition_probabilities,
    stored.top_next_tokens,
    stored.current_post_text,
    stored.score_lines_mle,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_no_python_and_no_single_partition_shuffle(spark, small, job):
    plan = plan_text(job(spark, small))
    assert not any(node in plan for node in PYTHON_NODES)
    assert "SinglePartition" not in plan


def test_counting_scan_reads_only_the_line_column(spark, small):
    plan = plan_text(corpus.forward_ngram_counts(spark, small))
    assert "ReadSchema: struct<line:string>" in plan


def test_feed_scan_prunes_columns(spark, small):
    plan = plan_text(feed.cast_post_keys(spark, small))
    assert "ReadSchema: struct<ord:bigint,line:string>" in plan
