"""No result depends on the number of shuffle partitions, ids included."""

from __future__ import annotations

from chainloom.plans import corpus, feed


def rows(df):
    return sorted(tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in df.collect())


def test_ids_and_counts_do_not_depend_on_partition_count(spark, small):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for parts in ("3", "11"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append(
                (
                    rows(feed.assign_token_ids(spark, small)),
                    rows(feed.assign_node_ids(spark, small)),
                    rows(feed.upsert_posts_job(spark, small)),
                    rows(corpus.token_counters(spark, small)),
                )
            )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
