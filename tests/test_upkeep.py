"""What loads leave on disk, and how much of a table one task takes."""

from __future__ import annotations

from pathlib import Path
from chainloom.session import new_work_path
from chainloom.sources import tables


def labels(spark) -> dict[str, int]:
    """How many work folders there are, by label."""
    found: dict[str, int] = {}
    for path in Path(new_work_path(spark, "x")).parent.glob("*"):
        label = path.name.rsplit("-", 1)[0]
        found[label] = found.get(label, 0) + 1
    return found


def test_a_large_file_is_dealt_over_more_tasks(spark, tmp_path, monkeypatch):
    spark.range(20000).selectExpr("id", "uuid() as text").coalesce(1).write.parquet(str(tmp_path / "t"))
    size = sum(path.stat().st_size for path in (tmp_path / "t").glob("*.parquet"))
    monkeypatch.setattr(tables, "TASK_BYTES", size // 40)
    dealt = tables.spread(spark.read.parquet(str(tmp_path / "t")))
    assert dealt.rdd.getNumPartitions() >= 40
    assert dealt.count() == 20000
