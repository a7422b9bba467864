"""Spark session settings and shared work folders.

Jobs that write (model versions, quarantine tables, streaming checkpoints,
intermediate tables) put their files under the cluster's shared checkpoint
folder, ``spark.checkpoint.dir``, never in a machine-local folder.
"""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

#: The folders that this process wrote intermediate tables to.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

# Settings that matter at scale: adaptive execution re-plans joins and
# partition counts from runtime sizes and splits skewed join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "chainloom",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """A session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables.

    It is ``spark.checkpoint.dir``. A local session may leave that unset and
    gets a folder under its warehouse; on a cluster, whose executors may not
    reach that, it is an error. ``DataFrame.checkpoint`` needs
    the folder too, so the SparkContext is pointed at it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder path under the shared checkpoint folder, unique per call."""
    return f"{checkpoint_root(spark)}/chainloom/{label}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, path: str, more: bool = False) -> None:
    """Write ``df`` as a new Parquet table, and let go of the shuffle files that it took as soon as it is written.

    With ``more`` it is added to the table that an earlier call has begun.
    """
    conf, setting = df.sparkSession.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = conf.get(setting)
    conf.set(setting, "true")
    try:
        df.write.mode("append" if more else "errorifexists").option("compression", "zstd").parquet(path)
    finally:
        conf.set(setting, before)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Unlike ``checkpoint()``, the result carries no size estimate from its
    lineage, so loops that join their own output stay cheap to plan.
    """
    path = new_work_path(df.sparkSession, label)
    write_table(df, path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete the files of tables that :func:`materialize` returned in this process.

    Call it once all that was derived from them is written. Other tables are an error.
    """
    for table in tables:
        spark = table.sparkSession
        path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's ``spark.sql.shuffle.partitions``."""
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
