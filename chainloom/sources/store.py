"""Versioned model store on Parquet.

Parquet files are immutable, so every load publishes a new *version*: the
tables it changed are written into a fresh version folder, tables it did not
change are referenced where they already are, and then one manifest row is
appended to ``_manifest``. The manifest row is the completion marker: it is
written only after every table of the version is on disk, and readers take
the newest version listed there. A failed load leaves a folder that no
manifest row points at, which readers never see.

Each manifest row also carries a ``tag`` (a load batch or a stream
micro-batch). Loads that are replayed check the tag and skip themselves, so
folding the same batch twice never doubles its counts.

A version may also hold nothing but *changes*. They wait until somebody opens
the newest version, and are then merged into its tables, once.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chainloom.session import materialize, write_table
from chainloom.sources.tables import MODEL_SCHEMAS, SOURCE_TABLES, read_model_table, table_path

ROLES = ("token", "node", "posts", "posts_token")
GRAMS_SCHEMA = T.StructType(
    [
        T.StructField("dir", T.IntegerType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("key", T.StringType()),
        T.StructField("seq", T.LongType()),
        T.StructField("par", T.LongType()),
        T.StructField("tok", T.LongType()),
        T.StructField("myval", T.LongType()),
        T.StructField("sumval", T.LongType()),
    ]
)
MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("tag", T.StringType()),
        T.StructField("token", T.StringType()),
        T.StructField("node", T.StringType()),
        T.StructField("posts", T.StringType()),
        T.StructField("posts_token", T.StringType()),
        T.StructField("grams", T.StringType()),
        T.StructField("quarantine", T.StringType()),
        T.StructField("committed_at", T.TimestampNTZType()),
        T.StructField("changes", T.StringType()),
        T.StructField("parts", T.ArrayType(T.StringType())),
        T.StructField("mode", T.IntegerType()),
        T.StructField("without", T.ArrayType(T.IntegerType())),
    ]
)


@dataclass
class Model:
    """The four model tables, plus the flat gram table when one is stored."""

    token: DataFrame
    node: DataFrame
    posts: DataFrame
    posts_token: DataFrame
    grams: DataFrame | None = None
    version: int = 0
    paths: dict[str, str | None] = field(default_factory=dict)

    def nodes_with_grams(self) -> DataFrame:
        """Every node with its gram, worked out once where no gram table is stored."""
        if self.grams is None:
            from chainloom.operators.stored import nodes_with_grams

            self.grams = materialize(nodes_with_grams(self.token, self.node), "grams")
        return self.grams

    def flat_grams(self) -> DataFrame:
        """``(dir, n, key, seq, myval)`` for every stored non-seed gram."""
        return self.nodes_with_grams().filter("dir is not null").select("dir", "n", "key", "seq", "myval")


def model_from_paths(spark: SparkSession, paths: dict[str, str | None], version: int = 0) -> Model:
    """A model read from explicit table paths."""
    tables = {role: read_model_table(spark, paths[role], role) for role in ROLES}
    grams = None
    if paths.get("grams"):
        grams = spark.read.schema(GRAMS_SCHEMA).parquet(paths["grams"])
    return Model(grams=grams, version=version, paths=dict(paths), **tables)


def source_model(spark: SparkSession, folder: str) -> Model:
    """The model an earlier load left in a table folder."""
    paths = {role: table_path(folder, name) for role, name in SOURCE_TABLES.items()}
    paths["grams"] = None
    return model_from_paths(spark, paths, version=0)


class ModelStore:
    """Model versions under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.manifest_path = f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except Exception as err:  # no manifest yet: an empty store
            if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
                return None
            raise

    def rows(self) -> list[Row]:
        """The manifest in the order of versions, one small row each; a merged version has one for its changes too."""
        manifest = self._manifest()
        return [] if manifest is None else manifest.orderBy("version", F.col("changes").isNull()).collect()

    def has_tag(self, tag: str) -> bool:
        """Whether a version with this tag is already published."""
        manifest = self._manifest()
        if manifest is None:
            return False
        return manifest.filter(F.col("tag") == tag).limit(1).count() > 0

    def open(self, row: Row) -> Model:
        """The model of a version with tables."""
        return model_from_paths(self.spark, {name: row[name] for name in (*ROLES, "grams")}, version=int(row["version"]))

    def latest(self, base: Model | None = None) -> Model | None:
        """The newest published model, else ``base``. Changes that wait are merged first.

        Where the store only has changes, they are merged into ``base``.
        """
        rows = self.rows()
        written = [r for r in rows if not r["changes"]]
        model = self.open(written[-1]) if written else base
        waiting = [r for r in rows if r["changes"] and (not written or r["version"] > written[-1]["version"])]
        while waiting:
            from chainloom.streaming.log import merge_waiting

            assert model is not None, "changes need the model that they were made to"
            own = list(takewhile(lambda r: r["mode"] == waiting[0]["mode"], waiting))
            earlier = [r for r in rows if r["changes"] and r["version"] < own[0]["version"]]
            model, waiting = merge_waiting(self, model, own, earlier), waiting[len(own) :]
        return model

    def _commit(self, version: int, tags: Sequence[str], quarantine: DataFrame | None, folder: str, **columns) -> None:
        """Write the manifest rows, one version for each tag, after all else and at once."""
        if quarantine is not None:
            columns["quarantine"] = f"{folder}/quarantine"
            quarantine.write.mode("errorifexists").parquet(columns["quarantine"])
        columns["committed_at"] = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        versions = [columns | {"version": version + i, "tag": tag} for i, tag in enumerate(tags)]
        rows = [tuple(row.get(name) for name in MANIFEST_SCHEMA.names) for row in versions]
        self.spark.createDataFrame(rows, MANIFEST_SCHEMA).coalesce(1).write.mode("append").parquet(self.manifest_path)

    def _next(self, base_version: int = 0) -> int:
        manifest = self._manifest()
        newest = manifest.agg(F.max("version")).first()[0] if manifest is not None else None
        return (base_version if newest is None else newest) + 1

    def _folder(self, version: int) -> str:
        # A load that was killed leaves its folder behind; the next attempt must not meet it.
        return f"{self.root}/v{version:08d}-{uuid.uuid4().hex[:12]}"

    def append(self, changes: dict[str, DataFrame], mode: int, tags: Sequence[str], quarantine: DataFrame | None = None) -> None:
        """Write ``changes`` made under a load mode as the next version for each tag, without touching the model's tables."""
        version = self._next()
        folder = self._folder(version)
        for name, df in changes.items():
            write_table(df, f"{folder}/changes/{name}")
        self._commit(version, tags, quarantine, folder, changes=f"{folder}/changes", parts=list(changes), mode=mode)

    def publish(
        self,
        base: Model,
        changed: dict[str, DataFrame | list[DataFrame]],
        tag: str,
        quarantine: DataFrame | None = None,
        version: int | None = None,
        without: list[int] | None = None,
    ) -> Model:
        """Write the ``changed`` tables as the next version, or as the tables of ``version``, then its manifest row.

        Unchanged tables keep pointing at ``base``'s files. A ``grams`` table
        holds every node and is written as the node table too; it is dropped
        when the node table changes without it. The pieces of a table that is given as
        a list are written one after the other. ``without`` lists
        the load batches that were taken back.
        """
        version = version or self._next(base.version)
        folder = self._folder(version)
        paths: dict[str, str | None] = {name: base.paths.get(name) for name in (*ROLES, "grams")}
        if "node" in changed and "grams" not in changed:
            paths["grams"] = None
        for name, df in changed.items():
            if name != "node" or "grams" not in changed:
                for place, piece in enumerate(df if isinstance(df, list) else [df]):
                    write_table(piece, f"{folder}/{name}", more=place > 0)
                paths[name] = f"{folder}/{name}"
        if "grams" in changed:
            paths["node"] = paths["grams"]
        self._commit(version, [tag], quarantine, folder, **paths, without=without)
        return model_from_paths(self.spark, paths, version=version)

    def versions(self) -> DataFrame:
        """One manifest row per published version; that of its tables once its changes are merged."""
        manifest = self._manifest()
        if manifest is None:
            return self.spark.createDataFrame([], MANIFEST_SCHEMA)
        written = manifest.filter("changes is null")
        return written.unionByName(manifest.join(written.select("version"), "version", "left_anti").select(manifest.columns))


def init_model(spark: SparkSession) -> Model:
    """An empty model: the three seed tokens and the three seed nodes.

    Tokens 0, 1 and 2 are ``''``, ``<END>`` and ``<BEG>``. Node 0 is the shared
    root; nodes 1 and -1 are the forward and reverse roots, labelled with
    ``<END>`` and ``<BEG>``. Learned tokens and nodes start after these.
    """
    token = spark.createDataFrame([(0, "", 0, 0), (1, "<END>", 0, 0), (2, "<BEG>", 0, 0)], MODEL_SCHEMAS["token"])
    node = spark.createDataFrame([(0, 0, 0, 0, 0), (1, 0, 1, 0, 0), (-1, 0, 2, 0, 0)], MODEL_SCHEMAS["node"])
    posts = spark.createDataFrame([], MODEL_SCHEMAS["posts"])
    posts_token = spark.createDataFrame([], MODEL_SCHEMAS["posts_token"])
    return Model(token=token, node=node, posts=posts, posts_token=posts_token)
