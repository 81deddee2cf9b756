"""Published snapshots of the member store.

A store folder holds table files that are never changed, and a manifest with one
line per snapshot that names them. Publishing adds one small file to the manifest,
so readers switch to all tables of a snapshot in one step, and a job that fails
before that leaves them on the previous one. One job at a time may publish.

A table may consist of layers: a whole table and, for each later run, a folder
with only the rows that the run added or changed. Reading puts them together, so
a run writes as much as it changes, however long the history is.
"""

from __future__ import annotations

import os
from functools import reduce
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.sources.store import STORE_SCHEMAS, conform

MANIFEST = "manifest"
MANIFEST_SCHEMA = "version long, run_id long, tables map<string, array<string>>"
# Columns by which a later layer's row replaces an earlier one.
REPLACED_BY = {"member_roster": ["member_id"], "member_skill_links": ["member_id", "skill_id", "enrichment_version"]}


class Snapshot(NamedTuple):
    """One published state of the store: its number, the run that made it, and each table's layers."""

    store_dir: str
    version: int
    run_id: int | None
    tables: dict[str, list[str]]


def newest_snapshot(spark: SparkSession, store_dir: str) -> Snapshot | None:
    """The snapshot published last, or None where none is."""
    try:
        published = spark.read.schema(MANIFEST_SCHEMA).json(os.path.join(store_dir, MANIFEST))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = published.orderBy(F.desc("version")).first()
    return last and Snapshot(store_dir, last["version"], last["run_id"], last["tables"])


def publish(spark: SparkSession, store_dir: str, tables: dict[str, list[str]], run_id: int | None) -> Snapshot:
    """Make ``tables`` (name: layers, as folders under ``store_dir``) what readers of the store find.

    Tables not named stay as they are in the newest snapshot.
    """
    before = newest_snapshot(spark, store_dir)
    after = Snapshot(store_dir, before.version + 1 if before else 1, run_id, {**(before.tables if before else {}), **tables})
    missing = STORE_SCHEMAS.keys() - after.tables.keys()
    if missing:
        raise ValueError(f"a snapshot needs all store tables; missing: {', '.join(sorted(missing))}")
    line = spark.createDataFrame([(after.version, run_id, after.tables)], MANIFEST_SCHEMA)
    line.coalesce(1).write.mode("append").json(os.path.join(store_dir, MANIFEST))
    return after


def finished(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table that was written to the end."""
    try:
        spark.read.text(os.path.join(path, "_SUCCESS"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True


def write_layer(rows: DataFrame, store_dir: str, folder: str, name: str, resume: bool = False) -> str:
    """Write rows of the store table ``name`` to a folder of the store; returns its place for ``publish``.

    With ``resume``, a finished layer is kept as it is, so a job that is started again goes on behind it.
    """
    layer = os.path.join(folder, f"{name}.parquet")
    if not resume or not finished(rows.sparkSession, os.path.join(store_dir, layer)):
        conform(rows, name).write.mode("overwrite").parquet(os.path.join(store_dir, layer))
    return layer


def _last_layer(layers: list[DataFrame], keys: list[str]) -> DataFrame:
    """For each key in the layers above the first, the last layer that has it."""
    above = [layer.select(*keys, F.lit(at).alias("_layer")) for at, layer in enumerate(layers) if at]
    return reduce(DataFrame.union, above).groupBy(*keys).agg(F.max("_layer").alias("_last"))


def read_snapshot_table(spark: SparkSession, snapshot: Snapshot, name: str) -> DataFrame:
    """One store table of a snapshot, its layers put together.

    Members and skill links of a later layer replace earlier rows of the same key. A
    member with persona rows in a later layer has no current row in the earlier ones.
    """
    layers = [spark.read.schema(STORE_SCHEMAS[name]).parquet(os.path.join(snapshot.store_dir, path))
              for path in snapshot.tables[name]]
    rows = reduce(DataFrame.union, [layer.withColumn("_layer", F.lit(at)) for at, layer in enumerate(layers)])
    if len(layers) > 1 and name in REPLACED_BY:
        last = _last_layer(layers, REPLACED_BY[name])
        rows = rows.join(last, REPLACED_BY[name], "left").where("_last is null or _last = _layer")
    elif len(layers) > 1 and name == "persona_history":
        rows = rows.join(_last_layer(layers, ["member_id"]), "member_id", "left").withColumn(
            "is_current", F.when(F.col("_last") > F.col("_layer"), F.lit(False)).otherwise(F.col("is_current")))
    return rows.select(*STORE_SCHEMAS[name].fieldNames())


def open_store(spark: SparkSession, store_dir: str) -> dict[str, DataFrame]:
    """The six tables of the newest snapshot by name: the way for searches and reports to read the store."""
    snapshot = newest_snapshot(spark, store_dir)
    if snapshot is None:
        raise FileNotFoundError(f"no snapshot of the member store is published in {store_dir}")
    return {name: read_snapshot_table(spark, snapshot, name) for name in STORE_SCHEMAS}
