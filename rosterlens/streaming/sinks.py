"""Idempotent per-batch sinks for foreachBatch."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id:012d}")


def write_batch_parquet(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def write_batch_json(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(batch_path(root, batch_id))


def read_batches(spark, root: str, schema, before: int | None = None) -> DataFrame:
    """Rows appended under ``root`` so far, optionally only by batches before ``before``.

    Reads with the given schema, so a root with no batches yet reads as empty.
    """
    try:
        df = spark.read.schema(schema).option("basePath", root).parquet(os.path.join(root, "batch_id=*"))
    except AnalysisException:
        return spark.createDataFrame([], schema)
    if before is not None:
        df = df.where(F.col("batch_id") < F.lit(before))
    return df.select(*schema.fieldNames())


def trigger_options(available_now: bool, interval: str) -> dict:
    """Run to the end of what has landed and stop, or keep running every ``interval``."""
    return {"availableNow": True} if available_now else {"processingTime": interval}
