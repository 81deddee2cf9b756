"""Spreading CPU-heavy per-row work over all task slots."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Round-robin a table scan over the cluster's task slots when it has fewer partitions.

    Per-row work (reply decoding, keyword scanning, text cleaning) costs far
    more than moving its input once. A small table stored as one file arrives
    as one partition and would run on one core; a large table already has more
    partitions than slots and is left as it is (no shuffle added). Call it on a
    plain scan: for a plan with a shuffle, asking for the partition count
    would run that shuffle early under adaptive execution.
    """
    try:
        slots = df.sparkSession.sparkContext.defaultParallelism
        parts = df.rdd.getNumPartitions()
    except Exception:  # sessions without RDD access (Spark Connect) keep the input as it is
        return df
    return df.repartition(slots) if parts < slots else df
