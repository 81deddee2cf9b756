"""Dense 1..N positions over a total order without a single-task window.

``row_number()`` over an unpartitioned window moves every row to one task.
Here the rows are range-partitioned and sorted by the order columns, written
once to the shared checkpoint folder so the partitioning is fixed,
and each row's position is its partition's offset (the sum of the sizes of
the partitions before it; only one size per partition reaches the driver,
as in ``zipWithIndex``) plus its place inside the partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from rosterlens.session import materialize


def global_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                stage_input: bool = False, rank_type: str = "int") -> DataFrame:
    """Add ``rank_col`` = 1, 2, ... following ``order``, which must be a total order.

    Numbers that have to go beyond 2,147,483,647 need the ``rank_type`` long.

    The range partitioner samples its input before sorting it, which runs the
    upstream plan once more; ``stage_input`` writes the input first so an
    expensive upstream (cleaning, joins of a whole run) is computed once.
    """
    columns = df.columns
    if stage_input:
        df = materialize(df, "rank-input")
    placed = materialize(df.orderBy(*order)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_seq", F.monotonically_increasing_id()), "rank")
    # One size per partition (as zipWithIndex does): the only values brought to
    # the driver, turned into running offsets and broadcast back.
    sizes = sorted((r["_part"], r["_n"]) for r in
                   placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n")).collect())
    running, rows = 0, []
    for part, n in sizes:
        rows.append((part, running))
        running += n
    offsets = placed.sparkSession.createDataFrame(rows, "_part int, _off long")
    in_part = F.col("_seq") - F.shiftleft(F.col("_part").cast("long"), 33)
    position = (F.col("_off") + in_part + F.lit(1)).cast(rank_type).alias(rank_col)
    return placed.join(F.broadcast(offsets), "_part").select(position, *columns)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their positions (k is small and fixed).

    ``orderBy().limit(k)`` runs as a distributed top-k (each task keeps its
    best k); the positions are numbered over those at most k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias(rank_col), *df.columns)


def lag_in_order(df: DataFrame, key: str, order: list[str], values: list[str], prefix: str = "prev_") -> DataFrame:
    """Add the previous row's ``values`` within the same ``key``, following ``order``.

    Equivalent to ``lag`` over a window partitioned by ``key``, without
    sending all rows of one key to one task: the rows are range-sorted by
    (key, order), so a key with a large share of the rows spans several
    balanced partitions. Each partition computes its own lags, and its first
    row takes the last row of the preceding non-empty partition, from a table
    with one row per partition.
    """
    sort_cols = [key, *order]
    placed = materialize(df.orderBy(*sort_cols)
                         .withColumn("_part", F.spark_partition_id())
                         .withColumn("_seq", F.monotonically_increasing_id()), "lag")
    carried = [key, *values]
    last = F.max_by(F.struct(*[F.col(c).alias(c) for c in carried]), "_seq")
    # The last row of each partition, one per partition, brought to the driver
    # and shifted by one partition: each partition learns its predecessor's tail.
    per_part = sorted(((r["_part"], r["_tail"]) for r in
                       placed.groupBy("_part").agg(last.alias("_tail")).collect()), key=lambda t: t[0])
    shifted = [(part, per_part[i - 1][1] if i else None) for i, (part, _) in enumerate(per_part)]
    tail_type = placed.select(F.struct(*[F.col(c).alias(c) for c in carried])).schema[0].dataType
    tails = placed.sparkSession.createDataFrame(
        shifted, StructType([StructField("_part", IntegerType()), StructField("_before", tail_type)]))
    within = Window.partitionBy("_part").orderBy("_seq")
    lagged = placed.select("*", *[F.lag(c).over(within).alias(f"_lag_{c}") for c in carried],
                           F.row_number().over(within).alias("_pos"))
    joined = lagged.join(F.broadcast(tails), "_part")
    first = F.col("_pos") == 1
    prev_key = F.when(first, F.col("_before")[key]).otherwise(F.col(f"_lag_{key}"))
    same = prev_key == F.col(key)
    out = [F.when(same, F.when(first, F.col("_before")[c]).otherwise(F.col(f"_lag_{c}"))).alias(prefix + c)
           for c in values]
    return joined.select(*df.columns, *out, same.alias("_has_prev")).withColumn(
        "_has_prev", F.coalesce("_has_prev", F.lit(False)))
