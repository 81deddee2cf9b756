"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Each group is numbered in this many cells at once, so a group that holds most
# rows is still shared by many tasks.
CELLS = 1024


def number_within(rows: DataFrame, group: str, order: str, into: str) -> DataFrame:
    """Add ``into``: 0, 1, 2, ... within each value of ``group``.

    Rows are dealt to cells by a hash of ``order`` and numbered by it inside a
    cell; a small table of cell sizes gives each cell its first number. ``rows``
    is read twice, so pass a written table. Rows equal in ``order`` get
    different numbers in either order.
    """
    rows = rows.withColumn("_cell", F.pmod(F.xxhash64(order), F.lit(CELLS)).cast("int"))
    before = Window.partitionBy(group).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy(group, "_cell").agg(F.count("*").alias("_rows"))
              .select(F.col(group).alias("_group"), F.col("_cell").alias("_of"),
                      F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    inside = F.row_number().over(Window.partitionBy(group, "_cell").orderBy(order)).cast("long") - 1
    return (rows.withColumn("_inside", inside)
            .join(firsts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_cell") == F.col("_of")))
            .withColumn(into, F.col("_first") + F.col("_inside"))
            .drop("_cell", "_inside", "_group", "_of", "_first"))
