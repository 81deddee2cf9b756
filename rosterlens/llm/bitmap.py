"""Fixed-size bitmaps of hashed keys, tested inside generated code before a join.

A bitmap is an array of longs, held as a scalar subquery or as a literal. It lets rows pass that
may have a partner, plus a few that do not; the join behind it decides. As more
keys fill it, more rows pass and results stay the same.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _bit(key: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned(key, 58).cast("int"))


def key_bitmap(keys: DataFrame, key: str, words: int, literal: bool = False) -> Column:
    """Bitmap of the long column ``key`` in ``words`` longs (a power of two).

    Inside lambda functions, where Spark allows no subquery, use a small ``literal`` one.
    """
    cells = (keys.where(F.col(key).isNotNull())
             .groupBy(F.col(key).bitwiseAND(F.lit(words - 1)).cast("int").alias("cell"))
             .agg(F.bit_or(_bit(F.col(key))).alias("bits")))
    every = keys.sparkSession.range(words).select(F.col("id").cast("int").alias("cell"))
    filled = every.join(cells, "cell", "left").select("cell", F.coalesce("bits", F.lit(0)).alias("bits"))
    bitmap = filled.agg(F.transform(F.sort_array(F.collect_list(F.struct("cell", "bits"))), lambda x: x["bits"]))
    return F.lit(np.array(bitmap.first()[0], dtype=np.int64)) if literal else bitmap.scalar()


def may_contain(bitmap: Column, key: Column, words: int) -> Column:
    """False only where ``key`` is surely not in the bitmap."""
    cell = F.get(bitmap, key.bitwiseAND(F.lit(words - 1)).cast("int"))
    return cell.bitwiseAND(_bit(key)) != 0
