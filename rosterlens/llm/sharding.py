"""Byte-balanced shards by histogram sort.

Rows have a sort key; the shards are ranges of it. The bytes below candidate
boundaries are counted exactly over all partitions, and the probes close in on
each splitter until it is within tolerance of its share. Only then do rows move,
once.
"""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.numbering import number_within
from rosterlens.session import materialize
from rosterlens.sources.tables import read_table

GROUP_BITS, ID_BITS, PROBE_BITS = 40, 20, 10


def spread_key(group: Column, row: Column) -> Column:
    """A sort key that keeps equal ``group`` values together and can still part them by ``row``."""
    return (F.shiftleft(F.shiftrightunsigned(F.xxhash64(group), 64 - GROUP_BITS), ID_BITS)
            .bitwiseOR(F.shiftrightunsigned(F.xxhash64(row), 64 - ID_BITS)))


def find_splitters(rows: DataFrame, shards: int, tolerance: float) -> list[int]:
    """Keys that part ``rows`` (key, size) into ``shards`` ranges of nearly equal bytes.

    Each splitter misses its share by at most ``tolerance`` of a shard, or by
    half of the largest key's rows where no key comes closer.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    targets = {k: total * k / shards for k in range(1, shards)}
    found: dict[int, int] = {}
    ranges, bits = {0: 0}, GROUP_BITS + ID_BITS  # first key of a range -> bytes below it
    while targets:
        finer = bits - PROBE_BITS
        probed = (rows.where(F.shiftright("key", bits).isin([low >> bits for low in ranges]))
                  .groupBy(F.shiftright("key", finer).alias("bin")).agg(F.sum("size").alias("bytes")))
        counted = {row["bin"] << finer: row["bytes"] for row in probed.collect()}
        closer: dict[int, int] = {}
        for low, below in ranges.items():
            bins = sorted(key for key in counted if low <= key < low + (1 << bits))
            sums = list(accumulate((counted[key] for key in bins), initial=below))
            for k in [k for k, target in targets.items() if bins and below <= target <= sums[-1]]:
                at = max(1, bisect_left(sums, targets[k]))
                nearest = min((at - 1, at), key=lambda edge: abs(sums[edge] - targets[k]))
                if abs(sums[nearest] - targets[k]) <= tolerance * total / shards or finer == 0:
                    found[k] = bins[at - 1] + (1 << finer if nearest == at else 0)
                    del targets[k]
                else:
                    closer[bins[at - 1]] = sums[at - 1]
        if not closer:
            break
        ranges, bits = closer, finer
    return [found[k] for k in sorted(found)]


def assign_shards(rows: DataFrame, shards: int = 40, tolerance: float = 0.01) -> DataFrame:
    """Add ``shard`` and ``slot`` to rows with the columns key (from ``spread_key``), size and doc_id.

    Shards hold nearly equal bytes, whatever one group's share of the rows.
    Slots are gapless from 0 within a shard. An empty table stays empty; repeated
    rows are kept and get slots of their own.
    """
    rows = materialize(rows, "sizes")
    splitters = find_splitters(rows, shards, tolerance)
    shard = sum(((F.col("key") >= key).cast("int") for key in splitters), F.lit(0))
    return number_within(rows.withColumn("shard", shard), "shard", "doc_id", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 40, tolerance: float = 0.01) -> None:
    """Write ``docs`` (doc_id, text and any other columns) as one folder per shard under ``path``."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long")
    rows = docs.select("doc_id", size.alias("size"), spread_key(F.col("text"), F.col("doc_id")).alias("key"))
    splitters = find_splitters(materialize(rows, "sizes"), shards, tolerance)
    key = spread_key(F.col("text"), F.col("doc_id"))
    docs = docs.withColumn("shard", sum(((key >= at).cast("int") for at in splitters), F.lit(0)))
    part = F.pmod(F.xxhash64("doc_id"), F.lit(16))
    docs.repartition("shard", part).write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deal all documents to 40 shards of nearly equal bytes, equal texts side by side.

    A document weighs the UTF-8 bytes of its text plus 16. ``text_crc32`` lets a
    reader check the text it finds in a shard.
    """
    text = F.coalesce("text", F.lit(""))
    rows = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        spread_key(F.col("text"), F.col("doc_id")).alias("key"))
    return assign_shards(rows).select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                      F.lit(None).cast("int").alias("grown_shard"))
