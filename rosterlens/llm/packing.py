"""Batches of similar lengths with as little padding as possible.

The lengths of all rows form one histogram. Dynamic programming over it chooses
the bucket boundaries that minimise padding; inside each bucket, rows are dealt
to batches of a fixed token budget.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.byte_bpe import ByteBpe
from rosterlens.llm.numbering import number_within
from rosterlens.llm.worker_state import kept
from rosterlens.session import materialize
from rosterlens.sources.tables import read_table

BUCKETS, TOKEN_BUDGET = 24, 1 << 16
# Lengths share a histogram bin with others that agree in this many leading bits.
LEADING_BITS = 8


def best_boundaries(tops: np.ndarray, rows: np.ndarray, buckets: int) -> list[int]:
    """The bucket tops, out of the ascending ``tops``, that pad ``rows`` least in total."""
    buckets = min(buckets, len(tops))
    if not buckets:
        return []
    below = np.concatenate([[0], np.cumsum(rows)]).astype(np.float64)
    cost = tops * below[1:]
    cuts = []
    for _ in range(buckets - 1):
        # Entry [j, i]: bins up to i end a bucket that begins after bin j.
        totals = cost[:, None] + tops[None, :] * (below[None, 1:] - below[1:, None])
        totals[np.tril_indices(len(tops))] = np.inf
        before = np.argmin(totals, axis=0)
        best = totals[before, np.arange(len(tops))]
        cuts.append(np.where(best < cost, before, -1))
        cost = np.minimum(cost, best)
    chosen, at = [], len(tops) - 1
    for before in reversed([None, *cuts]):
        if before is None or at < 0:
            break
        if before[at] >= 0:
            chosen.append(int(tops[at]))
            at = before[at]
    return sorted({*chosen, int(tops[at])} if at >= 0 else chosen)


def pack_batches(rows: DataFrame, length: str, order: str = "doc_id", buckets: int = BUCKETS,
                 budget: int = TOKEN_BUDGET) -> DataFrame:
    """Add bucket, padded_length, batch and place to ``rows`` (any columns) by the column ``length``.

    A batch holds as many rows of one bucket as fit ``budget`` at the padded
    length, at least one, so a longer row has a batch to itself. Null lengths
    count as 0. Every row is in exactly one batch; at most one batch per bucket
    is not full.
    """
    rows = materialize(rows.withColumn(length, F.coalesce(F.col(length), F.lit(0)).cast("long")), "lengths")
    shift = F.greatest(F.lit(0), F.length(F.bin(length)) - LEADING_BITS)
    bins = (rows.groupBy(F.expr(f"shiftright({length}, greatest(0, length(bin({length})) - {LEADING_BITS}))").alias("lead"),
                         shift.alias("shift"))
            .agg(F.max(length).alias("top"), F.count("*").alias("rows")).orderBy("top").toPandas())
    tops = best_boundaries(bins["top"].to_numpy(np.int64), bins["rows"].to_numpy(np.int64), buckets)
    bucket = sum(((F.col(length) > top).cast("int") for top in tops[:-1]), F.lit(0))
    padded = F.get(F.array(*[F.lit(top).cast("long") for top in tops or [0]]), F.col("bucket"))
    fits = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(F.lit(1), "padded_length")))
    return (number_within(rows.withColumn("bucket", bucket), "bucket", order, "_slot")
            .withColumn("padded_length", padded)
            .withColumn("batch", F.floor(F.col("_slot") / fits)).withColumn("place", (F.col("_slot") % fits).cast("int"))
            .drop("_slot"))


def token_lengths(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokens of every text under a byte-level BPE vocabulary: doc_id, n_tokens. A null text has none."""
    vocabulary = Path(vocabulary_path).read_bytes()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(("byte_bpe", vocabulary, False), lambda: ByteBpe(vocabulary, marks=False))
        for batch in batches:
            lengths = [len(encoder.ids(text.as_py() or "")) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(lengths, pa.int64())], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_tokens long")


def pack_documents(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """Batch plan for training: every document with its length in tokens, bucket, batch and place.

    The vocabulary is byte_bpe_50k.json in the folder that TOKENIZER_DIR names, unless a path is given.
    """
    vocabulary_path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_batches(token_lengths(docs, vocabulary_path), "n_tokens")


def document_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The batch plan of all documents."""
    return pack_documents(read_table(spark, tables_dir, "documents"))
