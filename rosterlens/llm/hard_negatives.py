"""Hard negatives for contrastive training: close to an anchor, but with another label.

A positive of an anchor sets a window of scores in which its negatives have to
lie. The upper limits of all positives cut the scores into disjoint slots. One
pass over the rows keeps the best few per slot; the negatives of a positive are then
the best of its own slot and all lower ones, so overlapping windows never need
another pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rosterlens.session import materialize, scratch_path
from rosterlens.sources.tables import read_table

POSITIVES, NEGATIVES = 5, 5
# A negative scores at least this many percent of the positive.
LEAST_PERCENT = 80
# Anchors handled per pass over the rows; a pass sends them to every task.
ANCHORS_PER_PASS = 4096
# Scores held at a time within a task.
SCORES_PER_STEP = 1 << 20


class Best:
    """The ``k`` best (score, id) of each group seen so far: higher scores first, then smaller ids."""

    def __init__(self, k: int):
        self.k = k
        self.groups = self.scores = self.ids = np.zeros(0, dtype=np.int64)

    def add(self, groups: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        groups, scores, ids = (np.concatenate(pair) for pair in
                               ((self.groups, groups), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, groups))
        groups = groups[order]
        firsts = np.flatnonzero(np.diff(groups, prepend=-1))
        place = np.arange(len(groups)) - np.repeat(firsts, np.diff(np.append(firsts, len(groups))))
        order = order[place < self.k]
        self.groups, self.scores, self.ids = groups[place < self.k], scores[order], ids[order]

    def floor(self, groups: int) -> np.ndarray:
        """For each group the score that a further row must reach to matter."""
        least = np.full(groups, -np.inf)
        lasts = np.flatnonzero(np.diff(self.groups, append=-1))
        full = lasts[np.bincount(self.groups, minlength=groups)[self.groups[lasts]] == self.k]
        least[self.groups[full]] = self.scores[full]
        return least


def blocks_of(batches: Iterator[pa.RecordBatch], width: int, anchors: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(ids, labels, vectors) of as many rows at a time as give ``SCORES_PER_STEP`` scores with ``anchors``.

    Vectors are cut or filled with zeros to ``width``, which leaves their product with
    an anchor of that width as it is.
    """
    step = max(1, SCORES_PER_STEP // max(1, anchors))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            part = batch.slice(at, step)
            sizes = part.column(2).value_lengths().to_numpy(zero_copy_only=False)
            values = part.column(2).flatten().to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(sizes)), sizes)
            column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            vectors = np.zeros((len(sizes), width))
            inside = column < width
            vectors[row[inside], column[inside]] = values[inside]
            yield part.column(0).to_numpy(), part.column(1).to_numpy(), vectors


def nearest_of_label(batches: Iterator[pa.RecordBatch], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                     k: int) -> Iterator[pa.RecordBatch]:
    """For each anchor the ``k`` best other rows of its label among the rows of one task."""
    best = Best(k)
    by_label = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
    for row_ids, row_labels, rows in blocks_of(batches, vectors.shape[1], len(ids)):
        floor = best.floor(len(ids))
        for label, anchors in by_label.items():
            same = np.flatnonzero(row_labels == label)
            scores = vectors[anchors] @ rows[same].T
            at, row = np.nonzero((scores >= floor[anchors, None]) & (ids[anchors, None] != row_ids[None, same]))
            best.add(anchors[at], scores[at, row].astype(np.int64), row_ids[same[row]])
    yield pa.RecordBatch.from_arrays([ids[best.groups], best.scores, best.ids], ["anchor_id", "score", "id"])


def best_per_slot(batches: Iterator[pa.RecordBatch], ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                  limits: np.ndarray, percent: int, k: int) -> Iterator[pa.RecordBatch]:
    """For each anchor and slot the ``k`` best rows of other labels among the rows of one task.

    ``limits`` holds each anchor's positive scores, highest first. Slot s takes the
    scores that s limits reach, so it serves the first s positives; a score too low for
    the lowest of these is of no use.
    """
    slots = limits.shape[1] + 1
    best = Best(k)
    for row_ids, row_labels, rows in blocks_of(batches, vectors.shape[1], len(ids)):
        scores = vectors @ rows.T
        floor = best.floor(len(ids) * slots)
        top, low = limits[:, :1], np.min(np.where(np.isfinite(limits), limits, np.inf), axis=1, keepdims=True)
        at, row = np.nonzero((scores <= top) & (100 * scores >= percent * low) & (labels[:, None] != row_labels[None, :]))
        found = scores[at, row]
        slot = np.sum(limits[at] >= found[:, None], axis=1)
        group = at * slots + slot
        useful = (100 * found >= percent * limits[at, slot - 1]) & (found >= floor[group])
        best.add(group[useful], found[useful].astype(np.int64), row_ids[row[useful]])
    yield pa.RecordBatch.from_arrays([ids[best.groups // slots], (best.groups % slots).astype(np.int32), best.scores, best.ids],
                                     ["anchor_id", "slot", "score", "id"])


def first_of(rows: DataFrame, k: int, *group: str) -> DataFrame:
    """The ``k`` best rows of each group with their ``rank``: higher scores first, then smaller ids."""
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """``rows`` (id, label, vector) with components as whole numbers, floor(scale * x), less those that can't be scored.

    Rows go whose id, label or vector is null, or that have a component that is null or not finite.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where("id is not null and label is not null and vector is not null").where(usable)
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x.cast("double") * scale).cast("double"))))


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                   percent: int = LEAST_PERCENT, anchors_per_pass: int = ANCHORS_PER_PASS) -> DataFrame:
    """Hard negatives of every anchor and positive in ``rows`` (id, label, vector of whole numbers).

    An anchor's positives are the ``positives`` best-scored other rows of its
    label, the score being the inner product. For each, the result has the first
    ``negatives`` rows of other labels that score no higher than the positive and at least
    ``percent`` of it: anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score. Equal scores are ordered by id. A positive without such rows, a
    negative positive score among them, gives no row. Ids should be unique: a repeated row
    counts as a further row, and a repeated anchor is answered once. Scores are exact up
    to 2^53. Anchors are handled in blocks, each in two passes over all rows.
    """
    rows = materialize(rows.select("id", F.col("label").cast("long").alias("label"), "vector"), "vectors")
    anchors = rows.where(is_anchor)
    blocks = -(-anchors.count() // anchors_per_pass)
    found = scratch_path(rows.sparkSession, "negatives")
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    for block in range(blocks):
        members = (anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)
                   .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*").toPandas())
        if len(members):
            negatives_of_block(rows, members, positives, negatives, percent).write.parquet(f"{found}/block={block}")
    if not blocks:
        return rows.sparkSession.createDataFrame([], schema)
    return rows.sparkSession.read.schema(schema).parquet(f"{found}/*")


def negatives_of_block(rows: DataFrame, anchors, positives: int, negatives: int, percent: int) -> DataFrame:
    """``hard_negatives`` for one block of anchors, a pandas frame with id, label and vector."""
    ids, labels = anchors["id"].to_numpy(np.int64), anchors["label"].to_numpy(np.int64)
    vectors = np.zeros((len(ids), max(map(len, anchors["vector"]))))
    for at, vector in enumerate(anchors["vector"]):
        vectors[at, :len(vector)] = vector
    near = rows.mapInArrow(partial(nearest_of_label, ids=ids, labels=labels, vectors=vectors, k=positives),
                           "anchor_id long, score long, id long")
    chosen = first_of(near, positives, "anchor_id").toPandas().sort_values(["anchor_id", "rank"])
    # At most ``positives`` rows per anchor of the block.
    limits = np.full((len(ids), positives), -np.inf)
    row_of = {anchor: at for at, anchor in enumerate(ids)}
    limits[[row_of[a] for a in chosen["anchor_id"]], chosen["rank"] - 1] = chosen["score"]
    per_slot = rows.mapInArrow(partial(best_per_slot, ids=ids, labels=labels, vectors=vectors, limits=limits,
                                       percent=percent, k=negatives),
                               "anchor_id long, slot int, score long, id long")
    ranked = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("below"), "id", "slot")))
    merged = first_of(per_slot, negatives, "anchor_id", "slot").groupBy("anchor_id").agg(ranked.alias("ranked"))
    positive = rows.sparkSession.createDataFrame(chosen, "anchor_id long, score long, id long, rank int").select(
        "anchor_id", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"), F.col("rank").alias("limit"))
    in_window = F.filter("ranked", lambda n: (n["slot"] >= F.col("limit"))
                         & (-100 * n["below"] >= percent * F.col("positive_score")))
    return (merged.join(positive, "anchor_id")
            .select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(in_window, 1, negatives)).alias("at", "n"))
            .select("anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("n.id").alias("negative_id"),
                    "positive_score", (-F.col("n.below")).alias("negative_score")))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives of every hundredth embedding.

    The labels of every seventh row are moved on by one, which gives all anchors
    near rows of other labels.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = read_table(spark, tables_dir, "embeddings").select(
        F.col("vec_id").alias("id"), moved.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives(whole_vectors(rows), F.col("id") % 100 == 0)
