"""Training sequences of a fixed length, filled by best fit over counts of lengths.

Only the histogram of piece lengths is planned: it has one entry per length, so
best fit places all pieces of one length at once and the plan stays small however
many documents there are. Each piece then takes the planned slot that belongs to its
rank among the pieces of its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterlens.llm.byte_bpe import ByteBpe
from rosterlens.llm.numbering import number_within
from rosterlens.llm.worker_state import kept
from rosterlens.session import materialize
from rosterlens.sources.tables import read_table

SEQUENCE_TOKENS = 1024
END_ID = 2


class Slots(NamedTuple):
    """Places for pieces of one length: ``each`` of them from ``offset`` on in every sequence from ``sequence`` on."""

    length: int
    first_rank: int
    pieces: int
    sequence: int
    offset: int
    each: int


def plan_sequences(histogram: dict[int, int], capacity: int = SEQUENCE_TOKENS) -> list[Slots]:
    """Best-fit-decreasing packing of ``histogram`` (length: pieces) into sequences of ``capacity``.

    Every piece goes to the fullest sequence with room for it, longest pieces
    first. Sequences with the same contents are kept as one run of numbers, so
    the work depends on the number of lengths and not on that of pieces.
    """
    plan: list[Slots] = []
    open_runs: dict[int, list[tuple[int, int]]] = {}  # room left -> runs of (first sequence, sequences)
    opened = 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        rooms = [room for room in sorted(open_runs) if room >= length]
        while left:
            if rooms:
                room = rooms[0]
                first, sequences = open_runs[room].pop()
                if not open_runs[room]:
                    del open_runs[room], rooms[0]
            else:
                room, first = capacity, opened
                sequences = -(-left // (capacity // length))
                opened += sequences
            each = min(room // length, left)
            filled = min(sequences, left // each)
            plan.append(Slots(length, rank, filled * each, first, capacity - room, each))
            open_runs.setdefault(room - each * length, []).append((first, filled))
            if filled < sequences:
                # The next turn gives the first of these the pieces that fill no whole sequence.
                open_runs.setdefault(room, []).append((first + filled, sequences - filled))
                if room not in rooms:
                    rooms.insert(0, room)
            rank, left = rank + filled * each, left - filled * each
    return plan


def token_pieces(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 with_ids: bool = True) -> DataFrame:
    """Token ids of every document (doc_id, text), cut where they exceed ``capacity``.

    A document is its ids and ``end_id``; a null text is empty, so it is the end
    alone. Longer ones become pieces of ``capacity`` tokens, of which the first may be
    shorter. Returns doc_id, piece (from 0), start (tokens of the document before
    it), length, ids_crc32 (of the ids as little-endian 32-bit numbers) and, unless
    ``with_ids`` is off, the ids. A repeated row gives its pieces again.
    """
    vocabulary = Path(vocabulary_path).read_bytes()
    schema = "row long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept(("byte_bpe", vocabulary, True), lambda: ByteBpe(vocabulary, marks=True))
        for batch in batches:
            rows = []
            for row, text in zip(batch.column(0), batch.column(1)):
                ids = np.array([*encoder.ids(text.as_py() or ""), end_id], dtype="<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                for piece, end in enumerate(ends):
                    start = end - capacity if piece else 0
                    part = ids[start:end]
                    rows.append((row.as_py(), piece, start, end - start, zlib.crc32(part.tobytes()),
                                 part.astype(np.int32) if with_ids else None))
            columns = list(zip(*rows))[:6 if with_ids else 5]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["row", "piece", "start", "length", "ids_crc32", "ids"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names[:len(columns)])

    return docs.select("doc_id", "text").mapInArrow(cut, schema).withColumnRenamed("row", "doc_id")


def pack_pieces(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add sequence_id and offset to ``pieces`` (doc_id, piece, length up to ``capacity``, any other columns).

    A sequence's pieces lie side by side from offset 0. The plan has one entry per
    length and run of equal sequences, so it is small enough to go to every task.
    Columns already named sequence_id or offset are replaced; no pieces, no sequences.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset").withColumn("_order", F.struct("doc_id", "piece")), "pieces")
    histogram = {row["length"]: row["pieces"] for row in
                 pieces.groupBy("length").agg(F.count("*").alias("pieces")).collect()}
    slots = pieces.sparkSession.createDataFrame(
        plan_sequences(histogram, capacity),
        "_length long, _first long, _pieces long, _sequence long, _offset long, _each long")
    ranked = number_within(pieces, "length", "_order", "_rank")
    place = F.col("_rank") - F.col("_first")
    return (ranked.join(F.broadcast(slots), (F.col("length") == F.col("_length")) & (place >= 0) & (place < F.col("_pieces")))
            .withColumn("sequence_id", F.col("_sequence") + F.floor(place / F.col("_each")))
            .withColumn("offset", F.col("_offset") + place % F.col("_each") * F.col("length"))
            .drop("_order", "_rank", *slots.columns))


def training_sequences(docs: DataFrame, vocabulary_path: str, capacity: int = SEQUENCE_TOKENS,
                       end_id: int = END_ID) -> DataFrame:
    """The packed sequences themselves: sequence_id, ids, and the doc_id and offset of each piece inside."""
    packed = pack_pieces(token_pieces(docs, vocabulary_path, capacity, end_id), capacity)
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
            .select("sequence_id", F.flatten("pieces.ids").alias("ids"),
                    F.transform("pieces", lambda p: F.struct(p["doc_id"].alias("doc_id"), p["offset"].alias("offset")))
                    .alias("documents")))


def document_sequences(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Where the tokens of every document stand in training sequences of 1,024 tokens."""
    vocabulary_path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = token_pieces(read_table(spark, tables_dir, "documents"), vocabulary_path, with_ids=False)
    return pack_pieces(pieces).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
