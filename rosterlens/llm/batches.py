"""Arrow batches in small steps, for work that takes many times the room of its text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

# Rows taken from a batch at once.
ROWS_PER_STEP = 250


def in_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``ROWS_PER_STEP`` at once."""
    return (batch.slice(at, ROWS_PER_STEP) for batch in batches for at in range(0, batch.num_rows, ROWS_PER_STEP))
