"""Bound what a task holds in Python at a time."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

ROWS = 500


def small_batches(batches: Iterator[pa.RecordBatch], rows: int = ROWS) -> Iterator[pa.RecordBatch]:
    """Cut record batches into slices of at most ``rows``, which share the batch's memory."""
    for batch in batches:
        for start in range(0, len(batch), rows):
            yield batch.slice(start, rows)
