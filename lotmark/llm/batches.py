"""Helpers for functions that see a table as a stream of Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute

# Text that one step holds as Python strings at a time.
SLICE_BYTES = 2 << 20
# Text whose number arrays still fit into a processor's cache.
CACHED_BYTES = 1 << 19


def slices(batches: Iterator[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` holds about ``size`` bytes in each piece.

    A single longer value makes a piece of its own; nothing is cut inside a row.
    """
    for batch in batches:
        values = batch.column(column)
        start, held = 0, 0
        for row, n in enumerate(pa.compute.binary_length(values).to_pylist()):
            if held and held + (n or 0) > size:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += n or 0
        if start < batch.num_rows:
            yield batch.slice(start)


def texts(batch: pa.RecordBatch, column: str) -> list[str]:
    """The column as strings; null counts as empty."""
    return [value or "" for value in batch.column(column).to_pylist()]
