"""A table of fixed size that notes which hashes were met twice.

A hash that was met twice is always noted.  Others may share its cell and are noted
too, the more of them the fuller the table is, so it serves to leave out rows early
and never decides alone.  Hashes must be spread evenly over 64 bits.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# One bit for each of 2 ** CELL_BITS cells: 32 MB in all.
CELL_BITS = 28
PARTS = 64
PART_BITS = CELL_BITS - 6


def cell_batch(hashes: np.ndarray, times: int) -> pa.RecordBatch:
    """The cells of 64-bit hashes by part of the table, each as often as it occurs, or ``times``."""
    unique, counts = np.unique((hashes >> np.uint64(64 - CELL_BITS)).astype(np.uint32), return_counts=True)
    unique = np.repeat(unique, np.clip(counts, times, 2))
    cuts = np.searchsorted(unique >> PART_BITS, np.arange(PARTS + 1))
    blobs = [unique[a:b].tobytes() for a, b in itertools.pairwise(cuts)]
    return pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int64()), pa.array(blobs)], ["part", "cells"])


def met_twice(cells: DataFrame) -> np.ndarray:
    """One bit for each cell: whether it was met twice.  The table has a fixed size."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, once, again = None, None, None
        for row in (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True)):
            if row[0] != part:
                if part is not None:
                    yield pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(again).tobytes()]})
                part, once, again = row[0], np.zeros(1 << PART_BITS, bool), np.zeros(1 << PART_BITS, bool)
            found = np.frombuffer(row[1], np.uint32) & np.uint32((1 << PART_BITS) - 1)
            again[found[once[found]]] = True
            again[found[1:][found[1:] == found[:-1]]] = True
            once[found] = True
        if part is not None:
            yield pa.RecordBatch.from_pydict({"part": [part], "bits": [np.packbits(again).tobytes()]})

    dealt = cells.repartition("part").sortWithinPartitions("part")
    bits = np.zeros((PARTS, (1 << PART_BITS) // 8), np.uint8)
    for row in dealt.mapInArrow(run, "part long, bits binary").collect():
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def is_noted(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cell = (hashes >> np.uint64(64 - CELL_BITS)).astype(np.int64)
    return (table[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 > 0
