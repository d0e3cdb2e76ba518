"""Packing of tokenized documents into training sequences of fixed length.

Documents are dealt at random into groups, and every group is packed on its
own: whole sequences are cut off each document first, and the remainders go, in
decreasing length, into the first sequence with enough room.  A tournament tree
over the room of all open sequences finds it in logarithmic time.  At last the
emptiest sequences are poured into the gaps of the others, so nearly all padding
lies in one sequence of a group.

Null texts count as empty: such a document holds only the end id.  Documents
with null or repeated ids are packed like any other.  Extra columns are left
out; an empty table gives no rows.
"""

from __future__ import annotations

import os
from collections.abc import Generator, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.llm.batches import SLICE_BYTES, slices, texts
from lotmark.llm.word_cache import from_file
from lotmark.session import use_small_batches

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0
SEQUENCE_TOKENS = 1024
# Ids that one group holds in memory, at two or four bytes each.
GROUP_TOKENS = 8 << 20
# Shorter gaps are padded rather than filled with a crumb of a document.
LEAST_PIECE = 16

Piece = tuple[int, int, int]


class RoomTree:
    """A tournament tree: every inner node holds the largest room below it."""

    def __init__(self, bins: int, room: int):
        self._leaves = 1 << max(0, bins - 1).bit_length()
        self._most = [room] * (2 * self._leaves)

    def place(self, size: int) -> int:
        """Take ``size`` from the first bin with enough room; return its number."""
        most, node = self._most, 1
        while node < self._leaves:
            node *= 2
            if most[node] < size:
                node += 1
        found = node - self._leaves
        most[node] -= size
        while node := node // 2:
            most[node] = max(most[2 * node], most[2 * node + 1])
        return found


def close_gaps(sequences: list[list[Piece]], capacity: int, least: int = LEAST_PIECE) -> list[list[Piece]]:
    """Move the pieces of the emptiest sequences, cut to size, into gaps of the fullest."""
    room = [capacity - sum(length for _, _, length in pieces) for pieces in sequences]
    order = sorted(range(len(sequences)), key=room.__getitem__)
    low, high = 0, len(order) - 1
    while low < high:
        into, source = order[low], order[high]
        if room[into] < least:
            low += 1
        elif not sequences[source]:
            high -= 1
        else:
            doc, start, length = sequences[source].pop()
            moved = min(length, room[into])
            sequences[into].append((doc, start + length - moved, moved))
            if moved < length:
                sequences[source].append((doc, start, length - moved))
            room[into] -= moved
            room[source] += moved
    return [pieces for pieces in sequences if pieces]


def pack(lengths: list[int], capacity: int = SEQUENCE_TOKENS) -> list[list[Piece]]:
    """Sequences as lists of pieces: document number, start in it and length."""
    full = [
        [(doc, start, capacity)]
        for doc, length in enumerate(lengths)
        for start in range(0, length - capacity + 1, capacity)
    ]
    rests = sorted(((length % capacity, doc) for doc, length in enumerate(lengths) if length % capacity), reverse=True)
    tree = RoomTree(len(rests), capacity)
    open_: list[list[Piece]] = [[] for _ in rests]
    for size, doc in rests:
        open_[tree.place(size)].append((doc, lengths[doc] - size, size))
    return full + close_gaps([pieces for pieces in open_ if pieces], capacity)


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    end_id: int = END_ID,
    capacity: int = SEQUENCE_TOKENS,
    group_tokens: int = GROUP_TOKENS,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per piece of a document.

    ``start`` and ``length`` give its place in the document of ``doc_tokens``
    ids, ``sequence_id`` and ``offset`` its place in a sequence, and ``ids`` its
    token ids as little-endian unsigned 32-bit integers.
    """
    names = ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"]

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        kinds = [id_type, *[pa.int64()] * 5, pa.binary()]
        arrays = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        return pa.RecordBatch.from_arrays(arrays, names)

    def packed(ids: list, tokens: list[np.ndarray], first: int) -> Generator[pa.RecordBatch, None, int]:
        """The pieces of a group, some at a time; returns the number after its last sequence."""
        sequences = pack([len(one) for one in tokens], capacity)
        rows: list[tuple] = []
        size = 0
        for number, pieces in enumerate(sequences, first):
            offset = 0
            for doc, start, length in pieces:
                raw = tokens[doc][start : start + length].astype("<u4").tobytes()
                rows.append((ids[doc], start, length, len(tokens[doc]), number, offset, raw))
                offset += length
                size += len(raw)
            if size > SLICE_BYTES:
                yield batch_of(rows)
                rows, size = [], 0
        if rows:
            yield batch_of(rows)
        return first + len(sequences)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = from_file(tokenizer)
        number = TaskContext.get().partitionId() << 33
        ids, tokens, held = [], [], 0
        for batch in slices(batches, "text"):
            found = encoder.encode(texts(batch, "text"))
            end = np.array([end_id], found[0].dtype)
            tokens += [np.concatenate((one, end)) for one in found]
            ids += batch.column("id").to_pylist()
            held += sum(map(len, found)) + len(found)
            if held >= group_tokens:
                number = yield from packed(ids, tokens, number)
                ids, tokens, held = [], [], 0
        if ids:
            yield from packed(ids, tokens, number)

    use_small_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType
    id_type = pa.string() if kind.simpleString() == "string" else pa.int64()
    dealt = rows.withColumn("deal", F.xxhash64(F.lit(seed), F.monotonically_increasing_id())).repartition("deal")
    return (
        dealt.select("id", "text")
        .mapInArrow(
            run,
            f"id {'string' if id_type == pa.string() else 'long'}, start long, length long, doc_tokens long, "
            "sequence_id long, offset long, ids binary",
        )
        .withColumnRenamed("id", id_col)
    )


def run_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every piece of every document and its place in the packed sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    pieces = pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), tokenizer)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
