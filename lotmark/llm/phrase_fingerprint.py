"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases over several levels.  On each level, runs of one
symbol become one; deterministic coin tossing then gives every symbol a small
label that depends only on itself and a few symbols before it, and a new phrase
starts wherever a label is larger than both its neighbours.  A phrase is named
by a hash of its symbols, and the names are the symbols of the next level.
Equal substrings are therefore parsed alike except near their ends, wherever
they lie.  The fingerprint keeps the smallest hash of the names in each of
``REGISTERS`` classes; the share of equal registers tells how alike two texts are.

Null texts count as empty; two empty texts are fully alike, and an empty text is
not like any other.  Equal texts have equal fingerprints.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.llm.batches import CACHED_BYTES, slices

REGISTERS = 64
EMPTY = 0xFFFF
# Names of the first levels stand for a few characters and occur in any text.
FIRST_LEVEL = 3
MIX = np.uint64(0x9E3779B97F4A7C15)
BUCKETS_PER_PARTITION = 8


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(32))) * MIX
    return values ^ (values >> np.uint64(29))


def toss(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The lowest bit in which a symbol differs from the one before it, and its value.

    Neighbours that differ get labels that differ, about as many as the bits
    that the symbols had.
    """
    differ = symbols[1:] ^ symbols[:-1]
    place = np.bitwise_count((differ & -differ) - symbols.dtype.type(1))
    labels = np.empty(len(symbols), np.uint8)
    labels[1:] = 2 * place + ((symbols[1:] >> place.astype(symbols.dtype)) & symbols.dtype.type(1)).astype(np.uint8)
    labels[starts] = symbols[starts] & symbols.dtype.type(1)
    return labels


def next_level(symbols: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases, and where each text starts among them.

    ``starts`` are the texts' first positions; each text has a symbol at least.
    """
    # Runs: one symbol each, whose name also counts the repeats.
    head = np.empty(len(symbols), bool)
    head[0] = True
    np.not_equal(symbols[1:], symbols[:-1], out=head[1:])
    head[starts] = True
    at = np.flatnonzero(head)
    heads = symbols[at]
    first = np.searchsorted(at, starts)
    labels = toss(toss(toss(heads, first), first), first)
    peak = np.zeros(len(at), bool)
    peak[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    # What stands before and after a text has no say in its parsing.
    peak[first[1:] - 1] = False
    peak[first] = True
    cuts = np.flatnonzero(peak)
    lengths = np.diff(at, append=len(symbols)).astype(np.uint64)
    place = (np.arange(len(at)) - np.repeat(cuts, np.diff(cuts, append=len(at)))).astype(np.uint64)
    weighed = mix(heads.astype(np.uint64) + lengths * MIX) * (np.uint64(2) * place + np.uint64(1))
    return mix(np.add.reduceat(weighed, cuts)), np.searchsorted(cuts, first)


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """One row of registers for each text."""
    found = np.full((len(texts), REGISTERS), EMPTY, np.uint16)
    filled = np.array([i for i, text in enumerate(texts) if text], np.int64)
    if not len(filled):
        return found
    starts = np.cumsum([0, *(len(texts[i]) for i in filled[:-1])])
    symbols = np.frombuffer(b"".join(texts), np.uint8)
    for level in itertools.count(1):
        symbols, starts = next_level(symbols, starts)
        sizes = np.diff(starts, append=len(symbols))
        told = np.repeat((sizes == 1) | (level >= FIRST_LEVEL), sizes)
        owner, names = np.repeat(filled, sizes)[told], symbols[told]
        register = (names >> np.uint64(58)).astype(np.int64)
        low = np.minimum(names & np.uint64(0xFFFF), np.uint64(EMPTY - 1)).astype(np.uint16)
        np.minimum.at(found.ravel(), owner * REGISTERS + register, low)
        # A text that has become one phrase is done.
        left = sizes > 1
        if not left.any():
            return found
        symbols, filled, sizes = symbols[np.repeat(left, sizes)], filled[left], sizes[left]
        starts = np.cumsum(sizes) - sizes


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal registers among those that either text fills, row by row."""
    either = (a != EMPTY) | (b != EMPTY)
    total = either.sum(axis=1)
    return np.where(total, ((a == b) & either).sum(axis=1) / np.maximum(total, 1), 1.0)


def edited(text: str, following: str) -> str:
    """The text with its last half replaced by the start of the following one."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def _hex(registers: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in registers.astype(">u2")]


def with_following(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Rows in an order in which each document is followed by its successor.

    The order is descending id, nulls last, equal ids by a hash of the text, and
    the first document follows the last.  Rows are dealt into ranges of ids;
    each range ends with a ``guest``, a copy of the first row of the next one,
    so every range can be read by itself in one pass.
    """
    spark = docs.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = BUCKETS_PER_PARTITION * partitions
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")
    )
    steps = [i / buckets for i in range(1, buckets)]
    bounds = np.unique(rows.select("id").approxQuantile("id", steps, 1 / (4 * buckets)))

    @F.pandas_udf("int")
    def bucket(ids: pd.Series) -> pd.Series:
        place = len(bounds) - np.searchsorted(bounds, ids.fillna(0), side="right")
        return pd.Series(np.where(ids.isna(), len(bounds) + 1, place), dtype="int32")

    tied = rows.withColumns({"bucket": bucket("id"), "tie": F.xxhash64("text")})
    firsts = sorted(
        tied.groupBy("bucket").agg(F.max(F.struct(F.col("id").isNotNull(), "id", "tie")).alias("first")).collect()
    )
    if not firsts:
        return tied.withColumn("guest", F.lit(False))
    guests = spark.createDataFrame(
        [(firsts[i - 1].bucket, first.first["id"], first.first["tie"]) for i, first in enumerate(firsts)],
        "ends long, first_id long, first_tie long",
    )
    same = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("tie") == F.col("first_tie"))
    copies = tied.join(F.broadcast(guests), same).select("id", "text", F.col("ends").cast("int"), "tie", F.lit(True))
    return (
        tied.select("id", "text", "bucket", "tie", F.lit(False).alias("guest"))
        .unionAll(copies)
        .repartition(partitions, "bucket")
        .sortWithinPartitions("bucket", "guest", F.desc_nulls_last("id"), F.desc("tie"))
    )


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``fingerprint`` of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CACHED_BYTES):
            found = fingerprints([(text or "").encode() for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(_hex(found))], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, fingerprint string").withColumnRenamed("id", id_col)


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprints of each text and of an edited form of it, and how alike they are.

    The edited text ends with the start of the following document in place of
    its own last half.  ``near_edited`` and ``near_next`` compare the text with
    its edited form and with the following document.
    """
    schema = (
        "id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double"
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, guests = [], [], []
        known = np.zeros((0, REGISTERS), np.uint16)
        for batch in slices(batches, "text", CACHED_BYTES):
            new = batch.column("text").to_pylist()
            ids += batch.column("id").to_pylist()
            texts += new
            guests += batch.column("guest").to_pylist()
            known = np.concatenate((known, fingerprints([text.encode() for text in new])))
            own = [i for i in range(len(texts) - 1) if not guests[i]]
            if own:
                changed = [edited(texts[i], texts[i + 1]).encode() for i in own]
                prints, following = known[own], known[[i + 1 for i in own]]
                after = fingerprints(changed)
                columns = (
                    [ids[i] for i in own],
                    [len(texts[i]) for i in own],
                    [hashlib.sha256(text).hexdigest() for text in changed],
                    _hex(prints),
                    _hex(after),
                    likeness(prints, after),
                    likeness(prints, following),
                )
                kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
                names = [part.split()[0] for part in schema.split(", ")]
                arrays = [pa.array(column, kind) for column, kind in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names)
            ids, texts, guests, known = ids[-1:], texts[-1:], guests[-1:], known[-1:]

    rows = with_following(docs, id_col, text_col)
    return rows.select("id", "text", "guest").mapInArrow(run, schema).withColumnRenamed("id", id_col)


def run_edit_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts."""
    return compare_edits(spark.read.parquet(f"{sf_dir}/documents.parquet"))
