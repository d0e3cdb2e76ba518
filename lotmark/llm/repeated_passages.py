"""Removal of long passages that occur earlier in the corpus.

A byte goes when some string of ``WINDOW`` bytes that covers it also starts
earlier: in a document with a smaller id, or further ahead in the same one.
Matches are judged on the input and never cross documents.

A suffix array over the whole corpus would hold mostly text that occurs once, so
the corpus is cut first.  Each window belongs to the smallest hash among its
strings of ``ANCHOR`` bytes, and consecutive windows that share its last place
form a segment.  Equal windows have equal anchors, wherever they lie.

1. A table of fixed size notes which anchors may occur twice; only their
   segments go on.  With more anchors than cells, more segments go on, and the
   result stays the same.
2. Segments with the same text keep one first occurrence; all windows of the
   others are repeats.
3. First occurrences that share an anchor but differ in text are noted in
   another such table, so that only their texts are moved, and are indexed by a suffix array sorted to ``WINDOW`` bytes.  Windows of equal rank
   are one run; its sample is the earliest place, and the rest are repeats.
4. An anchor at the edge of a common passage has as many different segments as the
   passage has places.  Where they are more than one task should hold, each of their
   windows is grouped by a hash of its bytes instead, which finds the same repeats.

Null texts count as empty.  Rows are ordered by id, nulls first, then by a hash
of the text; rows with the same id and text are one document and keep the same
text.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.llm.batches import CACHED_BYTES, slices
from lotmark.llm.near_dedup import mix
from lotmark.llm.noted import cell_batch, is_noted, met_twice
from lotmark.llm.stored import stored
from lotmark.llm.word_cache import give_up_tokenizers
from lotmark.session import use_small_batches

WINDOW = 100
ANCHOR = 24
# Text of several anchors that is indexed at once; the index takes 60 times as much.
INDEX_BYTES = 1 << 20
# Different segments of one anchor that are indexed together; none is longer than two windows.
MOST_TEXTS = (4 << 20) // (2 * WINDOW)
STEP = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def words_at(text: np.ndarray) -> np.ndarray:
    """The eight bytes from every position on, as one big-endian number."""
    n = len(text) - 7
    found = np.empty(n, np.uint64)
    for shift in range(min(8, n)):
        part = text[shift : shift + (n - shift + 7) // 8 * 8]
        found[shift::8] = np.frombuffer(part.tobytes(), ">u8")
    return found


@functools.lru_cache(maxsize=2)
def powers(base: int, size: int) -> np.ndarray:
    found = np.full(size, np.uint64(base))
    found[0] = 1
    return np.multiply.accumulate(found, out=found)


class Segments:
    """Segments of several texts: anchor, document, start and windows."""

    def __init__(self, texts: list[bytes]):
        joined = b"".join(texts)
        self.text = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([len(text) for text in texts])
        self.at = np.zeros(0, np.int64)
        self.anchor = np.zeros(0, np.uint64)
        self.windows = self.doc = self.start = self.at
        if len(joined) < WINDOW:
            return
        eight = words_at(self.text)
        hashes = mix(eight[:-16] * STEP + mix(eight[8:-8]) * BACK + eight[16:])
        low, width, wanted = hashes, 1, WINDOW - ANCHOR + 1
        while 2 * width <= wanted:
            low = np.minimum(low[:-width], low[width:])
            width *= 2
        low = np.minimum(low[: len(low) - (wanted - width)], low[wanted - width :])
        # Windows that reach into the next document belong to none.
        inside = np.ones(len(low) + 1, np.int8)
        inside[-1] = 0
        for end in ends[:-1]:
            inside[max(0, end - WINDOW + 1) : end] = 0
        fresh = np.ones(len(low), bool)
        # A smallest hash that enters at the right end starts a segment, even if it
        # equals the one before: each segment has one anchor.
        fresh[1:] = (low[1:] != low[:-1]) | (hashes[wanted:] == low[1:]) | (inside[:-2] == 0)
        fresh &= inside[:-1] > 0
        self.at = np.flatnonzero(fresh)
        if not len(self.at):
            return
        self.windows = np.add.reduceat(inside, self.at, dtype=np.int64)
        # The smallest of many hashes lies low; mixed again, anchors spread over all values.
        self.anchor = mix(low[self.at])
        self.doc = np.searchsorted(ends, self.at, side="right")
        self.start = self.at - np.concatenate(([0], ends))[self.doc]

    def keep(self, chosen: np.ndarray) -> None:
        for name in ("at", "anchor", "windows", "doc", "start"):
            setattr(self, name, getattr(self, name)[chosen])

    def stops(self) -> np.ndarray:
        return self.at + self.windows + WINDOW - 1

    def contents(self) -> np.ndarray:
        """A hash of each segment's text."""
        return mix(self.sums(self.at, self.stops()) + self.windows.astype(np.uint64))

    def sums(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Sums of the bytes between places, weighed by their distance from the start."""
        size = 1 << len(self.text).bit_length()
        sums = np.zeros(len(self.text) + 1, np.uint64)
        np.cumsum(LETTER_VALUES[self.text] * powers(int(STEP), size)[: len(self.text)], out=sums[1:])
        return (sums[stops] - sums[starts]) * powers(int(BACK), size)[starts]

    def single_windows(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment, distance from its start and a hash of the bytes of every window."""
        owner = np.repeat(np.arange(len(self.at)), self.windows)
        further = np.arange(len(owner)) - np.repeat(np.cumsum(self.windows) - self.windows, self.windows)
        starts = self.at[owner] + further
        return owner, further, mix(self.sums(starts, starts + WINDOW))


LETTER_VALUES = mix(np.arange(256, dtype=np.uint64) + STEP)


def _texts(batch: pa.RecordBatch) -> list[bytes]:
    return [text.encode() for text in batch.column("text").to_pylist()]


def place_hashes(ids: pa.Array, ties: pa.Array, starts: np.ndarray) -> np.ndarray:
    """A hash of where each segment starts."""
    ids, ties = (np.asarray(pa.compute.fill_null(side, 0)).astype(np.uint64) for side in (ids, ties))
    return mix(mix(ids * STEP + ties) + starts.astype(np.uint64))


def repeated_anchors(rows: DataFrame) -> np.ndarray:
    """The table of anchors that may occur twice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_up_tokenizers()
        for batch in slices(batches, "text", CACHED_BYTES):
            yield cell_batch(Segments(_texts(batch)).anchor, 1)

    return met_twice(rows.select("text").mapInArrow(run, "part long, cells binary"))


def noted_places(segments: DataFrame) -> np.ndarray:
    """The table of the places of given segments."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield cell_batch(place_hashes(batch.column("id"), batch.column("tie"), batch.column("start").to_numpy()), 2)

    return met_twice(segments.select("id", "tie", "start").mapInArrow(run, "part long, cells binary"))


def noted_segments(rows: DataFrame, table: Broadcast, with_text: bool, crowded: np.ndarray | None = None) -> DataFrame:
    """Segments whose anchor is in the table, or, with their text, those whose place is.

    Those of ``crowded`` anchors are left to ``crowded_repeats``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CACHED_BYTES):
            found = Segments(_texts(batch))
            if with_text:
                doc = pa.array(found.doc)
                hashes = place_hashes(batch.column("id").take(doc), batch.column("tie").take(doc), found.start)
            else:
                hashes = found.anchor
            chosen = is_noted(table.value, hashes)
            if crowded is not None:
                chosen &= ~np.isin(found.anchor.astype(np.int64), crowded)
            found.keep(chosen)
            doc = pa.array(found.doc)
            columns = [batch.column("id").take(doc), batch.column("tie").take(doc)]
            columns += [pa.array(a) for a in (found.start, found.windows, found.anchor.astype(np.int64))]
            if with_text:
                raw = found.text.tobytes()
                cut = [raw[a:b] for a, b in zip(found.at, found.stops(), strict=True)]
                columns.append(pa.array(cut, pa.binary()))
            else:
                columns.append(pa.array(found.contents().astype(np.int64)))
            yield pa.RecordBatch.from_arrays(columns, names)

    names = ["id", "tie", "start", "windows", "anchor", "bytes" if with_text else "content"]
    kinds = ", ".join(f"{name} {'binary' if name == 'bytes' else 'long'}" for name in names)
    return rows.mapInArrow(run, kinds)


def repeats_in(texts: list[bytes], order: np.ndarray) -> list[tuple[int, int, int]]:
    """Runs of windows that occur earlier: text number, first window, windows.

    ``order`` ranks the texts' places; within a text, earlier windows come first.
    """
    text = np.frombuffer(b"".join(texts) + bytes(WINDOW), np.uint8)
    lengths = np.array([len(one) for one in texts])
    starts = np.cumsum(lengths) - lengths
    rank, width = words_at(text), 8
    while width < WINDOW:
        shift = min(width, WINDOW - width)
        _, rank = np.unique(rank, return_inverse=True)
        rank = rank.astype(np.uint64)
        rank = (rank[:-shift] << np.uint64(32)) | rank[shift:]
        width += shift
    counts = lengths - WINDOW + 1
    owner = np.repeat(np.arange(len(texts)), counts)
    window = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    keys = rank[starts[owner] + window]
    suffixes = np.lexsort((window, order[owner], keys))
    same = np.zeros(len(keys) + 1, np.int8)
    same[suffixes[1:]] = keys[suffixes[1:]] == keys[suffixes[:-1]]
    fresh = same[:-1] > 0
    fresh[1:] &= (same[:-2] == 0) | (owner[1:] != owner[:-1])
    heads = np.flatnonzero(fresh)
    stops = np.flatnonzero((same[:-1] > 0) & ((same[1:] == 0) | (np.append(owner[1:], -1) != owner))) + 1
    return list(zip(owner[heads].tolist(), window[heads].tolist(), (stops - heads).tolist(), strict=True))


def variant_repeats(variants: DataFrame) -> DataFrame:
    """Repeated windows among different segments with the same anchor."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        size = 0

        def found() -> pa.RecordBatch:
            # Rows come in order of anchor and place.
            runs = repeats_in([row["bytes"] for row in held], np.arange(len(held)))
            rows = [
                {"id": r["id"], "tie": r["tie"], "start": r["start"] + first, "windows": n}
                for r, first, n in ((held[i], first, n) for i, first, n in runs)
            ]
            return pa.RecordBatch.from_pylist(rows, schema=kinds)

        kinds = pa.schema([(name, pa.int64()) for name in ("id", "tie", "start", "windows")])
        for row in (row for batch in batches for row in batch.to_pylist()):
            if size > INDEX_BYTES and row["anchor"] != held[-1]["anchor"]:
                yield found()
                held, size = [], 0
            held.append(row)
            size += len(row["bytes"])
        if held:
            yield found()

    dealt = variants.repartition("anchor").sortWithinPartitions("anchor", "id", "tie", "start")
    return dealt.mapInArrow(run, "id long, tie long, start long, windows long")


def crowded_repeats(rows: DataFrame, places: Broadcast, crowded: np.ndarray) -> DataFrame:
    """Repeated windows among the noted segments of anchors that have very many."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CACHED_BYTES):
            found = Segments(_texts(batch))
            found.keep(np.isin(found.anchor.astype(np.int64), crowded))
            doc = pa.array(found.doc)
            hashes = place_hashes(batch.column("id").take(doc), batch.column("tie").take(doc), found.start)
            found.keep(is_noted(places.value, hashes))
            if not len(found.at):
                continue
            owner, further, content = found.single_windows()
            doc = pa.array(found.doc[owner])
            columns = [batch.column("id").take(doc), batch.column("tie").take(doc)]
            numbers = (found.start[owner] + further, found.anchor[owner].astype(np.int64), content.astype(np.int64))
            yield pa.RecordBatch.from_arrays([*columns, *map(pa.array, numbers)], names)

    names = ["id", "tie", "start", "anchor", "content"]
    windows = rows.mapInArrow(run, ", ".join(f"{name} long" for name in names))
    place = F.struct("id", "tie", "start")
    first = windows.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = windows.join(first, ["anchor", "content"]).where(place > F.col("first"))
    return copies.select("id", "tie", "start", F.lit(1).cast("long").alias("windows"))


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``row`` (all columns but the text), ``n_bytes``, ``spans`` and ``kept``.

    ``spans`` are start and length of the removed runs of bytes, ``kept`` the rest.
    """
    spark = docs.sparkSession
    use_small_batches(spark)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    others = F.struct(*(F.col(f"`{name}`") for name in docs.columns if name != text_col))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), others.alias("row"))
    whole = rows.withColumn("tie", F.xxhash64("text"))
    rows = whole.select("id", "text", "tie")
    long_rows = rows.where(F.octet_length("text") >= WINDOW)
    anchors = spark.sparkContext.broadcast(repeated_anchors(long_rows))

    place = F.struct("id", "tie", "start")
    segments = noted_segments(long_rows, anchors, False)
    first = segments.groupBy("anchor", "content").agg(F.min(place).alias("first"), F.count("*").alias("n"))
    first = stored(first, "first-segments")
    copied = first.where("n > 1").select("anchor", "content", "first")
    copies = segments.join(copied, ["anchor", "content"]).where(place > F.col("first"))

    shared = stored(first.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1"), "shared-anchors")
    places = spark.sparkContext.broadcast(noted_places(first.join(shared, "anchor").select("first.*")))
    crowded = np.array([row.anchor for row in shared.where(F.col("texts") > MOST_TEXTS).collect()], np.int64)
    variants = noted_segments(long_rows, places, True, crowded)
    found = copies.select("id", "tie", "start", "windows").unionAll(variant_repeats(variants))
    if len(crowded):
        found = found.unionAll(crowded_repeats(long_rows, places, crowded))
    spans = found.groupBy("id", "tie").agg(F.sort_array(F.collect_list(F.struct("start", "windows"))).alias("found"))
    spans = stored(spans.toDF("span_id", "span_tie", "found"), "repeated-spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", CACHED_BYTES):
            out = []
            for raw, found in zip(_texts(batch), batch.column("found").to_pylist(), strict=True):
                merged: list[list[int]] = []
                for one in found or ():
                    start, stop = one["start"], one["start"] + one["windows"] + WINDOW - 1
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], stop)
                    else:
                        merged.append([start, stop])
                edges = [0, *itertools.chain.from_iterable(merged), len(raw)]
                kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
                removed = [{"start": a, "length": b - a} for a, b in merged]
                out.append({"n_bytes": len(raw), "spans": removed, "kept": kept})
            new = pa.RecordBatch.from_pylist(out, schema=kinds)
            yield pa.RecordBatch.from_arrays([batch.column("row"), *new.columns], ["row", *kinds.names])

    span = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    kinds = pa.schema([("n_bytes", pa.int64()), ("spans", span), ("kept", pa.binary())])
    same = F.col("id").eqNullSafe(F.col("span_id")) & (F.col("tie") == F.col("span_tie"))
    row = whole.schema["row"].dataType.simpleString()
    return (
        whole.join(spans, same, "left")
        .select("row", "text", "found")
        .mapInArrow(cut, f"row {row}, n_bytes long, spans array<struct<start: long, length: long>>, kept binary")
    )


def rewrite(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without repeated passages, and without texts of which nothing stays.

    A character that is cut in part goes as a whole.
    """
    found = remove_repeats(docs, id_col, text_col).where("n_bytes = 0 or octet_length(kept) > 0")
    text = F.try_validate_utf8(F.col("kept").cast("string"))
    whole = F.coalesce(text, F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", ""))
    return found.select(
        *(whole.alias(name) if name == text_col else F.col("row")[name].alias(name) for name in docs.columns)
    )


def run_repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What repeated passages take from each document, and a digest of what stays."""
    found = remove_repeats(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    return found.select(
        "row.doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
