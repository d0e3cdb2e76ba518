"""Removal of lines that a document shares with an earlier one, by alignment.

A run is a line, or the fewest lines in a row, of ``LEAST_CHARS`` characters.  Every
run that occurs in several documents ties each of them to the first document that
holds it once, and to the first that holds it at all, so the pairs to compare grow
with the lines and not with the square of a run's documents.  Both line sequences of
a pair are aligned by patience: lines and runs that occur once in each document and
keep their order are fixed points, and each grows over the equal lines around it.
Aligned blocks of at least ``LEAST_CHARS`` characters go from the later document.

Lines are compared without white space at their ends; blank ones are no lines.
Null texts count as empty.  Documents are ordered by id, nulls first, then by a
hash of the text; rows with the same id and text are one document.
"""

from __future__ import annotations

import bisect
import hashlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.llm.batches import slices
from lotmark.llm.near_dedup import ODD, mix
from lotmark.llm.stored import stored

LEAST_CHARS = 40


def line_runs(lines: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct runs of a document: hash, start, and how often each occurs.

    They are the shortest from each line on and up to each line, so those inside a
    block of enough characters cover all its lines.
    """
    n = len(lines)
    ends = np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))
    after = np.searchsorted(ends, ends[:-1] + LEAST_CHARS)
    before = np.searchsorted(ends, ends[1:] - LEAST_CHARS, side="right") - 1
    starts = np.concatenate((np.flatnonzero(after <= n), before[before >= 0]))
    stops = np.concatenate((after[after <= n], np.flatnonzero(before >= 0) + 1))
    starts, stops = np.divmod(np.unique(starts * (n + 1) + stops), n + 1)
    # A run's hash weighs its lines by place, counted from its start.
    weights, back = (np.full(n + 1, base, np.uint64) for base in (ODD, pow(int(ODD), -1, 1 << 64)))
    weights[0] = back[0] = 1
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(lines.astype(np.uint64)) * np.multiply.accumulate(weights)[:n], out=sums[1:])
    hashes = mix((sums[stops] - sums[starts]) * np.multiply.accumulate(back)[starts] + (stops - starts).astype(np.uint64))
    hashes, first, times = np.unique(hashes, return_index=True, return_counts=True)
    return hashes, starts[first], times


def aligned(a: list[int], b: list[int], further: Iterable[tuple[int, int]] = ()) -> list[tuple[int, int, int]]:
    """Common blocks of two sequences: start in each, and length.

    ``further`` are fixed points besides the lines that occur once in each.
    """
    once = [{line for line, n in Counter(side).items() if n == 1} for side in (a, b)]
    place = {line: i for i, line in enumerate(a) if line in once[0]}
    points = [(place[line], j) for j, line in enumerate(b) if line in once[1] and line in place]
    points = sorted({*points, *further}, key=lambda point: point[1])
    # The longest run of fixed points whose order agrees: piles topped by least places.
    tops: list[int] = []
    piles: list[int] = []
    before: list[int] = []
    for n, (i, _) in enumerate(points):
        pile = bisect.bisect_left(tops, i)
        before.append(piles[pile - 1] if pile else -1)
        tops[pile : pile + 1], piles[pile : pile + 1] = [i], [n]
    chain, n = [], piles[-1] if piles else -1
    while n >= 0:
        chain.append(points[n])
        n = before[n]
    blocks, end_a, end_b = [], 0, 0
    for i, j in reversed(chain):
        if j < end_b:
            continue
        start = 0
        while i - start > end_a and j - start > end_b and a[i - start - 1] == b[j - start - 1]:
            start += 1
        stop = 1
        while i + stop < len(a) and j + stop < len(b) and a[i + stop] == b[j + stop]:
            stop += 1
        blocks.append((i - start, j - start, start + stop))
        end_a, end_b = i + stop, j + stop
    return blocks


def line_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """A hash and the length of every line that is not blank."""
    lines = [line for line in map(str.strip, text.split("\n")) if line]
    raw = b"".join(hashlib.blake2b(line.encode(), digest_size=8).digest() for line in lines)
    return np.frombuffer(raw, "<i8"), np.array([len(line) for line in lines], np.int32)


def shared_lines(rows: DataFrame) -> DataFrame:
    """``id``, ``tie`` and ``removed``: numbers of the lines that go from a document."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [line_hashes(text) for text in batch.column("text").to_pylist()]
            lines, lengths = (pa.array([one.tolist() for one in side], kind) for side, kind in zip(
                zip(*found, strict=True), (pa.list_(pa.int64()), pa.list_(pa.int32())), strict=True))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("tie"), lines, lengths], ["id", "tie", "lines", "lengths"]
            )

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = (batch.column(name).to_pylist() for name in ("lines", "lengths"))
            found = [line_runs(np.array(lines), np.array(lengths)) for lines, lengths in zip(*sides, strict=True)]
            if found:
                doc = pa.array(np.repeat(np.arange(len(found)), [len(hashes) for hashes, _, _ in found]))
                run = pa.array(np.concatenate([hashes for hashes, _, _ in found]).astype(np.int64))
                once = pa.array(np.concatenate([times for _, _, times in found]) == 1)
                ids = [batch.column(name).take(doc) for name in ("id", "tie")]
                yield pa.RecordBatch.from_arrays([*ids, run, once], ["id", "tie", "run", "once"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                runs = []
                for side in ("first_", ""):
                    hashes, starts, times = line_runs(np.array(row[f"{side}lines"]), np.array(row[f"{side}lengths"]))
                    runs.append((hashes[times == 1], starts[times == 1]))
                (a, places_a), (b, places_b) = runs
                _, in_a, in_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                further = zip(places_a[in_a].tolist(), places_b[in_b].tolist(), strict=True)
                for _, start, length in aligned(row["first_lines"], row["lines"], further):
                    block = range(start, start + length)
                    if sum(row["lengths"][i] for i in block) >= LEAST_CHARS:
                        out += [{"id": row["id"], "tie": row["tie"], "line": i} for i in block]
            yield pa.RecordBatch.from_pylist(out, schema=kinds)

    kinds = pa.schema([("id", pa.int64()), ("tie", pa.int64()), ("line", pa.int64())])
    docs = rows.mapInArrow(hashed, "id long, tie long, lines array<long>, lengths array<int>")
    docs = stored(docs.where(F.size("lines") > 0).distinct(), "document-lines")
    doc = F.struct("id", "tie")
    runs = docs.select("id", "tie", "lines", "lengths").mapInArrow(listed, "id long, tie long, run long, once boolean")
    runs = runs.select(doc.alias("doc"), "run", "once")
    firsts = runs.groupBy("run").agg(
        F.min("doc").alias("any"), F.min(F.when(F.col("once"), F.col("doc"))).alias("single"), F.count("*").alias("n")
    )
    firsts = stored(firsts.where("n > 1").select("run", "any", "single"), "first-holders")
    holders = runs.join(firsts, "run").select("doc", F.explode(F.array_distinct(F.array("any", "single"))).alias("first"))
    pairs = holders.where("doc > first").distinct()
    later = docs.select(doc.alias("doc"), "id", "tie", "lines", "lengths")
    earlier = docs.select(doc.alias("first"), F.col("lines").alias("first_lines"), F.col("lengths").alias("first_lengths"))
    both = pairs.join(later, "doc").join(earlier, "first")
    both = both.select("id", "tie", "lines", "lengths", "first_lines", "first_lengths")
    found = both.mapInArrow(compared, "id long, tie long, line long")
    return found.groupBy("id", "tie").agg(F.collect_set("line").alias("removed"))


def remove_aligned_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_lines``, ``n_removed`` and the remaining ``text``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).withColumn("tie", F.xxhash64("text"))
    found = stored(shared_lines(rows).toDF("of_id", "of_tie", "removed"), "shared-lines")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out = []
            for text, removed in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist(), strict=True):
                lines, gone, n = text.split("\n"), set(removed or ()), 0
                kept = []
                for line in lines:
                    if not line.strip() or n not in gone:
                        kept.append(line)
                    n += bool(line.strip())
                out.append({"n_lines": n, "n_removed": len(gone), "text": "\n".join(kept)})
            new = pa.RecordBatch.from_pylist(out, schema=kinds)
            yield pa.RecordBatch.from_arrays([batch.column("id"), *new.columns], ["id", *kinds.names])

    kinds = pa.schema([("n_lines", pa.int64()), ("n_removed", pa.int64()), ("text", pa.string())])
    same = F.col("id").eqNullSafe(F.col("of_id")) & (F.col("tie") == F.col("of_tie"))
    joined = rows.join(found, same, "left").select("id", "text", "removed")
    return joined.mapInArrow(cut, "id long, n_lines long, n_removed long, text string").withColumnRenamed("id", id_col)


def run_aligned_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Lines of each document, how many an earlier one already has, and a digest of the rest."""
    found = remove_aligned_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", "n_lines", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
