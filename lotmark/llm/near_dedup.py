"""Near duplicates by SetSketch registers over word shingles.

A document is the set of its distinct runs of five words.  Its sketch has
``REGISTERS`` registers; each is the smallest of one exponential hash value per
shingle, truncated to an exponentially spaced scale.  Registers of a union are
the larger registers of its parts, and equal registers are as likely as the sets
are alike.

* Documents with equal sets are one node from the start.
* Nodes that share all registers of a band fall into one bucket, and each is
  paired with the bucket's most central node: the one that shares most buckets with
  others, as an original does among copies that were each edited on their own.
* The likelihood of all registers of a pair, given both set sizes, drops pairs
  that cannot reach the wanted similarity.
* The rest is confirmed on the full sets.
* Buckets may still hold several components.  There, every node outside the largest
  one is compared with all nodes of the bucket on the full sets, many at a time, so
  no pair that shares a bucket stays unjudged.

Words are cut at ASCII white space and A to Z count as lower case.  A document
of fewer words is one shingle; one without words is linked with nothing.  Rows
with the same id are one node.  Rows with a null id take the component of other
rows with an equal set, or null if there is none.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.llm.batches import slices
from lotmark.llm.components import connected_components
from lotmark.llm.noted import cell_batch, is_noted, met_twice
from lotmark.llm.stored import stored
from lotmark.llm.word_cache import give_up_tokenizers
from lotmark.session import use_small_batches

SHINGLE_WORDS = 5
SIMILARITY = 0.75
REGISTERS = 128
BAND_REGISTERS = 4
BASE = 1.0005
# Largest hash value on the registers' scale; above it they are all zero.
TOP = 32.0
# A pair goes when any similarity that suffices is this much less likely, as a natural
# logarithm, than the most likely one: about five standard deviations.
UNLIKELY = 10.0
# Shingles on either side of a block of nodes that one step compares with each other,
# and how many a node counts for besides its own.
BLOCK_SHINGLES = 200_000
NODE_SHINGLES = 200
# Shingles that are counted at once in a block.
COUNTED = 4096

ODD = np.uint64(0x9E3779B97F4A7C15)
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _letters() -> np.ndarray:
    """A random value for each byte; capitals have those of small letters."""
    letters = np.arange(256, dtype=np.uint64)
    letters[65:91] += np.uint64(32)
    return mix((letters + np.uint64(1)) * ODD)


LETTERS = _letters()
PLACES = mix(np.arange(1, SHINGLE_WORDS + 1, dtype=np.uint64) * ODD) | np.uint64(1)
MULTIPLIERS = (mix(np.arange(1, REGISTERS + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
OFFSETS = mix(np.arange(1001, REGISTERS + 1001, dtype=np.uint64)).astype(np.uint32)


def word_hashes(text: bytes) -> np.ndarray:
    """A hash for each word of a text."""
    symbols = np.frombuffer(b" " + text + b" ", np.uint8)
    space = SPACE[symbols]
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, lengths = edges[::2] + 1, edges[1::2] - edges[::2]
    if not len(starts):
        return np.zeros(0, np.uint64)
    # Weights count from each word's start, so a word's hash is the same anywhere.
    place = np.arange(len(symbols)) - np.repeat(
        np.concatenate(([0], starts)), np.diff(np.concatenate(([0], starts, [len(symbols)])))
    )
    weighed = LETTERS[symbols] * (np.uint64(2) * place.astype(np.uint64) + np.uint64(1))
    weighed = np.where(space, np.uint64(0), mix(weighed))
    return mix(np.add.reduceat(weighed, starts) + lengths.astype(np.uint64))


def shingles(text: bytes) -> np.ndarray:
    """The sorted distinct shingle hashes of a text."""
    words = word_hashes(text)
    n = max(len(words) - SHINGLE_WORDS + 1, min(len(words), 1))
    total = np.full(n, np.uint64(min(len(words), SHINGLE_WORDS)), np.uint64)
    for place, weight in enumerate(PLACES[: len(words)]):
        total += words[place : place + n] * weight
    return np.unique(mix(total))


def sketch(found: np.ndarray) -> np.ndarray:
    """Registers of a set of shingle hashes that is not empty."""
    low = np.full(REGISTERS, 0xFFFFFFFF, np.uint32)
    small = (found >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(small), 2048):
        values = np.multiply.outer(MULTIPLIERS, small[start : start + 2048])
        values += OFFSETS[:, None]
        np.minimum(low, values.min(axis=1), out=low)
    exponential = -np.log1p(-(low + 0.5) / 2.0**32)
    return np.clip(np.log(TOP / exponential) / np.log(BASE), 0, 0xFFFF).astype("<u2")


def plausible(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, wanted: float) -> np.ndarray:
    """Which pairs may have the wanted similarity, judged by all their registers.

    Rows of ``a`` and ``b`` are sketches.  The likelihood of a similarity follows
    from how many registers are larger in the one, in the other, or equal.
    """
    total = size_a + size_b
    part_a, part_b = (size_a / total)[:, None], (size_b / total)[:, None]
    most = np.minimum(size_a, size_b) / np.maximum(size_a, size_b)
    similarity = np.concatenate((np.linspace(0, 1, 60)[None, :] * most[:, None], np.full((len(a), 1), wanted)), axis=1)
    similarity = np.minimum(similarity, most[:, None])

    def larger(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (BASE - 1) / BASE) / np.log(BASE), 1e-9, 1)

    more_a, more_b = larger(part_a - part_b * similarity), larger(part_b - part_a * similarity)
    count_a, count_b = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    same = np.clip(1 - more_a - more_b, 1e-9, 1)
    chance = count_a * np.log(more_a) + count_b * np.log(more_b) + (a.shape[1] - count_a - count_b) * np.log(same)
    enough = np.where(similarity >= wanted, chance, -np.inf).max(axis=1)
    return (most >= wanted) & (chance.max(axis=1) - enough <= UNLIKELY)


def sketch_documents(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Id, set size, digest of the set and registers of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_up_tokenizers()
        for batch in slices(batches, "text"):
            found = [shingles((text or "").encode()) for text in batch.column("text").to_pylist()]
            digests = [hashlib.blake2b(one, digest_size=16).digest() if len(one) else None for one in found]
            registers = [sketch(one).tobytes() if len(one) else None for one in found]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(map(len, found), pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(registers, pa.binary()),
                ],
                ["id", "size", "digest", "registers"],
            )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(run, "id long, size long, digest binary, registers binary")


def band_members(nodes: DataFrame) -> DataFrame:
    """``bucket`` and ``node`` for every band of every node."""
    bands = REGISTERS // BAND_REGISTERS
    width = 2 * BAND_REGISTERS
    keys = F.array(
        *(F.xxhash64(F.lit(band), F.substring("registers", width * band + 1, width)) for band in range(bands))
    )
    return nodes.select(F.explode(keys).alias("bucket"), "node")


def with_first(members: DataFrame) -> DataFrame:
    """``bucket``, ``node`` and ``first``, the bucket's most central node.

    A node is the more central the more members its buckets have together; of equal
    ones the smallest leads.  All buckets follow one order, so they share first nodes.
    """
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(sizes, "bucket"), "shared-buckets")
    weights = members.groupBy("node").agg((-F.sum("n")).alias("order"))
    firsts = members.join(weights, "node").groupBy("bucket").agg(F.min(F.struct("order", "node")).alias("least"))
    return members.join(firsts, "bucket").select("bucket", "node", F.col("least.node").alias("first"))


def tied_roots(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray, sets: list[np.ndarray], wanted: float
) -> list[tuple[int, int]]:
    """Roots to link, as some node of ``left`` and one of ``right`` below them are alike enough."""
    sizes = np.array([len(one) for one in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Only shingles of several nodes get a column.
    several = times > 1
    held = several[column]
    owner, column = np.repeat(np.arange(len(sets)), sizes)[held], (np.cumsum(several) - 1)[column[held]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    rows, others = np.flatnonzero(left), np.flatnonzero(right)
    common = np.zeros((len(rows), len(others)), np.float32)
    for start in range(0, int(several.sum()), COUNTED):
        a, b = np.searchsorted(column, (start, start + COUNTED))
        has = np.zeros((len(sets), COUNTED), np.float32)
        has[owner[a:b], column[a:b] - start] = 1
        common += has[rows] @ has[others].T
    common = common.astype(np.float64)
    alike = common >= wanted * (sizes[rows][:, None] + sizes[others] - common)
    found, now = [], roots.copy()
    for row, near in zip(rows, alike, strict=True):
        for other in np.unique(now[others[near]]):
            if other != now[row]:
                found.append((int(now[row]), int(other)))
                now[now == other] = now[row]
    return found


def remaining_links(members: DataFrame, nodes: DataFrame, texts: DataFrame, wanted: float) -> DataFrame:
    """Links between the ``root`` of nodes that share a bucket and are alike enough.

    Pairs with a bucket's first node are known.  Of the other nodes, those outside the
    largest component are compared with all.  A large bucket is cut into blocks, each
    of some nodes from outside and some of all, so that no task holds it as a whole.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, held = None, []

        def found() -> pa.RecordBatch:
            roots, left, right, sets = zip(*held, strict=True)
            links = tied_roots(np.array(roots), np.array(left), np.array(right), list(sets), wanted)
            return pa.RecordBatch.from_pylist([{"first": a, "node": b} for a, b in links], schema=kinds)

        kinds = pa.schema([("first", pa.int64()), ("node", pa.int64())])
        for batch in slices(batches, "text"):
            for *now, root, left, right, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if now != block and held:
                    yield found()
                    held = []
                block = now
                held.append((root, left, right, shingles(text.encode())))
        if held:
            yield found()

    weighed = nodes.select("node", "root", (F.col("size") + NODE_SHINGLES).alias("weight"))
    rest = stored(members.where("node <> first").select("bucket", "node").join(weighed, "node"), "remaining-members")
    parts = rest.groupBy("bucket", "root").agg(F.sum("weight").alias("weight"), F.bit_xor(F.xxhash64("node")).alias("x"))
    buckets = parts.groupBy("bucket").agg(
        F.count("*").alias("n"),
        F.sum("weight").alias("total"),
        F.bit_xor("x").alias("x"),
        F.max(F.struct("weight", "root")).alias("main"),
    )
    # Buckets with the same nodes are compared once.
    buckets = buckets.where("n > 1").groupBy("x", "n", "total").agg(F.min(F.struct("bucket", "main")).alias("one"))
    buckets = buckets.select(
        "one.bucket",
        F.col("one.main.root").alias("main"),
        F.ceil((F.col("total") - F.col("one.main.weight")) / BLOCK_SHINGLES).alias("lefts"),
        F.ceil(F.col("total") / BLOCK_SHINGLES).alias("rights"),
    )
    placed = rest.join(buckets, "bucket").select(
        "bucket",
        "node",
        "root",
        F.when(F.col("root") != F.col("main"), F.expr("pmod(xxhash64(node, 1), lefts)")).alias("l"),
        F.expr("pmod(xxhash64(node, 2), rights)").alias("r"),
        F.expr("sequence(0L, lefts - 1)").alias("lefts"),
        F.expr("sequence(0L, rights - 1)").alias("rights"),
    )
    blocks = F.expr(
        "explode(array_union(transform(lefts, x -> struct(x as a, r as b)),"
        " if(l is null, array(), transform(rights, x -> struct(l as a, x as b)))))"
    )
    placed = placed.select("bucket", "node", "root", "l", "r", blocks.alias("at"))
    placed = placed.select(
        "bucket", "at.a", "at.b", "node", "root", F.expr("l <=> at.a").alias("left"), F.expr("r = at.b").alias("right")
    )
    dealt = placed.join(texts, "node").select("bucket", "a", "b", "root", "left", "right", "text")
    dealt = dealt.repartition("bucket", "a", "b").sortWithinPartitions("bucket", "a", "b")
    return stored(dealt.mapInArrow(run, "first long, node long"), "remaining-links")


def confirmed_links(pairs: DataFrame, nodes: DataFrame, texts: DataFrame, wanted: float) -> DataFrame:
    """Those of the ``first``, ``node`` pairs whose full sets are alike enough."""

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (
                np.frombuffer(b"".join(batch.column(c).to_pylist()), "<u2").reshape(-1, REGISTERS)
                for c in ("first_registers", "registers")
            )
            sizes = [batch.column(c).to_numpy() for c in ("first_size", "size")]
            keep = plausible(a, b, *sizes, wanted)
            yield batch.select(["first", "node"]).filter(pa.array(keep))

    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, known = None, np.zeros(0, np.uint64)
        for batch in slices(batches, "text"):
            keep = []
            for first, text in zip(batch.column("first_text"), batch.column("text"), strict=True):
                if first != last:
                    last, known = first, shingles(first.as_py().encode())
                other = shingles(text.as_py().encode())
                common = len(np.intersect1d(known, other, assume_unique=True))
                keep.append(common >= wanted * (len(known) + len(other) - common))
            yield batch.select(["first", "node"]).filter(pa.array(keep, pa.bool_()))

    one = nodes.select("node", "size", "registers")
    other = one.toDF("first", "first_size", "first_registers")
    judged = pairs.join(one, "node").join(other, "first")
    pairs = stored(judged.mapInArrow(likely, "first long, node long"), "likely-pairs")
    with_text = pairs.join(texts, "node").join(texts.toDF("first", "first_text"), "first")
    return stored(with_text.mapInArrow(alike, "first long, node long"), "links")


def texts_of(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``docs``, with ``node`` and ``text``, that belong to ``nodes``.

    A table of fixed size sorts out most other rows first, so their texts are not moved.
    """

    def note(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield cell_batch(mix(batch.column("node").to_numpy().astype(np.uint64)), 2)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = is_noted(table.value, mix(batch.column("node").to_numpy().astype(np.uint64)))
            yield batch.filter(pa.array(found))

    nodes = nodes.select("node")
    table = docs.sparkSession.sparkContext.broadcast(met_twice(nodes.mapInArrow(note, "part long, cells binary")))
    held = docs.where("node is not null and text is not null")
    return held.mapInArrow(choose, "node long, text string").join(nodes, "node")


def near_duplicates(
    docs: DataFrame, wanted: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``n_shingles`` and ``component_id``, the smallest id reachable."""
    use_small_batches(docs.sparkSession)
    sketches = stored(sketch_documents(docs, id_col, text_col), "sketches")
    named = sketches.where("digest is not null and id is not null")
    nodes = named.groupBy("digest").agg(F.min(F.struct("id", "size", "registers")).alias("least"))
    nodes = stored(nodes.select("digest", "least.*").withColumnRenamed("id", "node"), "nodes")

    members = stored(with_first(band_members(nodes)), "bucket-members")
    involved = stored(nodes.join(members.select("node").distinct(), "node").drop("digest"), "candidates")
    named = docs.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("string").alias("text"))
    texts = stored(texts_of(involved, named), "candidate-texts")

    pairs = members.where("node <> first").select("first", "node").distinct()
    links = confirmed_links(pairs, involved, texts, wanted)
    roots = connected_components(links)
    now = involved.join(roots, "node", "left").withColumn("root", F.coalesce("component", "node"))
    roots = connected_components(links.unionAll(remaining_links(members, now, texts, wanted)))

    linked = nodes.select("digest", "node").join(roots, "node", "left")
    classes = stored(linked.select("digest", F.coalesce("component", "node").alias("component_id")), "classes")
    result = sketches.where("digest is not null").join(classes, "digest", "left").select("id", "size", "component_id")
    alone = sketches.where("digest is null").select("id", "size", F.col("id").alias("component_id"))
    return result.unionAll(alone).toDF(id_col, "n_shingles", "component_id")


def run_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The component of near duplicates of each document; its smallest id stays."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
