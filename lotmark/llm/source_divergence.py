"""How the sources of each language differ in their words.

Terms are runs of letters and non-ASCII characters, with A-Z lower-cased.  A
language keeps the terms that enough of its documents hold.  Each source of the
language, and the language as a whole, gives every kept term a smoothed share,
in parts per thousand million, in exact integers.

Two reports come out of it.  ``pair`` ranks, for each source, the language's
other sources by the sum of all differences between their shares.  ``term``
lists the terms that a source uses more than its language does, the largest
differences first.  For that, terms with the same two counts form a cell and
share one difference: cells are ranked by how many terms precede them, equal
differences are merged, and only cells that reach the report are spelled out.

Texts are read whole.  Null texts, languages and sources count as empty text,
and sources without any terms take part.  Repeated rows count as often as they
occur.  An empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotmark.llm.batches import slices
from lotmark.llm.stored import stored

LEAST_DOCS = 30
TOP_TERMS = 50
SCALE, SMOOTHING = 1_000_000_000, 5
# Counts that a task holds before it passes them on, and bytes split at a time.
HELD_TERMS, PIECE_BYTES = 300_000, 1 << 22
# Sources compared at a time, and shares of one block of terms.
TILE, BLOCK_SHARES = 256, 1 << 20

LETTERS = bytes(b if b > 0x7F or chr(b).isalpha() else 0x20 for b in bytes(range(256)).lower())


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, a piece of it at a time."""
    spaced = text.translate(LETTERS)
    start = 0
    while start < len(spaced):
        end = spaced.find(b" ", start + PIECE_BYTES)
        end = len(spaced) if end < 0 else end
        yield spaced[start:end].split()
        start = end


def term_counts(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """``lang``, ``source``, ``term``, its occurrences ``n`` and the ``docs`` that hold it.

    Each group also has a row without a term.
    """

    def flushed(counts: dict, held: dict) -> pa.RecordBatch:
        rows = [(*group, term, n, held[group][term]) for group in counts for term, n in counts[group].items()]
        rows += [(*group, None, 0, 0) for group in counts]
        kinds = [pa.string(), pa.string(), pa.binary(), pa.int64(), pa.int64()]
        arrays = [pa.array(values, kind) for values, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        arrays[2] = arrays[2].cast(pa.string())
        return pa.RecordBatch.from_arrays(arrays, ["lang", "source", "term", "n", "docs"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, held = defaultdict(Counter), defaultdict(Counter)
        for batch in slices(batches, "text"):
            for lang, source, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                seen = set()
                for piece in terms(text):
                    counts[lang, source].update(piece)
                    seen.update(piece)
                held[lang, source].update(seen)
                counts[lang, source].update(())
            if sum(map(len, counts.values())) > HELD_TERMS:
                yield flushed(counts, held)
                counts.clear()
                held.clear()
        if counts:
            yield flushed(counts, held)

    none = F.lit("")
    rows = docs.select(
        F.coalesce(F.col(lang_col).cast("string"), none).alias("lang"),
        F.coalesce(F.col(source_col).cast("string"), none).alias("source"),
        F.coalesce(F.col(text_col).cast("string"), none).cast("binary").alias("text"),
    )
    found = rows.mapInArrow(run, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def share(n: Column, total: Column) -> Column:
    """The smoothed share of a term with ``n`` occurrences, in exact integers."""
    scaled = F.lit(SCALE).cast("decimal(10,0)") * (n + SMOOTHING)
    return F.call_function("div", scaled, total.cast("decimal(20,0)")) + 1


def _groups(counts: DataFrame, kept: DataFrame) -> DataFrame:
    """Each source of each language: its ``number`` there, ``total`` for shares and the language's ``terms``."""
    vocabulary = kept.groupBy("lang", "term").agg(F.max("lang_n").alias("n")).groupBy("lang")
    vocabulary = vocabulary.agg(F.count("*").alias("terms"), F.sum("n").alias("lang_n"))
    own = kept.groupBy("lang", "source").agg(F.sum("n").alias("n"))
    groups = counts.where("term is null").select("lang", "source")
    groups = groups.join(own, ["lang", "source"], "left").join(vocabulary, "lang", "left")
    smoothing = SMOOTHING * F.col("terms")
    return groups.select(
        "lang",
        "source",
        (F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1).cast("long").alias("number"),
        F.coalesce("terms", F.lit(0)).alias("terms"),
        (F.coalesce("n", F.lit(0)) + smoothing).alias("total"),
        (F.col("lang_n") + smoothing).alias("lang_total"),
    )


def _tile_differences(shares: pa.Table, groups: pa.Table) -> pa.Table:
    """For each pair of sources of two tiles, what one block of terms adds to their difference.

    That is, beyond the difference of two sources that lack every term.
    """
    first = groups.slice(0, 1).select(["lang", "left", "right"]).to_pylist()[0]
    groups = groups.sort_by("number")
    numbers, absent = (groups.column(c).to_numpy() for c in ("number", "absent"))
    coded = shares.column("term").combine_chunks().dictionary_encode()
    table = np.repeat(absent[:, None], len(coded.dictionary), axis=1)
    rows = np.searchsorted(numbers, shares.column("number").to_numpy())
    table[rows, coded.indices.to_numpy(zero_copy_only=False)] = shares.column("share").to_numpy()
    found = []
    for row in np.flatnonzero(numbers // TILE == first["left"]):
        others = np.flatnonzero((numbers // TILE == first["right"]) & (numbers > numbers[row]))
        beyond = np.abs(table[others] - table[row]) - np.abs(absent[others] - absent[row])[:, None]
        found.append((np.full(len(others), numbers[row]), numbers[others], beyond.sum(axis=1)))
    a, b, value = (np.concatenate(parts) for parts in zip(*found, strict=True))
    lang = pa.repeat(pa.scalar(first["lang"], pa.string()), len(a))
    return pa.table({"lang": lang, "a": a, "b": b, "value": value})


def source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``item`` (another source) and ``value``, the sum of all differences."""
    tiles = F.floor(F.max("number").over(Window.partitionBy("lang")) / TILE)
    absent = F.when(F.col("terms") > 0, share(F.lit(0), F.col("total"))).otherwise(0)
    blocks = F.floor(F.col("terms") * F.least((F.col("tiles") + 1) * TILE, F.lit(2 * TILE)) / BLOCK_SHARES) + 1
    sized = groups.withColumn("tiles", tiles).withColumn("absent", absent).withColumn("blocks", blocks)
    tile = F.floor(F.col("number") / TILE)
    meetings = F.transform(
        F.sequence(F.lit(0).cast("long"), "tiles"),
        lambda other: F.struct(F.least(other, tile).alias("left"), F.greatest(other, tile).alias("right")),
    )
    placed = sized.withColumn("meeting", F.explode(meetings)).select("*", "meeting.*").drop("meeting")
    sides = placed.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    shares = kept.join(placed.drop("terms"), ["lang", "source"]).select(
        "lang",
        "left",
        "right",
        F.pmod(F.xxhash64("term"), "blocks").alias("block"),
        "term",
        "number",
        share(F.col("n"), F.col("total")).alias("share"),
    )
    keys = ["lang", "left", "right", "block"]
    sides = sides.select(*keys, "number", "absent").toDF(*keys, "number", "absent")
    parts = shares.toDF(*shares.columns).groupBy(*keys).cogroup(sides.groupBy(*keys))
    parts = parts.applyInArrow(_tile_differences, "lang string, a long, b long, value long")
    summed = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("beyond"))
    one, two = (
        sized.select("lang", F.col("number").alias(n), F.col("source").alias(f"{n}_source"), F.col("absent").alias(f"{n}_absent"), *more)
        for n, more in (("a", ["terms"]), ("b", []))
    )
    both = summed.join(one, ["lang", "a"]).join(two, ["lang", "b"])
    value = F.col("beyond") + F.col("terms") * F.abs(F.col("a_absent") - F.col("b_absent"))
    ways = F.array(*(F.struct(F.col(f"{x}_source").alias("source"), F.col(f"{y}_source").alias("item")) for x, y in ("ab", "ba")))
    return both.select("lang", F.explode(ways).alias("way"), value.alias("value")).select("lang", "way.*", "value")


def leading_terms(kept: DataFrame, groups: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``item`` (a term), ``value`` and ``rank`` of the terms a source uses most beyond its language."""
    cell = ["lang", "source", "n", "lang_n"]
    cells = kept.groupBy(*cell).agg(F.count("*").alias("terms")).join(groups.drop("terms"), ["lang", "source"])
    value = share(F.col("n"), F.col("total")) - share(F.col("lang_n"), F.col("lang_total"))
    cells = stored(cells.withColumn("value", value).where("value > 0").select(*cell, "terms", "value"), "count-cells")
    # Every value has a term, so the first `top` values are enough.
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    values = cells.groupBy("lang", "source", "value").agg(F.sum("terms").alias("terms"))
    values = values.withColumn("place", F.row_number().over(by_value)).where(F.col("place") <= top)
    before = F.coalesce(F.sum("terms").over(by_value.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    values = values.withColumn("before", before).where(F.col("before") < top)
    reached = cells.drop("terms").join(values.select("lang", "source", "value", "before"), ["lang", "source", "value"])
    spelled = kept.join(reached, cell)
    among = F.row_number().over(Window.partitionBy("lang", "source", "value").orderBy("term"))
    ranked = spelled.withColumn("among", among).where(F.col("among") <= top)
    rank = (F.col("before") + F.col("among")).cast("int")
    return ranked.select("lang", "source", F.col("term").alias("item"), "value", rank.alias("rank")).where(
        F.col("rank") <= top
    )


def divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part`` (``pair`` or ``term``), ``item``, ``value`` and ``rank``, which ascends from 1."""
    counts = stored(term_counts(docs), "term-counts")
    spread = counts.where("term is not null").groupBy("lang", "term")
    spread = spread.agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("held")).where(F.col("held") >= least_docs)
    kept = stored(counts.drop("docs").join(spread.drop("held"), ["lang", "term"]), "kept-terms")
    groups = stored(_groups(counts, kept), "sources")
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    pairs = source_pairs(kept, groups).withColumn("rank", F.row_number().over(order))
    found = [("pair", pairs), ("term", leading_terms(kept, groups, top))]
    one, two = (df.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank") for part, df in found)
    return one.unionAll(two)


def run_source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The audit of all sources of ``documents``."""
    return divergence(spark.read.parquet(f"{sf_dir}/documents.parquet"))
