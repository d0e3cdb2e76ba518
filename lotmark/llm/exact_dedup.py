"""Exact duplicates by progressive refinement.

Documents are told apart by their length first, then by a hash of their first
bytes, and only those that still share both with another one get a hash of the
whole text.  Lengths and prefix hashes are counted in a fixed number of cells,
so the list of crowded cells has a bounded size and can be broadcast: a document
in a cell of its own is unique, and its text is neither hashed nor moved.

Null texts count as empty, and empty texts are equal.  Of equal texts the row
with the largest id stays; a null id ranks below all others.  Rows that repeat
both id and text are one document: all of them report ``kept``, and
``drop_duplicates`` returns one.  An empty table gives no rows; other columns
pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.llm.stored import stored

# A list of crowded cells holds at most this many numbers, about 16 MB.
CELLS = 1 << 20
PREFIX_CHARS = 128


def text_digest(text_col: str) -> Column:
    """SHA-256 of the UTF-8 text in lowercase hex; null counts as empty."""
    return F.sha2(F.coalesce(F.col(text_col).cast("string"), F.lit("")).cast("binary"), 256)


def _crowded(rows: DataFrame, cell: str) -> DataFrame:
    """Cells that hold two rows or more; small enough to broadcast."""
    counted = rows.groupBy(F.col(cell).alias("crowded")).count().where("count > 1").select("crowded")
    return F.broadcast(counted)


def _refined(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, DataFrame]:
    """Rows as ``row`` (all columns), split into unique ones and those with ``digest``."""
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    length = F.octet_length(text)
    rows = docs.select(
        F.struct("*").alias("row"),
        F.col(id_col).alias("id"),
        text_digest(text_col).alias("digest"),
        F.pmod(length, F.lit(CELLS)).alias("length_cell"),
        F.pmod(F.xxhash64(length, F.substring(text, 1, PREFIX_CHARS)), F.lit(CELLS)).alias("prefix_cell"),
    )
    by_length = _crowded(rows, "length_cell")
    same_length = rows.join(by_length, F.col("length_cell") == F.col("crowded"), "left_semi")
    by_prefix = stored(_crowded(same_length, "prefix_cell"), "crowded-prefixes")
    matched = F.col("prefix_cell") == F.col("crowded")
    alone = rows.join(F.broadcast(by_prefix), matched, "left_anti")
    return alone, rows.join(F.broadcast(by_prefix), matched, "left_semi")


def _groups(crowded: DataFrame) -> DataFrame:
    """Digests of two rows or more: the largest id, how often it occurs, all rows."""
    counted = crowded.groupBy("digest", "id").agg(F.count("*").alias("n"))
    groups = counted.groupBy("digest").agg(F.max(F.struct("id", "n")).alias("top"), F.sum("n").alias("group_size"))
    kept = groups.where("group_size > 1")
    return stored(kept.select("digest", "top.id", "top.n", "group_size").toDF("same", "keep", "ties", "size"), "copies")


def _joined(crowded: DataFrame, groups: DataFrame) -> DataFrame:
    return crowded.join(groups, F.col("digest") == F.col("same"), "left")


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with ``keep_id``, ``group_size`` and ``kept``.

    Existing columns of these names are replaced.
    """
    alone, crowded = _refined(docs, id_col, text_col)
    found = _joined(crowded, _groups(crowded))
    same = F.col("size").isNotNull()
    marked = alone.select("row", F.col("id").alias("keep"), F.lit(1).cast("long").alias("size")).unionAll(
        found.select("row", F.when(same, F.col("keep")).otherwise(F.col("id")), F.coalesce("size", F.lit(1)))
    )
    columns = [F.col("row")[c].alias(c) for c in docs.columns if c not in ("keep_id", "group_size", "kept")]
    kept = F.col("row")[id_col].eqNullSafe(F.col("keep"))
    return marked.select(
        *columns, F.col("keep").alias("keep_id"), F.col("size").alias("group_size"), kept.alias("kept")
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without copies: one row for each distinct text."""
    alone, crowded = _refined(docs, id_col, text_col)
    found = _joined(crowded, _groups(crowded)).where(F.col("size").isNull() | F.col("id").eqNullSafe(F.col("keep")))
    tied = F.coalesce("ties", F.lit(1)) > 1
    kept = alone.select("row").unionAll(found.where(~tied).select("row"))
    return kept.unionAll(found.where(tied).dropDuplicates(["digest"]).select("row")).select("row.*")


def run_exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For each document the copy that stays, the number of copies and the text's digest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    hashed = docs.select("doc_id", "text", text_digest("text").alias("text_sha256"))
    return mark_duplicates(hashed).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
