"""Declarative data tests over built tables.

Tests report bad data; they never block or roll back a build.  Each test is
an aggregate plan: not-null counts for all columns of a table come from one
scan, uniqueness from one partially-aggregated group-by per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Values of ``column`` held by more than one row, nulls ignored, with their count."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("__v"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.col("__v").cast("string").alias("value"), "occurrences")
    )


def check_not_null(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column, the rows where it is null and the total row count (one scan)."""
    cols = list(columns) if columns is not None else df.columns
    counts = df.agg(
        F.count(F.lit(1)).alias("__total"),
        *[F.count_if(F.col(c).isNull()).alias(f"__n{i}") for i, c in enumerate(cols)],
    )
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__n{i}").alias("null_rows"))
        for i, c in enumerate(cols)
    ])
    return counts.select(F.inline(rows), F.col("__total").alias("total_rows"))


# The eight tests run after each mart build: (model, column, test).
MART_TESTS = [
    ("dim_assets", "asset_sk", "unique"),
    ("dim_assets", "asset_sk", "not_null"),
    ("dim_assets", "asset_id", "not_null"),
    ("dim_assets", "item_id", "not_null"),
    ("fct_portfolio", "asset_sk", "unique"),
    ("fct_portfolio", "asset_sk", "not_null"),
    ("fct_portfolio", "current_price_usd", "not_null"),
    ("fct_portfolio", "usd_pln_rate", "not_null"),
]


def mart_tests(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Run the eight mart tests; one row per test with its failure count.

    Each table is read once: rows are counted per key, with the nulls of every
    tested column, and these counts are added up.
    """
    parts = [_table_tests(name, df) for name, df in (("dim_assets", dim), ("fct_portfolio", fct))]
    return parts[0].unionByName(parts[1])


def _table_tests(model: str, df: DataFrame) -> DataFrame:
    tests = [(column, test) for of, column, test in MART_TESTS if of == model]
    key = next(column for column, test in tests if test == "unique")
    checked = [column for column, test in tests if test == "not_null"]
    nulls = {column: f"nulls_{i}" for i, column in enumerate(checked)}
    per_key = df.groupBy(F.col(key).alias("key")).agg(
        F.count(F.lit(1)).alias("rows"), *(F.count_if(F.col(c).isNull()).alias(n) for c, n in nulls.items()))
    totals = per_key.agg(
        F.count_if(F.col("key").isNotNull() & (F.col("rows") > 1)).alias("repeated"),
        *(F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in nulls.values()))
    results = F.array(*(
        F.struct(F.lit(model).alias("model"), F.lit(column).alias("column_name"), F.lit(test).alias("test"),
                 F.col("repeated" if test == "unique" else nulls[column]).alias("failures"))
        for column, test in tests))
    return totals.select(F.inline(results)).withColumn("passed", F.col("failures") == 0)
