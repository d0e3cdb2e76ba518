"""Latest row per key.

One generic operator serves the lot dimension, the latest price and the
latest rate: rank rows within each key by a descending order and keep rank 1.
Spark plans ``row_number() ... = 1`` as a partial ``WindowGroupLimit`` before
the shuffle and a final one after it, so every map task already reduces a hot
key to one row per partition; a key holding a third of all rows costs no more
shuffle than any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def newest_first(time_col: str, tie_cols: Sequence[str]) -> list[Column]:
    """Order: newest time first, then each tie column descending, nulls last."""
    return [F.col(time_col).desc_nulls_last()] + [F.col(c).desc_nulls_last() for c in tie_cols]


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``; all columns are kept."""
    w = Window.partitionBy(*keys).orderBy(*order)
    rank_col = "__rank"
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) == 1).drop(rank_col)
