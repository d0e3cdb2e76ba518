"""Type-2 history of lots: versions and attribute changes.

A lot's history is one row per run at most (the dimension's tie rule picks
it), so the per-lot windows here are bounded by the number of runs a lot
lived through, never by data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotmark.operators.latest import latest_per_key
from lotmark.operators.marts import lot_order

VERSION_ATTRIBUTES = ["item_id", "buy_date", "buy_price", "buy_currency",
                      "quantity", "category", "purchase_channel"]


def lot_version_history(stg_assets: DataFrame) -> DataFrame:
    """One row per lot and period of unchanged staged attributes."""
    per_run = latest_per_key(stg_assets, ["asset_id", "last_updated"], lot_order())
    w = Window.partitionBy("asset_id").orderBy("last_updated")
    same = None
    for c in VERSION_ATTRIBUTES:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    starts = per_run.withColumn("__new", F.when(F.lag("last_updated").over(w).isNull() | ~same, 1).otherwise(0))
    numbered = starts.withColumn("version", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    heads = numbered.where(F.col("__new") == 1)
    wv = Window.partitionBy("asset_id").orderBy("version")
    out = heads.select("asset_id", F.col("version").cast("int").alias("version"), *VERSION_ATTRIBUTES,
                       F.col("last_updated").alias("valid_from"),
                       F.lead("last_updated").over(wv).alias("valid_to"))
    return out.withColumn("is_current", F.col("valid_to").isNull())


def lot_change_log(versions: DataFrame) -> DataFrame:
    """Every attribute that differs between consecutive versions of a lot, as text."""
    w = Window.partitionBy("asset_id").orderBy("version")
    prev = versions.select("asset_id", "version", "valid_from", *VERSION_ATTRIBUTES,
                           *[F.lag(c).over(w).alias(f"__old_{c}") for c in VERSION_ATTRIBUTES])
    prev = prev.where(F.col("version") >= 2)
    changes = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__old_{c}").cast("string").alias("old_value"),
                 F.col(c).cast("string").alias("new_value"),
                 (~F.col(c).eqNullSafe(F.col(f"__old_{c}"))).alias("__changed"))
        for c in VERSION_ATTRIBUTES])
    e = prev.select("asset_id", "version", "valid_from", F.inline(changes))
    return e.where("__changed").select("asset_id", "version", "column_name", "old_value", "new_value",
                                       F.col("valid_from").alias("changed_at"))
