"""Audits of the history tables, FX coverage and the landed API calls.

Point-in-time lookups ("the last rate published by then") are backward
as-of joins written as a union of both sides ordered by time with a
``last(..., ignorenulls)`` window, partitioned by the lookup key.  The series
involved (runs, rate publications) grow with time, not with data volume.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotmark.operators.latest import latest_per_key
from lotmark.operators.staging import STG_ASSETS_COLUMNS

PAIR = ("USD", "PLN")


def asof_last(left: DataFrame, right: DataFrame, time_col: str, value_cols: Sequence[str],
              by: Sequence[str] = (), inclusive: bool = True) -> DataFrame:
    """For each left row, the value columns of the latest right row at or before its time.

    Both frames carry ``time_col`` and the ``by`` keys; ``right`` must hold
    at most one row per (by, time).  With ``inclusive=False`` only strictly
    earlier right rows count.  Adds ``asof_<time_col>`` and the value columns.
    """
    side = "__side"
    r = right.select(*by, time_col, F.struct(F.col(time_col).alias(f"asof_{time_col}"),
                                             *[F.col(c) for c in value_cols]).alias("__val"),
                     F.lit(0 if inclusive else 1).alias(side))
    lcols = [c for c in left.columns]
    l_ = left.select(*lcols, F.lit(None).cast(r.schema["__val"].dataType).alias("__val"),
                     F.lit(1 if inclusive else 0).alias(side))
    u = l_.unionByName(r, allowMissingColumns=True)
    w = Window.partitionBy(*by).orderBy(F.col(time_col), F.col(side)).rowsBetween(Window.unboundedPreceding, 0)
    found = u.withColumn("__found", F.last("__val", ignorenulls=True).over(w))
    found = found.where(F.col(side) == (1 if inclusive else 0))
    return found.select(*lcols, F.col(f"__found.asof_{time_col}").alias(f"asof_{time_col}"),
                        *[F.col(f"__found.{c}").alias(c) for c in value_cols])


def runs_of(assets_history: DataFrame) -> DataFrame:
    """Distinct snapshot run times of the lot history."""
    return assets_history.select(F.col("last_updated").alias("run_ts")).distinct()


def pair_rates(exchange_rates: DataFrame) -> DataFrame:
    """Exact USD->PLN rows, one per timestamp (largest rate when several)."""
    p = exchange_rates.where((F.col("from_currency") == PAIR[0]) & (F.col("to_currency") == PAIR[1]))
    return p.groupBy("timestamp").agg(F.max("rate").alias("rate"))


def usd_publications(published: DataFrame, currency: str = "USD") -> DataFrame:
    """One row per publication time of a currency: the largest mid at that time."""
    p = published.where(F.col("currency") == currency)
    best = latest_per_key(p, ["published_at"], [F.col("mid").desc_nulls_last()])
    return best.select("published_at", "effective_date", "mid")


def fx_missing_runs(assets_history: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Runs without an exact USD->PLN row at their time, with the earlier fallback rate."""
    rates = pair_rates(exchange_rates)
    missing = runs_of(assets_history).join(rates.select(F.col("timestamp").alias("run_ts")), "run_ts", "left_anti")
    found = asof_last(missing.withColumnRenamed("run_ts", "t"),
                      rates.withColumnRenamed("timestamp", "t"), "t", ["rate"], inclusive=False)
    return found.select(F.col("t").alias("run_ts"), F.col("asof_t").alias("fallback_at"),
                        F.col("rate").alias("fallback_rate"))


def rate_reconciliation(exchange_rates: DataFrame, published: DataFrame) -> DataFrame:
    """Every recorded USD->PLN rate next to the central-bank mid published by then.

    Publications are looked up once per distinct time, which grows with runs, not rows.
    """
    rows = exchange_rates.where((F.col("from_currency") == PAIR[0]) & (F.col("to_currency") == PAIR[1]))
    rows = rows.select(F.col("timestamp").alias("t"), "source", "rate")
    pubs = usd_publications(published).withColumnRenamed("published_at", "t")
    known = asof_last(rows.select("t").distinct(), pubs, "t", ["effective_date", "mid"])
    found = rows.join(known.select("t", "effective_date", "mid"), "t", "left")
    diff = F.col("rate") - F.col("mid")
    return found.select(F.col("t").alias("fetched_at"), "source", "rate", "effective_date", "mid",
                        diff.alias("diff"), F.when(F.col("mid").isNotNull(), diff == 0).alias("matches"))


def exchange_rate_backfill(assets_history: DataFrame, exchange_rates: DataFrame, published: DataFrame) -> DataFrame:
    """USD->PLN rows for runs that lack one, from the mid published by the run."""
    rates = pair_rates(exchange_rates)
    missing = runs_of(assets_history).join(rates.select(F.col("timestamp").alias("run_ts")), "run_ts", "left_anti")
    pubs = usd_publications(published).withColumnRenamed("published_at", "t")
    found = asof_last(missing.withColumnRenamed("run_ts", "t"), pubs, "t", ["mid"])
    found = found.where(F.col("mid").isNotNull())
    return found.select(F.lit(PAIR[0]).alias("from_currency"), F.lit(PAIR[1]).alias("to_currency"),
                        F.col("mid").alias("rate"), F.lit("NBP").alias("source"), F.col("t").alias("timestamp"))


def source_freshness(history: dict[str, DataFrame], time_cols: dict[str, str], as_of: dt.datetime) -> DataFrame:
    """Newest time, row count and age at ``as_of`` of each history table."""
    cut = F.lit(as_of).cast("timestamp")
    parts = []
    for name, df in history.items():
        t = F.col(time_cols[name])
        agg = df.where(t <= cut).agg(F.max(t).alias("newest"), F.count(F.lit(1)).alias("rows"))
        age = F.floor((F.unix_micros(cut) - F.unix_micros(F.col("newest"))) / 1_000_000).cast("bigint")
        parts.append(agg.select(F.lit(name).alias("table_name"), "newest", "rows", age.alias("age_seconds")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def stale_price_lots(dim: DataFrame, latest_prices: DataFrame, prices_history: DataFrame,
                     max_age_days: int = 7) -> DataFrame:
    """Lots whose item's latest price is older than the newest price minus max_age_days."""
    newest = prices_history.agg(F.max("timestamp").alias("__newest"))
    lp = latest_prices.join(F.broadcast(newest), F.lit(True))
    stale = lp.where(F.col("price_fetched_at") < F.col("__newest") - F.expr(f"INTERVAL {int(max_age_days)} DAYS"))
    age = F.floor((F.unix_micros(F.col("__newest")) - F.unix_micros(F.col("price_fetched_at"))) / 86_400_000_000)
    j = dim.join(stale, "item_id")
    return j.select("asset_id", "item_id", "price_fetched_at", age.cast("bigint").alias("age_days"))


def unpriced_lots(dim: DataFrame, latest_prices: DataFrame) -> DataFrame:
    """Lots with no latest price row for their item, or a null latest price."""
    lp = latest_prices.select("item_id", "price_usd", F.lit(True).alias("__has"))
    j = dim.join(lp, "item_id", "left")
    reason = F.when(F.col("__has").isNull(), "no_price").when(F.col("price_usd").isNull(), "latest_null")
    return j.select("asset_id", "item_id", "quantity", reason.alias("reason")).where(F.col("reason").isNotNull())


def orphan_prices(prices_history: DataFrame, dim: DataFrame) -> DataFrame:
    """Priced items no lot of the dimension holds, with their history size and span."""
    held = dim.select("item_id").distinct()
    agg = prices_history.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("price_rows"), F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"))
    return agg.join(held, "item_id", "left_anti")


def duplicate_lot_rows(assets_history: DataFrame) -> DataFrame:
    """Distinct history rows occurring more than once, with their number of copies."""
    cols = STG_ASSETS_COLUMNS
    return (assets_history.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def conflicting_lot_versions(assets_history: DataFrame) -> DataFrame:
    """(lot, time) pairs holding two or more distinct rows; is_latest for the lot's newest time."""
    distinct = assets_history.distinct()
    conf = distinct.groupBy("asset_id", "last_updated").agg(F.count(F.lit(1)).alias("versions"))
    newest = assets_history.groupBy("asset_id").agg(F.max("last_updated").alias("__max"))
    j = conf.where(F.col("versions") >= 2).join(newest, "asset_id")
    return j.select("asset_id", "last_updated", "versions", (F.col("last_updated") == F.col("__max")).alias("is_latest"))


def run_index(assets_history: DataFrame) -> DataFrame:
    """Each run time with its 1-based position among all runs."""
    runs = runs_of(assets_history)
    return runs.select("run_ts", F.row_number().over(Window.orderBy("run_ts")).alias("__idx"))


def lot_run_gaps(assets_history: DataFrame) -> DataFrame:
    """Lots missing from some runs between their first and last appearance."""
    per_lot = assets_history.groupBy("asset_id").agg(
        F.min("last_updated").alias("first_seen"), F.max("last_updated").alias("last_seen"),
        F.count_distinct("last_updated").alias("runs_seen"))
    idx = run_index(assets_history)
    first = idx.select(F.col("run_ts").alias("first_seen"), F.col("__idx").alias("__i0"))
    last = idx.select(F.col("run_ts").alias("last_seen"), F.col("__idx").alias("__i1"))
    j = per_lot.join(first, "first_seen").join(last, "last_seen")
    missed = (F.col("__i1") - F.col("__i0") + 1 - F.col("runs_seen")).cast("bigint")
    return j.select("asset_id", "first_seen", "last_seen", "runs_seen", missed.alias("missed_runs")).where(
        F.col("missed_runs") > 0)


def removed_lots(dim: DataFrame, assets_history: DataFrame) -> DataFrame:
    """Lots of the dimension absent from the latest run, with runs since last seen."""
    idx = run_index(assets_history)
    total = idx.agg(F.max("__idx").alias("__total"))
    seen = idx.select(F.col("run_ts").alias("last_updated"), "__idx")
    j = dim.join(seen, "last_updated").join(F.broadcast(total), F.lit(True))
    j = j.where(F.col("__idx") < F.col("__total"))
    return j.select("asset_id", "item_id", "quantity", F.col("last_updated").alias("last_seen"),
                    (F.col("__total") - F.col("__idx")).cast("bigint").alias("runs_since"))


def raw_value_profile(assets_history: DataFrame, staged: dict[str, Column]) -> DataFrame:
    """How each raw spelling of currency, category and channel maps to its staged value."""
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in staged])
    e = assets_history.select("asset_id", F.inline(rows))
    agg = e.groupBy("column_name", "raw_value").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("asset_id").alias("lots"))
    staged_value = None
    for c, expr in staged.items():
        cond = F.col("column_name") == c
        staged_value = F.when(cond, expr) if staged_value is None else staged_value.when(cond, expr)
    return agg.select("column_name", "raw_value", staged_value.alias("staged_value"), "rows", "lots")


def inventory_history_reconcile(inventory: DataFrame, dim: DataFrame) -> DataFrame:
    """Lots only in the inventory, only in history, or held differently."""
    inv = inventory.select("asset_id", F.col("item_id").alias("inventory_item_id"),
                           F.col("quantity").alias("inventory_quantity"), F.lit(True).alias("__inv"))
    his = dim.select("asset_id", F.col("item_id").alias("history_item_id"),
                     F.col("quantity").alias("history_quantity"), F.lit(True).alias("__his"))
    j = inv.join(his, "asset_id", "full")
    changed = (~F.col("inventory_item_id").eqNullSafe(F.col("history_item_id"))
               | ~F.coalesce(F.col("inventory_quantity"), F.lit(1)).eqNullSafe(F.col("history_quantity")))
    status = (F.when(F.col("__his").isNull(), "not_in_history")
              .when(F.col("__inv").isNull(), "not_in_inventory")
              .when(changed, "changed"))
    return j.select("asset_id", status.alias("status"), "inventory_item_id", "history_item_id",
                    "inventory_quantity", "history_quantity").where(F.col("status").isNotNull())


def quote_failure_rate(resolved: DataFrame) -> DataFrame:
    """Per item: runs, priced runs, failure rate and mean attempts of priced runs."""
    agg = resolved.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("runs"), F.count("price_usd").alias("priced_runs"),
        F.avg(F.when(F.col("price_usd").isNotNull(), F.col("attempt") + 1)).alias("mean_attempts"))
    return agg.select("item_id", "runs", "priced_runs",
                      (1 - F.col("priced_runs") / F.col("runs")).cast("double").alias("failure_rate"),
                      F.col("mean_attempts").cast("double").alias("mean_attempts"))


def fetch_status_counts(quote_responses: DataFrame, fx_responses: DataFrame) -> DataFrame:
    """Landed calls by source, attempt and status ('exception' for a raised call)."""
    q = quote_responses.select(F.lit("price").alias("source"), "attempt", "status", "body")
    f = fx_responses.select(F.concat(F.lit("fx_"), F.col("endpoint")).alias("source"), "attempt", "status", "body")
    u = q.unionByName(f)
    status = F.coalesce(F.col("status").cast("string"), F.lit("exception"))
    return u.groupBy("source", "attempt", status.alias("status")).agg(
        F.count(F.lit(1)).alias("calls"), F.count("body").alias("with_body"))


# Values that a sketch keeps counters for.  Its counts are off by less than
# 3.5 rows in that many; below 0.04 % of all rows.
COUNTERS = 10_000


def heavy_hitters(df: DataFrame, column: str, share: float, counters: int = COUNTERS) -> DataFrame:
    """Values of ``column`` with about ``share`` of all rows or more, and their estimated rows.

    One pass with a fixed number of counters per task, whose sketches are
    merged; memory does not grow with the number of distinct values.
    """
    most = math.ceil(2 / share)
    found = df.agg(
        F.call_function("approx_top_k", F.col(column), F.lit(most), F.lit(max(counters, most))).alias("top"),
        F.count("*").alias("n"),
    )
    counted = found.select("n", F.inline("top").alias(column, "est_rows"))
    return counted.where(F.col("est_rows") >= share * F.col("n")).select(column, "est_rows")


def double_counted_lots(dim: DataFrame, fct: DataFrame) -> DataFrame:
    """Lots recorded under several spellings of their id, and what all but the newest add to the value.

    Spellings differ by leading and trailing spaces only.
    """
    lots = dim.select("asset_id", "last_updated").join(
        fct.select("asset_id", "current_value_pln", "pnl_total_pln"), "asset_id")
    clean = F.trim("asset_id").alias("clean_id")
    newest = [F.col("last_updated").desc(), F.col("asset_id")]
    ranked = lots.select("*", clean).withColumn(
        "place", F.row_number().over(Window.partitionBy("clean_id").orderBy(*newest)))
    surplus = F.col("place") > 1
    return ranked.groupBy("clean_id").agg(
        F.count("*").alias("spellings"),
        F.min_by("asset_id", "place").alias("kept_asset_id"),
        F.sum(F.when(surplus, F.col("current_value_pln"))).cast("decimal(38,2)").alias("surplus_value_pln"),
        F.sum(F.when(surplus, F.col("pnl_total_pln"))).cast("decimal(38,2)").alias("surplus_pnl_pln"),
    ).where("spellings > 1")
