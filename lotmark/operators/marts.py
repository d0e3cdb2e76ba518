"""Lot dimension, latest price and rate, and the valuation fact.

The fact values every lot of the dimension at its item's latest USD price
and the latest USD->PLN rate.  Both right-hand sides are reduced to one row
per key before joining, so the joins never fan out:

* lots -> latest price: a left equi-join on ``item_id``; adaptive execution
  picks broadcast or sort-merge from runtime sizes and splits a hot item's
  partition when one item holds many lots;
* lots -> rate: the rate side is at most one row by construction (the
  latest row of one exact currency pair), so it is broadcast and joined on a
  constant condition; with no rate every lot stays with null PLN measures.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lotmark.functions.columns import (
    minus,
    mul_round9,
    ratio_round9_times100,
    round_cents,
    surrogate_key,
    times_quantity,
)
from lotmark.operators.latest import latest_per_key, newest_first

# Tie order among lot versions sharing the newest last_updated: the other
# staged columns in schema order, each descending with nulls last.
LOT_TIE_COLUMNS = [
    "item_id", "buy_date", "buy_price", "buy_currency",
    "quantity", "category", "purchase_channel",
]

DIM_ASSETS_COLUMNS = [
    "asset_sk", "asset_id", "item_id", "buy_date", "buy_price", "buy_currency",
    "quantity", "category", "purchase_channel", "last_updated",
]

FCT_PORTFOLIO_COLUMNS = [
    "asset_sk", "asset_id", "item_id", "buy_date", "buy_price_pln", "buy_currency",
    "quantity", "category", "purchase_channel", "current_price_usd",
    "current_price_pln", "price_fetched_at", "usd_pln_rate", "rate_fetched_at",
    "current_value_usd", "current_value_pln", "pnl_per_unit_pln",
    "pnl_total_pln", "pnl_pct",
]


def lot_order() -> list[Column]:
    """Newest version first, ties broken by the other staged columns."""
    return newest_first("last_updated", LOT_TIE_COLUMNS)


def dim_assets(stg_assets: DataFrame) -> DataFrame:
    """Newest staged version of every lot ever seen, with its surrogate key."""
    latest = latest_per_key(stg_assets, ["asset_id"], lot_order())
    return latest.select(surrogate_key("asset_id").alias("asset_sk"), *DIM_ASSETS_COLUMNS[1:])


def latest_price(stg_prices: DataFrame) -> DataFrame:
    """Newest price row per item (its price may be null); ties to the greatest price."""
    latest = latest_per_key(stg_prices, ["item_id"], newest_first("fetched_at", ["price_usd"]))
    return latest.select("item_id", "price_usd", F.col("fetched_at").alias("price_fetched_at"))


def latest_exchange_rate(stg_exchange_rates: DataFrame) -> DataFrame:
    """Newest rate per exact currency pair; ties to the greatest rate, then source."""
    latest = latest_per_key(
        stg_exchange_rates,
        ["from_currency", "to_currency"],
        newest_first("fetched_at", ["rate", "rate_source"]),
    )
    return latest.select("from_currency", "to_currency", "rate",
                         F.col("fetched_at").alias("rate_fetched_at"))


def pair_rate(latest_rates: DataFrame, from_currency: str = "USD", to_currency: str = "PLN") -> DataFrame:
    """The latest rate row of one exact (case-sensitive) currency pair: 0 or 1 row."""
    return latest_rates.where(
        (F.col("from_currency") == from_currency) & (F.col("to_currency") == to_currency)
    ).select("rate", "rate_fetched_at")


def valuation_measures(price: Column, rate: Column, cost: Column, quantity: Column) -> dict[str, Column]:
    """The six measures of a lot, exact in decimal arithmetic.

    u = round9(price * rate) is the unit price in PLN; every measure is
    rounded once, half away from zero, from unrounded inputs.  The cost is
    taken as PLN whatever currency the lot was bought in.
    """
    unit_pln = mul_round9(price, rate)
    diff = minus(unit_pln, cost)
    return {
        "current_price_pln": round_cents(unit_pln),
        "current_value_usd": times_quantity(price, quantity),
        "current_value_pln": times_quantity(unit_pln, quantity),
        "pnl_per_unit_pln": round_cents(diff),
        "pnl_total_pln": times_quantity(diff, quantity),
        "pnl_pct": ratio_round9_times100(diff, cost),
    }


def fct_portfolio(dim: DataFrame, latest_prices: DataFrame, latest_rates: DataFrame) -> DataFrame:
    """One row per lot: price, rate, their fetch times and the six measures."""
    rate = pair_rate(latest_rates)
    priced = dim.join(latest_prices, on="item_id", how="left")
    joined = priced.join(F.broadcast(rate), on=F.lit(True), how="left")
    m = valuation_measures(F.col("price_usd"), F.col("rate"), F.col("buy_price"), F.col("quantity"))
    return joined.select(
        "asset_sk", "asset_id", "item_id", "buy_date",
        F.col("buy_price").alias("buy_price_pln"),
        "buy_currency", "quantity", "category", "purchase_channel",
        F.col("price_usd").alias("current_price_usd"),
        m["current_price_pln"].alias("current_price_pln"),
        "price_fetched_at",
        F.col("rate").alias("usd_pln_rate"),
        "rate_fetched_at",
        m["current_value_usd"].alias("current_value_usd"),
        m["current_value_pln"].alias("current_value_pln"),
        m["pnl_per_unit_pln"].alias("pnl_per_unit_pln"),
        m["pnl_total_pln"].alias("pnl_total_pln"),
        m["pnl_pct"].alias("pnl_pct"),
    )


PROFILE_COLUMNS = ["category", "purchase_channel", "buy_currency"]


def dim_purchase_profile(dim: DataFrame) -> DataFrame:
    """The distinct ways lots were bought, with a key over all three columns and the lots of each."""
    profiles = dim.groupBy(*PROFILE_COLUMNS).agg(F.count("*").alias("lots"))
    return profiles.select(surrogate_key(*PROFILE_COLUMNS).alias("profile_sk"), *PROFILE_COLUMNS, "lots")
