"""Staging views over the three history tables.

Staging types the money columns as 9-place decimals, normalizes the
currency and category spellings of lots and renames time columns.  It keeps
one row per history row: repeats and late rows are resolved later, by time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotmark.functions.columns import title_case, to_money

STG_ASSETS_COLUMNS = [
    "asset_id", "item_id", "buy_date", "buy_price", "buy_currency",
    "quantity", "category", "purchase_channel", "last_updated",
]


def stg_assets(assets_history: DataFrame) -> DataFrame:
    """Lot history with decimal price, upper-case currency and title-case category."""
    return assets_history.select(
        "asset_id",
        "item_id",
        F.col("buy_date").cast("date").alias("buy_date"),
        to_money("buy_price").alias("buy_price"),
        F.upper("buy_currency").alias("buy_currency"),
        F.col("quantity").cast("bigint").alias("quantity"),
        title_case("category").alias("category"),
        "purchase_channel",
        F.col("last_updated").cast("timestamp").alias("last_updated"),
    )


def stg_prices(prices_history: DataFrame) -> DataFrame:
    """Price history with a decimal price and the run time as ``fetched_at``."""
    return prices_history.select(
        "item_id",
        to_money("price_usd").alias("price_usd"),
        F.col("timestamp").cast("timestamp").alias("fetched_at"),
    )


def stg_exchange_rates(exchange_rates: DataFrame) -> DataFrame:
    """FX history with a decimal rate; currency spelling is left untouched."""
    return exchange_rates.select(
        "from_currency",
        "to_currency",
        to_money("rate").alias("rate"),
        F.col("source").alias("rate_source"),
        F.col("timestamp").cast("timestamp").alias("fetched_at"),
    )
