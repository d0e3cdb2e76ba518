"""Jobs on the portfolio's performance over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.operators import market, marts, performance, staging
from lotmark.plans.valuation import History, portfolio_from_dim, portfolio_from_history
from lotmark.sources.sinks import staged
from lotmark.sources.tables import Tables


def _lots_and_steps(h: History) -> tuple[DataFrame, DataFrame]:
    """Lots at every run and the runs, stored because several steps read them."""
    steps = performance.run_steps(h.assets, h.rates)
    return staged(performance.lots_by_run(h.assets), "lots-by-run"), staged(steps, "runs")


def run_portfolio_return_index(spark: SparkSession, root: str) -> DataFrame:
    """Performance at every run, free of purchases and sales, with the drawdown from its peak."""
    h = History.load(spark, root)
    return performance.return_index(*_lots_and_steps(h), h.prices)


def run_value_change_attribution(spark: SparkSession, root: str) -> DataFrame:
    """Why the value changed from each run to the next."""
    h = History.load(spark, root)
    return performance.value_changes(*_lots_and_steps(h), h.prices)


def run_portfolio_value_at_risk(spark: SparkSession, root: str) -> DataFrame:
    """Possible loss of the lots in the newest run within a day."""
    h = History.load(spark, root)
    newest = h.assets.agg(F.max("last_updated").alias("newest"))
    dim = marts.dim_assets(staging.stg_assets(h.assets))
    held = dim.join(F.broadcast(newest), F.col("last_updated") == F.col("newest")).drop("newest")
    returns = market.item_price_returns(market.item_daily_close(staging.stg_prices(h.prices)))
    return performance.value_at_risk(portfolio_from_dim(held, h), returns)


def run_pnl_currency_split(spark: SparkSession, root: str) -> DataFrame:
    """Profit of each lot in USD, and in PLN by market and currency."""
    fct = portfolio_from_history(History.load(spark, root))[1]
    return performance.pnl_currency_split(fct, Tables(spark, root).published_rates)


def run_sold_lots_pnl(spark: SparkSession, root: str) -> DataFrame:
    """Estimated result of the lots that left the inventory."""
    h = History.load(spark, root)
    return performance.sold_lots_pnl(marts.dim_assets(staging.stg_assets(h.assets)), h.assets, h.prices, h.rates)
