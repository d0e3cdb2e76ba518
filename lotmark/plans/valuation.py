"""Valuation jobs: staging views, marts, data tests and the mart refresh.

Each ``run_*`` function takes a SparkSession and the folder holding the
input tables and returns a lazy DataFrame; only the refresh writes tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotmark.operators import marts, quality, staging
from lotmark.session import new_work_dir
from lotmark.sources.sinks import read_back, write_table
from lotmark.sources.tables import Tables


@dataclass
class History:
    """The three history tables a valuation reads."""

    assets: DataFrame
    prices: DataFrame
    rates: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "History":
        t = Tables(spark, root)
        return cls(t.assets_history, t.prices_history, t.exchange_rates)


def portfolio_from_history(h: History) -> tuple[DataFrame, DataFrame]:
    """(dim_assets, fct_portfolio) over history tables."""
    dim = marts.dim_assets(staging.stg_assets(h.assets))
    fct = portfolio_from_dim(dim, h)
    return dim, fct


def portfolio_from_dim(dim: DataFrame, h: History) -> DataFrame:
    """fct_portfolio for a given dimension and the price and rate history."""
    prices = marts.latest_price(staging.stg_prices(h.prices))
    rates = marts.latest_exchange_rate(staging.stg_exchange_rates(h.rates))
    return marts.fct_portfolio(dim, prices, rates)


def run_stg_assets(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_assets(Tables(spark, root).assets_history)


def run_stg_prices(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_prices(Tables(spark, root).prices_history)


def run_stg_exchange_rates(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_exchange_rates(Tables(spark, root).exchange_rates)


def run_latest_price(spark: SparkSession, root: str) -> DataFrame:
    return marts.latest_price(run_stg_prices(spark, root))


def run_latest_exchange_rate(spark: SparkSession, root: str) -> DataFrame:
    return marts.latest_exchange_rate(run_stg_exchange_rates(spark, root))


def run_dim_assets(spark: SparkSession, root: str) -> DataFrame:
    return marts.dim_assets(run_stg_assets(spark, root))


def run_fct_portfolio(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: every lot valued at the latest price and USD->PLN rate."""
    return portfolio_from_history(History.load(spark, root))[1]


def run_check_unique(spark: SparkSession, root: str, table: DataFrame | None = None,
                     column: str = "asset_sk") -> DataFrame:
    """Repeated values of a column; by default asset_sk of the valuation fact."""
    if table is None:
        table = run_fct_portfolio(spark, root)
    return quality.check_unique(table, column)


def run_check_not_null(spark: SparkSession, root: str, table: DataFrame | None = None) -> DataFrame:
    """Null counts per column; by default of the valuation fact."""
    if table is None:
        table = run_fct_portfolio(spark, root)
    return quality.check_not_null(table)


def mart_refresh(spark: SparkSession, h: History, warehouse: str) -> DataFrame:
    """Rebuild both marts in full under ``warehouse``, then test the stored tables.

    The dimension is written first and the fact is built from the stored
    dimension, so the fact never recomputes the lot window.  Tests run after
    both writes and report failures without undoing anything.
    """
    dim_path, fct_path = f"{warehouse}/dim_assets", f"{warehouse}/fct_portfolio"
    dim = marts.dim_assets(staging.stg_assets(h.assets))
    write_table(dim, dim_path)
    stored_dim = read_back(spark, dim_path, like=dim)
    fct = portfolio_from_dim(stored_dim, h)
    write_table(fct, fct_path)
    stored_fct = read_back(spark, fct_path, like=fct)
    return quality.mart_tests(stored_dim, stored_fct)


def run_mart_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Full refresh into a fresh folder under the session's checkpoint root."""
    warehouse = new_work_dir(spark, "marts")
    return mart_refresh(spark, History.load(spark, root), warehouse)
