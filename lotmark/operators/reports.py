"""Portfolio reports over the lot-level fact and the lot dimension.

Sums of money columns stay exact decimals; every rollup is a partially
aggregated group-by, so a category or channel holding a third of all lots
is combined map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotmark.functions.columns import lot_cost, round_cents


def _cost(price_col: str, qty_col: str = "quantity"):
    return lot_cost(F.col(price_col), F.col(qty_col))


def cost_by_buy_month(dim: DataFrame) -> DataFrame:
    """Lots, units and exact cost (price x quantity) per purchase month."""
    month = F.date_format("buy_date", "yyyy-MM")
    return dim.groupBy(month.alias("buy_month")).agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum("quantity").alias("quantity"),
        round_cents(F.sum(_cost("buy_price"))).alias("cost_pln"))


def portfolio_totals(fct: DataFrame) -> DataFrame:
    """One row of portfolio totals: lots, valued lots, cost, value and PnL."""
    return fct.agg(
        F.count(F.lit(1)).alias("lots"),
        F.count("current_value_pln").alias("valued_lots"),
        round_cents(F.sum(_cost("buy_price_pln"))).alias("cost_pln"),
        F.sum("current_value_usd").cast("decimal(38,2)").alias("value_usd"),
        F.sum("current_value_pln").cast("decimal(38,2)").alias("value_pln"),
        F.sum("pnl_total_pln").cast("decimal(38,2)").alias("pnl_total_pln"))


def pnl_by(fct: DataFrame, column: str, with_quantity: bool) -> DataFrame:
    aggs = [F.count(F.lit(1)).alias("lots")]
    if with_quantity:
        aggs.append(F.sum("quantity").alias("quantity"))
    aggs += [F.sum("current_value_pln").cast("decimal(38,2)").alias("value_pln"),
             F.sum("pnl_total_pln").cast("decimal(38,2)").alias("pnl_total_pln")]
    return fct.groupBy(column).agg(*aggs)


def pnl_by_category(fct: DataFrame) -> DataFrame:
    return pnl_by(fct, "category", with_quantity=True)


def pnl_by_channel(fct: DataFrame) -> DataFrame:
    return pnl_by(fct, "purchase_channel", with_quantity=False)


def item_holdings(fct: DataFrame) -> DataFrame:
    """Per held item: lots, units, its current price and summed values."""
    return fct.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("lots"),
        F.sum("quantity").alias("quantity"),
        F.max("current_price_usd").alias("current_price_usd"),
        F.sum("current_value_usd").cast("decimal(38,2)").alias("value_usd"),
        F.sum("current_value_pln").cast("decimal(38,2)").alias("value_pln"))


def top_holdings(holdings: DataFrame, k: int = 10) -> DataFrame:
    """The k items of greatest PLN value with their share of all valued items.

    The ranking keeps a bounded top-k per partition before one final merge
    (Spark's limit-aware window), so only k rows per partition travel.
    """
    valued = holdings.where(F.col("value_pln").isNotNull())
    total = valued.agg(F.sum("value_pln").alias("__total"))
    w = Window.orderBy(F.col("value_pln").desc(), F.col("item_id").asc())
    ranked = valued.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    j = ranked.join(F.broadcast(total), F.lit(True))
    share = F.when(F.col("__total") != 0, F.col("value_pln").cast("double") / F.col("__total").cast("double"))
    return j.select(F.col("rank").cast("int"), "item_id", "value_pln", share.alias("share"))


def portfolio_value(lots_priced: DataFrame, group_cols: list[str]) -> DataFrame:
    """Lots, valued lots and exact value sums per group of valued lot rows."""
    return lots_priced.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("lots"),
        F.count("value_pln").alias("valued_lots"),
        F.sum("value_usd").cast("decimal(38,2)").alias("value_usd"),
        F.sum("value_pln").cast("decimal(38,2)").alias("value_pln"))
