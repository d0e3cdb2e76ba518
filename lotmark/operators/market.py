"""Market price analytics over the price history.

Everything starts from daily closes per item, which the price history
reduces with one partially aggregated group-by (a hot item is combined
map-side).  Day-level series are small next to the raw history: one row per
item and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def item_daily_close(stg_prices: DataFrame) -> DataFrame:
    """Per item and UTC day: close (latest row, ties to the greatest price), low, high, quotes.

    The close is a max over a struct (fetched_at, price non-null flag,
    price), which the aggregate combines map-side like any max.
    """
    p = stg_prices.withColumn("day", F.to_date("fetched_at"))
    key = F.struct(F.col("fetched_at"), F.col("price_usd").isNotNull(), F.col("price_usd"))
    agg = p.groupBy("item_id", "day").agg(
        F.max(key).alias("__last"),
        F.min("price_usd").alias("low_price"),
        F.max("price_usd").alias("high_price"),
        F.count("price_usd").alias("quotes"))
    return agg.select("item_id", "day", F.col("__last.price_usd").alias("close_price"),
                      "low_price", "high_price", "quotes")


def closes(daily: DataFrame) -> DataFrame:
    return daily.where(F.col("close_price").isNotNull()).select("item_id", "day", "close_price")


def item_price_returns(daily: DataFrame) -> DataFrame:
    """Day-over-day return of each item's close against its latest earlier close."""
    c = closes(daily)
    w = Window.partitionBy("item_id").orderBy("day")
    r = c.select("item_id", "day", F.lag("day").over(w).alias("prev_day"), "close_price",
                 F.lag("close_price").over(w).alias("prev_close"))
    r = r.where(F.col("prev_day").isNotNull())
    ret = F.when(F.col("prev_close") != 0,
                 F.col("close_price").cast("double") / F.col("prev_close").cast("double") - 1)
    return r.withColumn("day_return", ret)


def item_volatility(returns: DataFrame) -> DataFrame:
    """Sample standard deviation and mean of daily log returns, items with >= 2 returns."""
    r = returns.where((F.col("close_price") > 0) & (F.col("prev_close") > 0))
    lr = F.ln(F.col("close_price").cast("double") / F.col("prev_close").cast("double"))
    agg = r.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"), F.avg(lr).alias("mean_log_return"),
                                   F.stddev_samp(lr).alias("volatility"))
    return agg.where(F.col("n") >= 2)


def top_movers(daily: DataFrame, k: int = 10, days: int = 7) -> DataFrame:
    """The k items with the greatest close change from their reference day before D - days."""
    c = closes(daily)
    last_day = c.agg(F.max("day").alias("__d"))
    c = c.join(F.broadcast(last_day), F.lit(True))
    now = c.where(F.col("day") == F.col("__d")).select("item_id", "__d", "close_price")
    ref = (c.where(F.col("day") <= F.date_sub("__d", days))
           .groupBy("item_id").agg(F.max(F.struct("day", "close_price")).alias("__r")))
    j = now.join(ref, "item_id").select(
        "item_id", F.col("__r.day").alias("ref_day"), F.col("__r.close_price").alias("ref_close"), "close_price")
    j = j.where(F.col("ref_close") != 0).withColumn(
        "change", F.col("close_price").cast("double") / F.col("ref_close").cast("double") - 1)
    w = Window.orderBy(F.col("change").desc(), F.col("item_id").asc())
    ranked = j.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.col("rank").cast("int"), "item_id", "ref_day", "ref_close", "close_price", "change")


def price_periods(stg_prices: DataFrame) -> DataFrame:
    """The periods during which each item's price stayed the same; null is a price of its own.

    Quotes of one item and time are reduced to the greatest price first, so a
    hot item's window holds one row per run.
    """
    quotes = stg_prices.groupBy("item_id", "fetched_at").agg(F.max("price_usd").alias("price_usd"))
    by_item = Window.partitionBy("item_id").orderBy("fetched_at")
    same = F.lag("price_usd").over(by_item).eqNullSafe(F.col("price_usd")) & F.lag("fetched_at").over(by_item).isNotNull()
    numbered = quotes.withColumn("begins", F.when(same, 0).otherwise(1))
    numbered = numbered.withColumn("period", F.sum("begins").over(by_item))
    periods = numbered.groupBy("item_id", "period").agg(
        F.max("price_usd").alias("price_usd"),
        F.min("fetched_at").alias("valid_from"),
        F.max("fetched_at").alias("last_quoted"))
    following = F.lead("valid_from").over(Window.partitionBy("item_id").orderBy("period"))
    return periods.select("item_id", "price_usd", "valid_from", "last_quoted", following.alias("valid_to"))


def price_disagreements(prices_history: DataFrame) -> DataFrame:
    """(item, run) pairs with two or more distinct non-null prices."""
    agg = prices_history.groupBy("item_id", F.col("timestamp").alias("fetched_at")).agg(
        F.count_distinct("price_usd").alias("distinct_prices"),
        F.min("price_usd").alias("low_price"), F.max("price_usd").alias("high_price"),
        F.count(F.lit(1)).alias("rows"))
    return agg.where(F.col("distinct_prices") >= 2)


def approx_distinct_items_daily(prices_history: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct items per UTC day (relative error ~rsd)."""
    return prices_history.groupBy(F.to_date("timestamp").alias("day")).agg(
        F.approx_count_distinct("item_id", rsd).cast("bigint").alias("approx_items"))


def _ema_frame(span: int):
    def ema(closes):
        closes = closes.sort_values("day")
        prices = closes["close_price"].astype("float64")
        return closes.assign(ema=prices.ewm(alpha=2 / (span + 1), adjust=False).mean())

    return ema


def price_ema(daily: DataFrame, span: int = 10) -> DataFrame:
    """Exponential moving average of each item's daily closes, alpha = 2 / (span + 1).

    The recurrence runs per item in day order inside ``applyInPandas``.  Its
    input is the daily close series, one row per item and day, so a group is
    bounded by the number of calendar days in the history, however many raw
    quotes an item has; the raw history is reduced map-side before it.
    """
    c = closes(daily)
    schema = T.StructType(c.schema.fields + [T.StructField("ema", T.DoubleType())])
    return c.groupBy("item_id").applyInPandas(_ema_frame(span), schema=schema)
