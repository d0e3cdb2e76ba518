"""Report, audit and market-analytics jobs over a table folder.

Each ``run_*`` function takes (spark, folder of input tables) and returns a
lazy DataFrame.  Parameters such as an as-of time default to values derived
from the tables themselves with a single aggregate.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotmark.functions.columns import title_case
from lotmark.operators import alarms, audits, market, marts, performance, producer, reports, staging, versions
from lotmark.plans.valuation import History, portfolio_from_dim, portfolio_from_history
from lotmark.session import new_work_dir
from lotmark.sources.sinks import path_exists, staged, write_table
from lotmark.sources.tables import HISTORY_TIME_COLUMN, SCHEMAS, Tables, table_path


def _dim(t: Tables) -> DataFrame:
    return marts.dim_assets(staging.stg_assets(t.assets_history))


def _fct(spark: SparkSession, root: str) -> DataFrame:
    return portfolio_from_history(History.load(spark, root))[1]


def _latest_prices(t: Tables) -> DataFrame:
    return marts.latest_price(staging.stg_prices(t.prices_history))


def _daily(t: Tables) -> DataFrame:
    return market.item_daily_close(staging.stg_prices(t.prices_history))


# ------------------------------------------------------------ portfolio reports

def run_cost_by_buy_month(spark, root):
    return reports.cost_by_buy_month(_dim(Tables(spark, root)))


def run_portfolio_totals(spark, root):
    return reports.portfolio_totals(_fct(spark, root))


def run_pnl_by_category(spark, root):
    return reports.pnl_by_category(_fct(spark, root))


def run_pnl_by_channel(spark, root):
    return reports.pnl_by_channel(_fct(spark, root))


def run_item_holdings(spark, root):
    return reports.item_holdings(_fct(spark, root))


def run_top_holdings(spark, root, k: int = 10):
    return reports.top_holdings(reports.item_holdings(_fct(spark, root)), k)


def history_as_of(h: History, as_of: dt.datetime) -> History:
    """The history tables cut to rows known at ``as_of``."""
    cut = F.lit(as_of).cast("timestamp")
    return History(h.assets.where(F.col("last_updated") <= cut),
                   h.prices.where(F.col("timestamp") <= cut),
                   h.rates.where(F.col("timestamp") <= cut))


def default_as_of(assets_history: DataFrame) -> dt.datetime:
    """Thirty days before the newest run: a past moment inside the history."""
    newest = assets_history.agg(F.max("last_updated")).first()[0]
    return newest - dt.timedelta(days=30)


def run_portfolio_as_of(spark, root, as_of: dt.datetime | None = None):
    h = History.load(spark, root)
    if as_of is None:
        as_of = default_as_of(h.assets)
    return portfolio_from_history(history_as_of(h, as_of))[1]


def portfolio_value_history(h: History) -> DataFrame:
    """Portfolio value at every run with the lots of that run and prices known then.

    Lots per run come from one top-1 window on (asset_id, run) and are stored,
    because prices are looked up for their distinct items.
    """
    lots = staged(performance.lots_by_run(h.assets).drop("asset_id"), "lots-by-run")
    prices = performance.prices_at(lots.select("item_id", "t").distinct(), h.prices)
    rates = performance.rates_at(performance.run_times(h.assets), h.rates)
    j = lots.join(prices, ["item_id", "t"], "left").join(rates, "t", "left")
    m = marts.valuation_measures(F.col("p"), F.col("r"), F.lit(0).cast("decimal(38,9)"), F.col("quantity"))
    valued = j.select(F.col("t").alias("run_ts"), m["current_value_usd"].alias("value_usd"),
                      m["current_value_pln"].alias("value_pln"))
    return reports.portfolio_value(valued, ["run_ts"])


def run_portfolio_value_history(spark, root):
    return portfolio_value_history(History.load(spark, root))


def run_sampled_portfolio_value(spark, root, fraction: float = 0.2, seed: int = 7, z: float = 1.96):
    """Estimated total PLN value from a sample of lots, with a confidence interval.

    Lots are drawn by a hash of their id before anything is valued.  Horvitz-Thompson
    estimate sum(y)/f over sampled lots, variance (1 - f)/f^2 * sum(y^2); unvalued
    lots count as 0.
    """
    h = History.load(spark, root)
    steps = 1_000_000
    drawn = F.pmod(F.xxhash64(F.lit(seed), "asset_id"), F.lit(steps)) < int(fraction * steps)
    sampled = marts.dim_assets(staging.stg_assets(h.assets.where(drawn)))
    fct = portfolio_from_dim(sampled, h)
    y = F.coalesce(F.col("current_value_pln"), F.lit(0)).cast("double")
    agg = fct.agg(F.count(F.lit(1)).alias("sample_lots"), F.sum(y).alias("__sy"), F.sum(y * y).alias("__syy"))
    pop = h.assets.agg(F.count_distinct("asset_id").alias("population_lots"))
    j = agg.join(pop, F.lit(True))
    est = F.col("__sy") / fraction
    se = F.sqrt((1 - fraction) / (fraction * fraction) * F.col("__syy"))
    return j.select("sample_lots", "population_lots", F.lit(fraction).alias("fraction"),
                    est.alias("estimate_pln"), (est - z * se).alias("ci_low_pln"), (est + z * se).alias("ci_high_pln"))


def run_approx_pnl_pct_deciles(spark, root, accuracy: int = 10000):
    fct = _fct(spark, root)
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    agg = fct.agg(F.percentile_approx("pnl_pct", qs, accuracy).alias("__v"))
    e = agg.select(F.posexplode("__v").alias("__i", "value"))
    qarr = F.array(*[F.lit(q) for q in qs])
    return e.select(F.element_at(qarr, F.col("__i") + 1).alias("quantile"), F.col("value").cast("decimal(38,2)"))


# ------------------------------------------------------------------- audits

def run_source_freshness(spark, root, as_of: dt.datetime | None = None):
    t = Tables(spark, root)
    hist = {"assets_history": t.assets_history, "prices_history": t.prices_history,
            "exchange_rates": t.exchange_rates}
    if as_of is None:
        as_of = t.assets_history.agg(F.max("last_updated")).first()[0]
    return audits.source_freshness(hist, HISTORY_TIME_COLUMN, as_of)


def run_stale_price_lots(spark, root, max_age_days: int = 7):
    t = Tables(spark, root)
    return audits.stale_price_lots(_dim(t), _latest_prices(t), t.prices_history, max_age_days)


def run_unpriced_lots(spark, root):
    t = Tables(spark, root)
    return audits.unpriced_lots(_dim(t), _latest_prices(t))


def run_orphan_prices(spark, root):
    t = Tables(spark, root)
    return audits.orphan_prices(t.prices_history, _dim(t))


def run_duplicate_lot_rows(spark, root):
    return audits.duplicate_lot_rows(Tables(spark, root).assets_history)


def run_conflicting_lot_versions(spark, root):
    return audits.conflicting_lot_versions(Tables(spark, root).assets_history)


def run_lot_run_gaps(spark, root):
    return audits.lot_run_gaps(Tables(spark, root).assets_history)


def run_removed_lots(spark, root):
    t = Tables(spark, root)
    return audits.removed_lots(_dim(t), t.assets_history)


def run_raw_value_profile(spark, root):
    staged = {"buy_currency": F.upper(F.col("raw_value")),
              "category": title_case(F.col("raw_value")),
              "purchase_channel": F.col("raw_value")}
    return audits.raw_value_profile(Tables(spark, root).assets_history, staged)


def run_inventory_history_reconcile(spark, root):
    t = Tables(spark, root)
    return audits.inventory_history_reconcile(t.inventory, _dim(t))


def run_fx_missing_runs(spark, root):
    t = Tables(spark, root)
    return audits.fx_missing_runs(t.assets_history, t.exchange_rates)


def run_rate_reconciliation(spark, root):
    t = Tables(spark, root)
    return audits.rate_reconciliation(t.exchange_rates, t.published_rates)


def exchange_rate_backfill(spark: SparkSession, root: str, additions: str) -> DataFrame:
    """Append the rates that runs lack to the folder ``additions``, which continues ``exchange_rates``.

    Returns the appended rows; another run on the same folder appends none.
    """
    t = Tables(spark, root)
    folders = [table_path(root, "exchange_rates")] + [additions] * path_exists(spark, additions)
    rates = spark.read.schema(SCHEMAS["exchange_rates"]).parquet(*folders)
    missing = staged(audits.exchange_rate_backfill(t.assets_history, rates, t.published_rates), "missing-rates")
    write_table(missing, additions, mode="append")
    return missing


def run_exchange_rate_backfill(spark, root):
    return exchange_rate_backfill(spark, root, new_work_dir(spark, "rates"))


def run_quote_failure_rate(spark, root):
    return audits.quote_failure_rate(producer.quote_resolve(Tables(spark, root).quote_responses))


def run_fetch_status_counts(spark, root):
    t = Tables(spark, root)
    return audits.fetch_status_counts(t.quote_responses, t.fx_responses)


def run_lot_version_history(spark, root):
    return versions.lot_version_history(staging.stg_assets(Tables(spark, root).assets_history))


def run_lot_change_log(spark, root):
    return versions.lot_change_log(run_lot_version_history(spark, root))


def run_heavy_hitter_items(spark, root, share: float = 0.0075):
    """Items holding about ``share`` of all history rows or more, with their row counts."""
    return audits.heavy_hitters(Tables(spark, root).assets_history, "item_id", share)


def run_double_counted_lots(spark, root):
    t = Tables(spark, root)
    return audits.double_counted_lots(_dim(t), _fct(spark, root))


def run_dim_purchase_profile(spark, root):
    return marts.dim_purchase_profile(_dim(Tables(spark, root)))


# ---------------------------------------------------------------- run metrics

def run_error_alarm(spark, root):
    return alarms.error_alarm(Tables(spark, root).run_metrics)


def run_duration_alarm(spark, root):
    return alarms.duration_alarm(Tables(spark, root).run_metrics)


def run_duration_outliers(spark, root):
    return alarms.duration_outliers(Tables(spark, root).run_metrics)


def run_approx_duration_quantiles(spark, root, accuracy: int = 10000):
    qs = [0.5, 0.9, 0.99]
    m = Tables(spark, root).run_metrics.where(F.col("duration_ms").isNotNull())
    agg = m.groupBy("job").agg(F.percentile_approx("duration_ms", qs, accuracy).alias("__v"))
    e = agg.select("job", F.posexplode("__v").alias("__i", "value"))
    qarr = F.array(*[F.lit(q) for q in qs])
    return e.select("job", F.element_at(qarr, F.col("__i") + 1).alias("quantile"), F.col("value").cast("bigint"))


# -------------------------------------------------------------------- market

def run_item_daily_close(spark, root):
    return _daily(Tables(spark, root))


def run_item_price_returns(spark, root):
    return market.item_price_returns(_daily(Tables(spark, root)))


def run_price_periods(spark, root):
    return market.price_periods(staging.stg_prices(Tables(spark, root).prices_history))


def run_item_volatility(spark, root):
    return market.item_volatility(market.item_price_returns(_daily(Tables(spark, root))))


def run_top_movers(spark, root, k: int = 10, days: int = 7):
    return market.top_movers(_daily(Tables(spark, root)), k, days)


def run_price_disagreements(spark, root):
    return market.price_disagreements(Tables(spark, root).prices_history)


def run_approx_distinct_items_daily(spark, root):
    return market.approx_distinct_items_daily(Tables(spark, root).prices_history)


def run_price_ema(spark, root, span: int = 10):
    return market.price_ema(_daily(Tables(spark, root)), span)


def run_price_forecast(spark, root, test_days: int = 30):
    """Next-day close forecast from earlier closes only.

    Four fifths of the last close and one fifth of an exponential average
    (alpha 1/3) of the item's last ten closes; on a random-walk price the last
    close dominates.
    """
    c = market.closes(_daily(Tables(spark, root)))
    w = Window.partitionBy("item_id").orderBy("day").rowsBetween(-10, -1)
    prev = c.select("item_id", "day", "close_price",
                    F.collect_list(F.col("close_price").cast("double")).over(w).alias("__c"))
    last_day = c.agg(F.max("day").alias("__d"))
    p = prev.join(F.broadcast(last_day), F.lit(True)).where(
        (F.col("day") > F.date_sub("__d", test_days)) & (F.size("__c") > 0))
    average = F.aggregate("__c", F.element_at("__c", 1), lambda e, x: e + (x - e) / 3)
    return p.select("item_id", "day", (0.8 * F.element_at("__c", -1) + 0.2 * average).alias("predicted"),
                    F.col("close_price").alias("actual"))


def run_quote_failure_model(spark, root, test_runs: int = 10, prior: float = 2.0):
    """Failure probability per item and run from that item's earlier runs.

    A smoothed rate: (earlier failures + prior * global rate) / (earlier runs
    + prior), where the global rate is the share of failed pairs in all
    earlier runs.  Running sums per item are windows over its runs only.
    """
    r = producer.quote_resolve(Tables(spark, root).quote_responses)
    r = r.withColumn("failed", F.col("price_usd").isNull())
    runs = r.select("run_ts").distinct()
    ranked = runs.select("run_ts", F.row_number().over(Window.orderBy(F.col("run_ts").desc())).alias("__rk"))
    per_run = r.groupBy("run_ts").agg(F.count_if("failed").alias("__f"), F.count(F.lit(1)).alias("__n"))
    wg = Window.orderBy("run_ts").rowsBetween(Window.unboundedPreceding, -1)
    glob = per_run.select("run_ts", (F.sum("__f").over(wg) / F.sum("__n").over(wg)).alias("__g"))
    wi = Window.partitionBy("item_id").orderBy("run_ts").rowsBetween(Window.unboundedPreceding, -1)
    hist = r.select("run_ts", "item_id", "failed",
                    F.coalesce(F.sum(F.col("failed").cast("int")).over(wi), F.lit(0)).alias("__fi"),
                    F.coalesce(F.count(F.lit(1)).over(wi), F.lit(0)).alias("__ni"))
    j = hist.join(glob, "run_ts").join(ranked, "run_ts").where(F.col("__rk") <= test_runs)
    g = F.coalesce(F.col("__g"), F.lit(0.5))
    p = (F.col("__fi") + prior * g) / (F.col("__ni") + prior)
    return j.select("run_ts", "item_id", p.cast("double").alias("p_fail"), "failed")


def run_item_return_clusters(spark, root, k: int = 4, seed: int = 11):
    """k-means clusters of items by mean daily log return and volatility."""
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    vol = market.item_volatility(market.item_price_returns(_daily(Tables(spark, root))))
    feats = VectorAssembler(inputCols=["mean_log_return", "volatility"], outputCol="__raw").transform(vol)
    scaled = StandardScaler(inputCol="__raw", outputCol="__f", withMean=True, withStd=True).fit(feats).transform(feats)
    n = vol.count()
    model = KMeans(k=max(1, min(k, n)), seed=seed, featuresCol="__f", predictionCol="cluster").fit(scaled)
    out = model.transform(scaled)
    return out.select("item_id", F.col("cluster").cast("int"), "n", "mean_log_return", "volatility")
