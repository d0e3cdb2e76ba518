"""Reports, estimates and monitors against plain Python over the same tables."""

import collections
import datetime as dt
import math
import statistics
from urllib.parse import quote

import pytest

from lotmark.plans import analytics, producer_jobs, valuation
from lotmark.plans.valuation import History
from lotmark.sources.tables import Tables


def near_rank(values, value, q):
    """Whether ``value`` is one of ``values`` and ranks within 1 % of where quantile ``q`` lies."""
    low, high = sum(v < value for v in values) + 1, sum(v <= value for v in values)
    target, room = math.ceil(q * len(values)), 0.01 * len(values)
    return low <= high and low - room <= target <= high + room


def test_estimates_keep_their_bounds(spark, odd):
    t = Tables(spark, odd)
    returns = [r.pnl_pct for r in valuation.run_fct_portfolio(spark, odd).collect() if r.pnl_pct is not None]
    deciles = analytics.run_approx_pnl_pct_deciles(spark, odd).collect()
    assert len(deciles) == 9 and all(near_rank(returns, r.value, r.quantile) for r in deciles)
    durations = collections.defaultdict(list)
    for r in t.run_metrics.where("duration_ms is not null").collect():
        durations[r.job].append(r.duration_ms)
    found = analytics.run_approx_duration_quantiles(spark, odd).collect()
    assert len(found) == 3 * len(durations) and all(near_rank(durations[r.job], r.value, r.quantile) for r in found)
    items = collections.defaultdict(set)
    for r in t.prices_history.collect():
        items[r.timestamp.date()].add(r.item_id)
    found = {r.day: r.approx_items for r in analytics.run_approx_distinct_items_daily(spark, odd).collect()}
    assert found.keys() == items.keys() and all(abs(n - len(items[d])) <= 0.05 * len(items[d]) for d, n in found.items())


def test_sampled_values_mostly_cover_the_total(spark, odd):
    total = float(analytics.run_portfolio_totals(spark, odd).first().value_pln)
    found = [analytics.run_sampled_portfolio_value(spark, odd, 0.3, seed).first() for seed in range(6)]
    assert {r.population_lots for r in found} == {valuation.run_dim_assets(spark, odd).count()}
    assert sum(r.ci_low_pln <= total <= r.ci_high_pln for r in found) >= 4
    assert statistics.mean(r.estimate_pln for r in found) == pytest.approx(total, rel=0.5)


def test_moving_averages_follow_their_recurrence(spark, odd):
    average, seen = {}, 0
    for r in analytics.run_price_ema(spark, odd).orderBy("item_id", "day").collect():
        last = average.get(r.item_id)
        average[r.item_id] = float(r.close_price) if last is None else 2 / 11 * float(r.close_price) + 9 / 11 * last
        assert r.ema == pytest.approx(average[r.item_id])
        seen += 1
    assert seen == analytics.run_item_daily_close(spark, odd).where("close_price is not null").count()


def test_freshness_and_past_portfolios(spark, odd):
    h = History.load(spark, odd)
    as_of = analytics.default_as_of(h.assets)
    found = {r.table_name: r for r in analytics.run_source_freshness(spark, odd, as_of).collect()}
    tables = {"assets_history": (h.assets, "last_updated"), "prices_history": (h.prices, "timestamp"), "exchange_rates": (h.rates, "timestamp")}
    cut = []
    for name, (df, column) in tables.items():
        known = [r for r in df.collect() if r[column] <= as_of]
        newest = max(r[column] for r in known)
        assert tuple(found[name])[1:] == (newest, len(known), (as_of - newest) // dt.timedelta(seconds=1))
        cut.append(spark.createDataFrame(known, df.schema))
    past = valuation.portfolio_from_history(History(*cut))[1]
    assert set(map(tuple, past.collect())) == set(map(tuple, analytics.run_portfolio_as_of(spark, odd, as_of).collect()))


def test_requests_and_failures_per_item(spark, odd):
    items = {r.item_id for r in Tables(spark, odd).inventory.collect() if r.item_id is not None}
    expected = {("price", i, "P?appid=730&currency=1&market_hash_name=" + quote(i)) for i in items}
    expected |= {("fx_today", "USD", "F/usd/today/?format=json"), ("fx_last", "USD", "F/usd/last/1/?format=json")}
    assert {tuple(r) for r in producer_jobs.run_quote_requests(spark, odd, "P", "F").collect()} == expected
    runs = collections.defaultdict(list)
    for r in producer_jobs.run_quote_resolve(spark, odd).collect():
        runs[r.item_id].append(r.attempt if r.price_usd is not None else None)
    for r in analytics.run_quote_failure_rate(spark, odd).collect():
        tries = runs.pop(r.item_id)
        priced = [n + 1 for n in tries if n is not None]
        assert (r.runs, r.priced_runs) == (len(tries), len(priced))
        assert r.failure_rate == pytest.approx(1 - len(priced) / len(tries))
        assert r.mean_attempts == (pytest.approx(statistics.mean(priced)) if priced else None)
    assert not runs


def test_a_daily_cycle_values_the_new_run(spark, odd):
    found = producer_jobs.run_daily_valuation_cycle(spark, odd)
    events = [r for r in producer_jobs.run_producer_snapshot_run(spark, odd).collect() if r.topic == "db-inventory-events"]
    accepted = {r.asset_id for r in events if r.item_id is not None}
    known = {r.asset_id for r in valuation.run_dim_assets(spark, odd).collect()}
    assert known <= {r.asset_id for r in found.collect()} <= known | accepted
