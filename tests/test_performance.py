"""Performance, risk and result jobs against plain Python over the same tables."""

import datetime as dt
import math
from bisect import bisect_right
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql import functions as F

from lotmark.operators import performance
from lotmark.plans import analytics, performance as jobs, valuation
from lotmark.plans.valuation import History
from lotmark.sources.tables import SCHEMAS, Tables

DAY = dt.timedelta(days=1)


def rounded(value, places="0.01"):
    with localcontext() as context:
        context.prec = 70
        return None if value is None else value.quantize(Decimal(places), ROUND_HALF_UP)


def lowest_null(value):
    return (value is not None, value if value is not None else 0)


class Model:
    """The history tables as Python values."""

    def __init__(self, history):
        self.versions = {}
        columns = ["item_id", "buy_date", "buy_price", "buy_currency", "quantity", "category", "purchase_channel"]
        for row in valuation.staging.stg_assets(history.assets).collect():
            rank = [(row[c] is not None, row[c]) if row[c] is not None else (False,) for c in columns]
            key = (row.last_updated, row.asset_id)
            if key not in self.versions or rank > self.versions[key][0]:
                self.versions[key] = (rank, row)
        self.runs = sorted({t for t, _ in self.versions})
        self.lots = defaultdict(dict)
        for (t, asset_id), (_, row) in self.versions.items():
            self.lots[t][asset_id] = row
        prices, rates = defaultdict(dict), {}
        for row in valuation.staging.stg_prices(history.prices).collect():
            seen = prices[row.item_id]
            seen[row.fetched_at] = max(seen.get(row.fetched_at), row.price_usd, key=lowest_null)
        for row in valuation.staging.stg_exchange_rates(history.rates).collect():
            if (row.from_currency, row.to_currency) == ("USD", "PLN"):
                rates[row.fetched_at] = max(rates.get(row.fetched_at), row.rate, key=lowest_null)
        self.prices = {item: sorted(series.items(), key=lambda x: x[0]) for item, series in prices.items()}
        self.rates = sorted(rates.items())

    @staticmethod
    def at(series, t):
        place = bisect_right(series, t, key=lambda x: x[0])
        return series[place - 1][1] if place else None

    def price(self, item, t):
        return self.at(self.prices.get(item, []), t)

    def rate(self, t):
        return self.at(self.rates, t)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def case(request, spark):
    from tests.conftest import data_root

    root = f"{data_root()}/{request.param}"
    return spark, root, Model(History.load(spark, root))


def test_return_index(case):
    spark, root, model = case
    index, peak, expected = 100.0, 100.0, []
    for before, t in zip([None, *model.runs], model.runs):
        if before:
            now = then = Decimal(0)
            for lot in model.lots[before].values():
                p0, p, r0, r = model.price(lot.item_id, before), model.price(lot.item_id, t), model.rate(before), model.rate(t)
                if None not in (lot.quantity, p0, p, r0, r):
                    now, then = now + lot.quantity * p * r, then + lot.quantity * p0 * r0
            index *= float(now / then) if then else 1
        peak = max(peak, index)
        expected.append((t, index, peak, 100 * (1 - index / peak)))
    found = jobs.run_portfolio_return_index(spark, root).orderBy("run_ts").collect()
    assert [r.run_ts for r in found] == [row[0] for row in expected]
    for row, plain in zip(found, expected):
        assert row.index_value == pytest.approx(plain[1]) and row.peak_value == pytest.approx(plain[2])
        assert row.drawdown_pct == pytest.approx(plain[3], abs=6e-5)


def test_value_history(case):
    spark, root, model = case
    found = {r.run_ts: r for r in analytics.run_portfolio_value_history(spark, root).collect()}
    assert sorted(found) == model.runs
    for t in model.runs:
        r, usd, pln = model.rate(t), [], []
        for lot in model.lots[t].values():
            p = model.price(lot.item_id, t)
            if None not in (p, lot.quantity):
                usd.append(rounded(p * lot.quantity))
                pln += [rounded(rounded(p * r, "1e-9") * lot.quantity)] if r is not None else []
        expected = (len(model.lots[t]), len(pln), sum(usd) if usd else None, sum(pln) if pln else None)
        assert tuple(found[t])[1:] == expected


def test_value_changes(case):
    spark, root, model = case
    found = {r.run_ts: r for r in jobs.run_value_change_attribution(spark, root).collect()}
    assert sorted(found) == model.runs[1:]
    for s, t in zip(model.runs, model.runs[1:]):
        total = Counter()
        for asset_id in model.lots[s].keys() | model.lots[t].keys():
            old, new = model.lots[s].get(asset_id), model.lots[t].get(asset_id)
            q0, p0, r0 = (old.quantity, model.price(old.item_id, s), model.rate(s)) if old else (None,) * 3
            q, p, r = (new.quantity, model.price(new.item_id, t), model.rate(t)) if new else (None,) * 3
            with localcontext() as context:
                context.prec = 70
                before = q0 * p0 * r0 if None not in (q0, p0, r0) else Decimal(0)
                now = q * p * r if None not in (q, p, r) else Decimal(0)
                total["change_pln"] += now - before
                if not old or not new:
                    total["removed_pln" if old else "added_pln"] += now - before
                elif None in (q0, p0, r0, q, p, r):
                    total["other_pln"] += now - before
                else:
                    total["quantity_pln"] += (q - q0) * p0 * r0
                    total["price_pln"] += q * (p - p0) * r0
                    total["fx_pln"] += q * p * (r - r0)
        row = found[t]
        assert row.prev_run_ts == s
        effects = ["added_pln", "removed_pln", "quantity_pln", "price_pln", "fx_pln", "other_pln"]
        assert {name: row[name] for name in ["change_pln", *effects]} == {
            name: rounded(Decimal(total[name])) for name in ["change_pln", *effects]
        }
        assert abs(sum(row[name] for name in effects) - row.change_pln) <= Decimal("0.04")


def test_value_at_risk(case):
    spark, root, model = case
    held = Counter()
    newest = {r.asset_id for r in valuation.run_dim_assets(spark, root).collect() if r.last_updated == model.runs[-1]}
    for lot in valuation.run_fct_portfolio(spark, root).collect():
        if lot.asset_id in newest:
            held[lot.item_id] += float(lot.current_value_pln or 0)
    outcomes = Counter()
    for r in analytics.run_item_price_returns(spark, root).where("day_return is not null").collect():
        outcomes[r.day] += held[r.item_id] * r.day_return
    worst = sorted((value, day) for day, value in outcomes.items())
    found = {r.confidence: r for r in jobs.run_portfolio_value_at_risk(spark, root).collect()}
    assert found.keys() == {0.95, 0.99}
    for confidence, one_in in ((0.95, 20), (0.99, 100)):
        row, m = found[confidence], math.ceil(len(worst) / one_in)
        assert (row.scenarios, row.worst_day) == (len(worst), worst[0][1])
        assert row.var_pln == pytest.approx(-worst[m - 1][0])
        assert row.shortfall_pln == pytest.approx(-sum(value for value, _ in worst[:m]) / m)


def test_risk_of_gains_and_ties(spark):
    first = dt.date(2026, 1, 1)
    lots = spark.createDataFrame([("a", 100.0), ("b", None), ("c", 50.0)], "item_id string, current_value_pln double")
    moves = [("a", first + i * DAY, 0.5) for i in range(21)] + [("x", first + 30 * DAY, -1.0), ("b", first, -1.0), ("c", first, None)]
    schema = "item_id string, day date, day_return double"
    found = performance.value_at_risk(lots, spark.createDataFrame(moves, schema)).orderBy("confidence").collect()
    # 22 days: one where nothing held moved, 21 with a gain of 50.
    assert [tuple(r) for r in found] == [(0.95, 22, -50.0, -25.0, first + 30 * DAY), (0.99, 22, 0.0, 0.0, first + 30 * DAY)]
    moves = [row for row in moves if row[0] == "a"]
    found = performance.value_at_risk(lots, spark.createDataFrame(moves, schema)).collect()
    assert {r.worst_day for r in found} == {first} and {r.var_pln for r in found} == {-50.0}
    assert performance.value_at_risk(lots, spark.createDataFrame([], schema)).count() == 0


def made_history(spark, lots, prices):
    """Lots (run, id, item, quantity) and prices (run, item, price) at a constant rate; all made up."""
    start = dt.datetime(2026, 1, 1, 7)
    assets = [(a, i, None, 1.0, "PLN", q, None, None, start + run * DAY) for run, a, i, q in lots]
    rates = [("USD", "PLN", 4.0, None, start)]
    quotes = [(i, p, start + run * DAY) for run, i, p in prices]
    frames = [spark.createDataFrame(rows, SCHEMAS[name]) for rows, name in
              ((assets, "assets_history"), (quotes, "prices_history"), (rates, "exchange_rates"))]
    return History(*frames)


def test_trades_do_not_move_the_index(spark):
    lots = [(0, "x", "a", 1), (1, "x", "a", 1), (1, "new", "b", 1000), (2, "new", "b", 1000), (3, "new", "b", 5)]
    h = made_history(spark, lots, [(0, "a", 10.0), (0, "b", 7.0), (2, "b", 14.0), (2, "a", 10.0)])
    steps = performance.run_steps(h.assets, h.rates)
    found = performance.return_index(performance.lots_by_run(h.assets), steps, h.prices).orderBy("run_ts").collect()
    grown = 100 * (10 + 14000) / (10 + 7000)
    assert [r.index_value for r in found] == pytest.approx([100, 100, grown, grown])
    changes = performance.value_changes(performance.lots_by_run(h.assets), steps, h.prices).orderBy("run_ts").collect()
    assert [(r.added_pln, r.removed_pln, r.quantity_pln, r.price_pln) for r in changes] == [
        (28000, 0, 0, 0), (0, -40, 0, 28000), (0, 0, -995 * 14 * 4, 0)]


def test_currency_split(case):
    spark, root, _ = case
    mids = [r for r in Tables(spark, root).published_rates.collect() if r.currency == "USD"]
    lots = {r.asset_id: r for r in valuation.run_fct_portfolio(spark, root).collect()}
    found = jobs.run_pnl_currency_split(spark, root).collect()
    assert len(found) == len(lots)
    for row in found:
        lot = lots[row.asset_id]
        known = [(m.effective_date, m.published_at, m.mid) for m in mids if lot.buy_date and m.effective_date <= lot.buy_date]
        r0 = rounded(Decimal(str(max(known)[2])), "1e-9") if known else None
        p, r, b, q = lot.current_price_usd, lot.usd_pln_rate, lot.buy_price_pln, lot.quantity
        with localcontext() as context:
            context.prec = 70
            cost = rounded(b * q / r0, "1e-9") if None not in (b, q, r0) and r0 else None
            plain = (
                r0,
                rounded(cost),
                rounded(p * q - cost) if None not in (p, q, cost) else None,
                rounded((p * r0 - b) * q) if None not in (p, r0, b, q) else None,
                rounded(p * (r - r0) * q) if None not in (p, r, r0, q) else None,
            )
        assert tuple(row)[1:] == plain
        if None not in plain and lot.pnl_total_pln is not None:
            assert abs(row.market_pln + row.currency_pln - lot.pnl_total_pln) <= Decimal("0.02") + abs(q) * Decimal("1e-9")


def test_sold_lots(case):
    spark, root, model = case
    dim = {r.asset_id: r for r in valuation.run_dim_assets(spark, root).collect()}
    gone = {r.asset_id for r in analytics.run_removed_lots(spark, root).collect()}
    found = jobs.run_sold_lots_pnl(spark, root).collect()
    assert {r.asset_id for r in found} == gone and len(found) == len(gone)
    for row in found:
        lot = dim[row.asset_id]
        p, r = model.price(lot.item_id, lot.last_updated), model.rate(lot.last_updated)
        assert (row.last_seen, row.price_usd, row.usd_pln_rate) == (lot.last_updated, p, r)
        unit = rounded(p * r, "1e-9") if None not in (p, r) else None
        assert row.proceeds_pln == (rounded(unit * lot.quantity) if None not in (unit, lot.quantity) else None)
        known = None not in (unit, lot.buy_price, lot.quantity)
        assert row.realized_pnl_pln == (rounded((unit - lot.buy_price) * lot.quantity) if known else None)
        assert row.holding_days == ((lot.last_updated.date() - lot.buy_date).days if lot.buy_date else None)


def test_price_periods(case):
    spark, root, model = case
    found = defaultdict(list)
    for r in analytics.run_price_periods(spark, root).orderBy("item_id", "valid_from").collect():
        found[r.item_id].append((r.price_usd, r.valid_from, r.last_quoted, r.valid_to))
    expected = {}
    for item, series in model.prices.items():
        periods = []
        for t, price in series:
            if periods and periods[-1][0] == price:
                periods[-1][2] = t
            else:
                periods.append([price, t, t])
        ends = [p[1] for p in periods[1:]] + [None]
        expected[item] = [(*p, end) for p, end in zip(periods, ends)]
    assert found == expected


def test_heavy_hitters_keep_their_bounds(case):
    spark, root, _ = case
    counts = Counter(r.item_id for r in Tables(spark, root).assets_history.select("item_id").collect())
    total = sum(counts.values())
    found = {r.item_id: r.est_rows for r in analytics.run_heavy_hitter_items(spark, root).collect()}
    assert {item for item, n in counts.items() if n >= 0.01 * total} <= found.keys()
    assert all(counts[i] >= 0.005 * total and abs(n - counts[i]) <= 0.001 * total for i, n in found.items())


def test_heavy_hitters_with_fewer_counters_than_values(spark):
    """200,000 distinct values, far more than the sketch holds, spread over many tasks."""
    from lotmark.operators.audits import heavy_hitters

    n = 400_000
    value = F.when(F.col("id") % 50 == 0, "often").when(F.col("id") % 90 == 1, "less").otherwise((F.col("id") / 2).cast("int").cast("string"))
    rows = spark.range(0, n, 1, 16).select(value.alias("v"))
    found = {r.v: r.est_rows for r in heavy_hitters(rows, "v", 0.0075).collect()}
    exact = {r.v: r["count"] for r in rows.where("v in ('often', 'less')").groupBy("v").count().collect()}
    assert found.keys() == exact.keys() and all(abs(found[v] - exact[v]) <= 0.001 * n for v in exact)


def test_purchase_profiles_and_double_counts(case):
    import hashlib

    spark, root, _ = case
    lots = valuation.run_dim_assets(spark, root).collect()
    marker = "_dbt_utils_surrogate_key_null_"
    profiles = Counter((r.category, r.purchase_channel, r.buy_currency) for r in lots)
    expected = {(hashlib.md5("-".join(marker if v is None else v for v in p).encode()).hexdigest(), *p, n) for p, n in profiles.items()}
    assert set(map(tuple, analytics.run_dim_purchase_profile(spark, root).collect())) == expected

    values = {r.asset_id: r for r in valuation.run_fct_portfolio(spark, root).collect()}
    groups = defaultdict(list)
    for lot in lots:
        groups[lot.asset_id.strip(" ")].append(lot)
    expected = set()
    for clean, same in groups.items():
        if len(same) > 1:
            same.sort(key=lambda r: r.asset_id)
            kept, *others = sorted(same, key=lambda r: r.last_updated, reverse=True)
            sums = [[v for r in others if (v := values[r.asset_id][c]) is not None] for c in ("current_value_pln", "pnl_total_pln")]
            expected.add((clean, len(same), kept.asset_id, *(sum(s) if s else None for s in sums)))
    assert set(map(tuple, analytics.run_double_counted_lots(spark, root).collect())) == expected
