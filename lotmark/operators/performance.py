"""How the portfolio did over time: its runs, returns, risk and realized results.

A snapshot run is a distinct time of the lot history.  Prices and rates as of a
run come from per-item and per-run series, whose length grows with time, not
with data.  Money is summed exactly and rounded once at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotmark.functions.columns import lot_cost, minus, ratio_round9, round_cents, times_rate
from lotmark.operators import marts, staging
from lotmark.operators.audits import PAIR, asof_last
from lotmark.operators.latest import latest_per_key

# The days with the worst outcomes: one in 20 and one in 100.
TAILS = {0.95: 20, 0.99: 100}


def run_times(assets_history: DataFrame) -> DataFrame:
    """``t``: each snapshot run once."""
    return assets_history.select(F.col("last_updated").cast("timestamp").alias("t")).distinct()


def lots_by_run(assets_history: DataFrame) -> DataFrame:
    """Each lot's version at each run ``t``, by the dimension's tie rule."""
    versions = latest_per_key(staging.stg_assets(assets_history), ["asset_id", "last_updated"], marts.lot_order())
    return versions.select("asset_id", "item_id", "quantity", F.col("last_updated").alias("t"))


def prices_at(needs: DataFrame, prices_history: DataFrame) -> DataFrame:
    """``needs`` (distinct ``item_id`` and ``t``) with ``p``, the item's latest price known at ``t``."""
    quotes = staging.stg_prices(prices_history).groupBy("item_id", F.col("fetched_at").alias("t"))
    series = quotes.agg(F.max("price_usd").alias("p"))
    return asof_last(needs, series, "t", ["p"], by=["item_id"]).drop("asof_t")


def rates_at(times: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """``times`` (distinct ``t``) with ``r``, the latest USD to PLN rate known at ``t``."""
    rates = staging.stg_exchange_rates(exchange_rates)
    rates = rates.where((F.col("from_currency") == PAIR[0]) & (F.col("to_currency") == PAIR[1]))
    series = rates.groupBy(F.col("fetched_at").alias("t")).agg(F.max("rate").alias("r"))
    return asof_last(times, series, "t", ["r"]).drop("asof_t")


def run_steps(assets_history: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Each run with its ``number``, time ``t`` and rate ``r``, and those of the run before it."""
    order = Window.orderBy("t")
    return rates_at(run_times(assets_history), exchange_rates).select(
        F.row_number().over(order).alias("number"),
        "t",
        "r",
        F.lag("t").over(order).alias("before_t"),
        F.lag("r").over(order).alias("before_r"),
    )


def return_index(lots: DataFrame, steps: DataFrame, prices_history: DataFrame) -> DataFrame:
    """A chain of run-to-run returns of the lots held at the earlier run, starting at 100.

    Buying or removing a lot changes which lots count from then on, not the
    index.  A step without a priced lot leaves it as it was.
    """
    held = lots.groupBy("item_id", F.col("t").alias("before_t")).agg(F.sum("quantity").alias("q"))
    held = held.join(steps.select("t", "before_t"), "before_t")
    needs = held.select("item_id", "t").union(held.select("item_id", "before_t")).distinct()
    prices = prices_at(needs, prices_history)
    both = held.join(prices, ["item_id", "t"]).join(
        prices.select("item_id", F.col("t").alias("before_t"), F.col("p").alias("before_p")), ["item_id", "before_t"]
    )
    worth = both.where(F.col("p").isNotNull() & F.col("before_p").isNotNull()).groupBy("t").agg(
        F.sum(lot_cost(F.col("p"), F.col("q"))).cast("double").alias("now"),
        F.sum(lot_cost(F.col("before_p"), F.col("q"))).cast("double").alias("before"),
    )
    growth = (F.col("now") * F.col("r")) / F.nullif(F.col("before") * F.col("before_r"), F.lit(0.0))
    order = Window.orderBy("t")
    chained = steps.join(worth, "t", "left").select(
        F.col("t").alias("run_ts"),
        (100 * F.product(F.coalesce(growth, F.lit(1.0))).over(order)).alias("index_value"),
    )
    peak = F.max("index_value").over(Window.orderBy("run_ts"))
    drawdown = F.round(100 * (1 - F.col("index_value") / F.col("peak_value")), 4)
    return chained.withColumn("peak_value", peak).withColumn("drawdown_pct", drawdown)


def _total(condition: Column, price: Column, quantity: Column) -> Column:
    worth = F.sum(F.when(condition, lot_cost(price, quantity)))
    return F.coalesce(worth, F.lit(0).cast("decimal(38,9)"))


def value_changes(lots: DataFrame, steps: DataFrame, prices_history: DataFrame) -> DataFrame:
    """Split the change of the PLN value between consecutive runs into six effects.

    A lot meets its own version of the run before in one window per lot, which
    the number of runs bounds.  The USD amounts of a run are summed first and
    then multiplied by its rates, so every effect is exact until it is rounded.
    """
    priced = lots.join(prices_at(lots.select("item_id", "t").distinct(), prices_history), ["item_id", "t"], "left")
    placed = priced.join(steps.select("t", "number"), "t").select("asset_id", "number", F.col("quantity").alias("q"), "p")
    by_lot = Window.partitionBy("asset_id").orderBy("number")
    linked = placed.select(
        "*",
        F.lag(F.struct("number", "q", "p")).over(by_lot).alias("last"),
        F.lead("number").over(by_lot).alias("next"),
    )
    now, last = F.struct("q", "p"), F.when(F.col("last.number") == F.col("number") - 1, F.struct("last.q", "last.p"))
    gone = F.when(~F.col("next").eqNullSafe(F.col("number") + 1), F.struct(
        (F.col("number") + 1).alias("number"), F.lit(None).cast("struct<q: bigint, p: decimal(38,9)>").alias("now"),
        now.alias("last")))
    meetings = F.array_compact(F.array(F.struct("number", now.alias("now"), last.alias("last")), gone))
    pairs = linked.select(F.inline(meetings))
    q, p, q0, p0 = (F.col(name) for name in ("now.q", "now.p", "last.q", "last.p"))
    matched = F.col("now").isNotNull() & F.col("last").isNotNull()
    known = matched & q.isNotNull() & p.isNotNull() & q0.isNotNull() & p0.isNotNull()
    sums = pairs.groupBy("number").agg(
        _total(F.col("last").isNull(), p, q).alias("added"),
        _total(F.col("now").isNull(), p0, q0).alias("removed"),
        _total(matched, p, q).alias("kept"),
        _total(matched, p0, q0).alias("kept_before"),
        _total(known, p, q).alias("known"),
        _total(known, p0, q0).alias("known_before"),
        _total(known, p0, q - q0).alias("more"),
        _total(known, minus(p, p0), q).alias("dearer"),
    )

    def pln(amount: Column | str, rate: Column | str) -> Column:
        amount, rate = (F.col(c) if isinstance(c, str) else c for c in (amount, rate))
        return F.coalesce(times_rate(amount, rate), F.lit(0).cast("decimal(38,18)"))

    rated = F.col("r").isNotNull() & F.col("before_r").isNotNull()
    unknown = [F.when(rated, minus(F.col(a), F.col(b))).otherwise(F.col(a)) for a, b in (("kept", "known"), ("kept_before", "known_before"))]
    total, total_before = F.col("added") + F.col("kept"), F.col("removed") + F.col("kept_before")
    effects = {
        "change_pln": pln(total, "r") - pln(total_before, "before_r"),
        "added_pln": pln("added", "r"),
        "removed_pln": -pln("removed", "before_r"),
        "quantity_pln": F.when(rated, pln("more", "before_r")),
        "price_pln": F.when(rated, pln("dearer", "before_r")),
        "fx_pln": pln("known", F.col("r") - F.col("before_r")),
        "other_pln": pln(unknown[0], "r") - pln(unknown[1], "before_r"),
    }
    nothing = F.lit(0).cast("decimal(38,2)")
    return steps.where("before_t is not null").join(sums, "number", "left").select(
        F.col("t").alias("run_ts"),
        F.col("before_t").alias("prev_run_ts"),
        *(F.coalesce(round_cents(value), nothing).alias(name) for name, value in effects.items()),
    )


def value_at_risk(fct: DataFrame, returns: DataFrame) -> DataFrame:
    """What the lots in ``fct`` would have lost on the worst days of recorded item returns.

    Holdings are summed per item, met by the sparse table of daily returns,
    and summed per day; only one outcome per day is ordered.
    """
    held = fct.groupBy("item_id").agg(F.sum("current_value_pln").cast("double").alias("v"))
    moves = returns.where("day_return is not null").join(held, "item_id", "left")
    outcomes = moves.groupBy("day").agg(F.sum(F.coalesce(F.col("v") * F.col("day_return"), F.lit(0.0))).alias("outcome"))
    ranked = outcomes.select(
        "*",
        F.row_number().over(Window.orderBy("outcome", "day")).alias("rank"),
        F.count("*").over(Window.partitionBy()).alias("scenarios"),
    )
    tails = F.array(*(F.struct(F.lit(c).alias("confidence"), F.lit(n).alias("one_in")) for c, n in TAILS.items()))
    worst = ranked.select("*", F.inline(tails)).where(F.col("rank") <= F.ceil(F.col("scenarios") / F.col("one_in")))
    return worst.groupBy("confidence").agg(
        F.max("scenarios").alias("scenarios"),
        (-F.max("outcome")).alias("var_pln"),
        (-F.avg("outcome")).alias("shortfall_pln"),
        F.min_by("day", "rank").alias("worst_day"),
    )


def pnl_currency_split(fct: DataFrame, published_rates: DataFrame) -> DataFrame:
    """Each lot's profit in USD, and its PLN profit as a market and a currency part.

    The rate at purchase is looked up once per purchase date.
    """
    usd = published_rates.where(F.col("currency") == PAIR[0])
    newest = [F.col("published_at").desc_nulls_last(), F.col("mid").desc_nulls_last()]
    mids = latest_per_key(usd, ["effective_date"], newest).select(F.col("effective_date").alias("buy_date"), "mid")
    dates = fct.where("buy_date is not null").select("buy_date").distinct()
    rates = asof_last(dates, mids, "buy_date", ["mid"])
    found = fct.join(rates.select("buy_date", F.col("mid").cast("decimal(38,9)").alias("purchase_rate")), "buy_date", "left")
    p, q, r, b, r0 = map(F.col, ("current_price_usd", "quantity", "usd_pln_rate", "buy_price_pln", "purchase_rate"))
    worth, paid = lot_cost(p, q), lot_cost(b, q)
    cost_usd = ratio_round9(paid, r0)
    return found.select(
        "asset_id",
        "purchase_rate",
        round_cents(cost_usd).alias("cost_usd"),
        round_cents(minus(worth, cost_usd)).alias("pnl_usd"),
        round_cents(times_rate(worth, r0) - paid.cast("decimal(37,9)")).alias("market_pln"),
        round_cents(times_rate(worth, r - r0)).alias("currency_pln"),
    )


def sold_lots_pnl(dim: DataFrame, assets_history: DataFrame, prices_history: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Lots that the newest run lacks, valued at the price and rate known when they were last seen."""
    last_run = assets_history.agg(F.max("last_updated").alias("last_run"))
    gone = dim.join(F.broadcast(last_run), F.col("last_updated") < F.col("last_run")).withColumnRenamed("last_updated", "t")
    prices = prices_at(gone.select("item_id", "t").distinct(), prices_history)
    rates = rates_at(gone.select("t").distinct(), exchange_rates)
    valued = gone.join(prices, ["item_id", "t"], "left").join(rates, "t", "left")
    measures = marts.valuation_measures(F.col("p"), F.col("r"), F.col("buy_price"), F.col("quantity"))
    return valued.select(
        "asset_id",
        "item_id",
        F.col("t").alias("last_seen"),
        "quantity",
        F.col("p").alias("price_usd"),
        F.col("r").alias("usd_pln_rate"),
        measures["current_value_pln"].alias("proceeds_pln"),
        measures["pnl_total_pln"].alias("realized_pnl_pln"),
        F.date_diff(F.to_date("t"), "buy_date").alias("holding_days"),
    )
