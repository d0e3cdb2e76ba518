"""Table maintenance: history compaction and incremental fact refresh.

Both keep the marts equal to a full rebuild while touching less data: the
compaction drops exact repeats (which never change a "latest" choice), and
the incremental refresh recomputes only lots whose inputs changed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.operators import marts, quality, staging
from lotmark.operators.latest import latest_per_key, newest_first
from lotmark.plans.valuation import History
from lotmark.session import new_work_dir
from lotmark.sources.sinks import read_back, swap_in, write_table
from lotmark.sources.tables import Tables


def history_dedupe_compaction(assets_history: DataFrame) -> DataFrame:
    """Every distinct history row once (all columns, nulls equal, exact text)."""
    return assets_history.distinct()


def compact_table(spark: SparkSession, path: str) -> str | None:
    """Rewrite the table at ``path`` without exact repeats and swap it in.

    Returns where the previous version was moved (it is kept, not deleted).
    """
    df = spark.read.parquet(path)
    return swap_in(spark, history_dedupe_compaction(df), path)


def run_history_dedupe_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Compacted lot history, written beside its new location, swapped in there and read back."""
    out = new_work_dir(spark, "compacted") + "/assets_history"
    compacted = history_dedupe_compaction(Tables(spark, root).assets_history)
    swap_in(spark, compacted, out)
    return read_back(spark, out, like=compacted)


# ------------------------------------------------------ incremental refresh

def _price_order():
    return newest_first("price_fetched_at", ["price_usd"])


def _merge_latest(stored: DataFrame | None, incoming: DataFrame, keys, order) -> DataFrame:
    if stored is None:
        return incoming
    return latest_per_key(stored.unionByName(incoming), keys, order)


class FactState:
    """Stored inputs and output of the fact, one folder per refresh."""

    def __init__(self, spark: SparkSession, work: str):
        self.spark = spark
        self.work = work
        self.version = 0
        self.dim = self.prices = self.rate = self.fct = None

    def _store(self, name: str, df: DataFrame) -> DataFrame:
        path = f"{self.work}/v{self.version:05d}/{name}"
        write_table(df, path)
        return read_back(self.spark, path, like=df)

    def refresh(self, inc: History) -> DataFrame:
        """Apply one increment of the three history tables; returns the eight test results."""
        self.version += 1
        new_dim = _merge_latest(self.dim, marts.dim_assets(staging.stg_assets(inc.assets)),
                                ["asset_id"], marts.lot_order())
        new_prices = _merge_latest(self.prices, marts.latest_price(staging.stg_prices(inc.prices)),
                                   ["item_id"], _price_order())
        inc_rates = marts.latest_exchange_rate(staging.stg_exchange_rates(inc.rates))
        new_rate = _merge_latest(self.rate, inc_rates, ["from_currency", "to_currency"],
                                 newest_first("rate_fetched_at", ["rate"]))
        new_dim = self._store("dim_assets", new_dim)
        new_prices = self._store("latest_price", new_prices)
        new_rate = self._store("latest_rate", new_rate)
        if self.fct is None:
            fct = marts.fct_portfolio(new_dim, new_prices, new_rate)
        else:
            fct = self._incremental(new_dim, new_prices, new_rate)
        self.dim, self.prices, self.rate = new_dim, new_prices, new_rate
        self.fct = self._store("fct_portfolio", fct)
        return quality.mart_tests(self.dim, self.fct)

    def _incremental(self, new_dim, new_prices, new_rate) -> DataFrame:
        cols = marts.DIM_ASSETS_COLUMNS
        changed_lots = new_dim.select(*cols).exceptAll(self.dim.select(*cols)).select("asset_id")
        pcols = ["item_id", "price_usd", "price_fetched_at"]
        changed_items = new_prices.select(*pcols).exceptAll(self.prices.select(*pcols)).select("item_id")
        old_r = marts.pair_rate(self.rate)
        new_r = marts.pair_rate(new_rate)
        rate_changed = new_r.exceptAll(old_r).count() + old_r.exceptAll(new_r).count() > 0
        if rate_changed:
            return marts.fct_portfolio(new_dim, new_prices, new_rate)
        by_item = new_dim.join(changed_items, "item_id", "left_semi").select("asset_id")
        todo = changed_lots.unionByName(by_item).distinct()
        redo = marts.fct_portfolio(new_dim.join(todo, "asset_id", "left_semi"), new_prices, new_rate)
        kept = self.fct.join(todo, "asset_id", "left_anti")
        return kept.unionByName(redo)


def time_increments(h: History, cuts: list[dt.datetime]) -> list[History]:
    """Split the history into consecutive increments at the given times."""
    bounds = [None] + cuts + [None]
    out = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        def part(df, col):
            c = F.col(col)
            cond = F.lit(True)
            if lo is not None:
                cond = cond & (c > F.lit(lo))
            if hi is not None:
                cond = cond & (c <= F.lit(hi))
            return df.where(cond)
        out.append(History(part(h.assets, "last_updated"), part(h.prices, "timestamp"), part(h.rates, "timestamp")))
    return out


def fct_incremental_refresh(spark: SparkSession, increments: list[History], work: str) -> DataFrame:
    """Apply increments one after another; returns the final stored fact."""
    state = FactState(spark, work)
    for inc in increments:
        state.refresh(inc).collect()
    return state.fct


def run_fct_incremental_refresh(spark: SparkSession, root: str, parts: int = 3) -> DataFrame:
    """Refresh the fact over the history split into ``parts`` time increments."""
    h = History.load(spark, root)
    qs = [i / parts for i in range(1, parts)]
    cuts = h.assets.select(F.unix_micros("last_updated").alias("__t")).approxQuantile("__t", qs, 0.001)
    cut_ts = sorted({dt.datetime.fromtimestamp(c / 1e6, tz=dt.timezone.utc) for c in cuts})
    return fct_incremental_refresh(spark, time_increments(h, cut_ts), new_work_dir(spark, "fct_refresh"))
