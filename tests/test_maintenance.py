import datetime as dt

from lotmark.plans import maintenance, valuation
from lotmark.plans.valuation import History
from lotmark.session import new_work_dir
from tests.conftest import data_root


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_incremental_fact_equals_full_rebuild(spark):
    root = f"{data_root()}/sf0.01"
    got = maintenance.run_fct_incremental_refresh(spark, root, parts=3)
    want = valuation.run_fct_portfolio(spark, root)
    assert rows(got) == rows(want.select(*got.columns))


def test_incremental_fact_with_rate_only_increment(spark):
    root = f"{data_root()}/odd"
    h = History.load(spark, root)
    newest = h.assets.agg({"last_updated": "max"}).first()[0]
    cuts = [newest - dt.timedelta(days=3), newest - dt.timedelta(days=1)]
    got = maintenance.fct_incremental_refresh(spark, maintenance.time_increments(h, cuts),
                                              new_work_dir(spark, "inc-test"))
    want = valuation.run_fct_portfolio(spark, root)
    assert rows(got) == rows(want.select(*got.columns))


def test_compaction_keeps_marts(spark):
    root = f"{data_root()}/odd"
    compacted = maintenance.run_history_dedupe_compaction(spark, root)
    h = History.load(spark, root)
    assert compacted.count() == h.assets.distinct().count()
    dim_a, fct_a = valuation.portfolio_from_history(h)
    dim_b, fct_b = valuation.portfolio_from_history(History(compacted, h.prices, h.rates))
    assert rows(fct_a) == rows(fct_b)
