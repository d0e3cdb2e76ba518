import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lotmark.operators import alarms, ingest, marts, staging
from lotmark.plans import valuation
from lotmark.sources.tables import Tables, read_table
from lotmark.streaming import jobs
from tests.conftest import data_root


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.01"


def split_into_files(spark, root, name, parts=3):
    """Write a table as consecutive increments (by its row order) into a fresh folder."""
    folder = tempfile.mkdtemp(prefix="increments-")
    df = read_table(spark, root, name).withColumn("__i", F.monotonically_increasing_id())
    n = df.count()
    for k in range(parts):
        lo, hi = n * k // parts, n * (k + 1) // parts
        part = df.withColumn("__r", F.row_number().over(
            __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy("__i")) - 1)
        part.where((F.col("__r") >= lo) & (F.col("__r") < hi)).drop("__i", "__r") \
            .coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def test_consumer_stream_equals_batch(spark, root):
    stream = jobs.run_consumer_stream_ingest(spark, root)
    batch = ingest.accepted_events(Tables(spark, root).topic_records)
    assert rows(stream) == rows(batch.select(*stream.columns))


def test_alarm_stream_equals_batch(spark, root):
    stream = jobs.run_run_alarms_stream(spark, root)
    m = Tables(spark, root).run_metrics
    err = alarms.error_alarm(m).select("job", "window_start", "window_end", F.lit("errors").alias("alarm"),
                                       F.col("errors").alias("value"), "breached")
    dur = alarms.duration_alarm(m).select("job", "window_start", "window_end", F.lit("duration").alias("alarm"),
                                          F.col("max_ms").alias("value"), "breached")
    assert rows(stream) == rows(err.unionByName(dur))


def test_latest_price_upsert_over_increments(spark, root):
    folder = split_into_files(spark, root, "prices_history")
    table = tempfile.mkdtemp(prefix="latest-") + "/t"
    stored = jobs.latest_price_upsert(spark, jobs._stream(spark, folder, "prices_history", max_files=1), table)
    want = valuation.run_latest_price(spark, root)
    assert rows(stored.read()) == rows(want)
    assert len({path.name for path in Path(table).glob("bucket=*/change=*")}) == 3


def test_dim_merge_over_increments_and_restart(spark, root):
    folder = split_into_files(spark, root, "assets_history")
    table = tempfile.mkdtemp(prefix="dim-") + "/t"
    jobs.dim_assets_merge(spark, jobs._stream(spark, folder, "assets_history", max_files=1), table)
    first = rows(jobs.dim_assets_table(spark, table).read())
    assert first == rows(valuation.run_dim_assets(spark, root))
    # a restart on the same checkpoint finds nothing new and changes nothing
    jobs.dim_assets_merge(spark, jobs._stream(spark, folder, "assets_history", max_files=1), table)
    assert rows(jobs.dim_assets_table(spark, table).read()) == first


def test_record_dedupe_once_per_key(spark, root):
    out = jobs.run_stream_record_dedupe(spark, root)
    raw = Tables(spark, root).topic_records
    assert out.count() == raw.select("topic_partition", "msg_offset").distinct().count()
    assert out.groupBy("topic_partition", "msg_offset").count().where("count > 1").count() == 0


def test_revaluation_stream_matches_fact_over_extended_history(spark, root):
    from lotmark.plans.valuation import History, portfolio_from_dim

    got = jobs.run_portfolio_value_stream(spark, root).drop("revalued_batch")
    t = Tables(spark, root)
    events = ingest.accepted_events(t.topic_records)
    h = History(t.assets_history,
                t.prices_history.unionByName(ingest.to_history(events, "prices_history")),
                t.exchange_rates.unionByName(ingest.to_history(events, "exchange_rates")))
    dim = marts.dim_assets(staging.stg_assets(t.assets_history))
    want = portfolio_from_dim(dim, h).join(got.select("asset_id"), "asset_id", "left_semi")
    assert rows(got) == rows(want.select(*got.columns))
