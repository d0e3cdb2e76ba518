"""Jobs that write tables: what they wrote is read back, and a second run adds nothing."""

from collections import Counter

import pytest
from lotmark.plans import analytics, maintenance, producer_jobs
from lotmark.sources.sinks import swap_in
from lotmark.sources.tables import SCHEMAS, Tables


def rows(df):
    return Counter(map(str, map(tuple, df.collect())))


def test_upserts_write_the_new_inventory_and_the_rejects(spark, odd, tmp_path):
    t = Tables(spark, odd)
    found = producer_jobs.inventory_upsert(spark, t.inventory, t.inventory_updates, f"{tmp_path}/new", f"{tmp_path}/rejected")
    current = {r.asset_id: tuple(r) for r in t.inventory.collect()}
    rejected = Counter()
    requests = sorted(t.inventory_updates.collect(), key=lambda r: r.batch_id)
    repeats = Counter((r.batch_id, r.asset_id) for r in requests)
    for r in requests:
        if r.asset_id is None or repeats[r.batch_id, r.asset_id] > 1:
            rejected["no_asset_id" if r.asset_id is None else "repeated_in_batch"] += 1
        else:
            stamp = r.submitted_at.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")
            current[r.asset_id] = (*r[1:9], stamp, None)
    assert {r.asset_id: tuple(r) for r in found.collect()} == current
    stored = spark.read.parquet(f"{tmp_path}/rejected")
    assert Counter(r.reason for r in stored.collect()) == rejected and len(rejected) == 2
    with pytest.raises(Exception, match="(?i)exists"):
        producer_jobs.inventory_upsert(spark, t.inventory, t.inventory_updates, f"{tmp_path}/new", f"{tmp_path}/rejected")


def test_missing_rates_are_appended_once(spark, odd, tmp_path):
    t, added = Tables(spark, odd), f"{tmp_path}/added"
    first = analytics.exchange_rate_backfill(spark, odd, added)
    usd = [r for r in t.published_rates.collect() if r.currency == "USD"]
    known = {r.timestamp for r in t.exchange_rates.collect() if (r.from_currency, r.to_currency) == ("USD", "PLN")}
    expected = {}
    for run in {r.last_updated for r in t.assets_history.select("last_updated").distinct().collect()} - known:
        by_then = [(r.published_at, r.mid) for r in usd if r.published_at <= run]
        if by_then:
            expected[run] = max(by_then)[1]
    assert expected and {r.timestamp: r.rate for r in first.collect()} == expected
    assert rows(spark.read.schema(SCHEMAS["exchange_rates"]).parquet(added)) == rows(first)
    assert analytics.exchange_rate_backfill(spark, odd, added).count() == 0


def test_compaction_swaps_the_table_and_keeps_the_old_one(spark, odd, tmp_path):
    history, path = Tables(spark, odd).assets_history, f"{tmp_path}/assets_history"
    assert swap_in(spark, history, path) is None
    previous = maintenance.compact_table(spark, path)
    assert rows(spark.read.parquet(previous)) == rows(history)
    compacted = rows(spark.read.parquet(path))
    assert set(compacted) == set(rows(history)) and set(compacted.values()) == {1}
