"""Publishing, delivery batches and rate look-ups.  All rows are made up for the tests."""

import datetime as dt
import hashlib
import json
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lotmark.functions.columns import NULL_KEY_PART, surrogate_key
from lotmark.operators import audits, producer
from lotmark.plans import producer_jobs
from lotmark.sources.outbox import Outbox
from lotmark.sources.tables import SCHEMAS, Tables, stream_table
from lotmark.sources.topics import delivery_records, subscription_options
from lotmark.streaming import subscription

RUN = dt.datetime(2026, 1, 1, 7)


def published(root, spark, folder):
    run_ts = producer_jobs.latest_run_ts(Tables(spark, root).quote_responses)
    events, inventory = producer_jobs.snapshot_run(spark, root, run_ts)
    box = producer_jobs.outbox(spark, str(folder))
    return box, events, inventory, run_ts


def test_published_messages_equal_the_events_of_the_run(spark, odd, tmp_path):
    box, events, inventory, run_ts = published(odd, spark, tmp_path)
    summary = producer_jobs.publish_run(box, events, inventory, run_ts)
    assert summary == producer_jobs.run_run_summary(spark, odd).first().asDict()
    stamp = run_ts.strftime("%Y-%m-%dT%H:%M:%S.%f+00:00")
    expected = Counter()
    for event in events.collect():
        fields = {f: stamp if f == "timestamp" else event[f] for f in producer.TOPIC_FIELDS[event.topic]}
        expected[event.topic, event.event_key, json.dumps(fields, sort_keys=True)] += 1
    found = Counter((m.topic, m.key, json.dumps(json.loads(m.value), sort_keys=True)) for m in box.read().collect())
    assert found == expected and len({topic for topic, *_ in found}) == 3
    for topic in producer.TOPIC_FIELDS:
        own = spark.read.parquet(f"{tmp_path}/{topic}")
        assert own.count() == sum(n for key, n in expected.items() if key[0] == topic)


def test_a_run_is_published_once_and_a_broken_attempt_is_not_seen(spark, odd, tmp_path, monkeypatch):
    box, events, inventory, run_ts = published(odd, spark, tmp_path)

    def broken(self, topic, run, attempt):
        if topic == producer.TOPIC_FX:
            raise OSError("made up for the test: the third destination is away")
        return f"{self._destinations[topic]}/run={run}/attempt={attempt}"

    with monkeypatch.context() as patched:
        patched.setattr(Outbox, "_folder", broken)
        with pytest.raises(OSError):
            producer_jobs.publish_run(box, events, inventory, run_ts)
    assert box.runs() == [] and box.read().count() == 0
    first = producer_jobs.publish_run(box, events, inventory, run_ts)
    files = sorted(tmp_path.rglob("*"))
    assert producer_jobs.publish_run(box, events.limit(1), inventory, run_ts) == first
    assert sorted(tmp_path.rglob("*")) == files and box.read().count() == events.count()


def test_an_empty_inventory_publishes_nothing(spark, odd, tmp_path):
    box, _, inventory, run_ts = published(odd, spark, tmp_path)
    tables = Tables(spark, odd)
    quotes, rates = producer.quote_resolve(tables.quote_responses), producer.fx_resolve(tables.fx_responses)
    events = producer.snapshot_events(inventory.limit(0), quotes, rates, run_ts)
    assert producer_jobs.publish_run(box, events, inventory.limit(0), run_ts)["status"] == "No items found."
    assert box.read().count() == 0


START = dt.datetime(2026, 1, 2)


def made_records(spark, folder, rows):
    """Add a file of records (partition, offset, value, hours after START, batch)."""
    rows = [(p, o, None, v, START + dt.timedelta(hours=h), b) for p, o, v, h, b in rows]
    spark.createDataFrame(rows, SCHEMAS["topic_records"]).coalesce(1).write.mode("append").parquet(f"{folder}/topic_records.parquet")


def subscribed(spark, folder, out):
    known, stream = Tables(spark, folder).topic_records, stream_table(spark, folder, "topic_records")
    subscription.subscribe(spark, stream, known, START, out)
    return sorted((r.topic_partition, r.msg_offset, r.value) for r in spark.read.parquet(f"{out}/records").collect())


def test_subscriptions_read_only_new_records_and_resume(spark, tmp_path):
    prices, lots = "market-price-events-0", "db-inventory-events-12"
    folder, out = f"{tmp_path}/in", f"{tmp_path}/out"
    made_records(spark, folder, [
        (prices, 1, "old", -5, 1), (prices, 7, "newest before", -1, 1), (prices, 5, "late redelivery", 2, 2),
        (prices, 8, "second", 3, 3), (prices, 8, "first", 1, 4), (prices, 8, None, 1, 4), (lots, 0, "all count", 1, 1),
        ("market-price-events-x", 9, "no partition", 1, 1), ("my-market-price-events-0", 9, "other topic", 1, 1),
    ])
    first = [(lots, 0, "all count"), (prices, 8, "first")]
    assert subscribed(spark, folder, out) == first
    assert subscribed(spark, folder, out) == first
    made_records(spark, folder, [(prices, 8, "again", 9, 9), (prices, 9, "next", 9, 9), (lots, 1, "next", 9, 9), (prices, 6, "old", 9, 9)])
    assert subscribed(spark, folder, out) == sorted([*first, (prices, 9, "next"), (lots, 1, "next")])


@pytest.mark.parametrize("start", [subscription.DEFAULT_START, dt.datetime(2026, 12, 25, tzinfo=dt.timezone.utc)])
def test_subscription_equals_a_scan(spark, odd, start):
    marks, best = {}, {}
    rows = Tables(spark, odd).topic_records.collect()
    cut = start.replace(tzinfo=None)
    names = "db-inventory-events|market-price-events|exchange-rate-events"
    rows = [r for r in rows if re.fullmatch(rf"({names})-[0-9]+", r.topic_partition)]
    for r in rows:
        if r.received_at < cut:
            marks[r.topic_partition] = max(marks.get(r.topic_partition, -1), r.msg_offset)
    for r in rows:
        rank = (r.received_at, r.batch_id, r.value is None, r.value or "")
        key = (r.topic_partition, r.msg_offset)
        if r.msg_offset > marks.get(r.topic_partition, -1) and (key not in best or rank < best[key][0]):
            best[key] = (rank, tuple(r))
    found = subscription.run_event_subscribe(spark, odd, start).collect()
    assert best and sorted(map(str, map(tuple, found))) == sorted(str(row) for _, row in best.values())


def test_delivery_batches_are_unnested(spark):
    full = {"records": {"a-0": [{"offset": 1, "key": "k", "value": "dg=="}, {"offset": 2}], "b-1": [], "c-0": None}}
    texts = [json.dumps(full), "{}", '{"records": null}', "no json", None]
    rows = [(number, RUN, text) for number, text in enumerate(texts)]
    found = delivery_records(spark.createDataFrame(rows, "batch_id long, received_at timestamp, delivery string"))
    assert sorted(map(tuple, found.collect())) == [("a-0", 1, "k", "dg==", RUN, 0), ("a-0", 2, None, None, RUN, 0)]


def test_subscription_starts_at_the_latest_offset():
    options = subscription_options("one:9092,two:9092", ["prices", "lots"], 500)
    assert options["subscribe"] == "prices,lots" and options["startingOffsets"] == "latest"
    assert options["maxOffsetsPerTrigger"] == "500"


def test_composite_keys_tell_null_from_empty(spark):
    rows = spark.createDataFrame([("a", 1), (None, 1), ("", 1)], "x string, y int")
    found = [row.k for row in rows.select(surrogate_key("x", "y").alias("k")).collect()]
    assert found == [hashlib.md5(text.encode()).hexdigest() for text in ("a-1", f"{NULL_KEY_PART}-1", "-1")]


def test_rates_meet_the_mid_published_by_then(spark, odd):
    tables = Tables(spark, odd)
    rates = tables.exchange_rates.where("from_currency = 'USD' and to_currency = 'PLN'")
    found = audits.rate_reconciliation(tables.exchange_rates, tables.published_rates)
    assert found.count() == rates.count()
    pubs = audits.usd_publications(tables.published_rates).collect()
    for row in found.where(F.col("fetched_at").isNotNull()).collect():
        by_then = [p for p in pubs if p.published_at <= row.fetched_at]
        newest = max(by_then, key=lambda p: p.published_at, default=None)
        assert row.mid == (newest.mid if newest else None)
