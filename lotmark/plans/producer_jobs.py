"""Producer jobs: inventory maintenance, quote resolution and snapshot runs.

A snapshot run is one batch plan: read the inventory and the run's landed
responses, resolve one quote per item and one rate per currency, join,
project and union the events, and publish them.  ``daily_valuation_cycle``
chains a run, the consumer checks and the full mart refresh.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.operators import ingest, producer
from lotmark.plans.valuation import History, mart_refresh
from lotmark.session import new_work_dir
from lotmark.sources.outbox import Outbox
from lotmark.sources.sinks import read_back, write_table
from lotmark.sources.tables import Tables, table_path

# Public endpoints the price and FX requests are addressed to.
DEFAULT_PRICE_BASE = "https://steamcommunity.com/market/priceoverview/"
DEFAULT_FX_BASE = "https://api.nbp.pl/api/exchangerates/rates/a"


def latest_run_ts(quote_responses: DataFrame) -> dt.datetime:
    """The newest landed run (a single aggregated value)."""
    return quote_responses.agg(F.max("run_ts")).first()[0]


def run_inventory_scan(spark: SparkSession, root: str) -> DataFrame:
    return producer.inventory_scan(Tables(spark, root).inventory)


def inventory_upsert(spark: SparkSession, inventory: DataFrame, updates: DataFrame,
                     out_path: str, rejected_path: str) -> DataFrame:
    """Write the upserted inventory to a new location (the old one stays) and the rejects."""
    new_inv, rejected = producer.inventory_upsert(inventory, updates)
    write_table(new_inv, out_path, mode="errorifexists")
    write_table(rejected, rejected_path, mode="errorifexists")
    return read_back(spark, out_path, like=new_inv)


def run_inventory_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The new inventory; it and the rejected requests are written to a new folder."""
    t = Tables(spark, root)
    out = new_work_dir(spark, "inventory")
    return inventory_upsert(spark, t.inventory, t.inventory_updates, f"{out}/inventory", f"{out}/rejected")


def run_quote_requests(spark: SparkSession, root: str, price_base: str = DEFAULT_PRICE_BASE,
                       fx_base: str = DEFAULT_FX_BASE) -> DataFrame:
    return producer.quote_requests(Tables(spark, root).inventory, price_base, fx_base)


def run_quote_resolve(spark: SparkSession, root: str) -> DataFrame:
    return producer.quote_resolve(Tables(spark, root).quote_responses)


def run_fx_resolve(spark: SparkSession, root: str) -> DataFrame:
    return producer.fx_resolve(Tables(spark, root).fx_responses)


def run_fx_asof(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    run_dates = t.fx_responses.select(F.to_date("run_ts").alias("run_date")).distinct()
    return producer.fx_asof(run_dates, t.published_rates)


def snapshot_run(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """(events, inventory) of one producer run over a table folder."""
    t = Tables(spark, root)
    if run_ts is None:
        run_ts = latest_run_ts(t.quote_responses)
    inventory = t.inventory
    quotes = producer.quote_resolve(t.quote_responses.where(F.col("run_ts") == F.lit(run_ts)))
    rates = producer.fx_resolve(t.fx_responses.where(F.col("run_ts") == F.lit(run_ts)))
    return producer.snapshot_events(inventory, quotes, rates, run_ts), inventory


def outbox(spark: SparkSession, folder: str) -> Outbox:
    """An outbox with a folder of its own for each event topic."""
    return Outbox(spark, {topic: f"{folder}/{topic}" for topic in producer.TOPIC_FIELDS}, f"{folder}/commits")


def publish_run(box: Outbox, events: DataFrame, inventory: DataFrame, run_ts: dt.datetime) -> dict:
    """Publish the events of one run, keyed by event_key; returns the run's summary.

    Publishing the same run again sends nothing and returns the first summary.
    With a Kafka connector on the classpath the same messages go to
    ``format("kafka")`` unchanged.
    """
    name = run_ts.strftime("%Y%m%dT%H%M%S.%f")
    if done := box.committed(name):
        return done["note"]
    summary = producer.run_summary(events, inventory).first().asDict()
    return box.publish(producer.event_messages(events), name, summary)["note"]


def run_event_publish(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Messages of the newest landed run (or ``run_ts``), read back from where they were published."""
    run_ts = run_ts or latest_run_ts(Tables(spark, root).quote_responses)
    box = outbox(spark, new_work_dir(spark, "published"))
    publish_run(box, *snapshot_run(spark, root, run_ts), run_ts)
    return box.read().withColumnRenamed("key", "msg_key")


def run_producer_snapshot_run(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    """Events of the newest landed run (or ``run_ts``), after publishing them."""
    run_ts = run_ts or latest_run_ts(Tables(spark, root).quote_responses)
    events, inventory = snapshot_run(spark, root, run_ts)
    publish_run(outbox(spark, new_work_dir(spark, "snapshot")), events, inventory, run_ts)
    return events


def run_run_summary(spark: SparkSession, root: str, run_ts: dt.datetime | None = None) -> DataFrame:
    events, inventory = snapshot_run(spark, root, run_ts)
    return producer.run_summary(events, inventory)


def messages_as_records(messages: DataFrame, batch_id: int, received_at: dt.datetime) -> DataFrame:
    """Published messages in raw broker-record form (one partition per topic)."""
    value = F.base64(F.encode(F.col("value"), "UTF-8"))
    return messages.select(
        F.concat(F.col("topic"), F.lit("-0")).alias("topic_partition"),
        F.monotonically_increasing_id().alias("msg_offset"),
        F.col("key").alias("msg_key"), value.alias("value"),
        F.lit(received_at).cast("timestamp").alias("received_at"),
        F.lit(batch_id).cast("bigint").alias("batch_id"))


def daily_valuation_cycle(spark: SparkSession, root: str, work: str,
                          run_ts: dt.datetime | None = None) -> tuple[DataFrame, DataFrame]:
    """Snapshot run -> consumer checks -> history append -> mart refresh.

    History tables are read as the given tables plus the run's appended
    files under ``work``; returns (fct_portfolio, data tests).
    """
    run_ts = run_ts or latest_run_ts(Tables(spark, root).quote_responses)
    box = outbox(spark, f"{work}/topics")
    publish_run(box, *snapshot_run(spark, root, run_ts), run_ts)
    records = messages_as_records(box.read(), batch_id=0, received_at=dt.datetime.now(dt.timezone.utc))
    accepted = ingest.accepted_events(records, dedupe=False)
    staged = f"{work}/accepted"
    write_table(accepted, staged)
    accepted = read_back(spark, staged, like=accepted)
    tables = Tables(spark, root)
    paths = {}
    for table in ["assets_history", "prices_history", "exchange_rates"]:
        inc = f"{work}/history/{table}"
        base = getattr(tables, table)
        rows = ingest.to_history(accepted, table)
        rows = rows.select(*[F.col(c).cast(base.schema[c].dataType) for c in base.columns])
        write_table(rows, inc)
        paths[table] = inc
    def hist(name):
        base = getattr(tables, name)
        return spark.read.schema(base.schema).parquet(table_path(root, name), paths[name])
    h = History(hist("assets_history"), hist("prices_history"), hist("exchange_rates"))
    tests = mart_refresh(spark, h, f"{work}/marts")
    fct = spark.read.parquet(f"{work}/marts/fct_portfolio")
    return fct, tests


def run_daily_valuation_cycle(spark: SparkSession, root: str) -> DataFrame:
    fct, tests = daily_valuation_cycle(spark, root, new_work_dir(spark, "cycle"))
    tests.collect()
    return fct
