"""Structured Streaming jobs: consumer ingest, monitors, alarms and upserts.

Each job has a ``start_*``-style function that consumes a stream with a
checkpoint and writes its outputs under a folder, plus a ``run_*`` function
taking (spark, folder of input tables) that streams the stored table as a
file source, processes everything available, and returns the result table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lotmark.operators import alarms, ingest, marts, staging
from lotmark.operators.latest import latest_per_key, newest_first
from lotmark.session import new_work_dir
from lotmark.sources.tables import SCHEMAS, stream_table
from lotmark.streaming.keyed_table import KeyedTable, hashed
from lotmark.streaming.runner import BATCH_COL, FirstDeliveryLedger, run_available, write_batch

HISTORY_TABLES = ["assets_history", "prices_history", "exchange_rates"]


def _stream(spark: SparkSession, root: str, name: str, max_files: int | None = None) -> DataFrame:
    return stream_table(spark, root, name, max_files)


def _classified_batch(spark, ledger: FirstDeliveryLedger, batch: DataFrame, batch_id: int, stage: str) -> DataFrame:
    """First deliveries of one micro-batch, decoded, routed, guarded and validated, staged once."""
    fresh = ledger.fresh(batch, batch_id)
    prepared = ingest.guard_asset_id(ingest.decode(fresh).withColumn(
        "route", ingest.route_of(F.col("topic_partition"))))
    classified = ingest.classify(prepared).drop("__json")
    write_batch(classified, stage, batch_id)
    return spark.read.parquet(f"{stage}/{BATCH_COL}={batch_id}")


# ------------------------------------------------------------ consumer ingest

def consumer_ingest(spark: SparkSession, records: DataFrame, out: str) -> None:
    """Decode, route, validate and append a raw-record stream under ``out``.

    Per micro-batch: accepted events -> ``out/accepted``; history rows ->
    ``out/<history table>``; rejected and undecodable records with their
    reason -> ``out/quarantine``; per-route counts -> ``out/summary``.
    No watermark: late events are appended like any other.
    """
    ledger = FirstDeliveryLedger(spark, f"{out}/_ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = _classified_batch(spark, ledger, batch, batch_id, f"{out}/_stage")
        acc = c.where(F.col("stage").isNull() & F.col("accepted"))
        events = acc.select("topic_partition", "msg_offset", "route", *ingest.EVENT_COLUMNS)
        write_batch(events, f"{out}/accepted", batch_id)
        for table in HISTORY_TABLES:
            rows = ingest.to_history(events, table)
            schema = SCHEMAS[table]
            rows = rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
            write_batch(rows, f"{out}/{table}", batch_id)
        q = c.where(F.col("stage").isin("decode", "schema")).select(
            "topic_partition", "msg_offset", "batch_id", "received_at", "stage",
            F.col("stop_reason").alias("reason"), "value")
        write_batch(q, f"{out}/quarantine", batch_id)
        checked = c.where(F.col("stage").isNull() | (F.col("stage") == "schema"))
        write_batch(ingest.ingest_summary_of(checked), f"{out}/summary", batch_id)

    run_available(records, f"{out}/_checkpoint", handle)


def run_consumer_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "consumer")
    consumer_ingest(spark, _stream(spark, root, "topic_records"), out)
    return spark.read.parquet(f"{out}/accepted").drop(BATCH_COL)


# ----------------------------------------------------------------- dedupe

def record_dedupe(spark: SparkSession, records: DataFrame, out: str) -> None:
    """Pass each (topic_partition, msg_offset) on once: its earliest delivery."""
    ledger = FirstDeliveryLedger(spark, f"{out}/_ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(ledger.fresh(batch, batch_id).select(*SCHEMAS["topic_records"].names),
                    f"{out}/records", batch_id)

    run_available(records, f"{out}/_checkpoint", handle)


def run_stream_record_dedupe(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "dedupe")
    record_dedupe(spark, _stream(spark, root, "topic_records"), out)
    return spark.read.parquet(f"{out}/records").drop(BATCH_COL)


# ------------------------------------------------------ aggregates per window

# Days of windows that lie in one bucket: few enough buckets to open them all.
DAYS = 32


@dataclass(frozen=True)
class Rollup:
    """Aggregates per window that micro-batches add to.

    ``totals`` says how two results for one window combine.  Windows are
    stored in spans of days, so a batch reads and writes those that it has rows for.
    """

    schema: str
    keys: tuple[str, ...]
    day_of: str
    totals: dict[str, Callable]

    def table(self, spark: SparkSession, path: str) -> KeyedTable:
        span = F.floor(F.unix_date(F.col(self.day_of).cast("date")) / DAYS)
        aggregates = [total(name).alias(name) for name, total in self.totals.items()]
        return KeyedTable(spark, path, StructType.fromDDL(self.schema), span,
                          lambda rows: rows.groupBy(*self.keys).agg(*aggregates))


def _breaches(table: KeyedTable, changed: DataFrame, batch_id: int, spans: list[int], keys: tuple[str, ...]) -> DataFrame:
    """The windows that a batch changed, as they are after it."""
    now = table.read(spans, before=batch_id + 1)
    return now.join(changed.select(*keys).distinct(), list(keys), "left_semi")


def _record_monitor(spark, records: DataFrame, out: str, rollup: Rollup, partial, alert=None) -> KeyedTable:
    """Classify first deliveries and keep aggregates of them; ``alert`` picks windows to report."""
    ledger = FirstDeliveryLedger(spark, f"{out}/_ledger")
    table = rollup.table(spark, f"{out}/windows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = partial(_classified_batch(spark, ledger, batch, batch_id, f"{out}/_stage"))
        spans = table.update(found, batch_id)
        if alert is not None:
            write_batch(alert(_breaches(table, found, batch_id, spans, rollup.keys)), f"{out}/alerts", batch_id)

    run_available(records, f"{out}/_checkpoint", handle)
    return table


QUARANTINE = Rollup("window_start timestamp, received bigint, quarantined bigint, dropped bigint", ("window_start",),
                    "window_start", {"received": F.sum, "quarantined": F.sum, "dropped": F.sum})


def quarantine_partial(c: DataFrame) -> DataFrame:
    return c.groupBy(F.window("received_at", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("received"),
        F.count_if(F.col("stage").isin("decode", "schema")).alias("quarantined"),
        F.count_if(F.col("stage").isin("route", "guard")).alias("dropped"))


def run_quarantine_monitor_stream(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "quarantine")
    table = _record_monitor(spark, _stream(spark, root, "topic_records"), out, QUARANTINE, quarantine_partial,
                            lambda hours: hours.where("quarantined > 0"))
    end = F.col("window_start") + F.expr("interval 1 hour")
    return table.read().select("window_start", end.alias("window_end"), "received", "quarantined", "dropped")


INGEST_LAG = Rollup("route string, window_start timestamp, records bigint, max_lag_seconds double, lag_seconds double",
                    ("route", "window_start"), "window_start",
                    {"records": F.sum, "max_lag_seconds": F.max, "lag_seconds": F.sum})


def ingest_lag_partial(c: DataFrame) -> DataFrame:
    ok = c.where((F.col("status") == "ok") & F.col("event_ts").isNotNull() & F.col("route").isNotNull())
    lag = (F.unix_micros("received_at") - F.unix_micros("event_ts")) / 1e6
    return ok.groupBy("route", F.window("received_at", "300 seconds").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("records"), F.max(lag).alias("max_lag_seconds"), F.sum(lag).alias("lag_seconds"))


def run_ingest_lag_stream(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "lag")
    table = _record_monitor(spark, _stream(spark, root, "topic_records"), out, INGEST_LAG, ingest_lag_partial)
    return table.read().select("route", "window_start", "records", "max_lag_seconds",
                               (F.col("lag_seconds") / F.col("records")).alias("mean_lag_seconds"))


PRICE_DAYS = Rollup("item_id string, day date, events bigint, priced bigint, low_price double, high_price double, "
                    "last struct<event_ts: timestamp, known: boolean, price: double>", ("item_id", "day"), "day",
                    {"events": F.sum, "priced": F.sum, "low_price": F.min, "high_price": F.max, "last": F.max})


def price_window_partial(c: DataFrame) -> DataFrame:
    p = c.where(F.col("stage").isNull() & F.col("accepted") & (F.col("route") == "prices"))
    last = F.struct("event_ts", F.col("price_usd").isNotNull().alias("known"), F.col("price_usd").alias("price"))
    return p.groupBy("item_id", F.to_date("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("events"), F.count("price_usd").alias("priced"),
        F.min("price_usd").alias("low_price"), F.max("price_usd").alias("high_price"),
        F.max(last).alias("last"))


def run_price_event_window_stats(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "pricewin")
    table = _record_monitor(spark, _stream(spark, root, "topic_records"), out, PRICE_DAYS, price_window_partial)
    return table.read().select("item_id", "day", "events", "priced", "low_price", "high_price",
                               F.col("last.price").alias("last_price"))


# ------------------------------------------------------------ job metrics

JOB_METRICS = Rollup("job string, window_start timestamp, invocations bigint, errors bigint, max_ms bigint, "
                     "total_ms bigint, timed bigint", ("job", "window_start"), "window_start",
                     {"invocations": F.sum, "errors": F.sum, "max_ms": F.max, "total_ms": F.sum, "timed": F.sum})


def metrics_partial(m: DataFrame, period: str) -> DataFrame:
    return m.groupBy("job", F.window("ts", period).start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("invocations"), F.sum("errors").alias("errors"),
        F.max("duration_ms").alias("max_ms"), F.sum("duration_ms").alias("total_ms"),
        F.count("duration_ms").alias("timed"))


def metrics_stream(spark: SparkSession, metrics: DataFrame, out: str, period: str, alert: bool) -> KeyedTable:
    """Aggregates per job and period; breached alarms of the periods that a batch changed as its alerts."""
    table = JOB_METRICS.table(spark, f"{out}/windows")

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = metrics_partial(batch, period)
        spans = table.update(found, batch_id)
        if alert:
            rows = alarms.alarm_rows(_breaches(table, found, batch_id, spans, JOB_METRICS.keys), period)
            write_batch(rows.where("breached"), f"{out}/alerts", batch_id)

    run_available(metrics, f"{out}/_checkpoint", handle)
    return table


def run_job_metrics_hourly_stream(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "hourly")
    table = metrics_stream(spark, _stream(spark, root, "run_metrics"), out, "1 hour", alert=False)
    return table.read().select("job", "window_start", "invocations", "errors", "max_ms",
                               (F.col("total_ms") / F.nullif("timed", F.lit(0))).cast("double").alias("mean_ms"))


def run_run_alarms_stream(spark: SparkSession, root: str) -> DataFrame:
    out = new_work_dir(spark, "alarms")
    table = metrics_stream(spark, _stream(spark, root, "run_metrics"), out, alarms.PERIOD, alert=True)
    return alarms.alarm_rows(table.read())


# ------------------------------------------------------------ keyed upserts

def latest_table(spark: SparkSession, path: str, schema: str, keys: list[str], ties: list[str]) -> KeyedTable:
    """A table of the newest row per key, by the time column after the keys and then by ``ties``.

    A row replaces the stored one only when it wins, so the table after any
    sequence of batches equals the rule over all rows.
    """
    columns = StructType.fromDDL(schema)
    order = newest_first(columns.names[-1], ties)
    return KeyedTable(spark, path, columns, hashed(*keys), lambda rows: latest_per_key(rows, keys, order))


def latest_price_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "item_id string, price_usd decimal(38,9), price_fetched_at timestamp"
    return latest_table(spark, path, schema, ["item_id"], ["price_usd"])


def latest_rate_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = "from_currency string, to_currency string, rate decimal(38,9), rate_fetched_at timestamp"
    return latest_table(spark, path, schema, ["from_currency", "to_currency"], ["rate"])


def dim_assets_table(spark: SparkSession, path: str) -> KeyedTable:
    schema = ("asset_sk string, asset_id string, item_id string, buy_date date, buy_price decimal(38,9), "
              "buy_currency string, quantity bigint, category string, purchase_channel string, last_updated timestamp")
    return latest_table(spark, path, schema, ["asset_id"], marts.LOT_TIE_COLUMNS)


def latest_price_upsert(spark: SparkSession, prices: DataFrame, path: str) -> KeyedTable:
    """Keep a table equal to latest_price over every streamed price row."""
    table = latest_price_table(spark, path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        table.update(staging.stg_prices(batch).withColumnRenamed("fetched_at", "price_fetched_at"), batch_id)

    run_available(prices, f"{path}/_checkpoint", handle)
    return table


def run_latest_price_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    path = new_work_dir(spark, "latest_price")
    return latest_price_upsert(spark, _stream(spark, root, "prices_history"), path).read()


def dim_assets_merge(spark: SparkSession, assets: DataFrame, path: str) -> KeyedTable:
    """Merge appended lot history into the stored dimension by asset_id."""
    table = dim_assets_table(spark, path)
    run_available(assets, f"{path}/_checkpoint",
                  lambda batch, batch_id: table.update(marts.dim_assets(staging.stg_assets(batch)), batch_id))
    return table


def run_dim_assets_incremental_merge(spark: SparkSession, root: str) -> DataFrame:
    path = new_work_dir(spark, "dim_assets")
    return dim_assets_merge(spark, _stream(spark, root, "assets_history"), path).read()


# ------------------------------------------------------ streaming revaluation

# Batch number of the rows that a table starts with.
SEED = -1


def portfolio_revalue(spark: SparkSession, records: DataFrame, dim: DataFrame, prices: DataFrame,
                      rates: DataFrame, out: str) -> None:
    """Revalue lots as price and rate events stream in.

    State is the latest price per item and the latest rate per pair, seeded
    from the history tables and updated with each micro-batch's accepted
    events under the latest-row rules.  Per micro-batch, lots whose item got
    a new latest price - or every lot when the USD->PLN rate changed - are
    valued like the fact and written to ``out/updates``.
    """
    ledger = FirstDeliveryLedger(spark, f"{out}/_ledger")
    price_state, rate_state = latest_price_table(spark, f"{out}/prices"), latest_rate_table(spark, f"{out}/rates")
    if not price_state.buckets():
        price_state.update(marts.latest_price(staging.stg_prices(prices)), SEED)
    if not rate_state.buckets():
        rate_state.update(marts.latest_exchange_rate(staging.stg_exchange_rates(rates)), SEED)

    def handle(batch: DataFrame, batch_id: int) -> None:
        c = _classified_batch(spark, ledger, batch, batch_id, f"{out}/_stage")
        events = c.where(F.col("stage").isNull() & F.col("accepted"))
        new_prices = marts.latest_price(staging.stg_prices(ingest.to_history(events, "prices_history")))
        new_rates = marts.latest_exchange_rate(staging.stg_exchange_rates(ingest.to_history(events, "exchange_rates")))
        touched = price_state.update(new_prices, batch_id)
        rate_state.update(new_rates, batch_id)
        before, after = rate_state.read(before=batch_id), rate_state.read(before=batch_id + 1)
        if marts.pair_rate(after).exceptAll(marts.pair_rate(before)).count():
            lots, known = dim, price_state.read(before=batch_id + 1)
        else:
            known = price_state.read(touched, before=batch_id + 1)
            changed = known.exceptAll(price_state.read(touched, before=batch_id))
            lots = dim.join(changed.select("item_id"), "item_id", "left_semi")
        updates = marts.fct_portfolio(lots, known, after).withColumn("revalued_batch", F.lit(batch_id))
        write_batch(updates, f"{out}/updates", batch_id)

    run_available(records, f"{out}/_checkpoint", handle)


def run_portfolio_value_stream(spark: SparkSession, root: str) -> DataFrame:
    """Lot revaluations emitted while the retained raw records stream in."""
    from lotmark.sources.tables import Tables

    t = Tables(spark, root)
    out = new_work_dir(spark, "revalue")
    dim = marts.dim_assets(staging.stg_assets(t.assets_history))
    portfolio_revalue(spark, _stream(spark, root, "topic_records"), dim, t.prices_history, t.exchange_rates, out)
    return spark.read.parquet(f"{out}/updates").drop(BATCH_COL)
