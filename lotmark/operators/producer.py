"""Producer side: inventory scan and upsert, quote and FX resolution, events.

Landed API calls are tables (one row per call), so "fetch with retries"
becomes an aggregate: the first succeeding attempt per item and run.  A run
turns the inventory plus that run's resolved quotes and rate into events
that share one timestamp.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotmark.functions.columns import json_object, iso_utc_text, parse_iso_date, parse_money_text, url_quote
from lotmark.operators.latest import latest_per_key

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Attempts the fetch loop makes (0, 1, 2); later landed attempts are ignored.
MAX_ATTEMPTS = 3

INVENTORY_COLUMNS = ["asset_id", "item_id", "buy_date", "buy_price", "buy_currency",
                     "quantity", "category", "purchase_channel", "updated_at", "listing_url"]

# Defaults the producer applies to a lot's missing fields.
INVENTORY_DEFAULTS = {"buy_price": 0.0, "buy_currency": "PLN", "quantity": 1,
                      "category": "Skin", "purchase_channel": "Unknown"}

TOPIC_INVENTORY = "db-inventory-events"
TOPIC_PRICES = "market-price-events"
TOPIC_FX = "exchange-rate-events"

EVENT_COLUMNS = ["topic", "event_key", "asset_id", "item_id", "buy_date", "buy_price",
                 "buy_currency", "quantity", "category", "purchase_channel", "price_usd",
                 "from_currency", "to_currency", "rate", "source", "event_ts"]

# Payload fields per topic, in the order the producer writes them.
TOPIC_FIELDS = {
    TOPIC_INVENTORY: ["asset_id", "item_id", "buy_date", "buy_price", "buy_currency",
                      "quantity", "category", "purchase_channel", "timestamp"],
    TOPIC_PRICES: ["item_id", "price_usd", "timestamp"],
    TOPIC_FX: ["from_currency", "to_currency", "rate", "source", "timestamp"],
}


# ---------------------------------------------------------------- inventory

def inventory_scan(inventory: DataFrame) -> DataFrame:
    """Every lot unchanged, plus its parsed ISO buy date and the first usability issue."""
    parsed = parse_iso_date(F.col("buy_date"))
    issue = (F.when(F.col("item_id").isNull(), F.lit("no_item_id"))
             .when(F.col("buy_date").isNotNull() & parsed.isNull(), F.lit("bad_buy_date")))
    return inventory.select(*INVENTORY_COLUMNS, parsed.alias("buy_date_parsed"), issue.alias("issue"))


def upsert_requests(updates: DataFrame) -> DataFrame:
    """Each request row with ``reason`` ('no_asset_id', 'repeated_in_batch') or null if accepted.

    Repeats are found with a partially aggregated count per (batch, asset_id)
    joined back, so a hot key is combined map-side before the shuffle.
    """
    counts = (updates.where(F.col("asset_id").isNotNull())
              .groupBy("batch_id", "asset_id").agg(F.count(F.lit(1)).alias("__n")))
    j = updates.join(counts, ["batch_id", "asset_id"], "left")
    reason = (F.when(F.col("asset_id").isNull(), F.lit("no_asset_id"))
              .when(F.col("__n") > 1, F.lit("repeated_in_batch")))
    return j.withColumn("reason", reason).drop("__n")


def inventory_upsert(inventory: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new inventory, rejected requests).

    The newest accepted request per asset_id (by batch) replaces the whole
    row; untouched lots pass unchanged.  Applying all batches in order is the
    same as keeping each key's last accepted request, so no loop over batches
    is needed.
    """
    req = upsert_requests(updates)
    accepted = req.where(F.col("reason").isNull())
    last = latest_per_key(accepted, ["asset_id"], [F.col("batch_id").desc()])
    new_rows = last.select(
        "asset_id", "item_id", "buy_date", "buy_price", "buy_currency", "quantity",
        "category", "purchase_channel", iso_utc_text(F.col("submitted_at")).alias("updated_at"),
        F.lit(None).cast("string").alias("listing_url"))
    kept = inventory.join(new_rows.select("asset_id"), "asset_id", "left_anti").select(*INVENTORY_COLUMNS)
    rejected = req.where(F.col("reason").isNotNull())
    return kept.unionByName(new_rows), rejected


# ------------------------------------------------------------------- quotes

def quote_requests(inventory: DataFrame, price_base: str, fx_base: str, currency: str = "USD") -> DataFrame:
    """Price request URL per distinct held item, plus the two FX URLs of the currency."""
    items = inventory.where(F.col("item_id").isNotNull()).select("item_id").distinct()
    price = items.select(
        F.lit("price").alias("kind"), F.col("item_id").alias("subject"),
        F.concat(F.lit(price_base + "?appid=730&currency=1&market_hash_name="), url_quote(F.col("item_id"))).alias("url"))
    spark = inventory.sparkSession
    low = currency.lower()
    fx = spark.createDataFrame(
        [("fx_today", currency, f"{fx_base}/{low}/today/?format=json"),
         ("fx_last", currency, f"{fx_base}/{low}/last/1/?format=json")],
        "kind string, subject string, url string")
    return price.unionByName(fx)


def quote_attempt_price(responses: DataFrame) -> DataFrame:
    """Add ``price`` (parsed lowest_price of a succeeding call, else null)."""
    j = json_object(F.col("body"))
    ok_flag = F.schema_of_variant(F.variant_get(j, "$.success", "variant")) == "BOOLEAN"
    success = ok_flag & F.coalesce(F.try_variant_get(j, "$.success", "boolean"), F.lit(False))
    is_text = F.schema_of_variant(F.variant_get(j, "$.lowest_price", "variant")) == "STRING"
    text = F.when(is_text, F.try_variant_get(j, "$.lowest_price", "string"))
    price = F.when((F.col("status") == 200) & success, parse_money_text(text))
    return responses.withColumn("price", price)


def quote_resolve(responses: DataFrame) -> DataFrame:
    """Per (run_ts, item_id): price and attempt of the first succeeding try, else nulls."""
    counts = F.col("attempt") < MAX_ATTEMPTS
    r = quote_attempt_price(responses).withColumn("price", F.when(counts, F.col("price")))
    per_attempt = r.groupBy("run_ts", "item_id", "attempt").agg(F.max("price").alias("price"))
    best = F.min_by(F.struct("price", "attempt"), F.when(F.col("price").isNotNull(), F.col("attempt")))
    out = per_attempt.groupBy("run_ts", "item_id").agg(best.alias("__b"))
    return out.select("run_ts", "item_id", F.col("__b.price").alias("price_usd"),
                      F.col("__b.attempt").alias("attempt"))


def fx_usable_mid(body: Column) -> Column:
    """mid of the first element of ``rates`` when the body is such a JSON object."""
    j = json_object(body)
    node = F.variant_get(j, "$.rates[0].mid", "variant")
    return F.when(F.schema_of_variant(node).rlike(_NUMERIC_TYPES), F.try_variant_get(j, "$.rates[0].mid", "double"))


def fx_resolve(responses: DataFrame) -> DataFrame:
    """Per (run_ts, currency): rate, attempt and endpoint of the first succeeding try.

    An attempt succeeds with its 'today' mid on 200; only a 404 on 'today'
    falls back to the 'last' call of the same attempt.
    """
    counts = F.col("attempt") < MAX_ATTEMPTS
    r = responses.withColumn("__mid", F.when(counts, fx_usable_mid(F.col("body"))))
    today = F.col("endpoint") == "today"
    last = F.col("endpoint") == "last"
    per_attempt = r.groupBy("run_ts", "currency", "attempt").agg(
        F.max(F.when(today & (F.col("status") == 200), F.col("__mid"))).alias("__today"),
        F.max(today & (F.col("status") == 404)).alias("__nf"),
        F.max(F.when(last & (F.col("status") == 200), F.col("__mid"))).alias("__last"),
    )
    rate = F.coalesce(F.col("__today"), F.when(F.col("__nf"), F.col("__last")))
    endpoint = F.when(F.col("__today").isNotNull(), "today").when(rate.isNotNull(), "last")
    a = per_attempt.select("run_ts", "currency", "attempt", rate.alias("rate"), endpoint.alias("endpoint"))
    best = F.min_by(F.struct("rate", "attempt", "endpoint"), F.when(F.col("rate").isNotNull(), F.col("attempt")))
    out = a.groupBy("run_ts", "currency").agg(best.alias("__b"))
    return out.select("run_ts", "currency", F.col("__b.rate").alias("rate"),
                      F.col("__b.attempt").alias("attempt"), F.col("__b.endpoint").alias("endpoint"))


def fx_asof(run_dates: DataFrame, published: DataFrame) -> DataFrame:
    """For each run date and currency, the mid of the last publication on or before it.

    A backward as-of join without a cross product: each currency's
    publication dates cut the calendar into intervals [e_i, e_{i+1}); every
    interval is expanded into its days (a few, across weekends and holidays)
    and equi-joined to the run dates.  A leading interval from the first run
    date carries nulls for runs before a currency's first publication.
    """
    per_day = latest_per_key(published, ["currency", "effective_date"],
                             [F.col("published_at").desc_nulls_last(), F.col("mid").desc_nulls_last()])
    bounds = run_dates.agg(F.min("run_date").alias("__lo"), F.max("run_date").alias("__hi"))
    w = Window.partitionBy("currency").orderBy("effective_date")
    iv = per_day.select("currency", "effective_date", F.col("mid").alias("rate"),
                        F.lead("effective_date").over(w).alias("__next"),
                        F.row_number().over(w).alias("__i"))
    iv = iv.join(F.broadcast(bounds), F.lit(True), "inner")
    body = iv.select("currency", "effective_date", "rate", F.col("effective_date").alias("__from"),
                     F.coalesce(F.date_sub("__next", 1), F.col("__hi")).alias("__to"))
    head = iv.where(F.col("__i") == 1).select(
        "currency", F.lit(None).cast("date").alias("effective_date"), F.lit(None).cast("double").alias("rate"),
        F.col("__lo").alias("__from"), F.date_sub("effective_date", 1).alias("__to"))
    spans = body.unionByName(head).where(F.col("__from") <= F.col("__to"))
    days = spans.select("currency", "effective_date", "rate",
                        F.explode(F.sequence("__from", "__to")).alias("run_date"))
    return run_dates.join(days, "run_date", "inner").select("run_date", "currency", "effective_date", "rate")


# -------------------------------------------------------------------- events

def _lit_ts(run_ts: dt.datetime) -> Column:
    return F.lit(run_ts).cast(T.TimestampType())


def snapshot_events(inventory: DataFrame, quotes: DataFrame, rates: DataFrame,
                    run_ts: dt.datetime, currency: str = "USD") -> DataFrame:
    """All events of one run: one per lot, one per priced lot, at most one FX event.

    ``quotes`` is quote_resolve output and ``rates`` fx_resolve output; both
    are cut to ``run_ts``.  An empty inventory emits nothing at all.
    """
    ts = _lit_ts(run_ts)
    d = INVENTORY_DEFAULTS
    lots = inventory.select(
        F.lit(TOPIC_INVENTORY).alias("topic"), F.col("item_id").alias("event_key"),
        "asset_id", "item_id", "buy_date",
        F.coalesce(F.col("buy_price").cast("double"), F.lit(d["buy_price"])).alias("buy_price"),
        F.coalesce("buy_currency", F.lit(d["buy_currency"])).alias("buy_currency"),
        F.coalesce("quantity", F.lit(d["quantity"]).cast("bigint")).alias("quantity"),
        F.coalesce("category", F.lit(d["category"])).alias("category"),
        F.coalesce("purchase_channel", F.lit(d["purchase_channel"])).alias("purchase_channel"),
        ts.alias("event_ts"))
    run_quotes = quotes.where((F.col("run_ts") == ts) & F.col("price_usd").isNotNull()).select("item_id", "price_usd")
    prices = (inventory.where(F.col("item_id").isNotNull()).select("item_id")
              .join(run_quotes, "item_id", "inner")
              .select(F.lit(TOPIC_PRICES).alias("topic"), F.col("item_id").alias("event_key"),
                      "item_id", "price_usd", ts.alias("event_ts")))
    any_lot = inventory.select(F.lit(1).alias("__one")).limit(1)
    fx = (rates.where((F.col("run_ts") == ts) & (F.col("currency") == currency) & F.col("rate").isNotNull())
          .join(F.broadcast(any_lot), F.lit(True), "inner")
          .select(F.lit(TOPIC_FX).alias("topic"), F.lit(f"{currency}_PLN").alias("event_key"),
                  F.lit(currency).alias("from_currency"), F.lit("PLN").alias("to_currency"),
                  "rate", F.lit("NBP").alias("source"), ts.alias("event_ts")))
    out = lots.unionByName(prices, allowMissingColumns=True).unionByName(fx, allowMissingColumns=True)
    return out.select(*EVENT_COLUMNS)


def event_messages(events: DataFrame) -> DataFrame:
    """(topic, key, value) messages: each event as JSON with its topic's fields, nulls kept."""
    value = None
    for topic, fields in TOPIC_FIELDS.items():
        cols = [iso_utc_text(F.col("event_ts")).alias("timestamp") if f == "timestamp" else F.col(f)
                for f in fields]
        js = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
        value = F.when(F.col("topic") == topic, js) if value is None else value.when(F.col("topic") == topic, js)
    return events.select("topic", F.col("event_key").alias("key"), value.alias("value"))


def run_summary(events: DataFrame, inventory: DataFrame) -> DataFrame:
    """One row: status, inventory and price events sent, and the USD->PLN rate used."""
    ev = events.agg(
        F.count_if(F.col("topic") == TOPIC_INVENTORY).cast("bigint").alias("inventory_events_sent"),
        F.count_if(F.col("topic") == TOPIC_PRICES).cast("bigint").alias("price_events_sent"),
        F.max(F.when(F.col("topic") == TOPIC_FX, F.col("rate"))).alias("exchange_rate_usd_pln"))
    lots = inventory.agg(F.count(F.lit(1)).alias("__lots"))
    j = ev.join(lots, F.lit(True), "inner")
    return j.select(F.when(F.col("__lots") > 0, "success").otherwise("No items found.").alias("status"),
                    "inventory_events_sent", "price_events_sent", "exchange_rate_usd_pln")
