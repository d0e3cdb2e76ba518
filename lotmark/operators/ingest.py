"""Consumer side: decode, route, guard and validate raw broker records.

A raw record is (topic_partition, msg_offset, msg_key, value, received_at,
batch_id) where ``value`` is base64 of a UTF-8 JSON event.  Nothing here
fails a batch on bad input: every record ends up accepted, quarantined with
a reason, or silently ignored (unknown topic, guarded inventory event).

All steps are per-row column expressions; the only shuffle is the
redelivery dedupe on (topic_partition, msg_offset).  JSON is parsed once
into a VARIANT, so each field's JSON type is known (a JSON string "12" is
not the JSON number 12).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotmark.functions.columns import (
    BASE64_PATTERN,
    computed_once,
    json_list,
    listed_object,
    parse_iso_date,
    parse_iso_timestamp,
)
from lotmark.operators.latest import latest_per_key

RECORD_KEY = ["topic_partition", "msg_offset"]

# Topic-name fragments of the three routes, matched in this order.
ROUTES = [
    ("db-inventory-events", "inventory"),
    ("market-price-events", "prices"),
    ("exchange-rate-events", "exchange_rates"),
]

_NUMERIC_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

# Output columns of validated events: (column, JSON field, type).
EVENT_FIELDS = [
    ("asset_id", "asset_id", "string"),
    ("item_id", "item_id", "string"),
    ("buy_date", "buy_date", "date"),
    ("buy_price", "buy_price", "double"),
    ("buy_currency", "buy_currency", "string"),
    ("quantity", "quantity", "bigint"),
    ("category", "category", "string"),
    ("purchase_channel", "purchase_channel", "string"),
    ("price_usd", "price_usd", "double"),
    ("from_currency", "from_currency", "string"),
    ("to_currency", "to_currency", "string"),
    ("rate", "rate", "double"),
    ("source", "source", "string"),
    ("event_ts", "timestamp", "timestamp"),
]

# Per route, its history columns in table order: (event column, name in the
# history table, required).
ROUTE_COLUMNS = {
    "inventory": [
        ("asset_id", "asset_id", True), ("item_id", "item_id", True),
        ("buy_date", "buy_date", False), ("buy_price", "buy_price", False),
        ("buy_currency", "buy_currency", False), ("quantity", "quantity", False),
        ("category", "category", False), ("purchase_channel", "purchase_channel", False),
        ("event_ts", "last_updated", True),
    ],
    "prices": [
        ("item_id", "item_id", True), ("price_usd", "price_usd", False),
        ("event_ts", "timestamp", True),
    ],
    "exchange_rates": [
        ("from_currency", "from_currency", True), ("to_currency", "to_currency", True),
        ("rate", "rate", True), ("source", "source", False),
        ("event_ts", "timestamp", True),
    ],
}

EVENT_COLUMNS = [c for c, _, _ in EVENT_FIELDS]


def first_deliveries(records: DataFrame) -> DataFrame:
    """One row per (topic_partition, msg_offset): its earliest delivery.

    Earliest is the least received_at, then batch_id, then value; the dedupe
    is a top-1 window, reduced map-side before the shuffle.
    """
    order = [F.col(name).asc_nulls_last() for name in ("received_at", "batch_id", "value")]
    return latest_per_key(records, RECORD_KEY, order)


def route_of(topic: Column) -> Column:
    """Route name for a topic_partition, by case-sensitive substring, else null."""
    expr = None
    for fragment, route in ROUTES:
        cond = topic.contains(fragment)
        expr = F.when(cond, F.lit(route)) if expr is None else expr.when(cond, F.lit(route))
    return expr


def topic_route(records: DataFrame) -> DataFrame:
    """Each raw record with its route, content not looked at."""
    return records.select("topic_partition", "msg_offset", "batch_id",
                          route_of(F.col("topic_partition")).alias("route"))


def decode(records: DataFrame) -> DataFrame:
    """Add ``status``, ``payload``, ``event_ts`` and the parsed ``__json`` variant.

    status is the first failing step: null_value, bad_base64, bad_utf8,
    bad_json, else ok.
    """
    value, text, payload = F.col("value"), F.col("__text"), F.col("payload")
    b64_ok = value.rlike(BASE64_PATTERN)
    out = records.withColumn("__text", F.when(b64_ok, F.unbase64(value).cast("string")))
    out = out.withColumn("payload", F.when(F.is_valid_utf8(text), text))
    out = out.withColumn("__listed", json_list(payload))
    out = out.withColumn("__json", listed_object(F.col("__listed"), payload))
    status = (
        F.when(value.isNull(), F.lit("null_value"))
        .when(text.isNull(), F.lit("bad_base64"))
        .when(payload.isNull(), F.lit("bad_utf8"))
        .when(F.col("__json").isNull(), F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )
    ts_text = F.try_variant_get(F.col("__json"), "$.timestamp", "string")
    out = out.withColumn("status", status).withColumn("event_ts", parse_iso_timestamp(ts_text))
    return computed_once(out.drop("__text", "__listed"), ["payload", "__json", "status", "event_ts"])


def event_decode(records: DataFrame) -> DataFrame:
    """Decode status, payload text and payload timestamp of every raw record."""
    return decode(records).select("topic_partition", "msg_offset", "batch_id", "status", "payload", "event_ts")


def guard_asset_id(decoded_routed: DataFrame) -> DataFrame:
    """Add ``asset_id`` (payload text) and ``kept`` (false when absent, null or empty)."""
    aid = F.try_variant_get(F.col("__json"), "$.asset_id", "string")
    return decoded_routed.withColumn("__asset_id", aid).withColumn(
        "kept", F.col("__asset_id").isNotNull() & (F.col("__asset_id") != ""))


def _field_checks(node: Column, typ: str) -> tuple[Column, Column, Column]:
    """(present, type_ok, typed value) for one payload field given as a variant."""
    present = node.isNotNull() & ~F.is_variant_null(node)
    jtype = F.schema_of_variant(node)
    if typ == "string":
        ok, val = jtype == "STRING", F.try_variant_get(node, "$", "string")
    elif typ == "double":
        ok, val = jtype.rlike(_NUMERIC_TYPES), F.try_variant_get(node, "$", "double")
    elif typ == "bigint":
        as_long = F.try_variant_get(node, "$", "bigint")
        as_double = F.try_variant_get(node, "$", "double")
        ok = jtype.rlike(_NUMERIC_TYPES) & as_long.isNotNull() & (as_long.cast("double") == as_double)
        val = as_long
    elif typ == "date":
        parsed = parse_iso_date(F.try_variant_get(node, "$", "string"))
        ok, val = (jtype == "STRING") & parsed.isNotNull(), parsed
    elif typ == "timestamp":
        parsed = parse_iso_timestamp(F.try_variant_get(node, "$", "string"))
        ok, val = (jtype == "STRING") & parsed.isNotNull(), parsed
    else:
        raise ValueError(typ)
    return present, F.coalesce(ok, F.lit(False)), val


def validate(routed: DataFrame) -> DataFrame:
    """Type and required-column checks of routed, decoded events.

    Adds the typed event columns (null where foreign to the route or not
    convertible), ``accepted`` and ``reason`` ('type:<col>' or
    'required:<col>' for the first failing history column, null when
    accepted).  Field checks are projected once into helper columns, so the
    generated code stays small and every JSON field is looked up once.
    """
    base = routed.drop(*[c for c in EVENT_COLUMNS if c in routed.columns])
    nodes = base.select("*", *[F.variant_get(F.col("__json"), f"$.{f}", "variant").alias(f"__node_{c}")
                              for c, f, _ in EVENT_FIELDS])
    parts = []
    for c, _, t in EVENT_FIELDS:
        present, ok, val = _field_checks(F.col(f"__node_{c}"), t)
        parts += [present.alias(f"__has_{c}"), ok.alias(f"__ok_{c}"), val.alias(f"__val_{c}")]
    checked = nodes.select(*base.columns, *parts)
    route = F.col("route")
    reason = None
    for r, cols in ROUTE_COLUMNS.items():
        steps = []
        for col, name, required in cols:
            has, ok = F.col(f"__has_{col}"), F.col(f"__ok_{col}")
            step = F.when(has & ~ok, F.lit(f"type:{name}"))
            if required:
                step = step.when(~has, F.lit(f"required:{name}"))
            steps.append(step)
        expr = F.coalesce(*steps)
        reason = F.when(route == r, expr) if reason is None else reason.when(route == r, expr)
    members = {c: [r for r, cols in ROUTE_COLUMNS.items() if c in [x for x, _, _ in cols]]
               for c in EVENT_COLUMNS}
    typed = [F.when(route.isin(*members[c]) & F.col(f"__ok_{c}"), F.col(f"__val_{c}")).alias(c)
             for c in EVENT_COLUMNS]
    out = checked.select(*base.columns, reason.alias("reason"), *typed)
    return computed_once(out, ["reason", *EVENT_COLUMNS]).withColumn("accepted", F.col("reason").isNull())


def prepare(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Dedupe, decode and route raw records; adds guard columns for inventory."""
    base = first_deliveries(records) if dedupe else records
    decoded = decode(base).withColumn("route", route_of(F.col("topic_partition")))
    return guard_asset_id(decoded)


def contract_input(prepared: DataFrame) -> DataFrame:
    """Records the schema check sees: decoded, routed, and not guarded away."""
    return prepared.where(
        (F.col("status") == "ok") & F.col("route").isNotNull()
        & ((F.col("route") != "inventory") | F.col("kept"))
    )


def asset_id_guard(records: DataFrame) -> DataFrame:
    """Decoded inventory records with their asset_id and whether the guard keeps them."""
    p = prepare(records)
    return p.where((F.col("route") == "inventory") & (F.col("status") == "ok")).select(
        "topic_partition", "msg_offset", F.col("__asset_id").alias("asset_id"), "kept")


def accepted_events(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Accepted events in the consumer's output form (foreign columns null)."""
    v = validate(contract_input(prepare(records, dedupe)))
    return v.where("accepted").select("topic_partition", "msg_offset", "route", *EVENT_COLUMNS)


def ingest_summary_of(validated: DataFrame) -> DataFrame:
    """Per route present: accepted and rejected counts and Success/Errors."""
    return validated.groupBy("route").agg(
        F.count_if(F.col("accepted")).cast("bigint").alias("accepted"),
        F.count_if(~F.col("accepted")).cast("bigint").alias("rejected"),
    ).withColumn("status", F.when(F.col("rejected") == 0, "Success").otherwise("Errors"))


def ingest_summary(records: DataFrame) -> DataFrame:
    return ingest_summary_of(validate(contract_input(prepare(records))))


def classify(prepared: DataFrame) -> DataFrame:
    """Stage and reason that stopped each record; both null for loaded records."""
    v = validate(prepared.withColumn("route", F.when(F.col("status") == "ok", F.col("route"))))
    stage = (
        F.when(F.col("status") != "ok", "decode")
        .when(F.col("route").isNull(), "route")
        .when((F.col("route") == "inventory") & ~F.col("kept"), "guard")
        .when(~F.col("accepted"), "schema")
    )
    reason = (
        F.when(F.col("status") != "ok", F.col("status"))
        .when(F.col("route").isNull(), "unrouted")
        .when((F.col("route") == "inventory") & ~F.col("kept"), "asset_id")
        .when(~F.col("accepted"), F.col("reason"))
    )
    return v.withColumn("stage", stage).withColumn("stop_reason", reason)


def quarantine_report(records: DataFrame) -> DataFrame:
    """Records not loaded, counted by stage and reason."""
    c = classify(prepare(records)).where(F.col("stage").isNotNull())
    return c.groupBy("stage", F.col("stop_reason").alias("reason")).agg(
        F.count(F.lit(1)).alias("records"))


def batch_failures(records: DataFrame) -> DataFrame:
    """Delivery batches that one undecodable record makes fail whole, and the events lost with them.

    An event is lost if no batch that went through delivers it.  Records are
    classified where they lie; only their keys are shuffled.
    """
    checked = classify(prepare(records, dedupe=False))
    deliveries = checked.select(*RECORD_KEY, "batch_id", F.col("stage").isNull().alias("good"),
                                F.coalesce(F.col("status") != "ok", F.lit(True)).alias("bad"))
    deliveries = deliveries.groupBy(*RECORD_KEY, "batch_id").agg(
        F.count("*").alias("records"), F.count_if("bad").alias("undecodable"), F.max("good").alias("good"))
    batches = deliveries.groupBy("batch_id").agg(
        F.sum("records").alias("records"), F.sum("undecodable").alias("undecodable"), F.count_if("good").alias("loadable"))
    failed = (F.col("undecodable") > 0).alias("failed")
    events = deliveries.where("good").select(*RECORD_KEY, "batch_id").join(batches.select("batch_id", failed), "batch_id")
    saved = F.max(~F.col("failed")).over(Window.partitionBy(*RECORD_KEY))
    lost = events.withColumn("saved", saved).where("not saved").groupBy("batch_id").agg(F.count("*").alias("lost"))
    return batches.join(lost, "batch_id", "left").select(
        "batch_id", "records", "undecodable", failed, "loadable", F.coalesce("lost", F.lit(0)).alias("lost"))


# Offsets per block when computing running maxima along a topic partition:
# blocks are processed in parallel, so one huge partition is not one task.
OFFSET_BLOCK = 1 << 16


def event_times(records: DataFrame) -> DataFrame:
    """Where each record that decodes to an event with a timestamp lies, and that timestamp."""
    d = decode(first_deliveries(records)).where((F.col("status") == "ok") & F.col("event_ts").isNotNull())
    return d.select(*RECORD_KEY, "event_ts")


def late_arrivals(events: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Events, as ``event_times`` gives them, whose topic partition already held one with a later timestamp.

    The running maximum of event_ts along msg_offset is computed in two
    levels: per block of offsets (parallel across blocks), plus the maximum
    carried in from all earlier blocks of the same partition, which is a
    window over the small per-block summary only.  The events are read for
    both, so they are best stored before.
    """
    d = events.withColumn("__blk", F.floor(F.col("msg_offset") / block))
    per_block = d.groupBy("topic_partition", "__blk").agg(F.max("event_ts").alias("__bmax"))
    carry_w = Window.partitionBy("topic_partition").orderBy("__blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_block.select("topic_partition", "__blk", F.max("__bmax").over(carry_w).alias("__carry"))
    in_w = Window.partitionBy("topic_partition", "__blk").orderBy("msg_offset").rowsBetween(
        Window.unboundedPreceding, -1)
    local = d.withColumn("__local", F.max("event_ts").over(in_w))
    j = local.join(carry, ["topic_partition", "__blk"], "left")
    newer = F.greatest(F.col("__local"), F.col("__carry"))
    return j.where(newer > F.col("event_ts")).select(
        "topic_partition", "msg_offset", "event_ts", newer.alias("newer_event_ts"),
        F.floor((F.unix_micros(newer) - F.unix_micros(F.col("event_ts"))) / 1_000_000)
        .cast("bigint").alias("lateness_seconds"),
    )


# History-table projections of accepted events.
HISTORY_PROJECTIONS = {
    "assets_history": ("inventory", [
        "asset_id", "item_id", "buy_date", "buy_price", "buy_currency", "quantity",
        "category", "purchase_channel", ("event_ts", "last_updated")]),
    "prices_history": ("prices", ["item_id", "price_usd", ("event_ts", "timestamp")]),
    "exchange_rates": ("exchange_rates", [
        "from_currency", "to_currency", "rate", "source", ("event_ts", "timestamp")]),
}


def to_history(events: DataFrame, table: str) -> DataFrame:
    """Accepted events of one route in the column layout of its history table."""
    route, cols = HISTORY_PROJECTIONS[table]
    sel = [F.col(c[0]).alias(c[1]) if isinstance(c, tuple) else F.col(c) for c in cols]
    return events.where(F.col("route") == route).select(*sel)
