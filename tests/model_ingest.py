"""Plain-Python model of raw-record decoding and validation, for comparison."""

from __future__ import annotations

import base64
import binascii
import datetime as dt
import json
import re

B64 = re.compile(r"([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?")
ISO_DATE = re.compile(r"\d{4}-\d{2}-\d{2}", re.ASCII)
ISO_TS = re.compile(r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:?\d{2})", re.ASCII)

ROUTES = [("db-inventory-events", "inventory"), ("market-price-events", "prices"),
          ("exchange-rate-events", "exchange_rates")]

COLS = {
    "inventory": [("asset_id", "asset_id", "s", True), ("item_id", "item_id", "s", True),
                  ("buy_date", "buy_date", "d", False), ("buy_price", "buy_price", "f", False),
                  ("buy_currency", "buy_currency", "s", False), ("quantity", "quantity", "i", False),
                  ("category", "category", "s", False), ("purchase_channel", "purchase_channel", "s", False),
                  ("timestamp", "last_updated", "t", True)],
    "prices": [("item_id", "item_id", "s", True), ("price_usd", "price_usd", "f", False),
               ("timestamp", "timestamp", "t", True)],
    "exchange_rates": [("from_currency", "from_currency", "s", True), ("to_currency", "to_currency", "s", True),
                       ("rate", "rate", "f", True), ("source", "source", "s", False),
                       ("timestamp", "timestamp", "t", True)],
}


def decode(value):
    if value is None:
        return "null_value", None, None
    if not B64.fullmatch(value):
        return "bad_base64", None, None
    raw = base64.b64decode(value)
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8", None, None
    try:
        obj = json.loads(text)
    except (ValueError, binascii.Error):
        return "bad_json", text, None
    if not isinstance(obj, dict):
        return "bad_json", text, None
    return "ok", text, obj


def parse_ts(v):
    if not isinstance(v, str) or not ISO_TS.fullmatch(v):
        return None
    try:
        return dt.datetime.fromisoformat(v.replace("Z", "+00:00")).astimezone(dt.timezone.utc).replace(tzinfo=None)
    except ValueError:
        return None


def parse_date(v):
    if not isinstance(v, str) or not ISO_DATE.fullmatch(v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def type_ok(v, t):
    if t == "s":
        return isinstance(v, str)
    if t == "f":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if t == "i":
        return isinstance(v, (int, float)) and not isinstance(v, bool) and float(v).is_integer()
    if t == "d":
        return parse_date(v) is not None
    if t == "t":
        return parse_ts(v) is not None
    raise ValueError(t)


def route(topic):
    for frag, r in ROUTES:
        if frag in topic:
            return r
    return None


def reason(r, obj):
    for field, name, t, req in COLS[r]:
        present = field in obj and obj[field] is not None
        if present and not type_ok(obj[field], t):
            return f"type:{name}"
        if req and not present:
            return f"required:{name}"
    return None


def first_deliveries(rows):
    best = {}
    for row in rows:
        k = (row["topic_partition"], row["msg_offset"])
        if k not in best or (row["batch_id"], row["received_at"]) < (best[k]["batch_id"], best[k]["received_at"]):
            best[k] = row
    return list(best.values())


def classify(row):
    status, _, obj = decode(row["value"])
    if status != "ok":
        return "decode", status
    r = route(row["topic_partition"])
    if r is None:
        return "route", "unrouted"
    if r == "inventory" and obj.get("asset_id") in (None, ""):
        return "guard", "asset_id"
    why = reason(r, obj)
    if why:
        return "schema", why
    return None, None
