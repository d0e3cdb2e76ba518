"""Hand-made rows for cases that stored data seldom holds.  All of them are made up."""

import base64
import datetime as dt
from decimal import ROUND_HALF_UP, Decimal, getcontext

from pyspark.sql import functions as F

from lotmark.operators import ingest, marts, producer
from lotmark.sources.tables import SCHEMAS, Tables
from lotmark.streaming import jobs
from tests.conftest import data_root
from tests.test_streaming import split_into_files

getcontext().prec = 80
RUN = dt.datetime(2026, 1, 1, 7)


def cents(value):
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def test_measures_are_exact_for_wide_values(spark):
    cases = [
        ("1000000000000.123456789", "10000000.987654321", "3.5", 10**12),
        ("999999999999999.005", "3.61", "1000000000000", 9),
        ("0.015", "3.333333333", "0.000000007", 9_000_000_000_000),
        ("12.34", "4.0", "-5.005", 3),
        ("1.5", "2", "0", 1),
    ]
    kinds = ", ".join(f"{name} decimal(38,9)" for name in ("p", "r", "c"))
    df = spark.createDataFrame([(*map(Decimal, case[:3]), case[3]) for case in cases], f"{kinds}, q long")
    found = df.select("*", *(c.alias(n) for n, c in marts.valuation_measures(*map(F.col, "prcq")).items())).collect()
    for row in found:
        unit = (row.p * row.r).quantize(Decimal("1e-9"), ROUND_HALF_UP)
        diff = unit - row.c
        assert row.current_price_pln == cents(unit)
        assert row.current_value_usd == cents(row.p * row.q)
        assert row.current_value_pln == cents(unit * row.q)
        assert row.pnl_per_unit_pln == cents(diff)
        assert row.pnl_total_pln == cents(diff * row.q)
        ratio = (diff / row.c).quantize(Decimal("1e-9"), ROUND_HALF_UP) if row.c else None
        assert row.pnl_pct == (cents(100 * ratio) if row.c else None)


def test_decode_takes_one_json_object_only(spark):
    def packed(text):
        return base64.b64encode(text.encode()).decode()

    cases = {
        packed('{"a":1}'): "ok",
        packed(' {"a":1}\n'): "ok",
        packed('{"a":1,"a":2}'): "ok",
        packed('{"a":1} xyz'): "bad_json",
        packed('{"a":1}{"b":2}'): "bad_json",
        packed('{"a":1},{"b":2}'): "bad_json",
        packed("[1]"): "bad_json",
        packed('{"a":1}') + "\n": "bad_base64",
    }
    rows = [("market-price-events-0", i, None, value, RUN, 1) for i, value in enumerate(cases)]
    found = ingest.event_decode(spark.createDataFrame(rows, SCHEMAS["topic_records"]))
    assert [r.status for r in found.orderBy("msg_offset").collect()] == list(cases.values())


def test_pairs_with_late_attempts_only_still_appear(spark):
    good = '{"success": true, "lowest_price": "$1,234.56"}'
    quotes = spark.createDataFrame(
        [
            (RUN, "late", 3, 200, good),
            (RUN, "second", 0, 429, None),
            (RUN, "second", 1, 200, good),
            (RUN, "line end", 0, 200, '{"success": true, "lowest_price": "$1.00\\n"}'),
            (RUN, "more text", 0, 200, good + " x"),
        ],
        SCHEMAS["quote_responses"],
    )
    found = {r.item_id: (r.price_usd, r.attempt) for r in producer.quote_resolve(quotes).collect()}
    assert found == {"late": (None, None), "second": (1234.56, 1), "line end": (None, None), "more text": (None, None)}

    rate = '{"rates": [{"mid": 3.61}]}'
    calls = spark.createDataFrame(
        [(RUN, "USD", 3, "today", 200, rate), (RUN, "EUR", 0, "today", 404, None), (RUN, "EUR", 0, "last", 200, rate)],
        SCHEMAS["fx_responses"],
    )
    found = {r.currency: (r.rate, r.attempt, r.endpoint) for r in producer.fx_resolve(calls).collect()}
    assert found == {"USD": (None, None, None), "EUR": (3.61, 0, "last")}


def test_redeliveries_count_once_across_micro_batches(spark, tmp_path):
    root = f"{data_root()}/sf0.001"
    folder = split_into_files(spark, root, "topic_records")
    jobs.record_dedupe(spark, jobs._stream(spark, folder, "topic_records", 1), str(tmp_path))
    found = spark.read.parquet(f"{tmp_path}/records")
    keys = Tables(spark, root).topic_records.select("topic_partition", "msg_offset").distinct().count()
    assert found.select("micro_batch").distinct().count() > 1
    assert found.count() == keys
