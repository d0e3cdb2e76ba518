"""Explicit schemas and readers for every input table.

Every table is read with a declared schema (no inference), so a scan never
samples files and a projection prunes to the columns a plan needs.  Parquet
reads back as nullable; required columns are enforced by the operators that
need them, not by the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotmark.session import configure

INVENTORY = T.StructType([
    T.StructField("asset_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("buy_date", T.StringType()),
    T.StructField("buy_price", T.DecimalType(38, 9)),
    T.StructField("buy_currency", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("purchase_channel", T.StringType()),
    T.StructField("updated_at", T.StringType()),
    T.StructField("listing_url", T.StringType()),
])

INVENTORY_UPDATES = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("asset_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("buy_date", T.StringType()),
    T.StructField("buy_price", T.DecimalType(38, 9)),
    T.StructField("buy_currency", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("purchase_channel", T.StringType()),
    T.StructField("submitted_at", T.TimestampType()),
])

ASSETS_HISTORY = T.StructType([
    T.StructField("asset_id", T.StringType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("buy_date", T.DateType()),
    T.StructField("buy_price", T.DoubleType()),
    T.StructField("buy_currency", T.StringType()),
    T.StructField("quantity", T.LongType()),
    T.StructField("category", T.StringType()),
    T.StructField("purchase_channel", T.StringType()),
    T.StructField("last_updated", T.TimestampType()),
])

PRICES_HISTORY = T.StructType([
    T.StructField("item_id", T.StringType()),
    T.StructField("price_usd", T.DoubleType()),
    T.StructField("timestamp", T.TimestampType()),
])

EXCHANGE_RATES = T.StructType([
    T.StructField("from_currency", T.StringType()),
    T.StructField("to_currency", T.StringType()),
    T.StructField("rate", T.DoubleType()),
    T.StructField("source", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
])

PUBLISHED_RATES = T.StructType([
    T.StructField("currency", T.StringType()),
    T.StructField("effective_date", T.DateType()),
    T.StructField("mid", T.DoubleType()),
    T.StructField("published_at", T.TimestampType()),
])

FX_RESPONSES = T.StructType([
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("currency", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("endpoint", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

QUOTE_RESPONSES = T.StructType([
    T.StructField("run_ts", T.TimestampType()),
    T.StructField("item_id", T.StringType()),
    T.StructField("attempt", T.IntegerType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

RUN_METRICS = T.StructType([
    T.StructField("job", T.StringType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("errors", T.IntegerType()),
    T.StructField("duration_ms", T.LongType()),
])

TOPIC_RECORDS = T.StructType([
    T.StructField("topic_partition", T.StringType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("batch_id", T.LongType()),
])

SCHEMAS: dict[str, T.StructType] = {
    "inventory": INVENTORY,
    "inventory_updates": INVENTORY_UPDATES,
    "assets_history": ASSETS_HISTORY,
    "prices_history": PRICES_HISTORY,
    "exchange_rates": EXCHANGE_RATES,
    "published_rates": PUBLISHED_RATES,
    "fx_responses": FX_RESPONSES,
    "quote_responses": QUOTE_RESPONSES,
    "run_metrics": RUN_METRICS,
    "topic_records": TOPIC_RECORDS,
}

# Time column of each history table, used by as-of cuts and freshness checks.
HISTORY_TIME_COLUMN = {
    "assets_history": "last_updated",
    "prices_history": "timestamp",
    "exchange_rates": "timestamp",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a table folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table of a table folder with its declared schema.

    Days and ISO times are UTC, so the session is set to it.
    """
    return configure(spark).read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def stream_table(spark: SparkSession, root: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream with its declared schema.

    New files dropped into the table's folder arrive as new micro-batches.
    """
    reader = configure(spark).readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(root, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        # A table stored as one file: the file source watches a pattern matching it.
        path = path + "*"
    return reader.parquet(path)


class Tables:
    """Lazy accessor for the tables of one folder: ``Tables(spark, root).prices_history``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
