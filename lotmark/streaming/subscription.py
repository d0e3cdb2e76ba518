"""Subscriptions that begin at the latest offsets.

With a broker, ``sources.topics.subscription_options`` asks for the same.  For
records landed as files there is no broker to name the latest offsets, so they
are taken from the records received before the subscription began, and stored
with it.  A restart keeps them and goes on from the checkpoint.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.operators.producer import TOPIC_FIELDS
from lotmark.session import new_work_dir
from lotmark.sources.sinks import path_exists, write_table
from lotmark.sources.tables import SCHEMAS, read_table, stream_table
from lotmark.streaming.runner import BATCH_COL, FirstDeliveryLedger, run_available, write_batch

DEFAULT_START = dt.datetime(2026, 12, 15, tzinfo=dt.timezone.utc)


def of_topics(topics: Iterable[str]) -> Column:
    """Whether ``topic_partition`` is a partition of one of the topics: its name, a hyphen and digits."""
    names = "|".join(re.escape(topic) for topic in topics)
    return F.col("topic_partition").rlike(rf"\A({names})-[0-9]+\z")


def latest_offsets(records: DataFrame, start: dt.datetime, topics: Iterable[str] = TOPIC_FIELDS) -> DataFrame:
    """The greatest offset of each topic partition among records received before ``start``."""
    earlier = records.where(of_topics(topics) & (F.col("received_at") < F.lit(start)))
    return earlier.groupBy("topic_partition").agg(F.max("msg_offset").alias("latest"))


def subscribe(spark: SparkSession, stream: DataFrame, known: DataFrame, start: dt.datetime, out: str,
              topics: Iterable[str] = TOPIC_FIELDS) -> None:
    """Write each record above the latest offsets of ``known`` once, to ``out/records``.

    ``known`` holds what was landed when the subscription began; it is read at
    the first start only.  A partition without earlier records is read from
    its first one.  Redeliveries are dropped, however late they come.
    """
    marks = f"{out}/latest_offsets"
    if not path_exists(spark, f"{marks}/_SUCCESS"):
        write_table(latest_offsets(known, start, topics), marks)
    latest = spark.read.schema("topic_partition string, latest bigint").parquet(marks)
    ledger = FirstDeliveryLedger(spark, f"{out}/_ledger")

    def handle(batch: DataFrame, batch_id: int) -> None:
        placed = batch.where(of_topics(topics)).join(latest, "topic_partition", "left")
        new = placed.where(F.col("latest").isNull() | (F.col("msg_offset") > F.col("latest")))
        write_batch(ledger.fresh(new.select(*batch.columns), batch_id), f"{out}/records", batch_id)

    run_available(stream, f"{out}/_checkpoint", handle)


def run_event_subscribe(spark: SparkSession, root: str, start: dt.datetime = DEFAULT_START) -> DataFrame:
    """Records of the three event topics that are new since ``start``."""
    out = new_work_dir(spark, "subscription")
    name = "topic_records"
    subscribe(spark, stream_table(spark, root, name), read_table(spark, root, name), start, out)
    return spark.read.parquet(f"{out}/records").select(*SCHEMAS[name].names).drop(BATCH_COL)
