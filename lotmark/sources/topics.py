"""Topics of a message broker: reader options and nested delivery batches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotmark.sources.tables import TOPIC_RECORDS

DELIVERY = "records map<string, array<struct<offset: bigint, key: string, value: string>>>"


def subscription_options(servers: str, topics: Iterable[str], max_records: int | None = None) -> dict[str, str]:
    """Options of ``readStream.format("kafka")`` for records that arrive from now on.

    A restarted query goes on from its checkpoint, whatever the offset here.
    """
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": ",".join(topics),
        "startingOffsets": "latest",
    }
    if max_records:
        options["maxOffsetsPerTrigger"] = str(max_records)
    return options


def unnested(deliveries: DataFrame) -> DataFrame:
    """One row per record of nested delivery batches.

    ``records`` maps each topic partition to a list of structs, whose fields
    become columns.  Batches and lists without records give no rows; nothing
    is decoded, dropped or merged.
    """
    others = [name for name in deliveries.columns if name != "records"]
    lists = deliveries.select(*others, F.explode("records").alias("topic_partition", "list"))
    return lists.select("topic_partition", F.inline("list"), *others)


def delivery_records(deliveries: DataFrame) -> DataFrame:
    """Raw records of delivery batches as the broker hands them over.

    ``deliveries`` has ``batch_id``, ``received_at`` and ``delivery``, a JSON object
    whose field ``records`` maps each topic partition to a list of records.  Keys and
    values stay as delivered.
    """
    parsed = deliveries.select("batch_id", "received_at", F.from_json("delivery", DELIVERY)["records"].alias("records"))
    renamed = {"offset": "msg_offset", "key": "msg_key"}
    return unnested(parsed).withColumnsRenamed(renamed).select(*TOPIC_RECORDS.names)
