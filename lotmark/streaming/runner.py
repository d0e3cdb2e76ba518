"""Micro-batch plumbing shared by the streaming jobs.

Every streaming job here is ``readStream`` -> ``foreachBatch`` with a
checkpoint.  Each micro-batch writes its outputs under
``.../micro_batch=<id>`` with overwrite, so a batch replayed after a failure
replaces its own output instead of adding to it, and a restart resumes from
the checkpointed offsets: nothing is lost or counted twice.

Tables that batches update by key, aggregates included, are ``KeyedTable``s:
exact, late rows included, and with no unbounded operator state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotmark.operators.ingest import first_deliveries
from lotmark.sources.tables import TOPIC_RECORDS
from lotmark.streaming.keyed_table import KeyedTable

BATCH_COL = "micro_batch"


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/{BATCH_COL}={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's output, replacing an earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def run_available(stream: DataFrame, checkpoint: str,
                  handle: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now in micro-batches, then stop."""
    q = (stream.writeStream.foreachBatch(handle)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


# Offsets that share one bucket of the ledger.
OFFSETS = 1 << 16
RECORD_KEY = ["topic_partition", "msg_offset"]


class FirstDeliveryLedger:
    """Keys already passed on, so redeliveries in later micro-batches are dropped.

    ``fresh(batch, id)`` returns each (topic_partition, msg_offset) of the
    batch once, its first delivery, unless an earlier micro-batch passed it
    already, and records the batch's keys.  Redeliveries may be late by any
    time.  Keys are stored in blocks of offsets, and only the blocks that the
    batch touches are read back: one old redelivery costs one old block.
    """

    def __init__(self, spark: SparkSession, path: str):
        block = F.xxhash64("topic_partition", F.floor(F.col("msg_offset") / OFFSETS))
        schema = T.StructType([TOPIC_RECORDS[name] for name in RECORD_KEY])
        self._keys = KeyedTable(spark, path, schema, block, lambda keys: keys)

    def fresh(self, batch: DataFrame, batch_id: int) -> DataFrame:
        blocks = self._keys.touched(batch)
        seen = self._keys.read(blocks, before=batch_id)
        first = first_deliveries(batch).join(seen, RECORD_KEY, "left_anti")
        self._keys.update(first.select(*RECORD_KEY), batch_id, blocks)
        return first
