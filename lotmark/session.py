"""Session settings and the shared work folder.

Jobs that write tables or checkpoints put them under the folder the cluster
names in ``spark.checkpoint.dir`` (a shared file system on a real cluster).
The setting is required.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Session options every job relies on: UTC wall clock for dates and windows,
# adaptive execution for runtime partition coalescing and skew splitting.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # A JSON object may repeat a key; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


# Most bytes of a file that one task scans.  Histories repeat themselves, so
# their files unpack to many times their size, and a task that reduces rows
# before a shuffle may hold all it scans.
SCAN_BYTES = 8 << 20

# Most bytes of shuffled data that tasks are merged up to, and the parts a
# shuffle is dealt into before.  Shuffled rows unpack likewise, and a task
# that drops repeats holds all its distinct rows.
SHUFFLE_BYTES = 16 << 20
SHUFFLE_PARTS = 1000

# Most bytes of rows that a Python function gets at once.  Spark and the Python
# worker each hold a batch several times over.
BATCH_BYTES = 4 << 20


def at_most(spark: SparkSession, key: str, most: int) -> None:
    """Lower a size to ``most`` bytes; a smaller setting of the caller stays."""
    to_bytes = spark.sparkContext._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    if not 0 < to_bytes(spark.conf.get(key)) <= most:
        spark.conf.set(key, str(most))


def use_small_batches(spark: SparkSession) -> None:
    """Bound what Python functions over long texts get at once."""
    at_most(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime options the jobs depend on to an existing session."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    at_most(spark, "spark.sql.files.maxPartitionBytes", SCAN_BYTES)
    at_most(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SHUFFLE_BYTES)
    parts = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    dealt = spark.conf.get(parts, None) or spark.conf.get("spark.sql.shuffle.partitions")
    if int(dealt) < SHUFFLE_PARTS:  # a larger setting of the caller stays
        spark.conf.set(parts, str(SHUFFLE_PARTS))
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and stream checkpoints.

    Read from ``spark.checkpoint.dir`` (or the SparkContext checkpoint
    folder).  Raises when neither is set, so that nothing silently lands on
    a local disk of one machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "before running jobs that write tables or checkpoints"
        )
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder name under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/{job}-{uuid.uuid4().hex[:12]}"
