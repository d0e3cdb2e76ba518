import pytest

from lotmark.session import BATCH_BYTES, SCAN_BYTES, SHUFFLE_BYTES, SHUFFLE_PARTS, configure, use_small_batches

SCAN = "spark.sql.files.maxPartitionBytes"
MERGED = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
DEALT = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def test_a_task_scans_a_bounded_part_of_a_file(spark):
    before = spark.conf.get(SCAN)
    try:
        spark.conf.set(SCAN, "128m")
        assert configure(spark).conf.get(SCAN) == str(SCAN_BYTES)
        spark.conf.set(SCAN, "1m")
        assert configure(spark).conf.get(SCAN) == "1m"
    finally:
        spark.conf.set(SCAN, before)


@pytest.mark.parametrize(("setting", "loose", "bounded", "tighter"), [
    (MERGED, "64m", SHUFFLE_BYTES, "1m"),
    (DEALT, "8", SHUFFLE_PARTS, "5000"),
])
def test_a_task_after_a_shuffle_reads_a_bounded_part(spark, setting, loose, bounded, tighter):
    before = spark.conf.get(setting)
    try:
        spark.conf.set(setting, loose)
        assert configure(spark).conf.get(setting) == str(bounded)
        spark.conf.set(setting, tighter)
        assert configure(spark).conf.get(setting) == tighter
    finally:
        spark.conf.set(setting, before)


def test_python_functions_get_a_bounded_part_at_once(spark):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(key)
    try:
        spark.conf.set(key, "64m")
        use_small_batches(spark)
        assert spark.conf.get(key) == str(BATCH_BYTES)
        spark.conf.set(key, "1m")
        use_small_batches(spark)
        assert spark.conf.get(key) == "1m"
    finally:
        spark.conf.set(key, before)
