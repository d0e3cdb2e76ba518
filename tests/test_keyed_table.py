"""Tables that micro-batches update by key, on made-up rows."""

import random
from pathlib import Path

from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from lotmark.operators.latest import latest_per_key
from lotmark.streaming.keyed_table import KeyedTable, hashed

SCHEMA = StructType([StructField("k", IntegerType()), StructField("v", IntegerType())])


def totals(rows):
    return rows.groupBy("k").agg(F.sum("v").cast("int").alias("v"))


def newest(rows):
    return latest_per_key(rows, ["k"], [F.col("v").desc()])


def table(spark, path, combine=totals, bucket=None, most=2):
    tens = F.floor(F.col("k") / 10)
    return KeyedTable(spark, str(path), SCHEMA, tens if bucket is None else bucket, combine, most)


def files(path):
    return {f: f.stat().st_mtime_ns for f in Path(path).rglob("*.parquet")}


def content(stored, **options):
    return {r.k: r.v for r in stored.read(**options).collect()}


def test_batches_add_up_whatever_their_split(spark, tmp_path):
    draw = random.Random(1)
    rows = [(draw.randrange(60), draw.randrange(9)) for _ in range(900)]
    for name, combine, fold in (("sum", totals, sum), ("newest", newest, max)):
        stored = table(spark, tmp_path / name, combine, hashed("k", buckets=4))
        for batch in range(9):
            stored.update(spark.createDataFrame(rows[batch * 100 : batch * 100 + 100], SCHEMA), batch)
        expected = {k: fold(v for key, v in rows if key == k) for k, _ in rows}
        assert content(stored) == expected
        assert len(stored.buckets()) == 4 and stored.outdated()


def test_a_late_batch_leaves_other_buckets_alone(spark, tmp_path):
    stored = table(spark, tmp_path)
    for batch in range(5):
        stored.update(spark.createDataFrame([(k, 1) for k in range(50)], SCHEMA), batch)
    before = files(tmp_path)
    assert stored.update(spark.createDataFrame([(3, 5), (4, 5)], SCHEMA), 5) == [0]
    added = files(tmp_path).items() - before.items()
    assert {f.parent.parent.name for f, _ in added} == {"bucket=0"}
    assert before.items() <= files(tmp_path).items()
    assert content(stored, buckets=[0]) == {k: 10 if k in (3, 4) else 5 for k in range(10)}
    assert content(stored, buckets=[0], before=5) == {k: 5 for k in range(10)}


def test_a_batch_that_runs_again_changes_nothing(spark, tmp_path):
    stored = table(spark, tmp_path)
    for batch in (0, 1, 2, 2, 3, 4, 5, 5):
        stored.update(spark.createDataFrame([(1, 10**batch), (30 + batch, 1)], SCHEMA), batch)
    assert content(stored) == {1: 111111, **{30 + batch: 1 for batch in range(6)}}


def test_empty_tables_and_batches(spark, tmp_path):
    stored = table(spark, tmp_path / "none")
    assert content(stored) == {} and stored.buckets() == []
    stored.update(spark.createDataFrame([], SCHEMA), 0)
    assert content(stored) == {}
