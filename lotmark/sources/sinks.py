"""Table sinks: overwrite, append, versioned swap.

Writes go through Spark's file commit protocol, so a failed or retried task
never leaves partial files in the table.  Paths come from the caller; the
library only removes folders it created itself in the same run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from lotmark.session import new_work_dir


def write_table(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet at ``path``."""
    df.write.mode(mode).parquet(path)


def read_back(spark: SparkSession, path: str, like: DataFrame | None = None) -> DataFrame:
    """Read a written table, with the schema of ``like`` when given."""
    reader = spark.read
    if like is not None:
        reader = reader.schema(like.schema)
    return reader.parquet(path)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it from there."""
    path = new_work_dir(df.sparkSession, name)
    write_table(df, path, mode="errorifexists")
    return read_back(df.sparkSession, path, like=df)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath, _ = _fs(spark, path)
    return bool(fs.exists(hpath))


def swap_in(spark: SparkSession, df: DataFrame, path: str) -> str | None:
    """Write ``df`` next to ``path`` and rename it into place.

    The new table is fully written before the swap.  The previous table is
    kept beside it under a ``.replaced-<id>`` name (returned), never deleted.
    A directory rename is atomic on HDFS-like file systems.
    """
    tag = uuid.uuid4().hex[:12]
    staging = f"{path.rstrip('/')}.staging-{tag}"
    df.write.mode("errorifexists").parquet(staging)
    fs, target, jvm = _fs(spark, path)
    staged = jvm.org.apache.hadoop.fs.Path(staging)
    previous = None
    if fs.exists(target):
        previous = f"{path.rstrip('/')}.replaced-{tag}"
        if not fs.rename(target, jvm.org.apache.hadoop.fs.Path(previous)):
            raise RuntimeError(f"could not move {path} aside")
    if not fs.rename(staged, target):
        raise RuntimeError(f"could not move {staging} into {path}")
    return previous
