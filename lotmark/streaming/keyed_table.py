"""Tables with one row per key that micro-batches update in place of rewriting.

A table is split into buckets of keys.  A micro-batch adds a small file to
each bucket that it has rows for, and leaves the others alone.  A bucket with
many such files gets them combined into one in the same step.  Reading a
bucket starts from its last combined file and adds the files after it::

    <table>/bucket=<number>/change=<batch>/    what one batch brought
    <table>/bucket=<number>/all=<batch>/       everything up to a batch

Combining must give the same result whatever the grouping of the rows, as the
latest row per key and sums or maxima per key do.  A batch that runs again
reads only earlier ones and replaces its own files, so it changes nothing.
Files that a combined one stands for are kept; ``outdated`` names them for
whoever cleans up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BUCKET, CHANGE, ALL = "bucket", "change", "all"
# Files that a bucket may have before they are combined.
MOST_CHANGES = 8


def hashed(*columns: str, buckets: int = 64) -> Column:
    """A fixed number of buckets, for keys that come in any order."""
    return F.pmod(F.xxhash64(*columns), F.lit(buckets))


class KeyedTable:
    """The table under ``path``; ``combine`` reduces rows to one per key and keeps their columns.

    ``bucket`` gives a whole number for a row's key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        bucket: Column,
        combine: Callable[[DataFrame], DataFrame],
        most_changes: int = MOST_CHANGES,
    ):
        self._spark, self._path, self._schema = spark, path, schema
        self._bucket, self._combine, self._most = bucket.cast("long"), combine, most_changes

    def _folders(self, path: str) -> list[str]:
        jvm = self._spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(path)
        files = folder.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration())
        return [f.getPath().getName() for f in files.listStatus(folder)] if files.exists(folder) else []

    def _steps(self, bucket: int, kind: str, before: int | None) -> list[int]:
        names = (name.split("=") for name in self._folders(f"{self._path}/{BUCKET}={bucket}") if "=" in name)
        steps = sorted(int(name[1]) for name in names if name[0] == kind)
        return [step for step in steps if before is None or step < before]

    def _changes(self, bucket: int, before: int | None) -> tuple[list[str], int]:
        """The folders that make up a bucket, and how many of them are changes."""
        whole = self._steps(bucket, ALL, before)[-1:]
        changes = [s for s in self._steps(bucket, CHANGE, before) if not whole or s > whole[0]]
        found = [f"{ALL}={s}" for s in whole] + [f"{CHANGE}={s}" for s in changes]
        return [f"{self._path}/{BUCKET}={bucket}/{name}" for name in found], len(changes)

    def buckets(self) -> list[int]:
        """All buckets that hold rows."""
        return sorted(int(n.split("=")[1]) for n in self._folders(self._path) if n.startswith(f"{BUCKET}="))

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` belong to."""
        return [row[0] for row in rows.select(self._bucket).distinct().collect()]

    def read(self, buckets: Iterable[int] | None = None, before: int | None = None) -> DataFrame:
        """One row per key, of some buckets only or as they were before a batch."""
        chosen = self.buckets() if buckets is None else buckets
        folders = [folder for bucket in chosen for folder in self._changes(bucket, before)[0]]
        if not folders:
            return self._spark.createDataFrame([], self._schema)
        return self._combine(self._spark.read.schema(self._schema).parquet(*folders))

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        placed = rows.select(*self._schema.names, self._bucket.alias(BUCKET), F.lit(batch_id).alias(kind))
        writer = placed.hint("rebalance", F.col(BUCKET)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BUCKET, kind).parquet(self._path)

    def update(self, rows: DataFrame, batch_id: int, touched: list[int] | None = None) -> list[int]:
        """Add the rows of a batch; returns the buckets that it touched, unless they are given."""
        touched = self.touched(rows) if touched is None else touched
        self._write(self._combine(rows), CHANGE, batch_id)
        full = [bucket for bucket in touched if self._changes(bucket, batch_id + 1)[1] > self._most]
        if full:
            self._write(self.read(full, before=batch_id + 1), ALL, batch_id)
        return touched

    def outdated(self) -> list[str]:
        """Folders that nothing reads any more once no batch before the last is run again."""
        found = []
        for bucket in self.buckets():
            folder = f"{self._path}/{BUCKET}={bucket}"
            whole = self._steps(bucket, ALL, None)
            changes = [s for s in self._steps(bucket, CHANGE, None) if whole and s <= whole[-1]]
            found += [f"{folder}/{ALL}={s}" for s in whole[:-1]] + [f"{folder}/{CHANGE}={s}" for s in changes]
        return found
