"""Messages published to several destinations at once, and only once per run.

Each topic has its own destination folder.  A run writes to all of them under
the name of its attempt and then adds one commit record, which names the
attempt.  Readers follow the commit records, so a run is seen in every
destination or in none, a failed attempt is never seen, and a run that is
already committed is not published again::

    <destination of a topic>/run=<run>/attempt=<id>/
    <commits>/<run>.json
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGE = "key string, value string"


class Outbox:
    """Publishes messages (``topic``, ``key``, ``value``) of the topics in ``destinations``."""

    def __init__(self, spark: SparkSession, destinations: Mapping[str, str], commits: str):
        self._spark, self._destinations, self._commits = spark, dict(destinations), commits
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(commits)
        self._files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _file(self, name: str):
        return self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self._commits}/{name}.json")

    def _folder(self, topic: str, run: str, attempt: str) -> str:
        return f"{self._destinations[topic]}/run={run}/attempt={attempt}"

    def committed(self, run: str) -> dict | None:
        """The commit record of a run: its attempt and what was noted with it."""
        path = self._file(run)
        if not self._files.exists(path):
            return None
        source = self._files.open(path)
        try:
            text = self._spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
        finally:
            source.close()
        return json.loads(text) if text else None

    def publish(self, messages: DataFrame, run: str, note: Mapping | None = None) -> dict:
        """Publish a run's messages unless it is committed; returns its commit record."""
        done = self.committed(run)
        if done:
            return done
        record = {"attempt": uuid.uuid4().hex[:12], "note": dict(note or {})}
        for topic in self._destinations:
            sent = messages.where(F.col("topic") == topic).select("key", "value")
            sent.write.parquet(self._folder(topic, run, record["attempt"]))
        # Without overwriting, so that of two attempts at a time one is committed.
        empty = self._files.exists(self._file(run)) and not self.committed(run)
        try:
            target = self._files.create(self._file(run), bool(empty))
        except Exception:
            done = self.committed(run)
            if done:
                return done
            raise
        target.write(bytearray(json.dumps(record).encode()))
        target.close()
        return record

    def runs(self) -> list[str]:
        """Committed runs by name."""
        folder = self._file("x").getParent()
        names = [f.getPath().getName() for f in self._files.listStatus(folder)] if self._files.exists(folder) else []
        return sorted(run for run in (n.removesuffix(".json") for n in names if n.endswith(".json")) if self.committed(run))

    def read(self, *runs: str) -> DataFrame:
        """``topic``, ``key`` and ``value`` of the committed messages, of all runs or the given ones."""
        attempts = {run: done["attempt"] for run in runs or self.runs() if (done := self.committed(run))}
        found = self._spark.createDataFrame([], f"topic string, {MESSAGE}")
        for topic in self._destinations if attempts else ():
            folders = [self._folder(topic, run, attempt) for run, attempt in attempts.items()]
            messages = self._spark.read.schema(MESSAGE).parquet(*folders)
            found = found.unionAll(messages.select(F.lit(topic).alias("topic"), "key", "value"))
        return found
