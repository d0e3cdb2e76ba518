"""Text quality by the votes of the most similar labelled documents.

A text's features are its pairs of neighbouring bytes, counted in ``PAIRS``
hashed classes, and how many of its words repeat the word before.  Latent-semantic analysis of a bounded sample of
labelled documents turns them into vectors of ``DIMENSIONS`` numbers.  The
sample's vectors go to every task, which computes the exact cosine of each of
its documents with all of them, one block of documents at a time; the nearest
``NEIGHBOURS`` vote with a weight that grows with their similarity.

The sample takes up to ``SAMPLE_PER_LABEL`` documents of either label, in the
order of a hash of their ids, so both labels have equal say.  Null texts count
as empty; an empty text has no features and scores the share of good documents
among the labelled empty ones, or 0 if there are none.  Labels other than 0 and
1 are left out.  If a label has no documents at all, every score is that of the
other one; without any labels it is 0.5.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.llm.batches import slices
from lotmark.llm.word_cache import give_up_tokenizers
from lotmark.session import use_small_batches

PAIRS = 1024
FEATURES = PAIRS + 1
DIMENSIONS = 48
NEIGHBOURS = 7
SAMPLE_PER_LABEL = 3000
SHARPNESS = 60.0
# Added to the number of words, so that one repeat in a short text tells little.
FEW_WORDS = 10
SLOT = (np.arange(1 << 16, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(54)).astype(np.uint16)


def features(texts: list[bytes]) -> np.ndarray:
    """The square roots of the share of each feature, one row per text."""
    found = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in enumerate(texts):
        symbols = np.frombuffer(b"\n" + text, np.uint8)
        pairs = symbols[:-1].astype(np.uint16) << 8 | symbols[1:]
        found[row, :PAIRS] = np.bincount(SLOT[pairs], minlength=PAIRS)
    found /= np.maximum(found.sum(axis=1, keepdims=True), 1)
    for row, text in enumerate(texts):
        words = text.split()
        found[row, PAIRS] = sum(map(operator.eq, words, words[1:])) / (len(words) + FEW_WORDS)
    return np.sqrt(found)


class Voters:
    """Latent vectors of labelled documents."""

    def __init__(self, known: np.ndarray, labels: np.ndarray):
        # Rare features tell more than common ones.
        self.weights = np.log((1 + len(known)) / (1 + (known > 0).sum(axis=0))).astype(np.float32) + 1
        weighed = known * self.weights
        _, axes = np.linalg.eigh(weighed.T @ weighed)
        self.axes = np.ascontiguousarray(axes[:, : -DIMENSIONS - 1 : -1], np.float32)
        self.vectors = self.place(known)
        self.labels = labels.astype(np.float32)
        empty = ~known.any(axis=1)
        self.empty = float(self.labels[empty].mean()) if empty.any() else 0.0

    def place(self, found: np.ndarray) -> np.ndarray:
        """Latent vectors of length one; zero for texts without features."""
        latent = (found * self.weights) @ self.axes
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, found: np.ndarray) -> np.ndarray:
        """The weighted share of good documents among each text's neighbours."""
        if not len(self.labels):
            return np.full(len(found), 0.5)
        empty = ~found.any(axis=1)
        likeness = self.place(found) @ self.vectors.T
        nearest = np.argpartition(-likeness, min(NEIGHBOURS, len(self.labels)) - 1, axis=1)[:, :NEIGHBOURS]
        close = np.take_along_axis(likeness, nearest, axis=1)
        votes = np.exp(SHARPNESS * (close - close.max(axis=1, keepdims=True)))
        found = (votes * self.labels[nearest]).sum(axis=1) / votes.sum(axis=1)
        return np.clip(np.where(empty, self.empty, found), 0, 1).astype(np.float64)


def held_out(id_col: str = "doc_id") -> Column:
    """Documents whose labels are never learnt from: a third, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> Voters:
    """Voters from the labelled documents that are not held out."""
    usable = labels.where(~held_out(id_col)).where("quality in (0, 1)").groupBy(id_col).agg(F.min("quality").alias("y"))
    order = F.xxhash64(id_col)
    chosen = [usable.where(F.col("y") == y).orderBy(order, id_col).limit(SAMPLE_PER_LABEL) for y in (0, 1)]
    sample = chosen[0].unionAll(chosen[1]).withColumnRenamed(id_col, "chosen")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = features([(text or "").encode() for text in batch.column("text").to_pylist()])
            raw = pa.array([row.tobytes() for row in found])
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("y"), raw], ["id", "y", "features"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    joined = texts.join(F.broadcast(sample), F.col("id") == F.col("chosen")).select(
        F.col("id").cast("string"), F.col("y").cast("int"), "text"
    )
    rows = sorted(joined.mapInArrow(run, "id string, y int, features binary").collect())
    known = np.frombuffer(b"".join(row.features for row in rows), np.float32).reshape(-1, FEATURES)
    return Voters(known, np.array([row.y for row in rows]))


def score_documents(docs: DataFrame, voters: Voters, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``score``, from 0 (poor) to 1 (good)."""
    use_small_batches(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(voters)
    columns = [name for name in docs.columns if name != "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        give_up_tokenizers()
        for batch in slices(batches, text_col, 1 << 20):
            found = features([(text or "").encode() for text in batch.column(text_col).to_pylist()])
            scores = np.concatenate([sent.value.scores(found[at : at + 512]) for at in range(0, len(found), 512)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*columns, "score"])

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*columns).schema)
    return docs.select(*columns).mapInArrow(run, f"{kinds}, score double")


def run_quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The quality score of each document, and whether its label was held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    voters = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_documents(docs, voters).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
