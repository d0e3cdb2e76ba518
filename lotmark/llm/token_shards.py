"""Token shards: one id array per file with Elias-Fano document boundaries.

A shard file holds, in this order:

* the token ids of its documents, one after the other, as little-endian
  unsigned 16-bit integers (32-bit if the vocabulary needs them);
* the documents' first positions and the end, as an Elias-Fano sequence;
* the document ids, as an Elias-Fano sequence counted from the smallest;
* a footer of fixed size that says where the parts lie.

Positions cost about two bits more than the logarithm of the mean document
length, and any of them is found without unpacking the rest.

Shards follow ascending document id.  Null ids come first, equal ids in an
order that depends on their texts.  Null texts count as empty: such a document
holds only the end id.  An empty table gives no files and no rows.
"""

from __future__ import annotations

import itertools
import math
import os
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.llm.batches import slices, texts
from lotmark.llm.word_cache import from_file
from lotmark.session import new_work_dir

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
MAGIC = b"TOKSHRD1"
# Magic, bytes per id, documents, documents without id, ids, smallest document
# id, bytes of the boundaries, bytes of the document ids.
FOOTER = struct.Struct("<8sQQQQqQQ")
READ_IDS = 1 << 20


def footer(width: int, ids: list[int | None], tokens: int, first_id: int, bounds: bytes, named: bytes) -> bytes:
    """The last bytes of a shard file."""
    return FOOTER.pack(MAGIC, width, len(ids), ids.count(None), tokens, first_id, len(bounds), len(named))


class EliasFano:
    """A non-decreasing sequence of unsigned integers in near-minimal space.

    The low bits of each value are stored as they are.  The high parts are a
    bit vector in which the i-th set bit lies at ``high + i``; the position of
    every ``SAMPLE``-th set bit is kept, so ``select`` scans a short stretch.
    """

    SAMPLE = 256
    HEAD = struct.Struct("<QQQ")

    def __init__(self, stored: bytes):
        self.size, self.low_bits, low_bytes = self.HEAD.unpack_from(stored)
        samples = -(-self.size // self.SAMPLE)
        at = self.HEAD.size
        self._samples = np.frombuffer(stored, "<u8", samples, at)
        at += 8 * samples
        self._low = np.frombuffer(stored, np.uint8, low_bytes, at)
        self._high = np.frombuffer(stored, np.uint8, offset=at + low_bytes)

    @classmethod
    def encode(cls, values: np.ndarray) -> bytes:
        values = values.astype(np.uint64)
        n = len(values)
        low_bits = max(0, math.floor(math.log2(int(values[-1]) / n))) if n and values[-1] else 0
        low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (values >> np.uint64(low_bits)) + np.arange(n, dtype=np.uint64)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        low_packed = np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes()
        return b"".join(
            (
                cls.HEAD.pack(n, low_bits, len(low_packed)),
                ones[:: cls.SAMPLE].astype("<u8").tobytes(),
                low_packed,
                np.packbits(high, bitorder="little").tobytes(),
            )
        )

    def _range(self, start: int, stop: int) -> np.ndarray:
        """Values from ``start``, which is a multiple of SAMPLE, up to ``stop``."""
        first = int(self._samples[start // self.SAMPLE])
        after = -(-stop // self.SAMPLE)
        last = int(self._samples[after]) if after < len(self._samples) else 8 * len(self._high)
        bits = np.unpackbits(self._high[first // 8 : last // 8 + 1], bitorder="little")
        ones = np.flatnonzero(bits[first % 8 :])[: stop - start] + first
        high = (ones - np.arange(start, stop)).astype(np.uint64) << np.uint64(self.low_bits)
        a, b = start * self.low_bits, stop * self.low_bits
        low = np.unpackbits(self._low[a // 8 : b // 8 + 1], bitorder="little")[a % 8 :][: b - a]
        weights = np.uint64(1) << np.arange(self.low_bits, dtype=np.uint64)
        return high + low.reshape(stop - start, self.low_bits).astype(np.uint64) @ weights

    def select(self, i: int) -> int:
        """The value at position ``i``."""
        start = i - i % self.SAMPLE
        return int(self._range(start, i + 1)[-1])

    def values(self) -> np.ndarray:
        return self._range(0, self.size) if self.size else np.zeros(0, np.uint64)


class Shard:
    """Random access to one shard file."""

    def __init__(self, filesystem: FileSystem, path: str):
        self._file = filesystem.open_input_file(path)
        size = self._file.size()
        magic, self.width, self.documents, self.unnamed, self.tokens, self.first_id, a, b = FOOTER.unpack(
            self._file.read_at(FOOTER.size, size - FOOTER.size)
        )
        if magic != MAGIC:
            raise ValueError(f"{path} is not a token shard")
        self.bounds = EliasFano(self._file.read_at(a, size - FOOTER.size - b - a))
        self._ids = EliasFano(self._file.read_at(b, size - FOOTER.size - b))

    def document_ids(self) -> list[int | None]:
        named = self._ids.values().astype(np.int64) + self.first_id
        return [None] * self.unnamed + named.tolist()

    def read(self, start: int, stop: int) -> np.ndarray:
        """Token ids from position ``start`` up to ``stop``."""
        raw = self._file.read_at((stop - start) * self.width, start * self.width)
        return np.frombuffer(raw, f"<u{self.width}")

    def document(self, i: int) -> np.ndarray:
        """Token ids of the i-th document of the file."""
        return self.read(self.bounds.select(i), self.bounds.select(i + 1))

    def close(self) -> None:
        self._file.close()


def write_shards(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode all documents into shard files under ``folder``.

    Each task writes one file under a name of its own, and ``folder/manifest``
    lists the files of the attempts that succeeded, so a lost executor leaves
    at most files that nothing refers to.
    """
    target, root = FileSystem.from_uri(folder)
    target.create_dir(root, recursive=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = from_file(tokenizer)
        filesystem, root = FileSystem.from_uri(folder)
        name, out = f"{uuid.uuid4().hex}.tokens", None
        ids: list[int | None] = []
        lengths = [0]
        for batch in slices(batches, "text"):
            found = encoder.encode(texts(batch, "text"))
            end = np.array([end_id], found[0].dtype)
            out = out or filesystem.open_output_stream(f"{root}/{name}")
            out.write(np.concatenate([part for one in found for part in (one, end)]).tobytes())
            lengths += [len(one) + 1 for one in found]
            ids += batch.column("id").to_pylist()
        if out is None:
            return
        named = np.array([i for i in ids if i is not None], np.int64)
        first = int(named[0]) if len(named) else 0
        bounds, ids_part = EliasFano.encode(np.cumsum(lengths)), EliasFano.encode(named - first)
        total = sum(lengths)
        out.write(bounds + ids_part + footer(end.itemsize, ids, total, first, bounds, ids_part))
        out.close()
        yield pa.RecordBatch.from_pylist(
            [{"part": TaskContext.get().partitionId(), "file": name, "documents": len(ids), "tokens": total}]
        )

    (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
        .withColumn("tie", F.xxhash64("text"))
        .repartitionByRange("id", "tie")
        .sortWithinPartitions("id", "tie")
        .select("id", "text")
        .mapInArrow(write, "part long, file string, documents long, tokens long")
        .write.parquet(f"{folder}/manifest")
    )


def read_shards(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """Documents of written shards: id, ``start``, ``n_tokens`` and ``ids``.

    ``start`` counts the ids of all documents before this one in the whole
    data set; ``ids`` are little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(f"{folder}/manifest").orderBy("part").collect()
    starts = itertools.accumulate((f.tokens for f in files), initial=0)
    listed = spark.createDataFrame(
        [(f.file, start) for f, start in zip(files, starts, strict=False)], "file string, start long"
    )

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = FileSystem.from_uri(folder)
        for row in (row for batch in batches for row in batch.to_pylist()):
            shard = Shard(filesystem, f"{root}/{row['file']}")
            ids, bounds = shard.document_ids(), shard.bounds.values().astype(np.int64)
            i = 0
            while i < shard.documents:
                stop = max(i + 1, int(np.searchsorted(bounds, bounds[i] + READ_IDS)) - 1)
                cuts = bounds[i : stop + 1]
                raw = shard.read(cuts[0], cuts[-1]).astype("<u4").tobytes()
                at = 4 * (cuts - cuts[0])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(ids[i:stop], pa.int64()),
                        pa.array(cuts[:-1] + row["start"]),
                        pa.array(np.diff(cuts)),
                        pa.array([raw[a:b] for a, b in itertools.pairwise(at)], pa.binary()),
                    ],
                    ["id", "start", "n_tokens", "ids"],
                )
                i = stop
            shard.close()

    documents = listed.mapInArrow(read, "id long, start long, n_tokens long, ids binary")
    return documents.withColumnRenamed("id", id_col)


def run_token_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token shards, read them back and sum each one up."""
    folder = new_work_dir(spark, "token-shards")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder, tokenizer)
    return read_shards(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
