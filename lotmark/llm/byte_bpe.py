"""Byte-level BPE encoding and decoding with a model made from a rank file.

A rank file (base64 token and rank on each line) becomes a sentencepiece BPE
model without any training: every token turns into a piece whose characters
stand for its bytes, scored by its negative rank, so that the best-scored merge
is the lowest-ranked one.  Normalisation is the identity.  Texts are split by
the pre-token pattern, and every pre-token is encoded separately; decoding maps
ids back to bytes.

Null texts count as empty and give no ids.  Extra columns are left out of the
result; repeated rows give repeated results.
"""

from __future__ import annotations

import base64
import os
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from lotmark.llm.batches import slices, texts
from lotmark.llm.word_cache import WordCache, kept

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PRE_TOKENS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Byte b is written as the character U+0100 + b, none of which is a space.
BYTE_CHARS = {b: 0x100 + b for b in range(256)}


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol buffer field: bytes, a small integer or a 32-bit float."""
    if isinstance(value, float):
        return bytes([number << 3 | 5]) + struct.pack("<f", value)
    kind, n = (0, value) if isinstance(value, int) else (2, len(value))
    out = [number << 3 | kind]
    while n > 0x7F:
        out.append(n & 0x7F | 0x80)
        n >>= 7
    return bytes([*out, n]) + (value if kind else b"")


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file in order of their ranks, which count from 0."""
    with open(path, "rb") as lines:
        ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in map(bytes.split, lines))
    return [token for _, token in ranked]


def piece_text(token: bytes) -> str:
    return token.decode("latin-1").translate(BYTE_CHARS)


def model_proto(tokens: list[bytes]) -> bytes:
    """The serialised sentencepiece model; one unknown piece follows the tokens."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [
        _field(1, _field(1, piece_text(token).encode()) + _field(2, -float(rank)) + _field(3, normal))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(2, _field(3, bpe))
    plain = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + trainer + _field(3, plain)


class ByteBpe:
    """Encoder and decoder of one rank file."""

    def __init__(self, path: str):
        import sentencepiece

        tokens = read_ranks(path)
        self._whole = {token: rank for rank, token in enumerate(tokens)}
        self._model = sentencepiece.SentencePieceProcessor(model_proto=model_proto(tokens))
        self._split = regex.compile(PRE_TOKENS).findall
        self._cache = WordCache(self._encode_words, np.int32, marks=True)
        self._bytes = np.frombuffer(b"".join(tokens), np.uint8)
        self._ends = np.cumsum([len(token) for token in tokens])
        self._lengths = np.diff(self._ends, prepend=0)

    def _encode_words(self, words: list[str]) -> list[list[int]]:
        parts = [[part.encode("utf-8") for part in self._split(word)] for word in words]
        merged = list({part for split in parts for part in split if part not in self._whole})
        ids = self._model.encode([piece_text(part) for part in merged], num_threads=1) if merged else []
        known = dict(zip(merged, ids, strict=True))
        return [
            [i for part in split for i in (known[part] if part in known else (self._whole[part],))]
            for split in parts
        ]

    def encode(self, values: list[str]) -> list[np.ndarray]:
        return self._cache.encode(values)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of all ids, gathered from the concatenated vocabulary."""
        lengths = self._lengths[ids]
        ends = np.cumsum(lengths)
        shift = np.repeat(self._ends[ids] - ends, lengths)
        return self._bytes[np.arange(len(shift)) + shift].tobytes()


@kept
def load(path: str) -> ByteBpe:
    """The coder of a rank file, kept for a worker's later tasks."""
    return ByteBpe(path)


def encode(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``token_ids`` (array of int) of every text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(ranks)
        for batch in slices(batches, "text"):
            found = coder.encode(texts(batch, "text"))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(ends, np.concatenate(found))
            yield pa.RecordBatch.from_arrays([batch.column("id"), ids], ["id", "token_ids"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, token_ids array<int>").withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, ranks: str) -> DataFrame:
    """All columns of ``tokens`` and ``decoded``, the bytes behind ``token_ids``."""
    columns = tokens.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load(ranks)
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                lists = part.column("token_ids")
                ends = np.asarray(lists.offsets) - lists.offsets[0].as_py()
                ids = np.asarray(lists.flatten())
                plain = [coder.decode(ids[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(plain, pa.binary())], [*columns, "decoded"]
                )

    return tokens.mapInArrow(run, StructType([*tokens.schema.fields, StructField("decoded", BinaryType())]))


def run_byte_bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes of each document."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return decode(encode(docs, ranks), ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
