"""Secrets in texts: candidates by their spelling, keys and tokens by their structure.

Three kinds are found by pattern alone: assignments to password-like names,
access key ids and long hexadecimal runs.  Two more are decoded first and
reported only when what they hold has the right structure: private keys (nested
DER values whose lengths fit exactly, or the fields of an OpenSSH key) in
base64 or hexadecimal digits, and signed tokens whose header names an algorithm.

Texts are scanned whole; null counts as empty and has no secrets.  Positions
count characters, the end excluded.  Repeated rows give repeated results, an
empty table none; columns other than the id and the text are left out.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotmark.llm.batches import slices, texts

# Kinds in the order in which they are listed for equal starts.
PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "private_key", "signed_token")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ASSIGN_LEAST = 6
# Every word that ASSIGN can start with holds one of these.
ASSIGN_STEMS = ("passw", "secret", "token", "apikey", "api_key")
# Whatever the other patterns find lies inside one such run.
LONG_RUN = re.compile(r"(?<![A-Za-z0-9+/_.=-])[A-Za-z0-9+/_.=-]{20,}")
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

HEX_BYTES = re.compile(r"(?<![0-9A-Fa-f])(?:[0-9A-Fa-f]{2}){24,}(?![0-9A-Fa-f])")
BASE64_LINES = re.compile(r"(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{20,}(?:\r?\n[A-Za-z0-9+/]+)*")
SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(e[A-Za-z0-9_-]{9,})\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")

SEQUENCE, INTEGER, OCTETS, OBJECT_ID = 0x30, 0x02, 0x04, 0x06
OPENSSH = b"openssh-key-v1\0"
Span = tuple[int, int, str]


def der_end(data: bytes, start: int) -> tuple[int, int] | None:
    """Where the contents of the DER value at ``start`` begin and end, if it has a definite length."""
    if start + 2 > len(data):
        return None
    length, begin = data[start + 1], start + 2
    if length > 0x80:
        begin += length - 0x80
        length = int.from_bytes(data[start + 2 : begin], "big")
    elif length == 0x80:
        return None
    return begin, begin + length


def der_tags(data: bytes, start: int, end: int) -> list[int]:
    """Tags of the values between ``start`` and ``end``; none unless they fill it exactly."""
    tags = []
    while start < end:
        found = der_end(data, start)
        if not found or found[1] > end:
            return []
        tags.append(data[start])
        start = found[1]
    return tags


def der_key(data: bytes) -> int:
    """Length of the DER private key that ``data`` begins with, else 0."""
    found = der_end(data, 0) if data[:1] == bytes([SEQUENCE]) else None
    if not found or found[1] > len(data):
        return 0
    begin, end = found
    tags = der_tags(data, begin, end)
    if tags[:3] == [INTEGER, SEQUENCE, OCTETS]:  # any algorithm, named by its object id
        algorithm = der_end(data, der_end(data, begin)[1])
        named = der_tags(data, *algorithm)[:1] == [OBJECT_ID]
        return end if named else 0
    elliptic = tags[:2] == [INTEGER, OCTETS] and set(tags[2:]) <= {0xA0, 0xA1}
    plain = set(tags) == {INTEGER} and len(tags) in (6, 9)  # DSA or RSA numbers
    return end if elliptic or plain else 0


def openssh_key(data: bytes) -> int:
    """Length of the OpenSSH private key that ``data`` begins with, else 0."""
    if not data.startswith(OPENSSH):
        return 0
    at = len(OPENSSH)
    for field in ("cipher", "derivation", "options", "count", "public", "private"):
        value = int.from_bytes(data[at : at + 4], "big")
        at += 4 if field == "count" else 4 + value
        if at > len(data) or field == "count" and value != 1:
            return 0
    return at


def private_key(data: bytes) -> int:
    """Length of the private key that ``data`` begins with, else 0."""
    return der_key(data) or openssh_key(data)


def _decoded(digits: str) -> bytes:
    """The bytes of base64 digits; what does not fill a byte is left out."""
    whole = digits[: len(digits) - (len(digits) % 4 == 1)]
    return base64.b64decode(whole + "=" * (-len(whole) % 4))


def _base64_keys(text: str) -> Iterator[Span]:
    for block in BASE64_LINES.finditer(text):
        start = block.start()
        head = _decoded(text[start : start + 20])
        if head[0] != SEQUENCE and not head.startswith(OPENSSH[:15]):
            continue
        places = [start + i for i, c in enumerate(block[0]) if c not in "\r\n"]
        size = private_key(_decoded(re.sub(r"[\r\n]", "", block[0])))
        if size:
            end = places[-(-size * 8 // 6) - 1] + 1
            after = text[end : end + 2]
            yield start, end + len(after) - len(after.lstrip("=")), "private_key"


def _hex_keys(text: str) -> Iterator[Span]:
    for found in HEX_BYTES.finditer(text):
        if found[0].startswith(("30", "6f70656e", "6F70656E")):
            size = private_key(bytes.fromhex(found[0]))
            if size:
                yield found.start(), found.start() + 2 * size, "private_key"


def _signed_tokens(text: str) -> Iterator[Span]:
    for found in SIGNED.finditer(text):
        try:
            header = json.loads(base64.urlsafe_b64decode(found[1] + "=" * (-len(found[1]) % 4)))
        except (binascii.Error, ValueError, RecursionError):
            continue
        if isinstance(header, dict) and isinstance(header.get("alg"), str):
            yield found.start(), found.end(), "signed_token"


def spans(text: str) -> list[Span]:
    """(start, end, kind) of all secrets, by start, then kind in the order of ``KINDS``."""
    found: list[Span] = []
    lowered = text.lower()
    if any(stem in lowered for stem in ASSIGN_STEMS):
        found += [(*m.span(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LEAST]
    runs = [m.span() for m in LONG_RUN.finditer(text)]
    for start, end in runs:
        found += [(*m.span(), "access") for m in ACCESS.finditer(text, start, end)]
        found += [(*m.span(), "hex") for m in HEX.finditer(text, start, end)]
    if runs:
        found += [*_base64_keys(text), *_hex_keys(text), *_signed_tokens(text)]
    return sorted(found, key=lambda span: (span[0], KINDS.index(span[2]), span[1]))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``secrets``, an array of (start, end, kind), of every text."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.name for field in span]
        for batch in slices(batches, "text"):
            found = [[dict(zip(names, s, strict=True)) for s in spans(text)] for text in texts(batch, "text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(found, pa.list_(span))], ["id", "secrets"]
            )

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = rows.mapInArrow(run, f"id {kind}, secrets array<struct<start: long, end: long, kind: string>>")
    return found.withColumnRenamed("id", id_col)


def of_kinds(*kinds: str) -> Column:
    """The secrets of these kinds."""
    return F.filter("secrets", lambda s: s["kind"].isin(*kinds))


def span_text(secrets: Column) -> Column:
    """Secrets as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_secret_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of each document: how many of each pattern, a digest of these, and all as text."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS),
        F.sha2(span_text(of_kinds(*PATTERN_KINDS)), 256).alias("base_sha256"),
        span_text(F.col("secrets")).alias("spans"),
    )
