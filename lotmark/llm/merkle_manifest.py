"""A manifest of a dataset as one hash tree, with a proof for every row.

Each row becomes a leaf.  Within a group (a source, say) leaves ascend by id;
while several nodes remain, every three neighbours become the hash of their
concatenated hex digests.  The groups' top nodes, in group order, are joined in
the same way to the root.  A proof lists, from the leaf up, the digests hashed
together at each level, with ``-`` in the row's own place: replacing it by the
digest below and hashing gives the next one.

The leaves are dealt into aligned blocks, and a block computes its own subtree.
Then blocks exchange their top nodes in rounds: in round r, a block meets its
counterparts in the two neighbouring groups of 3^r blocks, and hashes their
common ancestor itself.  After the last round every block knows its whole way
to the top.  Only ids and digests are shuffled, and a group of any size is
spread over its blocks.

Null groups come first and are a group of their own.  Null ids come first in
their group; rows that share an id are ordered by digest, so repeated rows get
neighbouring leaves.  An empty table gives no rows.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from lotmark.llm.stored import stored

FANOUT = 3
# Levels that one block of 3^6 leaves computes by itself.
BLOCK_LEVELS = 6
OWN = "-"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row: each value as its UTF-8 length, ``:`` and text, or ``-`` if null."""
    values = [column.cast("string") for column in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def proven_root(leaf: Column, proof: Column) -> Column:
    """The root that ``leaf`` and the siblings in ``proof`` give."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(OWN), node), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all siblings of a proof, from the leaf up and from left to right."""
    return F.sha2(F.replace(F.array_join(proof, ""), F.lit(OWN), F.lit("")), 256)


def _placed(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``tree``, a number that ascends with ``group``, ``place`` in it from 0 and its ``size``.

    Rows are sorted by range, so that a row's place is its place in its
    partition plus the rows of its group in earlier partitions.
    """
    keys = ["group", *order]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered-leaves")
    part = F.shiftright("at", 33)
    runs = ranged.groupBy("group", part.alias("part")).agg(F.min("at").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(
        F.col("group").alias("same"),
        "part",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
        F.min("first").over(whole).alias("tree"),
        F.sum("n").over(whole).alias("size"),
    )
    found = ranged.join(runs, (part == F.col("part")) & F.col("group").eqNullSafe(F.col("same")))
    return found.withColumn("place", F.col("at") + F.col("shift")).drop("group", "same", "part", "shift", "at")


def _levels(leaves: pa.Table, height: int) -> list[list[str]]:
    """The nodes of a block, level by level; the only block of a tree stops at the tree's top."""
    alone = leaves.column("members")[0].as_py() == 1
    nodes = leaves.column("leaf").to_pylist()
    levels = [nodes]
    while len(nodes) > 1 if alone else len(levels) <= height:
        runs = ("".join(nodes[i : i + FANOUT]) for i in range(0, len(nodes), FANOUT))
        nodes = [hashlib.sha256(run.encode()).hexdigest() for run in runs]
        levels.append(nodes)
    return levels


def _steps(levels: list[list[str]], place: int) -> list[str]:
    """The proof of the leaf at ``place``, up to the top of its block."""
    steps = []
    for nodes in levels[:-1]:
        start = place - place % FANOUT
        run = nodes[start : start + FANOUT]
        run[place - start] = OWN
        steps.append("".join(run))
        place //= FANOUT
    return steps


def _exchanged(nodes: DataFrame, most: int) -> DataFrame:
    """Turn each member's ``node`` into its tree's top, and add the ``proof`` up to it.

    ``nodes`` holds ``tree``, ``member`` (from 0 in each tree), ``members`` and
    ``node``; no tree has more than ``most`` members.
    """
    nodes = nodes.withColumn("proof", F.array().cast("array<string>"))
    span = 1
    while span < most:
        group = F.floor(F.col("member") / span)
        place = F.col("member") % span
        last = F.floor((F.col("members") - 1) / span)
        going = F.col("members") > span
        # The last group of a tree may be incomplete; its members then also
        # stand in for the missing ones.
        held = F.when(going & (group == last), F.col("members") - last * span).otherwise(span)
        sent = nodes.select(
            "*",
            group.alias("group"),
            place.alias("own_slot"),
            F.explode(F.sequence(place, F.lit(span - 1).cast("long"), held.cast("long"))).alias("slot"),
        )
        meeting = Window.partitionBy("tree", F.floor(F.col("group") / FANOUT), "slot")
        peers = F.array_sort(F.collect_list(F.struct("group", "node")).over(meeting))
        met = sent.withColumn("peers", peers).where("slot = own_slot")
        step = F.array_join(
            F.transform("peers", lambda p: F.when(p["group"] == F.col("group"), F.lit(OWN)).otherwise(p["node"])), ""
        )
        nodes = met.select(
            "tree",
            "member",
            "members",
            F.when(going, F.sha2(F.array_join("peers.node", ""), 256)).otherwise(F.col("node")).alias("node"),
            F.when(going, F.array_append("proof", step)).otherwise(F.col("proof")).alias("proof"),
        )
        span *= FANOUT
    return nodes


def _most(nodes: DataFrame) -> int:
    """Members of the largest tree."""
    return nodes.agg(F.max("members")).first()[0] or 0


def with_proofs(
    leaves: DataFrame,
    group_col: str = "source",
    id_col: str = "doc_id",
    leaf_col: str = "leaf",
    height: int = BLOCK_LEVELS,
) -> DataFrame:
    """All columns of ``leaves`` with ``subroot``, ``root`` and ``proof`` (array of string).

    Existing columns of these names are replaced.  ``height`` is the number of
    levels that a block computes by itself; it does not change the result.
    """

    def top(leaves: pa.Table) -> pa.Table:
        """The top node of a block."""
        node = _levels(leaves.sort_by("place"), height)[-1]
        return leaves.slice(0, 1).select(["tree", "member", "members"]).append_column("node", pa.array(node))

    def proofs(leaves: pa.Table, ways: pa.Table) -> pa.Table:
        """The rows of a block with their way to its top and on to the root."""
        leaves, way, n = leaves.sort_by("place"), ways.to_pylist()[0], leaves.num_rows
        levels = _levels(leaves, height)
        steps = [_steps(levels, place) + way["proof"] for place in range(n)]
        return pa.table(
            {
                "row": leaves.column("row"),
                "subroot": pa.repeat(pa.scalar(way["subroot"]), n),
                "root": pa.repeat(pa.scalar(way["root"]), n),
                "proof": pa.array(steps, pa.list_(pa.string())),
            }
        )

    columns = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    rows = leaves.select(
        F.struct(*columns).alias("row"),
        F.col(group_col).alias("group"),
        F.col(id_col).alias("id"),
        F.col(leaf_col).alias("leaf"),
    )
    held = FANOUT**height
    placed = _placed(rows, ["id", "leaf"]).select(
        "row",
        "leaf",
        "tree",
        "place",
        F.floor(F.col("place") / held).alias("member"),
        (F.floor((F.col("size") - 1) / held) + 1).alias("members"),
    )
    blocks = placed.drop("row").groupBy("tree", "member")
    blocks = stored(blocks.applyInArrow(top, "tree long, member long, members long, node string"), "block-tops")
    blocks = stored(_exchanged(blocks, _most(blocks)), "block-proofs")

    tops = blocks.where("member = 0").select(F.lit(0).alias("group"), F.col("tree").alias("below"), "node")
    tops = _placed(tops, ["below"]).withColumnsRenamed({"place": "member", "size": "members"})
    onward = _exchanged(tops, _most(tops)).select("member", F.col("node").alias("root"), F.col("proof").alias("onward"))
    onward = tops.select("below", "member").join(onward, "member").drop("member")
    ways = blocks.join(onward, F.col("tree") == F.col("below")).select(
        "tree",
        "member",
        F.col("node").alias("subroot"),
        "root",
        F.concat("proof", "onward").alias("proof"),
    )
    result = StructType(
        [
            placed.schema["row"],
            StructField("subroot", StringType()),
            StructField("root", StringType()),
            StructField("proof", ArrayType(StringType())),
        ]
    )
    ways = ways.groupBy("tree", "member")
    proved = placed.groupBy("tree", "member").cogroup(ways).applyInArrow(proofs, result)
    return proved.select("row.*", "subroot", "root", "proof")


def audited(leaves: DataFrame, received_col: str = "received", **options: str | int) -> DataFrame:
    """Hold a received copy of the rows, given by its digests, against the manifest.

    All columns of ``leaves`` and of ``with_proofs``, which takes ``options``,
    with ``folded_root``, the root that the received digest gives, and
    ``verified``: whether that is the manifest's root.
    """
    proved = with_proofs(leaves, **options)
    folded = proved.withColumn("folded_root", proven_root(F.col(received_col), F.col("proof")))
    return folded.withColumn("verified", F.col("folded_root").eqNullSafe(F.col("root")))


def run_manifest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The manifest of ``documents``: leaf, top of its source, root and proof of each one."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    leaf = row_digest(*(F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")))
    return with_proofs(docs.select("doc_id", "source", leaf.alias("leaf"))).drop("source")
