"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotmark.llm.stored import stored

# A graph of at most so many edges, about 16 MB, is solved by one task.
SMALL_GRAPH = 1_000_000


def _solved(edges: DataFrame) -> DataFrame:
    """Components of a small graph by union and find."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        above: dict[int, int] = {}

        def root(node: int) -> int:
            while (up := above.setdefault(node, node)) != node:
                above[node] = node = above[up]
            return node

        for batch in batches:
            for a, b in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist(), strict=True):
                a, b = root(a), root(b)
                above[max(a, b)] = min(a, b)
        if found := [(node, root(node)) for node in list(above)]:
            nodes, roots = zip(*found, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(nodes), pa.array(roots)], ["node", "component"])

    return edges.coalesce(1).mapInArrow(run, "node long, component long").where("node <> component")


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie every node's neighbours on one side to its smallest neighbour.

    ``edges`` hold ``a`` and ``b`` with ``a > b``.  With ``larger``, each node's
    larger neighbours move to the smallest of node and neighbours; otherwise the
    smaller ones and the node itself do.
    """
    both = edges.unionAll(edges.select("b", "a")) if larger else edges
    lowest = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    lowest = lowest.select("node", F.least("node", "low").alias("low"))
    if larger:
        moved = edges.join(lowest, F.col("b") == F.col("node")).select("a", F.col("low").alias("b"))
    else:
        tied = edges.join(lowest, F.col("a") == F.col("node"))
        moved = tied.select(F.col("b").alias("a"), F.col("low").alias("b")).unionAll(
            lowest.select(F.col("node").alias("a"), F.col("low").alias("b"))
        )
    return moved.where("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for all but the smallest.

    ``edges`` have two columns of node ids, in any order and with repeats.  Large
    and small star steps alternate until the edges no longer change; each round
    is written, so a lost executor costs one round at most.
    """
    a, b = edges.columns
    low, high = F.least(a, b), F.greatest(a, b)
    edges = stored(edges.select(high.alias("a"), low.alias("b")).where("a > b").distinct(), "edges")
    if edges.count() <= SMALL_GRAPH:
        return stored(_solved(edges), "components")
    before = None
    while True:
        state = edges.agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("a", "b")).alias("x")).first()
        if state == before:
            return edges.toDF("node", "component")
        before = state
        edges = stored(_star(_star(edges, True), False), "edges")
