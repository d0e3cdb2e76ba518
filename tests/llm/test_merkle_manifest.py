"""The hash tree against one built level by level in plain Python."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lotmark.llm import merkle_manifest

# `root`, `row` and `tree` are names that the operator uses itself.
SCHEMA = "doc_id long, source string, text string, root long, row long, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels(nodes):
    found = [nodes]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i : i + 3]) for i in range(0, len(found[-1]), 3)])
    return found


def siblings(tree, place):
    for nodes in tree[:-1]:
        start = place // 3 * 3
        yield nodes[start:place], nodes[place + 1 : start + 3]
        place //= 3


def leaf(row):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]]
    return digest(*values)


def expected(rows):
    """(id, leaf, top of the group, root, siblings) of each row."""
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0] or 0, leaf(row)))
    names = sorted(groups, key=lambda name: (name is not None, (name or "").encode()))
    trees = [levels([node for *_, node in sorted(groups[name])]) for name in names]
    top = levels([tree[-1][0] for tree in trees])
    for number, (name, tree) in enumerate(zip(names, trees)):
        for place, (known, doc_id, node) in enumerate(sorted(groups[name])):
            way = [*siblings(tree, place), *siblings(top, number)]
            yield doc_id if known else None, node, tree[-1][0], top[-1][0], way


def digested(spark, rows):
    docs = spark.createDataFrame([(*row, 1, 2, "t") for row in rows], SCHEMA).repartition(3)
    return docs.withColumn("leaf", merkle_manifest.row_digest(*map(F.col, ("doc_id", "source", "text"))))


def made(sizes):
    return [(i * 7 % 1000, source, f"text {i} ß") for source, n in sizes.items() for i in range(n)]


ODD = [(None, "b", "x"), (None, "b", "x"), (3, "b", None), (3, "b", ""), (3, "b", ""), (1, None, "-"), (9, "é", "\n")]


@pytest.mark.parametrize("height", [0, 1, 6])
@pytest.mark.parametrize("rows", [made({"a": 95, "b": 1, "c": 27, "d": 28, None: 4}), made({"a": 1}), ODD])
def test_proofs_equal_a_plain_tree(spark, rows, height):
    found = merkle_manifest.with_proofs(digested(spark, rows), height=height)
    folded = merkle_manifest.proven_root(F.col("leaf"), F.col("proof")).alias("folded")
    named = merkle_manifest.proof_digest(F.col("proof")).alias("named")
    got = found.select("doc_id", "leaf", "subroot", "root", named, folded).collect()
    plain = [(*row, digest(*(d for step in way for side in step for d in side)), row[-1]) for *row, way in expected(rows)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, plain))


def test_other_columns_stay_and_empty_tables_give_no_rows(spark):
    leaves = digested(spark, ODD)
    found = merkle_manifest.with_proofs(leaves)
    assert found.columns == [*(c for c in leaves.columns if c != "root"), "subroot", "root", "proof"]
    assert {(r.row, r.tree) for r in found.collect()} == {(2, "t")}
    assert merkle_manifest.with_proofs(leaves.limit(0)).count() == 0


def test_changed_rows_do_not_verify(spark):
    leaves = digested(spark, made({"a": 40, "b": 3}))
    received = F.when(F.col("doc_id") % 2 == 0, F.sha2("leaf", 256)).otherwise(F.col("leaf"))
    found = merkle_manifest.audited(leaves.withColumn("received", received)).collect()
    assert len(found) == 43 and all(r.verified == (r.doc_id % 2 == 1) for r in found)
