"""The manifest's roots and witnesses against a tree built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from riskframe.llm.merkle import BLOCK, fold, leaf_digest, with_witness, witness_digest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def by_levels(nodes):
    """(root, siblings of each node from its level up)."""
    witness, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 3 * 3
            witness[i] += [n for j, n in enumerate(nodes[first : first + 3], first) if j != place]
        nodes, at = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [place // 3 for place in at]
    return nodes[0], witness


def expected(rows):
    """{(tree, key): (subroot, root, digest of the witness)} of rows (tree, key, leaf)."""
    trees = {}
    for tree, key, leaf in sorted(rows, key=lambda r: (r[0] is not None, (r[0] or "").encode(), r[1], r[2])):
        trees.setdefault(tree, []).append((key, leaf))
    inner = {tree: by_levels([leaf for _, leaf in own]) for tree, own in trees.items()}
    root, outer = by_levels([subroot for subroot, _ in inner.values()])
    return {(tree, key): (inner[tree][0], root, digest(*own, *above))
            for (tree, keyed), above in zip(trees.items(), outer) for (key, _), own in zip(keyed, inner[tree][1])}


@pytest.mark.parametrize("sizes", [
    {"a": 1}, {None: 2, "": 1, "é": 4, "z": 3}, {"a": BLOCK}, {"a": BLOCK + 1, None: 3 * BLOCK + 5, "b": 1, "c": 9},
    {f"s{i}": i % 5 + 1 for i in range(BLOCK + 10)},
])
def test_manifest_matches_a_tree_built_level_by_level(spark, sizes):
    rows = [(tree, i, digest(str(tree), str(i))) for tree, size in sizes.items() for i in range(size)]
    df = spark.createDataFrame(rows, "tree string, key long, leaf string").withColumn("root", F.lit("clash")).repartition(7)
    out = with_witness(df, "leaf", "tree", ["key"]).withColumn("folded", fold(F.col("leaf"))).withColumn("proof", witness_digest()).collect()
    assert {(r.tree, r.key): (r.subroot, r.root, r.proof) for r in out} == expected(rows)
    assert len(out) == len(rows) and all(r.folded == r.root for r in out)


def test_a_changed_row_does_not_fold_to_the_root(spark):
    df = spark.range(30).select(F.lit("t").alias("tree"), "id", F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    out = with_witness(df, "leaf", "tree", ["id"])
    assert out.where(fold(F.sha2(F.lit("other"), 256)) == F.col("root")).count() == 0
    assert with_witness(df.limit(0), "leaf", "tree", ["id"]).count() == 0


def test_repeated_rows_each_have_a_proof(spark):
    df = spark.createDataFrame([("t", 1, digest("x"))] * 4, "tree string, key long, leaf string")
    out = with_witness(df, "leaf", "tree", ["key"]).withColumn("folded", fold(F.col("leaf"))).collect()
    assert len(out) == 4 and all(r.folded == r.root for r in out)


def test_leaf_digest_names_lengths_in_bytes(spark):
    row = spark.createDataFrame([(7, None, "", "é:1")], "a long, b string, c string, d string")
    assert row.select(leaf_digest(*map(F.col, "abcd"))).first()[0] == digest("1:7", "-", "0:", "4:é:1")
