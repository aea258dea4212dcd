"""Merkle manifest of a dataset: one root that vouches for every row, and a proof for each.

Rows are leaves of trees (one for each source, say), in which every three neighbours
have one parent; the roots of the trees are leaves of one last tree.  A row's witness
holds the siblings that lead from it to the root, so that anybody can check a row
without the others.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.ordering import with_rank
from riskframe.session import materialize

#: Neighbours that have one parent.
RUN = 3
#: Levels that one group of rows is raised by; a group has at most ``RUN ** HEIGHT`` rows.
HEIGHT = 7
BLOCK = RUN**HEIGHT

_DIGESTS = T.ArrayType(T.StringType())


def leaf_digest(*values: Column) -> Column:
    """SHA-256 over the values, each as its length in bytes, a colon and its text; null is ``-``."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, values)), 256)


def height_of(size: int) -> int:
    """Levels until one node is left, at most ``HEIGHT``."""
    height = 0
    while size > 1 and height < HEIGHT:
        size, height = -(-size // RUN), height + 1
    return height


def append_all(nodes: list[str], height: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """Append nodes one by one to a tree of that height; return its root and all witnesses.

    A node waits on its level until its run is full.  Then the run gets its parent, and
    the witnesses of all nodes below it grow by their siblings: (those before, those
    after).  At the end, runs that are still open close with what they have.
    """
    witness: list[list[tuple[str, str]]] = [[] for _ in nodes]
    waiting: list[list[tuple[str, int, int]]] = [[] for _ in range(height + 1)]  # digest, first and end of its nodes

    def close(level: int) -> None:
        run, waiting[level] = waiting[level], []
        digests = [digest for digest, _, _ in run]
        for i, (_, first, end) in enumerate(run):
            siblings = "".join(digests[:i]), "".join(digests[i + 1 :])
            for grown in witness[first:end]:
                grown.append(siblings)
        place(level + 1, sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2])

    def place(level: int, digest: str, first: int, end: int) -> None:
        waiting[level].append((digest, first, end))
        if level < height and len(waiting[level]) == RUN:
            close(level)

    for i, node in enumerate(nodes):
        place(0, node, i, i + 1)
    for level in range(height):
        if waiting[level]:
            close(level)
    return waiting[height][0][0], witness


def _root_of_block(rows: pa.Table) -> pa.Table:
    size = rows["__size"][0].as_py()
    root, _ = append_all(rows.sort_by("__place")["__node"].to_pylist(), height_of(size))
    return pa.table({"__tree": rows["__tree"][:1], "__block": rows["__block"][:1], "__size": [-(-size // BLOCK)], "__node": [root]})


def _extend_block(rows: pa.Table, above: pa.Table) -> pa.Table:
    """The witnesses within a block, each followed by that of the block's root."""
    rows = rows.sort_by("__place")
    _, witness = append_all(rows["__node"].to_pylist(), height_of(rows["__size"][0].as_py()))
    top = above.to_pylist()[0]
    for i, side in enumerate(("before", "after")):
        rows = rows.append_column(side, pa.array([[s[i] for s in w] + top[side] for w in witness], pa.list_(pa.string())))
    for name in ("subroot", "root"):
        rows = rows.append_column(name, pa.array([top[name]] * len(rows), pa.string()))
    return rows


def _with_witness(nodes: DataFrame) -> DataFrame:
    """Add ``before``, ``after``, ``subroot`` and ``root`` to nodes (__tree, __place, __size, __node).

    Blocks of neighbours are worked on apart; their roots are appended in the same way, one
    table of them after the other, each ``BLOCK`` times smaller.
    """
    blocks = nodes.withColumn("__block", F.floor(F.col("__place") / BLOCK))
    roots = materialize(
        blocks.select("__tree", "__block", "__place", "__size", "__node").groupBy("__tree", "__block").applyInArrow(
            _root_of_block, "__tree long, __block long, __size long, __node string"), "block_roots")
    count, largest = roots.agg(F.count("*"), F.max("__size")).first()
    block = ["__tree", "__block"]
    if count <= 1:
        none = F.array().cast(_DIGESTS)
        above = roots.select(*block, none.alias("before"), none.alias("after"), F.col("__node").alias("subroot"), F.col("__node").alias("root"))
    elif largest > 1:
        above = _with_witness(roots.withColumnRenamed("__block", "__place")).withColumnRenamed("__place", "__block")
    else:  # every tree has its root: these are the leaves of the last tree
        last = with_rank(roots.withColumnRenamed("__tree", "__name").drop("__block"), ["__name"], "__place")
        above = _with_witness(last.withColumns({"__tree": F.lit(0).cast("long"), "__size": F.lit(count).cast("long")})).select(
            F.col("__name").alias("__tree"), F.lit(0).cast("long").alias("__block"), "before", "after",
            F.col("__node").alias("subroot"), "root")
    above = above.select(*block, "before", "after", "subroot", "root")
    schema = T.StructType([*blocks.schema, *above.schema[2:]])
    grown = blocks.groupBy(*block).cogroup(above.groupBy(*block)).applyInArrow(_extend_block, schema)
    return grown.drop("__block")


def with_witness(df: DataFrame, leaf: str, tree: str, order: list[str]) -> DataFrame:
    """Add each row's ``subroot`` (root of its tree), ``root`` (of all) and witness.

    ``leaf`` holds a digest as hex text.  Rows with equal ``tree`` (null is one too) form a
    tree in the order of ``order``, nulls first; rows that tie are ordered by their digest.
    The witness is two lists, ``before`` and ``after``: on each level, the siblings that come
    before and after the row's own node, put together.  An empty table gives an empty one.
    Columns of ``df`` with one of these four names are replaced.
    """
    df = df.drop("before", "after", "subroot", "root")
    placed = with_rank(df, [tree, *order, leaf], "__rank")
    trees = placed.groupBy(F.col(tree).alias("__name")).agg(F.min("__rank").alias("__tree"), F.count("*").alias("__size"))
    nodes = placed.join(trees, F.col(tree).eqNullSafe(F.col("__name"))).withColumns(
        {"__place": F.col("__rank") - F.col("__tree"), "__node": F.col(leaf)}).drop("__rank", "__name")
    return _with_witness(nodes).drop("__tree", "__place", "__size", "__node")


def fold(leaf: Column) -> Column:
    """The root that a leaf digest leads to by the witness in its row (``before``, ``after``)."""
    return F.aggregate(F.arrays_zip("before", "after"), leaf, lambda node, run: F.sha2(
        F.concat(run["before"], node, run["after"]), 256))


def witness_digest() -> Column:
    """One SHA-256 over all siblings of the witness, from the leaf's level up."""
    return F.sha2(F.array_join(F.zip_with("before", "after", lambda a, b: F.concat(a, b)), ""), 256)
