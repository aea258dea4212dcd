"""Connected components of a table of links, kept in tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.session import materialize


def connected_components(links: DataFrame, a: str, b: str, node: str = "node", root: str = "root") -> DataFrame:
    """One row per linked node with the least node of its component.

    Large-star and small-star steps in turn: every node hangs its larger, then its
    smaller neighbours on the least one it knows, until nothing changes.  The number
    of rounds grows with the logarithm of the longest chain.  Nodes without a link to
    another node are left out.
    """
    def hang(edges: DataFrame) -> DataFrame:
        """Edges (u, v) with the least of u and all its v."""
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        return edges.join(least.select(F.col("u").alias("__u"), "m"), F.col("u") == F.col("__u")).withColumn(
            "m", F.least("u", "m"))

    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u != v").distinct()
    edges, seen = materialize(edges, "links"), None
    while True:
        both = edges.union(edges.select("v", "u"))
        large = hang(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = hang(large)
        small = small.select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
        edges = materialize(small.select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).where("u != v").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == seen or not now[0]:
            break
        seen = now
    return edges.select(F.col("u").alias(node), F.col("v").alias(root)).union(
        edges.select("v", "v").distinct())
