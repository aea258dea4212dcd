"""Near-duplicate embeddings through a pivot-permutation index.

Every vector is described by the reference points (pivots) nearest to it, in order.
Vectors that point the same way share most of them: inverted lists from pivot to
vectors bring candidates together, those that share enough pivots are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.components import connected_components
from riskframe.session import materialize

#: Vectors of a pivot's list that are compared in one task; longer lists are compared block by block.
BLOCK = 2_000
#: Most pivots; they are the one thing that every task holds (about 20 MB at 512 dimensions).
MOST_PIVOTS = 5_000


def _matrix(vectors) -> np.ndarray:
    """Unit vectors as rows; shorter ones are filled up with zeros."""
    width = max(map(len, vectors), default=0)
    out = np.zeros((len(vectors), width))
    for i, v in enumerate(vectors):
        out[i, : len(v)] = v
    out /= np.abs(out).max(axis=1, keepdims=True)  # keeps squares of very large or small values finite
    return out / np.sqrt((out * out).sum(axis=1, keepdims=True))


def near_vectors(
    df: DataFrame, key: str, vector: str, least: float = 0.95, nearest: int = 12, shared: int = 3,
) -> DataFrame:
    """Link vectors with a cosine of ``least`` or more, as far as the index finds them.

    Returns ``key``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    least key that links reach) and ``kept``.  Vectors that are null, zero or hold null
    or non-finite components link with nothing.  The index takes the square root of
    the number of distinct vectors as pivots, chosen by a hash; ``nearest`` of them
    describe a vector, and ``shared`` of those must agree for a comparison.
    """
    v = F.transform(F.col(vector), lambda x: x.cast("double"))
    sound = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    name = F.when(F.coalesce(sound, F.lit(False)), F.concat_ws(":", F.xxhash64(v), F.xxhash64(F.reverse(v))))
    rows = materialize(df.select(F.col(key), v.alias("v"), name.alias("node")), "vectors")
    # Equal vectors count as one from here on.
    nodes = materialize(rows.where("node is not null").groupBy("node").agg(F.first("v").alias("v"), F.count("*").alias("copies")), "nodes")
    count = min(MOST_PIVOTS, max(32, math.isqrt(nodes.count())))
    points = nodes.orderBy(F.xxhash64("node"), "node").limit(count).select("v").toPandas()["v"]
    pivots = _matrix(points) if len(points) else np.zeros((0, 0))

    def describe(frames):
        for frame in frames:
            m = _matrix([*frame["v"], pivots[0]])[:-1]
            m, p = (np.pad(x, ((0, 0), (0, max(m.shape[1], pivots.shape[1]) - x.shape[1]))) for x in (m, pivots))
            closest = np.argsort(-(m @ p.T), axis=1)[:, :nearest]
            yield frame.assign(pivots=list(closest.astype(np.int32)))

    described = materialize(nodes.mapInPandas(describe, T.StructType([*nodes.schema, T.StructField("pivots", T.ArrayType(T.IntegerType()))])), "described")
    lists = described.select("node", F.explode("pivots").alias("pivot"))
    blocks = lists.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = described.withColumn("pivot", F.explode("pivots")).join(blocks, "pivot").withColumn(
        "own", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumns(
        {"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("blocks", "other")

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        here, apart = int(frame["pivot"].iloc[0]), frame["low"].iloc[0] != frame["high"].iloc[0]
        near = np.stack(frame["pivots"].to_numpy())
        used, column = np.unique(near, return_inverse=True)
        has = np.zeros((len(frame), len(used)), np.float32)
        np.put_along_axis(has, column.reshape(near.shape), 1, axis=1)
        # A pair that shares several pivots is counted in the list of the first one.
        first = has[:, : np.searchsorted(used, here)]
        a, b = np.nonzero(np.triu((has @ has.T >= min(shared, near.shape[1])) & (first @ first.T == 0), 1))
        own, copies, names = (frame[c].to_numpy() for c in ("own", "copies", "node"))
        if apart:
            a, b = a[own[a] != own[b]], b[own[a] != own[b]]
        unit, good = _matrix(frame["v"]), np.zeros(len(a), bool)
        for at in range(0, len(a), 100_000):
            part = slice(at, at + 100_000)
            good[part] = np.einsum("ij,ij->i", unit[a[part]], unit[b[part]]) >= least
        a, b = a[good], b[good]
        links = np.bincount(a, copies[b], len(frame)) + np.bincount(b, copies[a], len(frame))
        root = np.arange(len(frame))
        while (root[a] != root[b]).any():
            low = np.minimum(root[a], root[b])
            np.minimum.at(root, root[a], low)
            np.minimum.at(root, root[b], low)
            root = root[root]
        some = links > 0
        return pd.DataFrame({"node": names[some], "root": names[root[some]], "links": links[some].astype(np.int64)})

    found = materialize(dealt.groupBy("pivot", "low", "high").applyInPandas(compare, "node string, root string, links long"), "found")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    parts = connected_components(found, "node", "root", "node", "root")
    placed = rows.select(key, "node").join(nodes.select("node", "copies"), "node", "left").join(links, "node", "left").join(parts, "node", "left")
    placed = materialize(placed.withColumn("root", F.coalesce("root", "node")), "placed")
    low = placed.where("root is not null").groupBy("root").agg(F.min(key).alias("component_id"))
    return placed.join(low, "root", "left").select(
        key, (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("component_id", key).alias("component_id")).withColumn("kept", F.col(key).eqNullSafe(F.col("component_id")))
