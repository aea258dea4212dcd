"""Near-duplicate documents by b-bit MinHash, confirmed on their whole shingle sets.

Bands of minima bring candidates together.  Of each minimum only the low bits are kept
for comparing them: the share of equal ones, corrected for chance, estimates the
similarity with a few bit counts.  What passes is confirmed on the sets themselves.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.llm.components import connected_components
from riskframe.llm.shingles import minima, shingle_sets
from riskframe.session import materialize

#: At similarity 0.85, 16 bands of 4 minima miss a pair about seven times in a million, at 0.8 about twice in ten thousand.
BANDS, ROWS = 16, 4
BITS = 4
#: Estimates this far below the threshold are still confirmed; their standard error is 0.05.
MARGIN = 0.25
#: Sets compared in one task: this many, and this many shingles in all. Larger groups are compared block by block.
BLOCK_SETS, BLOCK_SHINGLES = 2_000, 2_000_000

_STEPS = np.random.default_rng(3).integers(0, 2**63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _signatures(df: DataFrame, text: str) -> DataFrame:
    """Replace ``text`` by the size and key of its shingle set, band hashes and packed low bits."""
    keep = [f for f in df.schema if f.name != text]
    longs = T.ArrayType(T.LongType())
    new = T.StructType([T.StructField("n_shingles", T.LongType()), T.StructField("__set", T.BinaryType()),
                        T.StructField("__bands", longs), T.StructField("__bits", longs)])

    def sign(batches):
        weights = _STEPS[:ROWS]
        turn = np.arange(BANDS, dtype=np.uint64)
        shift = np.arange(0, 64, BITS, dtype=np.uint64)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sizes, keys, bands, bits = [], [], [], []
                for s in shingle_sets(part.column(text)):
                    sizes.append(len(s))
                    if not len(s):
                        keys.append(None), bands.append([]), bits.append([])
                        continue
                    keys.append(np.array([s.sum(dtype=np.uint64), (s * s).sum(dtype=np.uint64)]).tobytes())
                    m = minima(s, _STEPS)
                    bands.append(((m.reshape(BANDS, ROWS) * weights).sum(axis=1, dtype=np.uint64) * np.uint64(31) + turn).view(np.int64))
                    low = (m >> np.uint64(40)) & np.uint64(2**BITS - 1)
                    bits.append((low.reshape(-1, 64 // BITS) << shift).sum(axis=1, dtype=np.uint64).view(np.int64))
                lists = lambda x: pa.array(x, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(f.name) for f in keep], pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), lists(bands), lists(bits)],
                    [*[f.name for f in keep], *new.names])

    return df.mapInArrow(sign, T.StructType([*keep, *new]))


def _sets(df: DataFrame, text: str) -> DataFrame:
    """Replace ``text`` by its shingle set (``__shingles``)."""
    keep = [f for f in df.schema if f.name != text]

    def read(batches):
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                sets = pa.array([s.view(np.int64) for s in shingle_sets(part.column(text))], pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*[part.column(f.name) for f in keep], sets], [*[f.name for f in keep], "__shingles"])

    return df.mapInArrow(read, T.StructType([*keep, T.StructField("__shingles", T.ArrayType(T.LongType()))]))


def similar_by_bits(bits: np.ndarray, least: float) -> np.ndarray:
    """Which rows of packed low bits have an estimated similarity of ``least`` or more."""
    ones = np.uint64(int("1" * (64 // BITS), 2**BITS))
    differ = np.zeros((len(bits), len(bits)), np.int16)
    for column in bits.T:
        x = column[:, None] ^ column[None, :]
        for step in (1, 2):  # gather each minimum's bits in its lowest one
            x |= x >> np.uint64(step)
        differ += np.bitwise_count(x & ones)
    equal = 1 - differ / (bits.shape[1] * (64 // BITS))
    return (equal - 2.0**-BITS) / (1 - 2.0**-BITS) >= least


def linked_pairs(sets: list[np.ndarray], maybe: np.ndarray, percent: int) -> np.ndarray:
    """Of the pairs in ``maybe``, those whose sets share ``percent`` or more of their union."""
    sizes = np.array([len(s) for s in sets])
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    row = np.repeat(np.arange(len(sets)), sizes)
    shared = seen[column] > 1
    row, column = row[shared], (np.cumsum(seen > 1) - 1)[column[shared]]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(column[-1]) + 1 if len(column) else 0, 4096):
        a, b = np.searchsorted(column, (at, at + 4096))
        part = np.zeros((len(sets), 4096), np.float32)
        part[row[a:b], column[a:b] - at] = 1
        both += part @ part.T
    both = both.astype(np.int64)
    return maybe & (100 * both >= percent * (sizes[:, None] + sizes[None, :] - both))


def _roots(linked: np.ndarray) -> np.ndarray:
    """The first row of each row's component."""
    root = np.arange(len(linked))
    while True:
        new = np.where(linked, root[None, :], len(root)).min(axis=1)
        new = np.minimum(root, new)[np.minimum(root, new)]
        if (new == root).all():
            return root
        root = new


def near_duplicates(df: DataFrame, key: str, text: str, percent: int = 80) -> DataFrame:
    """Group documents that share ``percent`` or more of their five-word shingles.

    Returns ``key``, ``n_shingles``, ``component_id`` (the least key that links reach)
    and ``kept`` (true for the one row of a group to keep) and the columns besides
    ``text``.  Documents without words are linked with nothing and kept.
    """
    df = df.drop(*[c for c in ("n_shingles", "component_id", "kept") if c not in (key, text)])
    df = df.withColumn("__text", F.xxhash64(text))
    signed = materialize(_signatures(df, text), "signatures")
    # Documents with equal sets count as one from here on.
    sets = signed.where("n_shingles > 0").groupBy("__set").agg(F.first("__bands").alias("__bands"), F.max("n_shingles").alias("n"))
    bands = materialize(sets.select("__set", "n", F.explode("__bands").alias("band")), "bands")
    stars = bands.groupBy("band").agg(F.min("__set").alias("first"), F.count("*").alias("sets")).where("sets > 1")
    groups = materialize(connected_components(bands.join(stars, "band").select("__set", "first"), "__set", "first", "__set", "group"), "groups")
    sized = groups.join(bands.groupBy("__set").agg(F.max("n").alias("n")), "__set")
    blocks = sized.groupBy("group").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    # Every two blocks of a group meet in a task of their own.
    block = F.pmod(F.xxhash64("__set"), F.col("blocks")).cast("int")
    dealt = groups.join(blocks, "group").withColumn("own", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "__set", "group", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    # Only sets with a candidate are made again, each from one of its texts.
    one = signed.where("n_shingles > 0").groupBy("__set").agg(
        F.min(F.struct(F.col(key).isNull(), key, "__text")).alias("one"), F.first("__bits").alias("__bits"))
    one = groups.select("__set").join(one, "__set").select("__set", "__bits", F.col(f"one.{key}").alias("__key"), F.col("one.__text").alias("__of"))
    texts = df.select(key, "__text", text).join(one, F.col(key).eqNullSafe(F.col("__key")) & (F.col("__text") == F.col("__of")))
    whole = _sets(texts.select("__set", "__bits", text), text).dropDuplicates(["__set"])

    def compare(frame: pd.DataFrame) -> pd.DataFrame:
        bits = np.stack(frame["__bits"].to_numpy()).astype(np.int64).view(np.uint64)
        maybe = similar_by_bits(bits, percent / 100 - MARGIN)
        np.fill_diagonal(maybe, False)
        use = np.flatnonzero(maybe.any(axis=1))
        names = frame["__set"].to_numpy()[use]
        if not len(use):
            return pd.DataFrame({"a": [], "b": []})
        chosen = [np.asarray(s) for s in frame["__shingles"].to_numpy()[use]]
        root = _roots(linked_pairs(chosen, maybe[np.ix_(use, use)], percent))
        linked = root != np.arange(len(root))
        return pd.DataFrame({"a": names[linked], "b": names[root[linked]]})

    links = dealt.join(whole, "__set").groupBy("group", "low", "high").applyInPandas(compare, "a binary, b binary")
    found = connected_components(links, "a", "b", "__set", "__root")
    placed = signed.drop("__text", "__bands", "__bits").join(found, "__set", "left").withColumn(
        "__root", F.coalesce("__root", "__set"))
    placed = materialize(placed, "placed")
    least = placed.where("__root is not null").groupBy("__root").agg(F.min(key).alias("component_id"))
    return (
        placed.join(least, "__root", "left").withColumn("component_id", F.coalesce("component_id", key))
        .withColumn("kept", F.col(key).eqNullSafe(F.col("component_id"))).drop("__root", "__set")
    )
