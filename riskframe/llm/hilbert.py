"""Sharding along a Hilbert curve, so that files can be skipped by several columns.

Each metadata column is quantised into equally filled levels, a document's levels
are turned into its index on the curve, and the sorted documents are cut into runs.
Documents of a run are close in every dimension at once: each shard covers a small
range of each column, and a reader that filters on any of them opens few files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.operators.ordering import with_rank
from riskframe.session import materialize

def _text_cuts(df: DataFrame, column: str, levels: int) -> list[str]:
    """The values that stand at ``levels`` equal steps through the sorted rows, without the ends.

    Running row counts of the distinct values give them, so whole values count, however
    late they differ, and a frequent value can stand at several steps.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("v")).agg(F.count("*").alias("n"))
    placed = materialize(counts.repartitionByRange("v").withColumn("part", F.spark_partition_id()), "value_counts")
    order = Window.orderBy("part")
    parts = placed.groupBy("part").agg(F.sum("n").alias("rows")).select(
        "part", (F.sum("rows").over(order) - F.col("rows")).alias("before"),
        F.sum("rows").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("total"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("part").orderBy("v"))
    steps = placed.join(F.broadcast(parts), "part").withColumn("upto", upto).selectExpr(
        "v", f"(upto - n) * {levels} div total + 1 first", f"least(upto * {levels} div total, {levels - 1}) last").where("first <= last")
    return [r["v"] for r in steps.select("v", F.explode(F.sequence("first", "last")).alias("step")).orderBy("step").collect()]


def with_levels(df: DataFrame, dims: list[str], bits: int) -> tuple[DataFrame, list[str]]:
    """Add a level column (0 to 2^bits - 1) for each dimension; null is level 0.

    The cut points are quantiles over all rows (approximate ones for numbers).  A level says
    how many of them lie below a value, so few frequent values still spread over all levels.
    """
    names = [f"__level{i}" for i in range(len(dims))]
    texts = [n for n, d in zip(names, dims) if isinstance(df.schema[d].dataType, T.StringType)]
    df = df.withColumns({n: F.col(d) if n in texts else F.col(d).cast("double") for n, d in zip(names, dims)})
    cuts = {n: _text_cuts(df, n, 2**bits) for n in texts}
    if numbers := [n for n in names if n not in texts]:
        shares = [i / 2**bits for i in range(1, 2**bits)]
        cuts |= df.agg(*[F.percentile_approx(n, shares, 10_000).alias(n) for n in numbers]).first().asDict()
    levels = {n: sum([(F.col(n) > c).cast("int") for c in cuts[n] or []], F.lit(0)) for n in names}
    return df.withColumns({n: F.coalesce(c, F.lit(0)) for n, c in levels.items()}), names


def _curve_step(n: int) -> tuple[list[int], list[int]]:
    """For each (orientation, corner) of an n-dimensional cube: the corner's place on
    the curve, and the orientation of the curve inside that corner.

    An orientation is the corner where the curve enters and the axis along which
    entry and exit differ, coded as entry * n + axis.
    """
    full = 2**n - 1
    turn = lambda v, k: ((v >> k % n) | (v << (n - k % n))) & full
    gray = lambda v: v ^ (v >> 1)
    place = {gray(i): i for i in range(2**n)}
    ones = lambda v: (~v & (v + 1)).bit_length() - 1  # trailing one bits
    where, inner = [], []
    for state in range(2**n * n):
        entry, axis = divmod(state, n)
        for corner in range(2**n):
            i = place[turn(corner ^ entry, axis + 1)]
            start = gray(2 * ((i - 1) // 2)) if i else 0
            along = 0 if i == 0 else ones(i - 1) % n if i % 2 == 0 else ones(i) % n
            where.append(i)
            inner.append((entry ^ turn(start, n - (axis + 1) % n)) * n + (axis + along + 1) % n)
    return where, inner


def with_curve_index(df: DataFrame, levels: list[str], bits: int, name: str) -> DataFrame:
    """Add ``name``: the Hilbert index (long) of the cell that ``levels`` give."""
    n = len(levels)
    where, inner = (F.array(*map(F.lit, t)) for t in _curve_step(n))
    df = df.withColumns({name: F.lit(0).cast("long"), "__state": F.lit(0)})
    for bit in reversed(range(bits)):
        corner = sum([F.shiftright(c, bit).bitwiseAND(1) * 2**j for j, c in enumerate(levels)], F.lit(0))
        df = df.withColumn("__step", F.col("__state") * 2**n + corner)
        df = df.withColumns({
            name: F.col(name) * 2**n + F.get(where, F.col("__step")), "__state": F.get(inner, F.col("__step")),
        })
    return df.drop("__state", "__step")


def hilbert_shards(
    df: DataFrame, dims: list[str], tie: list[str], shards: int = 16, bits: int = 5,
) -> DataFrame:
    """Add ``curve`` (index on the Hilbert curve), ``shard`` and ``slot`` to every row.

    ``dims`` are the columns to prune by, ``tie`` the columns that tell rows of one
    cell apart.  Shard sizes differ by one row at most; slots run from 0 without
    gaps.  Nulls sort into level 0; an empty table stays empty.  Columns that are
    already called ``curve``, ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("curve", "shard", "slot")
    df, levels = with_levels(df, dims, bits)
    df = with_curve_index(df, levels, bits, "curve").drop(*levels)
    df = df.withColumn("__mix", F.xxhash64(*tie))
    df = with_rank(df, ["curve", "__mix", *tie], "__rank")
    rows = df.count()
    shard = F.expr(f"__rank * {shards} div {max(rows, 1)}")
    return (
        df.withColumn("shard", shard.cast("int"))
        .withColumn("slot", F.col("__rank") - F.expr(f"(shard * {rows} + {shards - 1}) div {shards}"))
        .drop("__rank", "__mix")
    )
