"""Exact and approximate quantiles of several numeric columns.

Exact quantiles interpolate linearly at position ``p * (n - 1)`` of the sorted
non-null values (1, 2, 4, 10 have median 3), as common statistics packages
do.  Spark's ``percentile`` is exact but keeps every distinct value of a
column (with its count) in one buffer.  ``exact_quantiles`` counts each
column's values, range-partitions the counts in the order of the values, adds
up one total per column and partition, and then looks for the wanted ranks only in
the partitions that hold them.  Only those totals and the final numbers
(columns x probabilities) reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.numeric import clean_double
from riskframe.session import materialize

DEFAULT_APPROX_ACCURACY = 10_000


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict:
    """Exact interpolated quantiles: ``{column: {p: value}}``.

    NaN counts as missing.  A column without values maps every ``p`` to None.
    """
    return exact_quantiles_by(df, F.lit(0), 1, columns, probs)[0]


def exact_quantiles_by(df: DataFrame, group: Column, groups: int, columns: list[str], probs: list[float]) -> list[dict]:
    """The same for each of ``groups`` groups of rows at once; ``group`` numbers them from 0."""
    def ends(n: int, p: float) -> tuple[int, int, float]:
        """The two ranks between which quantile ``p`` lies, and how far it is from the first."""
        at = p * (n - 1)
        return math.floor(at), math.ceil(at), at - math.floor(at)

    found = values_at(df, group, columns, lambda n: {k for p in probs for k in ends(n, p)[:2]})

    def quantile(at: int, c: str, p: float) -> float | None:
        if (at, c) not in found:
            return None
        n, value = found[at, c]
        low, high, share = ends(n, p)
        return value[low] + share * (value[high] - value[low]) if share else value[low]

    return [{c: {p: quantile(at, c, p) for p in probs} for c in columns} for at in range(groups)]


def values_at(df: DataFrame, group: Column, columns: list[str], ranks: Callable[[int], set[int]]) -> dict:
    """Values at wanted places of each column's sorted non-null values, per group.

    ``ranks`` gives the places (from 0) for a number of values.  Returns
    ``{(group, column): (number of values, {rank: value})}`` where there are any.
    """
    width = len(columns)
    values = [F.struct((group * width + i).cast("int").alias("g"), clean_double(F.col(f"`{c}`")).alias("v")) for i, c in enumerate(columns)]
    counted = df.select(F.inline(F.array(*values))).where("v is not null").groupBy("g", "v").agg(F.count("*").alias("n"))
    placed = materialize(counted.repartitionByRange("g", "v").withColumn("part", F.spark_partition_id()), "value_counts")
    totals: dict = {}
    for r in placed.groupBy("g", "part").agg(F.sum("n").alias("n")).orderBy("g", "part").collect():
        totals.setdefault(r["g"], []).append((r["part"], r["n"]))
    found = {g: (sum(n for _, n in parts), {}) for g, parts in totals.items()}

    wanted = []  # (column, partition, rank in the column, rank in the partition)
    for g, parts in totals.items():
        for rank in ranks(found[g][0]):
            before = 0
            for part, n in parts:
                if rank < before + n:
                    wanted.append((g, part, rank, rank - before))
                    break
                before += n
    if wanted:
        table = F.broadcast(df.sparkSession.createDataFrame(wanted, "g int, part int, rank long, at long"))
        upto = F.sum("n").over(Window.partitionBy("g", "part").orderBy("v"))
        near = placed.where(F.col("part").isin(sorted({w[1] for w in wanted}))).withColumn("upto", upto).join(table, ["g", "part"])
        for r in near.where("at < upto and at >= upto - n").select("g", "rank", "v").collect():
            found[r["g"]][1][r["rank"]] = r["v"]
    return {(g // width, columns[g % width]): own for g, own in found.items()}


def approx_quantiles(
    df: DataFrame, columns: list[str], probs: list[float], accuracy: int = DEFAULT_APPROX_ACCURACY
) -> dict:
    """Approximate quantiles from one mergeable sketch per column.

    Each value returned is one of the column's values, whose rank lies within
    ``n / accuracy`` of ``p * (n - 1)``.  Results are made non-decreasing in p.
    """
    aggs = [
        F.percentile_approx(clean_double(F.col(f"`{c}`")), probs, accuracy).alias(f"q{i}")
        for i, c in enumerate(columns)
    ]
    row = df.agg(*aggs).first()
    out = {}
    for i, c in enumerate(columns):
        qs = row[f"q{i}"]
        if qs is None:
            out[c] = {p: None for p in probs}
            continue
        fixed, best = [], None
        for q in qs:
            best = q if best is None else max(best, q)
            fixed.append(best)
        out[c] = dict(zip(probs, fixed))
    return out
