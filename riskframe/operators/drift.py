"""How far a table has moved from the one that models were trained on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import clean_double
from riskframe.operators.quantiles import values_at

#: Added to every level's count, so that a level absent from one table stays finite.
SMOOTHING = 0.5


def decile_edges(df: DataFrame, columns: list[str]) -> dict[str, list[float]]:
    """For each column, the distinct values that nine tenths (1/10 ... 9/10) of it lie at or below."""
    found = values_at(df, F.lit(0), columns, lambda n: {-(-i * n // 10) - 1 for i in range(1, 10)})
    return {c: sorted(set(found[0, c][1].values())) if (0, c) in found else [] for c in columns}


def _bin(c: str, edges: list[float]) -> Column:
    """How many edges lie below the value; null and NaN have no bin."""
    value = clean_double(F.col(c))
    below = F.size(F.filter(F.lit(edges).cast("array<double>"), lambda edge: edge < value))
    return F.when(value.isNotNull(), below)


def population_stability(expected: DataFrame, actual: DataFrame, categorical: list[str], numeric: list[str]) -> DataFrame:
    """(column_name, n_levels, new_levels, psi): the population stability index of each column.

    Numbers are compared by bins cut at the deciles of ``expected``.  Null is a level of its own.
    Each table is read once for the counts; levels, not rows, are compared.
    """
    edges = decile_edges(expected, numeric)

    def counts(df: DataFrame, name: str) -> DataFrame:
        levels = {c: F.col(c) for c in categorical} | {c: _bin(c, edges[c]) for c in numeric}
        rows = [F.struct(F.lit(c).alias("column_name"), level.cast("string").alias("level")) for c, level in levels.items()]
        here, there = F.count("*"), F.lit(0).cast("long")
        return df.select(F.inline(F.array(*rows))).groupBy("column_name", "level").agg(
            (here if name == "e" else there).alias("e"), (here if name == "a" else there).alias("a"))

    both = counts(expected, "e").union(counts(actual, "a")).groupBy("column_name", "level").agg(
        *[F.sum(c).alias(c) for c in "ea"]).select("*", *[(F.col(c) + SMOOTHING).alias(f"{c}_smooth") for c in "ea"])
    totals = both.groupBy("column_name").agg(*[F.sum(f"{c}_smooth").alias(f"{c}_total") for c in "ea"])
    e, a = (F.col(f"{c}_smooth") / F.col(f"{c}_total") for c in "ea")
    return both.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(
        F.count("*").alias("n_levels"), F.count_if(F.col("e") == 0).alias("new_levels"), F.sum((a - e) * F.log(a / e)).alias("psi"))
