"""Profiling of a transaction table.

Each function covers all requested columns in one or two passes over the
table (one wide ``agg``, or one unpivot followed by one grouped aggregate),
never one pass per column.  Only per-column statistics reach the driver.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.numeric import clean_double
from riskframe.operators.quantiles import approx_quantiles, exact_quantiles
from riskframe.session import materialize

QUARTILES = [0.25, 0.5, 0.75]
DENSITY_POINTS = 200


def _q(c: str) -> Column:
    return F.col(f"`{c}`")


def stack(df: DataFrame, cols: list[str], value: str = "string", keep: list[str] = ()) -> DataFrame:
    """Unpivot ``cols`` into (``column_name``, ``value``) rows, ``value`` cast
    to ``value`` type ("double" turns NaN into null)."""

    def conv(c):
        return clean_double(_q(c)) if value == "double" else _q(c).cast(value)

    structs = [F.struct(F.lit(c).alias("column_name"), conv(c).alias("value")) for c in cols]
    return df.select(*keep, F.inline(F.array(*structs)))


def _is_missing(df: DataFrame, c: str) -> Column:
    kind = df.schema[c].dataType
    if isinstance(kind, (T.DoubleType, T.FloatType)):
        return _q(c).isNull() | F.isnan(_q(c))
    return _q(c).isNull()


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, type, row count and present (non-null, non-NaN) values."""
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(F.when(~_is_missing(df, c), F.lit(1))).alias(f"p{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col("__n").alias("row_count"),
            F.col(f"p{i}").alias("non_null_count"),
        )
        for i, c in enumerate(cols)
    ]
    return row.select(F.inline(F.array(*structs)))


def missing_report(df: DataFrame) -> DataFrame:
    """Columns with missing values (null, or NaN in floating columns): count
    and percentage of the row count, most missing first."""
    cols = df.columns
    row = df.agg(
        F.count(F.lit(1)).alias("__n"),
        *[F.count(F.when(_is_missing(df, c), F.lit(1))).alias(f"m{i}") for i, c in enumerate(cols)],
    )
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"m{i}").alias("missing_count"),
            F.try_divide(F.col(f"m{i}") * F.lit(100.0), F.col("__n")).alias("missing_pct"),
        )
        for i, c in enumerate(cols)
    ]
    return (
        row.select(F.inline(F.array(*structs)))
        .filter(F.col("missing_count") > 0)
        .orderBy(F.desc("missing_count"), "column_name")
    )


def _moments(df: DataFrame, cols: list[str]) -> dict:
    aggs = []
    for i, c in enumerate(cols):
        v = clean_double(_q(c))
        aggs += [
            F.count(v).alias(f"n{i}"),
            F.avg(v).alias(f"mean{i}"),
            F.stddev_samp(v).alias(f"std{i}"),
            F.min(v).alias(f"min{i}"),
            F.max(v).alias(f"max{i}"),
        ]
    row = df.agg(*aggs).first()
    return {
        c: {k: row[f"{k}{i}"] for k in ("n", "mean", "std", "min", "max")} for i, c in enumerate(cols)
    }


def _quartiles(df, cols, approximate):
    return (approx_quantiles if approximate else exact_quantiles)(df, cols, QUARTILES)


def numeric_summary(df: DataFrame, cols: list[str], approximate: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column."""
    m = _moments(df, cols)
    q = _quartiles(df, cols, approximate)
    rows = []
    for c in cols:
        s = m[c]
        std = s["std"] if s["n"] >= 2 else None
        rows.append(
            (c, s["n"], s["mean"], std, s["min"], q[c][0.25], q[c][0.5], q[c][0.75], s["max"])
        )
    schema = (
        "column_name string, count bigint, mean double, std double, min double, q25 double, "
        "median double, q75 double, max double"
    )
    return df.sparkSession.createDataFrame(rows, schema)


def skewness(df: DataFrame, cols: list[str]) -> DataFrame:
    """Bias-adjusted sample skewness g1 * sqrt(n(n-1)) / (n-2); null below
    three values and 0 for a constant column."""
    aggs = []
    for i, c in enumerate(cols):
        v = clean_double(_q(c))
        aggs += [F.count(v).alias(f"n{i}"), F.skewness(v).alias(f"g{i}"), F.var_pop(v).alias(f"v{i}")]
    row = df.agg(*aggs)
    structs = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}").cast("double")
        adj = F.col(f"g{i}") * F.sqrt(n * (n - 1)) / (n - 2)
        val = F.when(F.col(f"n{i}") < 3, F.lit(None)).when(F.col(f"v{i}") == 0, F.lit(0.0)).otherwise(adj)
        structs.append(
            F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("n"), val.cast("double").alias("skewness"))
        )
    return row.select(F.inline(F.array(*structs)))


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows;
    null (never an error) for fewer than two pairs or a constant side."""
    vals = {c: clean_double(_q(c)) for c in cols}
    aggs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for k, (a, b) in enumerate(pairs):
        x, y = vals[a], vals[b]
        aggs += [
            F.regr_count(y, x).alias(f"n{k}"),
            F.regr_sxy(y, x).alias(f"sxy{k}"),
            F.regr_sxx(y, x).alias(f"sxx{k}"),
            F.regr_syy(y, x).alias(f"syy{k}"),
        ]
    row = df.agg(*aggs)
    structs = []
    for k, (a, b) in enumerate(pairs):
        den = F.sqrt(F.col(f"sxx{k}") * F.col(f"syy{k}"))
        corr = F.when(
            (F.col(f"n{k}") >= 2) & (den > 0), F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"sxy{k}") / den))
        )
        if a == b:
            corr = F.when((F.col(f"n{k}") >= 2) & (F.col(f"sxx{k}") > 0), F.lit(1.0))
        for left, right in {(a, b), (b, a)}:
            structs.append(
                F.struct(
                    F.lit(left).alias("column_a"), F.lit(right).alias("column_b"),
                    F.col(f"n{k}").cast("bigint").alias("n_pairs"), corr.alias("correlation"),
                )
            )
    return row.select(F.inline(F.array(*structs)))


def _fences(df, cols, approximate):
    q = _quartiles(df, cols, approximate)
    out = {}
    for c in cols:
        q1, med, q3 = q[c][0.25], q[c][0.5], q[c][0.75]
        if q1 is None:
            continue
        iqr = q3 - q1
        out[c] = (q1, med, q3, iqr, q1 - 1.5 * iqr, q3 + 1.5 * iqr)
    return out


def box_statistics(df: DataFrame, cols: list[str], approximate: bool = False) -> DataFrame:
    """Quartiles, IQR, whiskers at the farthest values inside 1.5 IQR, and
    the number of values outside the fences, per column with values."""
    f = _fences(df, cols, approximate)
    kept = [c for c in cols if c in f]
    aggs = []
    for i, c in enumerate(kept):
        v = clean_double(_q(c))
        lo, hi = f[c][4], f[c][5]
        aggs += [
            F.min(F.when(v >= lo, v)).alias(f"wl{i}"),
            F.max(F.when(v <= hi, v)).alias(f"wh{i}"),
            F.count(F.when((v < lo) | (v > hi), F.lit(1))).alias(f"o{i}"),
        ]
    if not kept:
        return df.sparkSession.createDataFrame([], _BOX_SCHEMA)
    row = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"), F.lit(f[c][0]).alias("q1"), F.lit(f[c][1]).alias("median"),
            F.lit(f[c][2]).alias("q3"), F.lit(f[c][3]).alias("iqr"), F.col(f"wl{i}").alias("whisker_low"),
            F.col(f"wh{i}").alias("whisker_high"), F.col(f"o{i}").alias("outlier_count"),
        )
        for i, c in enumerate(kept)
    ]
    return row.select(F.inline(F.array(*structs)))


_BOX_SCHEMA = (
    "column_name string, q1 double, median double, q3 double, iqr double, whisker_low double, "
    "whisker_high double, outlier_count bigint"
)


def iqr_outliers(df: DataFrame, cols: list[str], key: str = "TransactionId", approximate: bool = False) -> DataFrame:
    """(key, column_name, value) for each value strictly outside its fences."""
    f = _fences(df, cols, approximate)
    structs = []
    for c in cols:
        if c not in f:
            continue
        v = clean_double(_q(c))
        lo, hi = f[c][4], f[c][5]
        structs.append(
            F.when((v < lo) | (v > hi), F.struct(F.lit(c).alias("column_name"), v.alias("value")))
        )
    if not structs:
        return df.sparkSession.createDataFrame([], f"{key} string, column_name string, value double")
    return (
        df.select(key, F.filter(F.array(*structs), lambda s: s.isNotNull()).alias("o"))
        .select(key, F.inline("o"))
    )


def histogram(df: DataFrame, cols: list[str]) -> DataFrame:
    """Equal-width histogram per column; width = min(Freedman-Diaconis,
    Sturges), Sturges alone when the IQR is 0; one bin for a constant.
    Only non-empty bins are returned; bin i (1-based) is [lower, upper) and
    the last bin also holds the maximum."""
    m = _moments(df, cols)
    q = exact_quantiles(df, cols, [0.25, 0.75])
    spec = {}
    for c in cols:
        n, lo, hi = m[c]["n"], m[c]["min"], m[c]["max"]
        if not n:
            continue
        r = hi - lo
        if r == 0:
            k = 1
        else:
            iqr = q[c][0.75] - q[c][0.25]
            h = r / (math.log2(n) + 1)
            if iqr > 0:
                h = min(h, 2 * iqr * n ** (-1 / 3))
            k = max(1, math.ceil(r / h))
        spec[c] = (lo, r, k)
    if not spec:
        return df.sparkSession.createDataFrame([], "column_name string, bin bigint, lower double, upper double, count bigint")
    params = df.sparkSession.createDataFrame(
        [(c, lo, r, k) for c, (lo, r, k) in spec.items()], "column_name string, lo double, r double, k bigint"
    )
    vals = stack(df, list(spec), "double").filter(F.col("value").isNotNull())
    joined = vals.join(F.broadcast(params), "column_name")

    def edge(i):
        return F.col("lo") + i * F.col("r") / F.col("k")

    guess = F.when(F.col("r") == 0, F.lit(1)).otherwise(
        F.least(F.col("k"), F.floor((F.col("value") - F.col("lo")) * F.col("k") / F.col("r")) + 1)
    ).cast("bigint")
    fixed = joined.withColumn("b0", F.greatest(F.lit(1).cast("bigint"), guess)).withColumn(
        "bin",
        F.when((F.col("b0") > 1) & (F.col("value") < edge(F.col("b0") - 1)), F.col("b0") - 1)
        .when((F.col("b0") < F.col("k")) & (F.col("value") >= edge(F.col("b0"))), F.col("b0") + 1)
        .otherwise(F.col("b0")),
    )
    counts = fixed.groupBy("column_name", "bin", "lo", "r", "k").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "column_name", "bin",
        F.when(F.col("r") == 0, F.col("lo")).otherwise(edge(F.col("bin") - 1)).alias("lower"),
        F.when(F.col("r") == 0, F.col("lo")).otherwise(edge(F.col("bin"))).alias("upper"),
        "count",
    )


def density_curve(df: DataFrame, cols: list[str], points: int = DENSITY_POINTS) -> DataFrame:
    """Gaussian kernel density on ``points`` grid points from min to max, with
    bandwidth s * n^(-1/5), for columns with two or more distinct values.

    Values are first grouped with their multiplicity, so the work is
    (distinct values x grid points), spread over all tasks.
    """
    vals = stack(df, cols, "double").filter(F.col("value").isNotNull())
    counts = vals.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cnt"))
    m = _moments(df, cols)
    distinct = {r["column_name"]: r["d"] for r in counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("d")).collect()}
    spec = []
    for c in cols:
        if distinct.get(c, 0) < 2:
            continue
        n, s = m[c]["n"], m[c]["std"]
        h = s * n ** (-0.2)
        step = (m[c]["max"] - m[c]["min"]) / (points - 1)
        spec.append((c, float(m[c]["min"]), float(step), float(h), float(n)))
    if not spec:
        return df.sparkSession.createDataFrame([], "column_name string, point int, x double, density double")
    params = df.sparkSession.createDataFrame(spec, "column_name string, lo double, step double, h double, n double")
    grid = F.transform(
        F.sequence(F.lit(0), F.lit(points - 1)),
        lambda i: F.col("cnt") * F.exp(-F.pow(F.col("lo") + i * F.col("step") - F.col("value"), 2) / (2 * F.col("h") * F.col("h"))),
    )
    contrib = counts.join(F.broadcast(params), "column_name").select(
        "column_name", "lo", "step", "h", "n", F.posexplode(grid).alias("point", "c")
    )
    summed = contrib.groupBy("column_name", "point", "lo", "step", "h", "n").agg(F.sum("c").alias("s"))
    return summed.select(
        "column_name", F.col("point").cast("int"),
        (F.col("lo") + F.col("point") * F.col("step")).alias("x"),
        (F.col("s") / (F.col("n") * F.col("h") * F.lit(math.sqrt(2 * math.pi)))).alias("density"),
    )


def category_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Row count of every non-null value of each column.

    Columns are counted one after another, each from its own column of the files, so a task
    holds the distinct values of one column and not of all.
    """
    def counts(c: str) -> DataFrame:
        values = df.select(_q(c).cast("string").alias("value")).filter(F.col("value").isNotNull())
        return values.groupBy("value").agg(F.count(F.lit(1)).alias("count")).select(F.lit(c).alias("column_name"), "value", "count")

    return reduce(DataFrame.unionByName, map(counts, cols))


def top_values(counts: DataFrame, columns: list[str], k: int = 10) -> DataFrame:
    """Top ``k`` values per column by count, ties to the smaller value.

    Each column is a sort-with-limit, which Spark runs as a per-partition
    bounded top-k followed by a merge of at most k rows per partition, so no
    column's values are ever gathered or fully sorted in one task.  On
    ``category_counts`` each top-k computes the counts of its own column only,
    so they are neither written nor sorted by column.
    """
    parts = [
        counts.filter(F.col("column_name") == F.lit(c)).orderBy(F.desc("count"), F.asc("value")).limit(k)
        for c in columns
    ]
    top = parts[0]
    for p in parts[1:]:
        top = top.unionByName(p)
    # At most k rows per column remain: numbering them is a tiny window.
    rank = F.row_number().over(Window.partitionBy("column_name").orderBy(F.desc("count"), F.asc("value")))
    return top.select("column_name", rank.cast("int").alias("rank"), "value", "count")


def fraud_rate_by_category(df: DataFrame, cols: list[str], flag: str = "FraudResult") -> DataFrame:
    """Rows, confirmed frauds and fraud rate for every value (null included)."""
    s = stack(df, cols, keep=[flag])
    return (
        s.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("row_count"), F.count(F.when(F.col(flag) == 1, F.lit(1))).alias("fraud"))
        .withColumn("fraud_rate", F.col("fraud") / F.col("row_count"))
    )


def preview(df: DataFrame, key: str = "TransactionId", n: int = 5) -> DataFrame:
    """The ``n`` rows with the smallest key (a per-partition top-n, then a merge)."""
    return df.orderBy(key, *[c for c in df.columns if c != key]).limit(n)
