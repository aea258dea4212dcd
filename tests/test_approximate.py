"""Sketch-based variants: every quartile is a column value whose rank lies
within 0.01 n of its target, and box statistics follow exactly from it."""

import duckdb
import numpy as np

from riskframe.plans import features, profiling
from riskframe.sources.schemas import NUMERIC_COLUMNS


def column_values(small_dir, col):
    con = duckdb.connect()
    vals = con.execute(
        f"SELECT CAST({col} AS DOUBLE) FROM read_parquet('{small_dir}/payments.parquet') "
        f"WHERE {col} IS NOT NULL AND NOT isnan(CAST({col} AS DOUBLE))"
    ).fetchall()
    return np.sort(np.array([v[0] for v in vals]))


def rank_ok(sorted_vals, value, p):
    n = len(sorted_vals)
    lo = np.searchsorted(sorted_vals, value, side="left")
    hi = np.searchsorted(sorted_vals, value, side="right") - 1
    target = p * (n - 1)
    if lo > hi:
        return False
    return max(lo, min(hi, target)) - target <= 0.01 * n and target - min(hi, max(lo, target)) <= 0.01 * n


def test_numeric_summary_approx(spark, small_dir):
    rows = {r.column_name: r for r in profiling.numeric_summary_approx_report(spark, small_dir).collect()}
    exact = {r.column_name: r for r in profiling.numeric_summary_report(spark, small_dir).collect()}
    for c in NUMERIC_COLUMNS:
        vals = column_values(small_dir, c)
        r = rows[c]
        assert r.q25 <= r.median <= r.q75
        for p, v in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            assert rank_ok(vals, v, p)
        assert (r["count"], r["min"], r["max"]) == (exact[c]["count"], exact[c]["min"], exact[c]["max"])


def test_box_statistics_approx_follow_from_quartiles(spark, small_dir):
    for r in profiling.box_statistics_approx_report(spark, small_dir).collect():
        vals = column_values(small_dir, r.column_name)
        for p, v in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert rank_ok(vals, v, p)
        iqr = r.q3 - r.q1
        lo, hi = r.q1 - 1.5 * iqr, r.q3 + 1.5 * iqr
        assert r.iqr == iqr
        assert r.whisker_low == vals[vals >= lo].min() and r.whisker_high == vals[vals <= hi].max()
        assert r.outlier_count == int(((vals < lo) | (vals > hi)).sum())


def test_impute_median_approx(spark, small_dir):
    out = features.impute_median_approx_report(spark, small_dir).toPandas()
    con = duckdb.connect()
    raw = con.execute(f"SELECT TransactionId, Amount, Value FROM read_parquet('{small_dir}/payments.parquet')").df()
    assert len(out) == len(raw)
    for c in ("Amount", "Value"):
        vals = column_values(small_dir, c)
        missing = raw[c].isna()
        fills = set(out.loc[out["TransactionId"].isin(raw.loc[missing, "TransactionId"]), c])
        present = set(raw.loc[~missing, "TransactionId"])
        assert out.loc[out["TransactionId"].isin(present), c].notna().all()
        if missing.any():
            assert len(fills) >= 1
            for v in fills:
                assert rank_ok(vals, v, 0.5)
