"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["payments", "labeled_transactions", "predict_requests", "risk_requests", "model_runs"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "to_pydatetime"):
        return v.to_pydatetime()
    if isinstance(v, (list, tuple)):
        return tuple(v)
    if hasattr(v, "tolist"):
        return tuple(v.tolist())
    if hasattr(v, "item"):
        return v.item()
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    df = df[cols].astype(object).where(pd.notna(df[cols]), None)
    return [tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None)]


def _key(row, float_cols):
    out = []
    for i, v in enumerate(row):
        if i in float_cols:
            out.append((v is None, 0.0 if v is None else float(f"{v:.6g}")))
        else:
            out.append((v is None, "" if v is None else str(v)))
    return out


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def mismatches(spark_df, expected: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9, limit: int = 5) -> list:
    """Differences between two results as multisets of rows (empty = equal)."""
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    cols = list(expected.columns)
    missing = [c for c in cols if c not in got.columns]
    if missing:
        return [f"missing columns {missing}"]
    if len(got) != len(expected):
        return [f"row count {len(got)} != {len(expected)}"]
    float_cols = {i for i, c in enumerate(cols) if pd.api.types.is_float_dtype(expected[c]) or pd.api.types.is_float_dtype(got[c])}
    g = sorted(_rows(got, cols), key=lambda r: _key(r, float_cols))
    e = sorted(_rows(expected, cols), key=lambda r: _key(r, float_cols))
    bad = []
    for a, b in zip(g, e):
        if not all(_close(x, y, rel, abs_) for x, y in zip(a, b)):
            bad.append((a, b))
            if len(bad) >= limit:
                break
    return bad
