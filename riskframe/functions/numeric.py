"""Numeric helpers: missing-value normalisation and moment formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col) -> Column:
    """NaN counts as missing everywhere in the library, like null."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def clean_double(col) -> Column:
    """A column as double with NaN turned into null."""
    return nan_to_null(_c(col).cast("double"))


def safe_scale(std: float | None) -> float:
    """A zero (or undefined) deviation scales by 1, so constants map to 0."""
    return 1.0 if std is None or std == 0.0 else float(std)
