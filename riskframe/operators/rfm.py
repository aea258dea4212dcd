"""Recency, frequency and monetary value (RFM) per customer."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import clean_double
from riskframe.functions.time import wall_clock, wall_clock_literal, whole_days_between


def with_event_time(tx: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """Ensure a wall-clock ``event_time`` column (parsing text when needed)."""
    if "event_time" in tx.columns:
        return tx
    field = tx.schema[time_col].dataType.typeName()
    t = F.col(time_col) if field.startswith("timestamp") else wall_clock(F.col(time_col))
    return tx.withColumn("event_time", t.cast("timestamp_ntz"))


def snapshot_date(tx: DataFrame) -> DataFrame:
    """One row: latest event time of all rows and that time plus one day."""
    t = with_event_time(tx)
    latest = t.agg(F.max("event_time").alias("max_event_time"))
    return latest.select(
        "max_event_time", (F.col("max_event_time") + F.expr("INTERVAL 1 DAY")).alias("snapshot")
    )


def rfm(
    tx: DataFrame,
    snapshot: dt.datetime | None = None,
    before_snapshot_only: bool = False,
    keep_rows: bool = False,
    amount_stats: bool = False,
) -> DataFrame:
    """Recency (whole days), frequency and monetary value per customer.

    Without ``snapshot`` the default is the latest event time of *all* rows
    (null customers included) plus one day, computed in the same job as a
    one-row aggregate joined by broadcast.  Later transactions are not
    excluded unless ``before_snapshot_only``, so recency can be negative.
    Frequency counts non-null amounts; monetary sums them (0 if none).
    ``amount_stats`` adds the mean and sample deviation of those amounts
    from the same aggregate (frequency and monetary already are the count
    and total), so a customer report needs no second pass.
    """
    t = with_event_time(tx)
    if before_snapshot_only:
        if snapshot is None:
            raise ValueError("before_snapshot_only needs an explicit snapshot")
        t = t.filter(F.col("event_time") < wall_clock_literal(snapshot))
    amount = clean_double(F.col("Amount"))
    aggs = [
        F.max("event_time").alias("last_seen"),
        F.count(amount).alias("frequency"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("monetary"),
    ]
    extra = []
    if amount_stats:
        aggs.append(F.avg(amount).alias("avg_transaction_amount"))
        aggs.append(F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias("std_transaction_amount"))
        extra += ["avg_transaction_amount", "std_transaction_amount"]
    if keep_rows:
        aggs.append(F.count(F.lit(1)).alias("_rows"))
        extra.append("_rows")
    per_customer = t.filter(F.col("CustomerId").isNotNull()).groupBy("CustomerId").agg(*aggs)
    if snapshot is None:
        snap = F.broadcast(snapshot_date(t).select("snapshot"))
        per_customer = per_customer.crossJoin(snap)
        snap_col = F.col("snapshot")
    else:
        snap_col = wall_clock_literal(snapshot)
    return per_customer.select(
        "CustomerId",
        whole_days_between(F.col("last_seen"), snap_col).alias("recency"),
        "frequency",
        "monetary",
        *extra,
    )


def rfm_scaled(rfm_df: DataFrame) -> DataFrame:
    """Z-score recency, frequency and monetary over customers with a recency.

    Population deviation; a zero deviation counts as 1.  Mean and deviation
    come from one small aggregate that is joined by broadcast.
    """
    kept = rfm_df.filter(F.col("recency").isNotNull())
    cols = ["recency", "frequency", "monetary"]
    stats = kept.agg(
        *[F.avg(c).alias(f"{c}_mean") for c in cols],
        *[F.stddev_pop(c).alias(f"{c}_sd") for c in cols],
    )
    out = kept.crossJoin(F.broadcast(stats))
    scaled = [
        ((F.col(c) - F.col(f"{c}_mean"))
         / F.when(F.col(f"{c}_sd") == 0, F.lit(1.0)).otherwise(F.col(f"{c}_sd"))).alias(f"{c}_z")
        for c in cols
    ]
    extra = [c for c in rfm_df.columns if c.startswith("_")]
    return out.select("CustomerId", *cols, *scaled, *extra)
