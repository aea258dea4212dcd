"""Per-customer state maintained from a stream of arriving payments.

The state lives in Spark's checkpointed state store (one grouped aggregate
per customer, partially aggregated per micro-batch, so a hot customer costs
no more than others).  For amount aggregates, each micro-batch emits the
customers it changed into an update log; the current table is the newest row
per customer.  For RFM, each micro-batch writes the whole current table.  A restart from the checkpoint resumes without losing or
double-counting rows; late rows simply count, nothing is dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import clean_double
from riskframe.functions.time import wall_clock, wall_clock_literal, whole_days_between
from riskframe.operators.customers import AGGREGATE_COLUMNS
from riskframe.streaming.sinks import latest_per_key, run_stream, write_batch

RFM_VALUES = ["recency", "frequency", "monetary"]


def aggregate_updates(payments: DataFrame) -> DataFrame:
    """Streaming aggregate: total, mean, count, sample deviation per customer."""
    amount = clean_double(F.col("Amount"))
    return payments.filter(F.col("CustomerId").isNotNull()).groupBy("CustomerId").agg(
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_transaction_amount"),
        F.avg(amount).alias("avg_transaction_amount"),
        F.count(amount).alias("transaction_count"),
        F.coalesce(F.stddev_samp(amount), F.lit(0.0)).alias("std_transaction_amount"),
    )


def rfm_updates(payments: DataFrame, snapshot: dt.datetime) -> DataFrame:
    """Streaming aggregate: recency at ``snapshot``, frequency and monetary."""
    amount = clean_double(F.col("Amount"))
    agg = payments.filter(F.col("CustomerId").isNotNull()).groupBy("CustomerId").agg(
        F.max(wall_clock(F.col("TransactionStartTime"))).alias("last_seen"),
        F.count(amount).alias("frequency"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("monetary"),
    )
    return agg.select(
        "CustomerId",
        whole_days_between(F.col("last_seen"), wall_clock_literal(snapshot)).alias("recency"),
        "frequency",
        "monetary",
    )


def maintain(updates: DataFrame, out: str, checkpoint: str, mode: str = "update", every: str | None = None):
    """Run an aggregate into ``out``: the changed rows of each batch, or the whole
    table after each batch (``mode`` complete)."""
    writer = updates.writeStream.outputMode(mode).foreachBatch(
        lambda df, batch_id: write_batch(df, out, batch_id)
    )
    return run_stream(writer, checkpoint, every)


def current_table(spark, out: str, value_cols: list[str], key: str = "CustomerId") -> DataFrame:
    return latest_per_key(spark.read.parquet(out), key, value_cols)


def customer_aggregates_stream(payments: DataFrame, out: str, checkpoint: str, every: str | None = None) -> DataFrame:
    maintain(aggregate_updates(payments), out, checkpoint, every=every)
    return current_table(payments.sparkSession, out, AGGREGATE_COLUMNS)


def rfm_stream(payments: DataFrame, snapshot: dt.datetime, out: str, checkpoint: str, every: str | None = None) -> DataFrame:
    """Write the whole RFM table after each batch; returns the newest one."""
    maintain(rfm_updates(payments, snapshot), out, checkpoint, "complete", every)
    tables = payments.sparkSession.read.parquet(out)
    newest = tables.agg(F.max("batch")).first()[0]
    return tables.where(F.col("batch") == newest).select("CustomerId", *RFM_VALUES)
