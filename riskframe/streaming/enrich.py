"""Streaming feature input: arriving payments with time parts and the
stored per-customer aggregates (read once per query and cached)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.customers import AGGREGATE_COLUMNS, attach_customer_aggregates
from riskframe.operators.features import TimeFeatures
from riskframe.streaming.sinks import run_stream, write_batch

TIME_PARTS = ["transaction_hour", "transaction_day", "transaction_month", "transaction_year"]


def customer_features_stream(payments: DataFrame, stored: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Append one enriched row per arriving payment to ``out``.

    Each micro-batch is joined to the cached aggregate table with the
    hot-key-safe lookup join; nothing but the output is written.
    """
    table = stored.select("CustomerId", *AGGREGATE_COLUMNS).persist()
    time = TimeFeatures()

    def enrich(batch: DataFrame, batch_id: int) -> None:
        rows = time.transform(batch)
        key_rows = rows.where("CustomerId is not null").groupBy("CustomerId").agg(F.count("*").alias("_rows")).persist()
        try:
            joined = attach_customer_aggregates(rows, table, key_rows=key_rows)
            write_batch(joined.select("TransactionId", *TIME_PARTS, *AGGREGATE_COLUMNS), out, batch_id)
        finally:
            key_rows.unpersist()

    try:
        run_stream(payments.writeStream.foreachBatch(enrich), checkpoint, every)
    finally:
        table.unpersist()
