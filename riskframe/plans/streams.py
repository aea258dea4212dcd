"""Streaming jobs over the payment and request tables.

Each job reads its table as a stream of files and returns the resulting table.  Models,
checkpoints and sinks live in ``folder``.  A job that is called again with the same folder goes on
where it stopped, with the model and the customer table it began with; without one it starts
over in a new folder below ``spark.checkpoint.dir``.  A job ends when everything available
is processed, or, with ``every`` (such as "10 seconds"), when its query is stopped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators.customers import customer_aggregates
from riskframe.plans.scoring import fit_risk_model, request_model
from riskframe.functions.time import wall_clock
from riskframe.session import exists, job_dir, materialize
from riskframe.sources.tables import load, stream_table
from riskframe.streaming import aggregates as agg_stream
from riskframe.streaming import enrich
from riskframe.streaming import requests as req_stream
from riskframe.streaming.store import AggregateStore

RFM_STREAM_SNAPSHOT = dt.datetime(2024, 2, 1)


def _stored_model(spark: SparkSession, root: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The model that the job began with; fitted and saved by its first call."""
    path, whole = f"{root}/model", f"{root}/model_is_whole"
    if not exists(spark, f"{whole}/_SUCCESS"):
        fit().write().overwrite().save(path)
        spark.range(1).write.mode("overwrite").parquet(whole)  # a save that broke off is repeated
    return PipelineModel.load(path)


def _stored_aggregates(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """The customer table that the job joins, written by its first call."""
    path = f"{root}/aggregates"
    if not exists(spark, f"{path}/_SUCCESS"):
        customer_aggregates(load(spark, data_dir, "payments")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def customer_aggregates_stream_job(spark: SparkSession, data_dir: str, folder: str | None = None, every: str | None = None) -> DataFrame:
    """Per-customer amount aggregates maintained from the payment stream."""
    root = folder or job_dir(spark, "aggregates_stream")
    return agg_stream.customer_aggregates_stream(
        stream_table(spark, data_dir, "payments"), f"{root}/updates", f"{root}/checkpoint", every
    ).select("CustomerId", "total_transaction_amount", "avg_transaction_amount", "transaction_count",
             "std_transaction_amount")


def rfm_stream_job(spark: SparkSession, data_dir: str, folder: str | None = None, every: str | None = None) -> DataFrame:
    """RFM at 2024-02-01 00:00 maintained from the payment stream."""
    root = folder or job_dir(spark, "rfm_stream")
    return agg_stream.rfm_stream(
        stream_table(spark, data_dir, "payments"), RFM_STREAM_SNAPSHOT, f"{root}/updates", f"{root}/checkpoint", every
    ).select("CustomerId", "recency", "frequency", "monetary")


def customer_features_stream_job(spark: SparkSession, data_dir: str, folder: str | None = None, every: str | None = None) -> DataFrame:
    """Arriving payments with time parts and stored customer aggregates."""
    root = folder or job_dir(spark, "features_stream")
    stored = _stored_aggregates(spark, data_dir, root)
    enrich.customer_features_stream(
        stream_table(spark, data_dir, "payments"), stored, f"{root}/out", f"{root}/checkpoint", every
    )
    return spark.read.parquet(f"{root}/out").drop("batch")


def request_quarantine_stream_job(spark: SparkSession, data_dir: str, folder: str | None = None, every: str | None = None) -> DataFrame:
    """Invalid scoring requests diverted from the request stream."""
    root = folder or job_dir(spark, "quarantine_stream")
    req_stream.quarantine_stream(stream_table(spark, data_dir, "predict_requests"), f"{root}/out", f"{root}/checkpoint", every)
    return spark.read.parquet(f"{root}/out").drop("batch")


def score_stream_job(spark: SparkSession, data_dir: str, folder: str | None = None, every: str | None = None) -> DataFrame:
    """Scores of valid requests from the request stream (logistic model)."""
    root = folder or job_dir(spark, "score_stream")
    model = _stored_model(spark, root, lambda: request_model(spark, data_dir))
    req_stream.score_stream(
        stream_table(spark, data_dir, "predict_requests"), model, f"{root}/results", f"{root}/rejected",
        f"{root}/checkpoint", every,
    )
    return req_stream.read_json_results(spark, f"{root}/results", req_stream.SCORE_SCHEMA)


def risk_request_stream_job(spark: SparkSession, data_dir: str, folder: str | None = None, every: str | None = None) -> DataFrame:
    """Risk probabilities of arriving risk requests, keyed by customer."""
    root = folder or job_dir(spark, "risk_stream")
    model = _stored_model(spark, root, lambda: fit_risk_model(spark, data_dir))
    stored = _stored_aggregates(spark, data_dir, root)
    req_stream.risk_request_stream(
        stream_table(spark, data_dir, "risk_requests"), model, stored,
        f"{root}/results", f"{root}/rejected", f"{root}/checkpoint", every,
    )
    return req_stream.read_json_results(spark, f"{root}/results", req_stream.RISK_SCHEMA)


def customer_aggregates_merge_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver payments in monthly batches (by the month of their event time;
    rows without a readable time form one more batch) and merge each into the
    aggregate store in turn; delivering a batch id again changes nothing."""
    store = AggregateStore(spark, f"{job_dir(spark, 'aggregate_store')}/store")
    tx = load(spark, data_dir, "payments")
    month = F.coalesce(F.date_format(wall_clock(F.col("TransactionStartTime")), "yyyy-MM"), F.lit("undated"))
    # Parting rows by month sorts them, so only what the store reads is taken along.
    needed = tx.select("CustomerId", "Amount", "TransactionStartTime", month.alias("_batch"))
    batched = materialize(needed, "payment_batches", partition_by=["_batch"])
    batches = sorted(r[0] for r in batched.select("_batch").distinct().collect())
    for b in batches:
        store.merge(batched.filter(F.col("_batch") == b).drop("_batch"), b)
    if batches:
        store.merge(batched.filter(F.col("_batch") == batches[0]).drop("_batch"), batches[0])
    return store.read()
