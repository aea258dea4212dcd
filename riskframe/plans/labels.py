"""Proxy high-risk labels: RFM, scaling, segmentation and labelling jobs.

The data has no default label, so customers are segmented on recency,
frequency and monetary value and the stalest, least active segment is taken
as high risk.  ``create_target`` runs the whole chain once and keeps every
intermediate table, so the report jobs below are thin selections of it.
"""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import rfm as rfm_ops
from riskframe.operators import segments as seg
from riskframe.operators.joins import lookup_join
from riskframe.session import job_dir, materialize
from riskframe.sources.tables import load

RFM_COLUMNS = ["CustomerId", "recency", "frequency", "monetary"]


@dataclasses.dataclass
class RiskTarget:
    rfm: DataFrame          # CustomerId, recency, frequency, monetary, amount mean and deviation, _rows
    scaled: DataFrame       # + recency_z, frequency_z, monetary_z (clustered customers)
    segments: DataFrame     # CustomerId, cluster
    profile: DataFrame      # per cluster means and high_risk flag
    labels: DataFrame       # RFM + cluster + is_high_risk, one row per customer
    centroids: list


def create_target(
    tx: DataFrame, snapshot: dt.datetime | None = None, k: int = 3, use_mllib: bool = False, seed: int = 42
) -> RiskTarget:
    """Derive the per-customer proxy label from transactions.

    The scaled customer table is checkpointed (to ``spark.checkpoint.dir``)
    before the k-means rounds read it repeatedly.
    """
    r = rfm_ops.rfm(tx, snapshot=snapshot, keep_rows=True, amount_stats=True)
    r = materialize(r)
    scaled = materialize(rfm_ops.rfm_scaled(r))
    if use_mllib:
        segments, cents = seg.mllib_segments(scaled, k=k, seed=seed), []
    else:
        segments, cents = seg.kmeans_segments(scaled, k=k)
    segments = materialize(segments)
    profile = materialize(seg.segment_profile(r, segments))
    hr = seg.high_risk_cluster(profile)
    labels = materialize(seg.label_customers(r, segments, hr), "labels")
    return RiskTarget(r, scaled, segments, profile, labels, cents)


def attach_labels(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Every transaction row with its customer's label (null if none)."""
    return lookup_join(
        tx,
        labels.select("CustomerId", "is_high_risk"),
        "CustomerId",
        key_rows=labels.select("CustomerId", "_rows"),
        spread_by=["TransactionId"],
    )


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "payments")


def snapshot_date_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default RFM snapshot: latest wall-clock event time plus one day."""
    return rfm_ops.snapshot_date(_payments(spark, data_dir))


def rfm_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per customer at the default snapshot."""
    return rfm_ops.rfm(_payments(spark, data_dir)).select(*RFM_COLUMNS)


def rfm_at_snapshot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM per customer at 2024-01-15 00:00, later payments still counted."""
    snap = dt.datetime(2024, 1, 15)
    return rfm_ops.rfm(_payments(spark, data_dir), snapshot=snap).select(*RFM_COLUMNS)


def rfm_point_in_time_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM as of 2024-01-01 00:00 over only the payments before that moment."""
    snap = dt.datetime(2024, 1, 1)
    return rfm_ops.rfm(_payments(spark, data_dir), snapshot=snap, before_snapshot_only=True).select(
        *RFM_COLUMNS
    )


def rfm_scaled_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scored RFM of customers with a recency: the input of segmentation."""
    return rfm_ops.rfm_scaled(rfm_ops.rfm(_payments(spark, data_dir))).select(
        *RFM_COLUMNS, "recency_z", "frequency_z", "monetary_z"
    )


def rfm_segments_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproducible k-means cluster (k = 3) of each customer on scaled RFM."""
    return create_target(_payments(spark, data_dir)).segments.select("CustomerId", "cluster")


def rfm_segments_mllib_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spark ML seeded k-means cluster of each customer, with its RFM values."""
    t = create_target(_payments(spark, data_dir), use_mllib=True)
    return t.labels.filter(F.col("cluster").isNotNull()).select(
        *RFM_COLUMNS, "cluster", "is_high_risk"
    )


def segment_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean unscaled RFM per segment and the high-risk segment flag."""
    return create_target(_payments(spark, data_dir)).profile


def segment_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether three segments suit the customers: two to eight compared, with the
    number of customers that each would label high risk."""
    scaled = materialize(rfm_ops.rfm_scaled(rfm_ops.rfm(_payments(spark, data_dir))))
    return seg.compare_segment_counts(scaled, list(range(2, 9)))


def risk_labels_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customers are high risk: one 0/1 label per customer."""
    return create_target(_payments(spark, data_dir)).labels.select("CustomerId", "is_high_risk")


def labeled_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its customer's proxy label, written as Parquet."""
    tx = _payments(spark, data_dir)
    t = create_target(tx)
    out = job_dir(spark, "labeled_transactions")
    attach_labels(tx, t.labels).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def create_risk_target_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which customers are high risk: writes the customer RFM table (with
    cluster and label) and the labelled payments, returns the customer table."""
    tx = _payments(spark, data_dir)
    t = create_target(tx)
    out = job_dir(spark, "risk_target")
    customers = t.labels.select(*RFM_COLUMNS, "cluster", "is_high_risk")
    customers.write.mode("overwrite").parquet(f"{out}/customers")
    attach_labels(tx, t.labels).write.mode("overwrite").parquet(f"{out}/labeled_transactions")
    return spark.read.parquet(f"{out}/customers")


def fraud_rate_by_segment(tx: DataFrame, labels: DataFrame) -> DataFrame:
    """Confirmed-fraud rate of payments per customer segment and proxy label
    (rows without a segment form their own null group), relating the proxy
    label to the only observed outcome."""
    seg_of = labels.select("CustomerId", "cluster", "is_high_risk")
    rows = lookup_join(
        tx.select("TransactionId", "CustomerId", "FraudResult"), seg_of, "CustomerId",
        key_rows=labels.select("CustomerId", "_rows"), spread_by=["TransactionId"],
    )
    return rows.groupBy("cluster", "is_high_risk").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count(F.when(F.col("FraudResult") == 1, 1)).alias("fraud"),
        (F.count(F.when(F.col("FraudResult") == 1, 1)) / F.count(F.lit(1))).alias("fraud_rate"),
    )


def fraud_rate_by_segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud rate of payments per RFM segment and proxy label."""
    tx = _payments(spark, data_dir)
    return fraud_rate_by_segment(tx, create_target(tx).labels)


def label_consistency(labeled: DataFrame) -> DataFrame:
    """Per label value (null included): rows, distinct customers, and the
    number of customers in the whole table carrying two or more labels."""
    per_label = labeled.groupBy("is_high_risk").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_distinct("CustomerId").alias("customers")
    )
    conflicting = (
        labeled.filter(F.col("CustomerId").isNotNull() & F.col("is_high_risk").isNotNull())
        .groupBy("CustomerId").agg(F.count_distinct("is_high_risk").alias("_k"))
        .agg(F.count(F.when(F.col("_k") > 1, 1)).alias("conflicting"))
    )
    return per_label.crossJoin(F.broadcast(conflicting)).select(
        "is_high_risk", "row_count", "customers", "conflicting"
    )


def label_consistency_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label values of the labelled extract and customers with two labels."""
    return label_consistency(load(spark, data_dir, "labeled_transactions"))


def customer_risk_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: amount aggregates, RFM, segment and label."""
    t = create_target(_payments(spark, data_dir))
    return t.labels.select(
        "CustomerId", F.col("monetary").alias("total_transaction_amount"), "avg_transaction_amount",
        F.col("frequency").alias("transaction_count"), "std_transaction_amount", "recency", "frequency",
        "monetary", "cluster", "is_high_risk",
    )
