"""Streams of requests: quarantine of invalid ones, and scoring of valid
ones with a model loaded once per query.  Results are emitted as JSON
records to an append sink; every micro-batch writes its own folder, so a
restart from the checkpoint neither loses nor repeats a row."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.functions.validation import PREDICT_REQUEST, RISK_REQUEST
from riskframe.operators import scoring as sc
from riskframe.streaming.sinks import run_stream, write_batch

SCORE_SCHEMA = "request_id bigint, class_0_prob double, class_1_prob double, predicted_class int"
RISK_SCHEMA = "request_id bigint, CustomerId string, risk_probability double"


def quarantine_stream(requests: DataFrame, out: str, checkpoint: str, every: str | None = None):
    """Append invalid requests (unchanged, with errors) to a Parquet sink.

    Each micro-batch is validated into a cached table and then filtered, so
    the filter is planned over the cache rather than over the validation
    expressions themselves.
    """
    from riskframe.functions.validation import validate

    cols = ["request_id", "received_at", "client_id", "body"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate(batch, PREDICT_REQUEST, keep=cols).persist()
        try:
            write_batch(checked.filter(~F.col("valid")).select(*cols, "errors"), out, batch_id)
        finally:
            checked.unpersist()

    return run_stream(requests.writeStream.foreachBatch(handle), checkpoint, every)


def _as_json(df: DataFrame) -> DataFrame:
    return df.select(F.to_json(F.struct(*df.columns)).alias("value"))


def score_stream(
    requests: DataFrame, model: PipelineModel, results: str, rejected: str, checkpoint: str, every: str | None = None
):
    """Validate each arriving request; score valid ones, quarantine the rest."""
    from riskframe.functions.validation import validate

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate(batch, PREDICT_REQUEST, keep=["request_id", "received_at", "client_id", "body"]).persist()
        try:
            scored = sc.score_features(model, checked.filter("valid"))
            write_batch(_as_json(scored), results, batch_id, fmt="text")
            bad = checked.filter(~F.col("valid")).select("request_id", "received_at", "client_id", "body", "errors")
            write_batch(bad, rejected, batch_id)
        finally:
            checked.unpersist()

    return run_stream(requests.writeStream.foreachBatch(handle), checkpoint, every)


def risk_request_stream(
    requests: DataFrame, model: PipelineModel, stored: DataFrame, results: str, rejected: str, checkpoint: str,
    every: str | None = None,
):
    """Validate arriving risk requests, join stored customer aggregates,
    score and emit (request_id, CustomerId, risk_probability) as JSON.
    Invalid requests go to ``rejected`` with their errors."""
    from riskframe.functions.validation import validate

    table = stored.persist()
    cols = ["request_id", "received_at", "client_id", "body"]

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = validate(batch, RISK_REQUEST, keep=cols).persist()
        try:
            feats = sc.risk_request_features(checked.filter("valid").drop(*cols[1:]), table)
            feats = feats.fillna(0.0, subset=["total_transaction_amount", "avg_transaction_amount", "transaction_count"])
            write_batch(_as_json(sc.risk_scores(model, feats)), results, batch_id, fmt="text")
            write_batch(checked.filter(~F.col("valid")).select(*cols, "errors"), rejected, batch_id)
        finally:
            checked.unpersist()

    try:
        return run_stream(requests.writeStream.foreachBatch(handle), checkpoint, every)
    finally:
        table.unpersist()


def read_json_results(spark, results: str, schema: str) -> DataFrame:
    text = spark.read.text(results)
    return text.select(F.from_json("value", schema).alias("r")).select("r.*")
