"""Request validation, scoring and run selection."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.validation import PREDICT_REQUEST, RISK_REQUEST, validate
from riskframe.operators.customers import AGGREGATE_COLUMNS, attach_customer_aggregates
from riskframe.operators.models import with_probabilities
from riskframe.session import materialize

# The five request features stand for these model inputs, in order.
REQUEST_FEATURE_MAP = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]
RISK_NUMERIC = ["Amount", "Value", "CountryCode", "PricingStrategy", *AGGREGATE_COLUMNS]


def validate_requests(requests: DataFrame) -> DataFrame:
    """request_id, valid, errors, feature_1 ... feature_5 for every row."""
    return validate(requests, PREDICT_REQUEST, keep=["request_id"])


def validate_transactions(requests: DataFrame) -> DataFrame:
    """request_id, valid, errors and the nine typed risk-request fields."""
    return validate(requests, RISK_REQUEST, keep=["request_id"])


def valid_only(checked: DataFrame) -> DataFrame:
    """Valid rows of a validated batch table.

    The validated table is checkpointed first: it is read once more for the
    filter, and a filter written directly over the validation expressions
    makes the optimizer's constraint inference grow with every field alias.
    """
    return materialize(checked).filter(F.col("valid"))


def quarantine(requests: DataFrame) -> DataFrame:
    """Invalid requests unchanged, with their errors."""
    cols = ["request_id", "received_at", "client_id", "body"]
    checked = materialize(validate(requests, PREDICT_REQUEST, keep=cols))
    return checked.filter(~F.col("valid")).select(*cols, "errors")


def score_features(model: PipelineModel, valid: DataFrame) -> DataFrame:
    """Score validated five-feature requests with a model fitted on the named
    transaction features: request_id, class_0_prob, class_1_prob, predicted_class."""
    named = valid.select(
        "request_id", *[F.col(f"feature_{i + 1}").alias(n) for i, n in enumerate(REQUEST_FEATURE_MAP)]
    )
    return with_probabilities(model, named).select("request_id", "class_0_prob", "class_1_prob", "predicted_class")


def risk_request_features(valid: DataFrame, aggregates: DataFrame) -> DataFrame:
    """Valid risk requests with the stored aggregates of their customer
    (customers missing from the store get nulls and std 0)."""
    fields = [n for n, _ in RISK_REQUEST]
    requests = valid.select("request_id", *fields)
    return attach_customer_aggregates(requests, aggregates, spread_by=["request_id"]).select(
        "request_id", *fields, *AGGREGATE_COLUMNS
    )


def risk_scores(model: PipelineModel, features: DataFrame) -> DataFrame:
    """request_id, CustomerId and the model's high-risk probability."""
    return with_probabilities(model, features).select(
        "request_id", "CustomerId", F.col("class_1_prob").alias("risk_probability")
    )


def latest_run(runs: DataFrame, experiment_id: str = "1") -> DataFrame:
    """Newest run of an experiment (any status); ties to the smallest run_id."""
    return (
        runs.filter(F.col("experiment_id") == experiment_id)
        .orderBy(F.desc("start_time"), F.asc("run_id"))
        .limit(1)
        .select("run_id", "run_name", "status", "start_time", "model_uri")
    )


def require_latest_run(runs: DataFrame, experiment_id: str = "1"):
    row = latest_run(runs, experiment_id).first()
    if row is None:
        raise RuntimeError(f"no runs found for experiment {experiment_id}")
    return row


def run_leaderboard(runs: DataFrame) -> DataFrame:
    """Finished runs ranked by holdout ROC AUC within each experiment."""
    w = Window.partitionBy("experiment_id").orderBy(
        F.desc_nulls_last("roc_auc"), F.desc("start_time"), F.asc("run_id")
    )
    return runs.filter(F.col("status") == "FINISHED").select(
        "experiment_id", F.row_number().over(w).alias("rank"), "run_id", "run_name", "roc_auc", "accuracy",
        "precision", "recall", "f1",
    )
