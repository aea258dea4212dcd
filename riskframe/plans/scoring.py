"""Request validation, scoring and run-selection jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import customers as cust
from riskframe.operators import models as mdl
from riskframe.operators import scoring as sc
from riskframe.operators import split as spl
from riskframe.operators.credit import INPUTS, fit_inputs, payment_features
from riskframe.plans import training as tr
from riskframe.plans.labels import attach_labels, create_target
from riskframe.session import exists, job_dir, materialize, shared_dir
from riskframe.sources.schemas import MODEL_RUNS
from riskframe.sources.tables import load


def validate_requests_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed features or per-field errors for every scoring request."""
    return sc.validate_requests(load(spark, data_dir, "predict_requests"))


def validate_transactions_report(spark, data_dir):
    """Typed fields or per-field errors for every risk request."""
    return sc.validate_transactions(load(spark, data_dir, "risk_requests"))


def request_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """The C = 1 logistic model fitted on the train rows of the labelled extract."""
    s = tr.split_frame(load(spark, data_dir, "labeled_transactions"))
    return tr.fit_logistic(s.filter(F.col("split") == "train"))


def score_requests_report(spark, data_dir):
    """Valid scoring requests scored by the logistic model."""
    model = request_model(spark, data_dir)
    return sc.score_features(model, sc.valid_only(sc.validate_requests(load(spark, data_dir, "scoring_requests"))))


def stored_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer amount aggregates over payments, written to the shared
    folder (the table scoring jobs and streams join)."""
    path = f"{job_dir(spark, 'customer_aggregates')}/table"
    cust.customer_aggregates(load(spark, data_dir, "payments")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def risk_request_features_report(spark, data_dir):
    """Valid risk requests with their customer's stored amount aggregates."""
    valid = sc.valid_only(sc.validate_transactions(load(spark, data_dir, "risk_requests")))
    return sc.risk_request_features(valid, stored_aggregates(spark, data_dir))


def fit_risk_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    """Logistic model of the label on transaction-shaped inputs: amounts,
    codes and the customer's aggregates over the labelled extract."""
    labeled = load(spark, data_dir, "labeled_transactions")
    enriched = cust.customer_features(labeled)
    frame = spl.training_frame(enriched, sc.RISK_NUMERIC)
    return mdl.LogisticC(inputCols=sc.RISK_NUMERIC, labelCol="is_high_risk").fit(materialize(frame))


def risk_scores_report(spark, data_dir):
    """One high-risk probability per valid risk request, keyed by customer."""
    model = fit_risk_model(spark, data_dir)
    feats = risk_request_features_report(spark, data_dir)
    history = ["total_transaction_amount", "avg_transaction_amount", "transaction_count"]
    return sc.risk_scores(model, feats.fillna(0.0, subset=history))


def latest_run_report(spark, data_dir):
    """Newest run of experiment 1 in the run table."""
    return sc.latest_run(load(spark, data_dir, "model_runs"), "1")


def run_leaderboard_report(spark, data_dir):
    """Finished runs ranked by holdout ROC AUC within each experiment."""
    return sc.run_leaderboard(load(spark, data_dir, "model_runs"))


def score_latest(spark: SparkSession, runs: DataFrame, requests: DataFrame, experiment_id: str = "1") -> DataFrame:
    """Load the newest run's model once and score validated requests."""
    row = sc.require_latest_run(runs, experiment_id)
    model = PipelineModel.load(row["model_uri"])
    return sc.score_features(model, sc.valid_only(sc.validate_requests(requests)))


def recorded_runs(spark: SparkSession, root: str) -> DataFrame | None:
    """The run table below ``root``, or None before the first training."""
    return spark.read.schema(MODEL_RUNS).parquet(f"{root}/runs") if exists(spark, f"{root}/runs") else None


def score_latest_job(spark: SparkSession, data_dir: str, models_root: str | None = None) -> DataFrame:
    """Score the requests with the newest model recorded below ``models_root``.

    By default that is one folder for all calls, below the shared folder.  A first model is
    trained only where no run has been recorded yet.
    """
    root = models_root or f"{shared_dir(spark)}/riskframe/request_models"
    runs = recorded_runs(spark, root)
    if runs is None:
        start = dt.datetime.now()
        split = tr.split_frame(load(spark, data_dir, "labeled_transactions"))
        model = tr.fit_logistic(split.where("split = 'train'"))
        runs = tr.record_run(spark, model, "logistic_regression", {"C": 1.0}, tr.holdout_metrics(model, split.where("split = 'test'")), start, root)
    return score_latest(spark, runs, load(spark, data_dir, "scoring_requests"))


def retrain_from_raw_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw payments: derive the proxy label, build the complete feature definition, tune
    and evaluate both families and record the runs.  The holdout and the folds keep customers
    whole, as the label is one per customer; the saved models score raw payments."""
    tx = load(spark, data_dir, "payments")
    labeled = attach_labels(tx, create_target(tx).labels).where(spl.usable())
    split = materialize(spl.stratified_group_split(payment_features().transform(labeled)), "retrain_split")
    inputs, _ = fit_inputs(split.where("split = 'train'"))
    prepared = materialize(inputs.transform(split).select(INPUTS, tr.LABEL, "split", "fold"), "retrain_inputs")
    return tr.train_models(prepared, job_dir(spark, "retrain"), features=[INPUTS], before=[payment_features(), inputs])
