"""Jobs of the credit model on the complete feature definition: train, score and explain."""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import credit
from riskframe.operators import models as mdl
from riskframe.operators import split as spl
from riskframe.plans.training import LABEL, holdout_metrics, record_run
from riskframe.session import job_dir, materialize
from riskframe.sources.tables import load


def train_credit_model(labeled: DataFrame, root: str) -> tuple[PipelineModel, DataFrame]:
    """Fit on four fifths of the customers, save, record the run below ``root`` and reload.

    Returns the reloaded model and the payments of the other customers, with features.
    """
    start = dt.datetime.now()
    rows = credit.payment_features().transform(labeled).where(spl.usable())
    split = materialize(spl.stratified_group_split(rows.withColumn(LABEL, F.col(LABEL).cast("int"))), "credit_split")
    fitted = credit.fit_credit_model(split.where("split = 'train'"))
    test = split.where("split = 'test'").drop("split", "fold")
    run = record_run(labeled.sparkSession, fitted, "credit_logistic", {"C": 1.0}, holdout_metrics(on_features(fitted), test), start, root, "credit")
    return PipelineModel.load(run.first()["model_uri"]), test


def on_features(model: PipelineModel) -> PipelineModel:
    """The model for payments that already have their time and customer features."""
    return PipelineModel(stages=model.stages[1:])


def train_full_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the credit model and score the payments of customers it has never seen."""
    model, test = train_credit_model(load(spark, data_dir, "labeled_transactions"), job_dir(spark, "credit"))
    return mdl.with_probabilities(on_features(model), test).select(
        "TransactionId", "CustomerId", LABEL, "class_0_prob", "class_1_prob", "predicted_class")


def score_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One risk probability per customer of payments, from the model of the labelled extract."""
    model, _ = train_credit_model(load(spark, data_dir, "labeled_transactions"), job_dir(spark, "credit"))
    return credit.customer_scores(model, load(spark, data_dir, "payments"))


def explain_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much each input of the credit model raises or lowers every customer's log-odds."""
    model, _ = train_credit_model(load(spark, data_dir, "labeled_transactions"), job_dir(spark, "credit"))
    return credit.customer_contributions(model, load(spark, data_dir, "payments"))
