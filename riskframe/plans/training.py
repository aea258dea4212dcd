"""Training-data, model and evaluation jobs over the labelled extract."""

from __future__ import annotations

import datetime as dt
import json
import uuid
from functools import partial
from threading import Lock

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import metrics as met
from riskframe.operators import models as mdl
from riskframe.operators import split as spl
from riskframe.operators import woe as woe_ops
from riskframe.session import job_dir, materialize, side_by_side
from riskframe.sources.schemas import ENCODED_CATEGORICAL_COLUMNS, MODEL_RUNS
from riskframe.sources.tables import load

FEATURES = spl.FEATURES
LABEL = "is_high_risk"
FAMILIES = ("logistic_regression", "random_forest")


def _labeled(spark, data_dir) -> DataFrame:
    return load(spark, data_dir, "labeled_transactions")


def split_frame(labeled: DataFrame, features: list[str] = FEATURES, group_col: str | None = None) -> DataFrame:
    """Training frame with ``split`` and ``fold``, materialised once.

    By default rows are split; with ``group_col`` (e.g. ``CustomerId``) whole
    groups are, so no customer's rows sit on both sides of the holdout or of
    a fold (the proxy label is per customer).
    """
    if group_col:
        frame = spl.training_frame(labeled, features, keep=[group_col])
        return materialize(spl.stratified_group_split(frame, group=group_col), "split")
    return materialize(spl.stratified_split(spl.training_frame(labeled, features)), "split")


def training_frame_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric model input and label, without identifiers."""
    return spl.training_frame(_labeled(spark, data_dir))


def stratified_split_report(spark, data_dir):
    """Seeded, exact 80/20 split within each label class."""
    return spl.stratified_split(spl.training_frame(_labeled(spark, data_dir))).select("TransactionId", LABEL, "split")


def stratified_folds_report(spark, data_dir):
    """Three stratified cross-validation folds of the train rows."""
    s = spl.stratified_split(spl.training_frame(_labeled(spark, data_dir)))
    return s.filter(F.col("split") == "train").select("TransactionId", LABEL, "fold")


def stratified_group_split_report(spark, data_dir):
    """80/20 split keeping each customer's rows on one side."""
    frame = spl.training_frame(_labeled(spark, data_dir), keep=["CustomerId"])
    return spl.stratified_group_split(frame).select("TransactionId", "CustomerId", LABEL, "split")


def fit_logistic(train: DataFrame, C: float = 1.0, features: list[str] = FEATURES) -> PipelineModel:
    return mdl.LogisticC(inputCols=features, labelCol=LABEL, C=C).fit(train)


def train_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the C = 1 logistic model on the train rows; save, reload and
    report (term, coefficient, mean, scale)."""
    s = split_frame(_labeled(spark, data_dir))
    model = fit_logistic(s.filter(F.col("split") == "train"))
    path = f"{job_dir(spark, 'logistic')}/model"
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    return spark.createDataFrame(mdl.logistic_terms(reloaded), "term string, coefficient double, mean double, scale double")


def scored_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    s = split_frame(_labeled(spark, data_dir))
    model = fit_logistic(s.filter(F.col("split") == "train"))
    return mdl.with_probabilities(model, s.filter(F.col("split") == "test"))


def score_batch_report(spark, data_dir):
    """Holdout rows scored by the C = 1 logistic model."""
    return scored_holdout(spark, data_dir).select("TransactionId", LABEL, "class_0_prob", "class_1_prob", "predicted_class")


def classification_metrics_report(spark, data_dir):
    """Confusion counts, accuracy, precision, recall and F1 on the holdout."""
    return met.classification_metrics(scored_holdout(spark, data_dir))


def roc_auc_report(spark, data_dir):
    """Exact ROC AUC of the holdout scores."""
    return met.roc_auc(materialize(scored_holdout(spark, data_dir).select(LABEL, "class_1_prob")))


def tune_logistic_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean three-fold AUC of each C candidate; the best is refitted."""
    s = split_frame(_labeled(spark, data_dir))
    train = s.filter(F.col("split") == "train")
    est = mdl.LogisticC(inputCols=FEATURES, labelCol=LABEL)
    cvm = mdl.cross_validate(est, mdl.logistic_param_maps(est, mdl.LOGISTIC_C_GRID), train)
    best = max(range(len(cvm.avgMetrics)), key=lambda i: (cvm.avgMetrics[i], -i))
    rows = [(float(c), float(a), i == best) for i, (c, a) in enumerate(zip(mdl.LOGISTIC_C_GRID, cvm.avgMetrics))]
    return spark.createDataFrame(rows, "c double, mean_auc double, is_best boolean")


def tune_family(train: DataFrame, family: str, candidates: int = 5, seed: int = 42,
                forest_grid: dict | None = None, features: list[str] = FEATURES):
    """Random search: ``candidates`` settings by three-fold AUC, best refitted.
    ``features`` are numeric columns, or one column of vectors.  Returns (best model, best params, [(params, mean_auc)])."""
    if family == "logistic_regression":
        vector = isinstance(train.schema[features[0]].dataType, VectorUDT)
        est = (mdl.VectorLogistic(inputCol=features[0], labelCol=LABEL) if vector
               else mdl.LogisticC(inputCols=features, labelCol=LABEL))
        picks = mdl.sample_candidates({"C": mdl.LOGISTIC_C_GRID}, candidates, seed)
        maps = mdl.logistic_param_maps(est, [p["C"] for p in picks])
        shown = [{"C": p["C"], "penalty": "l2", "solver": "lbfgs"} for p in picks]
    else:
        est = mdl.forest_estimator(features, LABEL)
        picks = mdl.sample_candidates(forest_grid or mdl.FOREST_GRID, candidates, seed)
        maps = mdl.forest_param_maps(est, picks)
        shown = picks
    cvm = mdl.cross_validate(est, maps, train)
    best = max(range(len(cvm.avgMetrics)), key=lambda i: (cvm.avgMetrics[i], -i))
    return cvm.bestModel, shown[best], list(zip(shown, cvm.avgMetrics))


def tune_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both families: every sampled candidate with its mean AUC, best marked."""
    s = split_frame(_labeled(spark, data_dir))
    train = s.filter(F.col("split") == "train")
    rows = []
    tuned = side_by_side(spark, [partial(tune_family, train, fam) for fam in FAMILIES])
    for fam, (_, best, scores) in zip(FAMILIES, tuned):
        for p, auc in scores:
            rows.append((fam, mdl.params_json(p), float(auc), p == best))
    return spark.createDataFrame(rows, "family string, params_json string, mean_auc double, is_best boolean")


def train_forest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (100 trees, the deepest that Spark grows) on the train rows; holdout scores."""
    s = split_frame(_labeled(spark, data_dir))
    est = mdl.forest_estimator(FEATURES, LABEL, n_estimators=100)
    model = est.fit(s.filter(F.col("split") == "train"))
    return mdl.with_probabilities(model, s.filter(F.col("split") == "test")).select(
        "TransactionId", LABEL, "class_0_prob", "class_1_prob", "predicted_class"
    )


def holdout_metrics(model: PipelineModel, test: DataFrame, label: str = LABEL) -> dict:
    scored = materialize(mdl.with_probabilities(model, test).select(label, "class_1_prob", "predicted_class"))
    m = met.classification_metrics(scored, label).first().asDict()
    return {
        "accuracy": m["accuracy"], "precision": m["precision"], "recall": m["recall"], "f1": m["f1"],
        "roc_auc": met.roc_auc_value(scored, label),
    }


def record_run(
    spark: SparkSession, model: PipelineModel, name: str, params: dict, metrics: dict, start: dt.datetime, models_root: str,
    experiment_id: str = "1",
) -> DataFrame:
    """Save a fitted model below ``models_root`` and append its record to ``<models_root>/runs``."""
    run_id = uuid.uuid4().hex
    uri = f"{models_root}/models/{run_id}"
    model.write().overwrite().save(uri)
    record = (
        run_id, experiment_id, name, "FINISHED", start, dt.datetime.now(), json.dumps(params),
        metrics["accuracy"], metrics["precision"], metrics["recall"], metrics["f1"], metrics["roc_auc"], uri,
    )
    run = spark.createDataFrame([record], MODEL_RUNS)
    run.write.mode("append").parquet(f"{models_root}/runs")
    return run


def train_models(
    split: DataFrame, models_root: str, experiment_id: str = "1", forest_grid: dict | None = None,
    features: list[str] = FEATURES, before: list[Transformer] = (),
) -> DataFrame:
    """Tune, evaluate and save each family; append one run record per family
    to ``<models_root>/runs`` and return the new records.  The saved models start with
    the stages ``before``, which made ``features`` from the raw table."""
    train = split.filter(F.col("split") == "train")
    test = split.filter(F.col("split") == "test")

    begun = dt.datetime.now()
    recording = Lock()  # two appends at once to one folder would remove each other's files

    def run(at: int, family: str) -> DataFrame:
        model, best, _ = tune_family(train, family, forest_grid=forest_grid, features=features)
        metrics = holdout_metrics(model, test)
        # Both start at once; a microsecond between them settles which run is the newest.
        start = begun + dt.timedelta(microseconds=at)
        with recording:
            return record_run(split.sparkSession, PipelineModel(stages=[*before, model]), family, best, metrics, start, models_root, experiment_id)

    runs = side_by_side(split.sparkSession, [partial(run, i, family) for i, family in enumerate(FAMILIES)])
    return runs[0].union(runs[1])


def train_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune, evaluate and save both families; returns the appended run records."""
    return train_models(split_frame(_labeled(spark, data_dir)), job_dir(spark, "models"))


def woe_table_report(spark, data_dir):
    """WoE of every level of the categorical columns against the label."""
    return woe_ops.woe_table(_labeled(spark, data_dir), ENCODED_CATEGORICAL_COLUMNS).select(
        "column_name", "value", "good", "bad", "woe"
    )


def information_value_report(spark, data_dir):
    """Information Value of each categorical column."""
    return woe_ops.information_value(woe_ops.woe_table(_labeled(spark, data_dir), ENCODED_CATEGORICAL_COLUMNS))


def _fitted_woe(spark, labeled: DataFrame) -> woe_ops.WoEModel:
    """WoE fitted on the labelled rows, saved for use on other data and reloaded."""
    model = woe_ops.WoEEncoder(inputCols=ENCODED_CATEGORICAL_COLUMNS, labelCol=LABEL).fit(labeled)
    path = f"{job_dir(spark, 'woe')}/model"
    model.write().overwrite().save(path)
    return woe_ops.WoEModel.load(path)


def woe_encode_report(spark, data_dir):
    """Each labelled row and categorical column with its WoE and the label."""
    labeled = _labeled(spark, data_dir).filter(F.col(LABEL).isNotNull())
    return _fitted_woe(spark, labeled).long(labeled, keep=[LABEL])


def woe_encode_holdout_report(spark, data_dir):
    """WoE fitted on the labelled extract applied to payments (unseen: 0)."""
    return _fitted_woe(spark, _labeled(spark, data_dir)).long(load(spark, data_dir, "payments"))


def train_scorecard(labeled: DataFrame, root: str) -> tuple[PipelineModel, DataFrame]:
    """Fit WoE and a logistic model on it for four fifths of the customers, save, record and reload.

    Returns the reloaded scorer, which takes raw payments, and the payments of all customers with their ``split``.
    """
    start = dt.datetime.now()
    rows = labeled.where(spl.usable()).withColumn(LABEL, F.col(LABEL).cast("int"))
    split = materialize(spl.stratified_group_split(rows), "scorecard_split")
    train = split.where("split = 'train'")
    encoder = woe_ops.WoEEncoder(inputCols=ENCODED_CATEGORICAL_COLUMNS, labelCol=LABEL).fit(train)
    encoded = materialize(encoder.transform(train).select(*ENCODED_CATEGORICAL_COLUMNS, LABEL), "woe_encoded")
    model = PipelineModel(stages=[encoder, *fit_logistic(encoded, features=ENCODED_CATEGORICAL_COLUMNS).stages])
    run = record_run(labeled.sparkSession, model, "woe_scorecard", {"C": 1.0}, holdout_metrics(model, split.where("split = 'test'")), start, root, "scorecard")
    return PipelineModel.load(run.first()["model_uri"]), split


def woe_scorecard_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-odds points of every level of the categorical columns, and the intercept."""
    return woe_ops.scorecard(train_scorecard(_labeled(spark, data_dir), job_dir(spark, "scorecard"))[0])
