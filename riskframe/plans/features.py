"""Feature jobs over the payment tables: time parts, customer aggregates,
imputation, scaling, one-hot encoding and the full feature matrix."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.functions.numeric import clean_double
from riskframe.functions.time import wall_clock
from riskframe.operators import customers as cust
from riskframe.operators import features as feat
from riskframe.session import job_dir
from riskframe.sources import schemas
from riskframe.sources.tables import load

AMOUNT_COLUMNS = ["Amount", "Value"]
MODE_COLUMNS = ["CurrencyCode", "ProviderId", "ProductCategory", "ChannelId"]


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "payments")


def time_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wall-clock event time and its hour, day of month, month and year."""
    out = feat.TimeFeatures().transform(_payments(spark, data_dir))
    return out.select(
        "TransactionId", "event_time", "transaction_hour", "transaction_day", "transaction_month",
        "transaction_year",
    )


def customer_aggregates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total, mean, count and sample deviation of amounts per customer."""
    return cust.customer_aggregates(_payments(spark, data_dir))


def customer_features_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payment with its customer's amount aggregates."""
    out = cust.customer_features(_payments(spark, data_dir))
    return out.select("TransactionId", "CustomerId", *cust.AGGREGATE_COLUMNS)


def _impute_median(spark, data_dir, approximate: bool) -> DataFrame:
    tx = _payments(spark, data_dir)
    model = feat.MedianImputer(inputCols=AMOUNT_COLUMNS, approximate=approximate).fit(tx)
    return model.transform(tx).select("TransactionId", *AMOUNT_COLUMNS)


def impute_median_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Value with gaps filled by the exact column median."""
    return _impute_median(spark, data_dir, approximate=False)


def impute_median_approx_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Value with gaps filled by a sketch-based median."""
    return _impute_median(spark, data_dir, approximate=True)


def impute_mode_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorical gaps filled with the most frequent value (ties: smallest)."""
    tx = _payments(spark, data_dir)
    model = feat.ModeImputer(inputCols=MODE_COLUMNS).fit(tx)
    return model.transform(tx).select("TransactionId", *MODE_COLUMNS)


def standardize_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount and Value z-scored with the population deviation."""
    tx = _payments(spark, data_dir)
    model = feat.ZScaler(inputCols=AMOUNT_COLUMNS, suffix="_z").fit(tx)
    return model.transform(tx).select("TransactionId", "Amount_z", "Value_z")


def fit_one_hot(tx: DataFrame, cols: list[str] = feat.CATEGORICAL_FEATURES) -> PipelineModel:
    """Mode imputation followed by drop-first one-hot, fitted on ``tx``."""
    mode = feat.ModeImputer(inputCols=cols).fit(tx)
    onehot = feat.DropFirstOneHot(inputCols=cols).fit(mode.transform(tx))
    return PipelineModel(stages=[mode, onehot])


def set_features(model: PipelineModel, tx: DataFrame) -> DataFrame:
    """Sparse one-hot output: (TransactionId, feature) for each feature set to 1."""
    return model.stages[1].set_features(model.stages[0].transform(tx))


def one_hot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set one-hot features of each payment, levels fitted on payments."""
    tx = _payments(spark, data_dir)
    return set_features(fit_one_hot(tx), tx)


def one_hot_unseen_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot fitted on the labelled extract, applied to payments."""
    model = fit_one_hot(load(spark, data_dir, "labeled_transactions"))
    return set_features(model, _payments(spark, data_dir))


def feature_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the feature definition on payments; write and return the long
    (TransactionId, feature, value) table.  The fitted state is saved too."""
    tx = _payments(spark, data_dir)
    model, scaled = feat.fit_and_transform(tx)
    out = job_dir(spark, "feature_matrix")
    model.write().overwrite().save(f"{out}/definition")
    feat.long_features(model, scaled).write.mode("overwrite").parquet(f"{out}/features")
    return spark.read.parquet(f"{out}/features")


def feature_matrix_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the labelled extract, save, reload, and apply to payments."""
    labeled = load(spark, data_dir, "labeled_transactions").drop("is_high_risk")
    model = feat.fit_feature_definition(labeled)
    path = f"{job_dir(spark, 'feature_definition')}/model"
    model.write().overwrite().save(path)
    reloaded = PipelineModel.load(path)
    return feat.long_features(reloaded, feat.impute_and_scale(reloaded, _payments(spark, data_dir)))


def typed_transactions(raw: DataFrame, time_col: str = "TransactionStartTime") -> DataFrame:
    """Raw transactions with wall-clock time and NaN amounts made null."""
    return raw.withColumns(
        {
            time_col: wall_clock(F.col(time_col)),
            "Amount": clean_double("Amount"),
            "Value": clean_double("Value"),
        }
    )


def ingest(raw: DataFrame, out: str) -> tuple[str, str]:
    """Write the typed transactions and, separately, the rows whose event time
    is missing or unparseable (unchanged, with a reason).  Returns both paths."""
    parsed = wall_clock(F.col("TransactionStartTime"))
    clean = typed_transactions(raw.filter(parsed.isNotNull()))
    clean.select(*[f.name for f in schemas.TYPED_TRANSACTIONS.fields]).write.mode("overwrite").parquet(
        f"{out}/transactions"
    )
    reason = (
        F.when(F.col("TransactionStartTime").isNull(), F.lit("missing event time"))
        .otherwise(F.lit("unparseable event time"))
    )
    raw.filter(parsed.isNull()).withColumn("reason", reason).write.mode("overwrite").parquet(
        f"{out}/quarantine"
    )
    return f"{out}/transactions", f"{out}/quarantine"


def ingest_transactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transaction table from the raw export; bad-time rows quarantined."""
    clean, _ = ingest(_payments(spark, data_dir), job_dir(spark, "ingest"))
    return spark.read.schema(schemas.TYPED_TRANSACTIONS).parquet(clean)


def scan_labeled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed labelled extract; rows whose label is not 0 or 1 are rejected."""
    raw = load(spark, data_dir, "labeled_transactions")
    ok = F.col("is_high_risk").isin(0, 1)
    out = job_dir(spark, "labeled")
    typed_transactions(raw.filter(ok)).write.mode("overwrite").parquet(f"{out}/accepted")
    raw.filter(~ok | F.col("is_high_risk").isNull()).write.mode("overwrite").parquet(f"{out}/rejected")
    return spark.read.schema(schemas.TYPED_LABELED).parquet(f"{out}/accepted")
