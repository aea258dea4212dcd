"""Feature stages as ``pyspark.ml`` Transformers, Estimators and Models.

The transaction feature definition is: wall-clock time parts, the customer's
amount aggregates, then median imputation and z-scoring of the numeric
features, and mode imputation and drop-first one-hot encoding of the
categorical ones.  Fitted medians, means, scales and modes live in Params, fitted
levels in a table that is saved with the model, so a ``PipelineModel`` can be
saved, reloaded and applied to other tables, and no column has too many values.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Pipeline, PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasWeightCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsReader, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe.functions.numeric import clean_double, safe_scale
from riskframe.functions.time import time_parts, wall_clock
from riskframe.operators.customers import customer_features
from riskframe.operators.profile import stack
from riskframe.operators.quantiles import approx_quantiles, exact_quantiles
from riskframe.session import materialize

NUMERIC_FEATURES = [
    "Amount", "Value",
    "transaction_hour", "transaction_day", "transaction_month", "transaction_year",
    "total_transaction_amount", "avg_transaction_amount", "transaction_count", "std_transaction_amount",
]
CATEGORICAL_FEATURES = [
    "CurrencyCode", "CountryCode", "ProviderId", "ProductCategory", "ChannelId", "PricingStrategy",
]


class _Persist(DefaultParamsReadable, DefaultParamsWritable):
    pass


class _TableWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.table.write.parquet(f"{path}/table")


class _TableReader(DefaultParamsReader):
    def load(self, path: str) -> "TableModel":
        return super().load(path).with_table(self.sparkSession.read.parquet(f"{path}/table"))


class TableModel(Model, _Persist):
    """A fitted model that keeps what it learned in ``table`` and saves it along."""

    table: DataFrame

    def with_table(self, table: DataFrame) -> "TableModel":
        self.table = table
        return self

    def write(self) -> _TableWriter:
        return _TableWriter(self)

    @classmethod
    def read(cls) -> _TableReader:
        return _TableReader(cls)


def _json_param(name: str, doc: str) -> Param:
    return Param(Params._dummy(), name, doc, typeConverter=TypeConverters.toString)


class TimeFeatures(Transformer, HasInputCol, _Persist):
    """Add ``event_time`` (wall clock, zone suffix ignored) and its hour, day of
    month, month and year.  Unparseable text gives nulls; rows are kept."""

    @keyword_only
    def __init__(self, inputCol: str = "TransactionStartTime"):
        super().__init__()
        self._setDefault(inputCol="TransactionStartTime")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        c = self.getInputCol()
        kind = df.schema[c].dataType
        t = F.col(c) if isinstance(kind, (T.TimestampNTZType, T.TimestampType)) else wall_clock(F.col(c))
        return df.withColumn("event_time", t.cast("timestamp_ntz")).select("*", *time_parts("event_time"))


class CustomerAggregates(Transformer, _Persist):
    """Attach each customer's amount aggregates, computed over the input itself.

    It learns nothing when fitted: every call aggregates the table it is given.
    """

    def _transform(self, df: DataFrame) -> DataFrame:
        return customer_features(df)


class MedianImputer(Estimator, HasInputCols, _Persist):
    """Fill nulls (and NaN) of numeric columns with the column median."""

    approximate = Param(Params._dummy(), "approximate", "use a mergeable sketch", TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, approximate: bool = False):
        super().__init__()
        self._setDefault(approximate=False)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MedianImputerModel":
        cols = self.getInputCols()
        q = (approx_quantiles if self.getOrDefault("approximate") else exact_quantiles)(df, cols, [0.5])
        missing = [c for c in cols if q[c][0.5] is None]
        if missing:
            raise ValueError(f"no values to take a median of in {missing}")
        return MedianImputerModel(inputCols=cols, fills=[float(q[c][0.5]) for c in cols])


class MedianImputerModel(Model, HasInputCols, _Persist):
    fills = Param(Params._dummy(), "fills", "fill value per column", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, fills: list[float] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = dict(zip(self.getInputCols(), self.getOrDefault("fills")))
        return df.withColumns({c: F.coalesce(clean_double(F.col(c)), F.lit(v)) for c, v in fills.items()})


class ZScaler(Estimator, HasInputCols, _Persist):
    """Centre and divide by the population deviation; a constant gives 0."""

    suffix = Param(Params._dummy(), "suffix", "output name suffix ('' replaces)", TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, suffix: str = ""):
        super().__init__()
        self._setDefault(suffix="")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ZScalerModel":
        cols = self.getInputCols()
        row = df.agg(
            *[F.avg(clean_double(F.col(c))).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(clean_double(F.col(c))).alias(f"s{i}") for i, c in enumerate(cols)],
        ).first()
        return ZScalerModel(
            inputCols=cols,
            suffix=self.getOrDefault("suffix"),
            means=[float(row[f"m{i}"]) if row[f"m{i}"] is not None else 0.0 for i in range(len(cols))],
            scales=[safe_scale(row[f"s{i}"]) for i in range(len(cols))],
        )


class ZScalerModel(Model, HasInputCols, _Persist):
    suffix = Param(Params._dummy(), "suffix", "output name suffix", TypeConverters.toString)
    means = Param(Params._dummy(), "means", "column means", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "column scales", TypeConverters.toListFloat)

    @keyword_only
    def __init__(self, inputCols=None, suffix: str = "", means=None, scales=None):
        super().__init__()
        self._setDefault(suffix="")
        self._set(**self._input_kwargs)

    def stats(self) -> dict:
        return {
            c: (m, s)
            for c, m, s in zip(self.getInputCols(), self.getOrDefault("means"), self.getOrDefault("scales"))
        }

    def _transform(self, df: DataFrame) -> DataFrame:
        sfx = self.getOrDefault("suffix")
        return df.withColumns(
            {
                c + sfx: (clean_double(F.col(c)) - F.lit(m)) / F.lit(s)
                for c, (m, s) in self.stats().items()
            }
        )


def _values(df: DataFrame, cols: list[str], keep: list[str] = ()) -> DataFrame:
    """(column_name, value, number) of every non-null value: its text, and for numeric
    columns the number.  Sorted by number and text, values stand in their own order.
    The ``keep`` columns of the value's row stand before them."""
    def entry(c: str) -> Column:
        number = isinstance(df.schema[c].dataType, T.NumericType)
        return F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"),
                        (F.col(c) if number else F.lit(None)).cast("double").alias("number"))

    return df.select(*keep, F.inline(F.array(*map(entry, cols)))).filter(F.col("value").isNotNull())


def modes(df: DataFrame, cols: list[str], weight: str | None = None) -> dict[str, str | None]:
    """The most frequent value of each column, as text; ties go to the smallest.

    ``weight`` names the column that says how many equal rows a row stands for.
    One row per column reaches the driver, however many values a column has.
    """
    n = F.sum(weight) if weight else F.count(F.lit(1))
    counts = _values(df, cols, [weight] if weight else []).groupBy("column_name", "value", "number").agg(n.alias("n"))
    first = counts.groupBy("column_name").agg(F.min(F.struct(-F.col("n"), "number", "value")).alias("first"))
    found = {r["column_name"]: r["first"]["value"] for r in first.collect()}
    return {c: found.get(c) for c in cols}


class ModeImputer(Estimator, HasInputCols, HasWeightCol, _Persist):
    """Fill nulls of categorical columns with the most frequent value.

    ``weightCol`` may say how many equal rows each row stands for.
    """

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, weightCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ModeImputerModel":
        cols = self.getInputCols()
        weight = self.getWeightCol() if self.isDefined("weightCol") else None
        return ModeImputerModel(inputCols=cols, fillsJson=json.dumps(modes(df, cols, weight)))


class ModeImputerModel(Model, HasInputCols, _Persist):
    fillsJson = _json_param("fillsJson", "fill value per column as JSON")

    @keyword_only
    def __init__(self, inputCols=None, fillsJson: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def fills(self) -> dict:
        return json.loads(self.getOrDefault("fillsJson"))

    def _transform(self, df: DataFrame) -> DataFrame:
        out = {}
        for c, v in self.fills().items():
            if v is not None:
                out[c] = F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType))
        return df.withColumns(out)


class DropFirstOneHot(Estimator, HasInputCols, _Persist):
    """One-hot encode, dropping each column's first sorted level.

    Levels sort in the column's own type (integer codes numerically, text by
    code point).  A constant column yields no feature; values not seen in the
    fit, or null, give zeros.
    """

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "DropFirstOneHotModel":
        cols = self.getInputCols()
        levels = materialize(_values(df, cols).distinct(), "levels")
        first = levels.groupBy("column_name").agg(F.min(F.struct("number", "value")).alias("first"))
        kept = levels.join(F.broadcast(first), "column_name").where("value != first.value").drop("first")
        return DropFirstOneHotModel(inputCols=cols).with_table(materialize(kept, "kept_levels"))


class DropFirstOneHotModel(TableModel, HasInputCols):
    """``table`` holds the kept levels: column_name, value and, for codes, number."""

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def set_features(self, df: DataFrame, key: str = "TransactionId") -> DataFrame:
        """(key, feature) for every feature that is 1: at most one per row and column.

        Spark broadcasts the levels if they are few; else it joins by shuffle and splits
        the partitions of frequent values.
        """
        levels = self.table.select("column_name", "value", F.concat("column_name", F.lit("_"), "value").alias("feature"))
        return stack(df, self.getInputCols(), keep=[key]).join(levels, ["column_name", "value"]).select(key, "feature")

    def kept_levels(self) -> list[tuple[str, str]]:
        """(column, level) of each feature in order, collected: for wide tables only."""
        at = {c: i for i, c in enumerate(self.getInputCols())}
        rows = self.table.orderBy("number", "value").collect()
        return sorted(((r["column_name"], r["value"]) for r in rows), key=lambda level: at[level[0]])

    def feature_names(self) -> list[str]:
        return [f"{c}_{v}" for c, v in self.kept_levels()]

    def _transform(self, df: DataFrame) -> DataFrame:
        """Add a 0/1 column per kept level.

        Column names ignore case, so levels must differ in more than that;
        ``set_features`` and ``long_features`` take any levels, and any number of them.
        """
        return df.withColumns({
            f"{c}_{v}": F.coalesce((F.col(c).cast("string") == F.lit(v)).cast("double"), F.lit(0.0))
            for c, v in self.kept_levels()
        })


def fit_feature_definition(
    tx: DataFrame,
    numeric: list[str] = NUMERIC_FEATURES,
    categorical: list[str] = CATEGORICAL_FEATURES,
    approximate: bool = False,
) -> PipelineModel:
    """Fit the transaction feature definition on ``tx``.

    Time parts and customer aggregates are computed once and materialised
    before the estimators read them; each estimator is fitted on the output of
    the previous one, as in a ``Pipeline``.
    """
    return fit_and_transform(tx, numeric, categorical, approximate)[0]


def fit_and_transform(
    tx: DataFrame,
    numeric: list[str] = NUMERIC_FEATURES,
    categorical: list[str] = CATEGORICAL_FEATURES,
    approximate: bool = False,
    key: str = "TransactionId",
) -> tuple[PipelineModel, DataFrame]:
    """Fit the definition on ``tx`` and return it with ``tx`` imputed and scaled, as
    ``long_features`` takes it, reusing the materialised enriched table instead of
    aggregating the transactions a second time.

    The categorical estimators need no single rows: they are fitted on one row per
    combination of values, with its number of rows."""
    head = [TimeFeatures(), CustomerAggregates()]
    enriched = tx
    for stage in head:
        enriched = stage.transform(enriched)
    enriched = materialize(enriched.select(key, *numeric, *categorical))
    median = MedianImputer(inputCols=numeric, approximate=approximate).fit(enriched)
    imputed = median.transform(enriched)
    scaler = ZScaler(inputCols=numeric).fit(imputed)
    combinations = materialize(enriched.groupBy(*categorical).agg(F.count(F.lit(1)).alias("_rows")), "combinations")
    mode = ModeImputer(inputCols=categorical, weightCol="_rows").fit(combinations)
    onehot = DropFirstOneHot(inputCols=categorical).fit(mode.transform(combinations))
    return PipelineModel(stages=[*head, median, scaler, mode, onehot]), mode.transform(scaler.transform(imputed))


def _last_stages(model: PipelineModel) -> tuple[ZScalerModel, DropFirstOneHotModel]:
    return tuple(next(s for s in model.stages if isinstance(s, kind)) for kind in (ZScalerModel, DropFirstOneHotModel))


def feature_names(model: PipelineModel) -> list[str]:
    scaler, onehot = _last_stages(model)
    return list(scaler.getInputCols()) + onehot.feature_names()


def feature_table(model: PipelineModel, tx: DataFrame, key: str = "TransactionId") -> DataFrame:
    """Apply a fitted definition: one wide row per transaction row."""
    names = feature_names(model)
    return model.transform(tx).select(key, *[F.col(f"`{n}`").alias(n) for n in names])


def impute_and_scale(model: PipelineModel, tx: DataFrame) -> DataFrame:
    """Apply a fitted definition up to the encoding of levels."""
    for stage in model.stages[:-1]:
        tx = stage.transform(tx)
    return tx


def long_features(model: PipelineModel, scaled: DataFrame, key: str = "TransactionId") -> DataFrame:
    """(key, feature, value) rows, one for each row of ``scaled`` and fitted feature.

    The features come as rows of one list, not as columns, so their names may differ in
    case alone.
    """
    scaler, onehot = _last_stages(model)
    numeric, categorical = scaler.getInputCols(), onehot.getInputCols()

    def feature(name: Column, at: Column, level: Column) -> Column:
        return F.struct(name.alias("feature"), at.cast("int").alias("at"), level.cast("string").alias("level"))

    numbers = F.array(*[feature(F.lit(c), F.lit(i), F.lit(None)) for i, c in enumerate(numeric)])
    column = F.array_position(F.array(*map(F.lit, categorical)), F.col("column_name")) - 1
    levels = F.collect_list(feature(F.concat("column_name", F.lit("_"), "value"), column, F.col("value")))
    features = onehot.table.agg(F.concat(numbers, levels).alias("_features"))  # a single row
    rows = scaled.select(
        key, F.array(*[F.col(c).cast("double") for c in numeric]).alias("_numbers"),
        F.array(*[F.col(c).cast("string") for c in categorical]).alias("_texts"),
    ).crossJoin(F.broadcast(features)).select(key, "_numbers", "_texts", F.inline("_features"))
    is_level = F.coalesce((F.get("_texts", F.col("at")) == F.col("level")).cast("double"), F.lit(0.0))
    return rows.select(
        key, "feature", F.when(F.col("level").isNull(), F.get("_numbers", F.col("at"))).otherwise(is_level).alias("value"))


def feature_pipeline(
    numeric: list[str] = NUMERIC_FEATURES, categorical: list[str] = CATEGORICAL_FEATURES
) -> Pipeline:
    """The same definition as an unfitted ``Pipeline`` (e.g. for tuning)."""
    return Pipeline(
        stages=[
            TimeFeatures(),
            CustomerAggregates(),
            MedianImputer(inputCols=numeric),
            ZScaler(inputCols=numeric),
            ModeImputer(inputCols=categorical),
            DropFirstOneHot(inputCols=categorical),
        ]
    )
