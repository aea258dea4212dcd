"""Classifiers of the proxy label: standardised L2 logistic regression and
random forests, their tuning by cross-validated AUC, and scoring."""

from __future__ import annotations

import json
import random
from functools import partial

from pyspark import keyword_only
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasLabelCol, HasSeed
from pyspark.ml.tuning import CrossValidatorModel, ParamGridBuilder
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.features import ZScaler, ZScalerModel, _Persist
from riskframe.session import side_by_side

# Inverse regularisation strengths searched for logistic regression:
# ten log-spaced values from 1e-3 to 1e3.
LOGISTIC_C_GRID = [10 ** (-3 + 6 * i / 9) for i in range(10)]
# Random-forest grid: trees, depth (None = unlimited), minimum rows to split a node.
FOREST_GRID = {"n_estimators": [100, 200, 300], "max_depth": [None, 5, 10, 20], "min_samples_split": [2, 5, 10]}
# Spark's deepest allowed tree stands in for "unlimited".
UNLIMITED_DEPTH = 30


class LogisticC(Estimator, HasInputCols, HasLabelCol, _Persist):
    """L2 logistic regression that minimises ``0.5*||w||^2 + C * sum(log-loss)``
    with an unpenalised intercept, on features standardised with their mean
    and population deviation over the fitted rows (deviation 0 counts as 1).

    Spark's solver minimises ``mean(log-loss) + regParam/2 * ||w||^2``; the
    two agree for ``regParam = 1 / (C * n)`` with ``n`` the fitted rows.
    Returns a ``PipelineModel`` (scaler, assembler, logistic model).
    """

    C = Param(Params._dummy(), "C", "inverse regularisation strength", TypeConverters.toFloat)
    tol = Param(Params._dummy(), "tol", "solver tolerance", TypeConverters.toFloat)
    maxIter = Param(Params._dummy(), "maxIter", "solver iterations", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, labelCol: str = "is_high_risk", C: float = 1.0, tol: float = 1e-10,
                 maxIter: int = 1000):
        super().__init__()
        self._setDefault(labelCol="is_high_risk", C=1.0, tol=1e-10, maxIter=1000)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PipelineModel:
        cols = self.getInputCols()
        label = self.getLabelCol()
        scaler = ZScaler(inputCols=cols, suffix="_std").fit(df)
        n = df.count()
        assembler = VectorAssembler(inputCols=[c + "_std" for c in cols], outputCol="features", handleInvalid="keep")
        lr = LogisticRegression(
            featuresCol="features", labelCol=label, regParam=1.0 / (self.getOrDefault("C") * n),
            elasticNetParam=0.0, standardization=False, fitIntercept=True,
            maxIter=self.getOrDefault("maxIter"), tol=self.getOrDefault("tol"),
        )
        prepared = assembler.transform(scaler.transform(df)).select(
            "features", F.col(label).cast("double").alias(label)
        )
        model = lr.fit(prepared)
        return PipelineModel(stages=[scaler, assembler, model])


class VectorLogistic(Estimator, HasInputCol, HasLabelCol, _Persist):
    """The same regression on one vector column, which may be sparse and stays so.

    Entries are divided by their deviation but not centred: that only moves the intercept.
    Spark divides by the sample deviation, which ``regParam`` makes up for.  Returns a
    ``PipelineModel`` (scaler, logistic model).
    """

    C = Param(Params._dummy(), "C", "inverse regularisation strength", TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCol=None, labelCol: str = "is_high_risk", C: float = 1.0):
        super().__init__()
        self._setDefault(labelCol="is_high_risk", C=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PipelineModel:
        label, n = self.getLabelCol(), df.count()
        scaler = StandardScaler(inputCol=self.getInputCol(), outputCol="features", withMean=False, withStd=True).fit(df)
        lr = LogisticRegression(
            featuresCol="features", labelCol=label, regParam=(n - 1) / (self.getOrDefault("C") * n**2),
            elasticNetParam=0.0, standardization=False, fitIntercept=True, maxIter=1000, tol=1e-10,
        )
        prepared = scaler.transform(df).select("features", F.col(label).cast("double").alias(label))
        return PipelineModel(stages=[scaler, lr.fit(prepared)])


def forest_estimator(
    cols: list[str], label: str = "is_high_risk", n_estimators: int = 100, max_depth: int | None = None,
    min_samples_split: int = 2, seed: int = 42,
) -> "Estimator":
    """Random forest on the raw features.  ``min_samples_split`` (rows a node
    needs to be split) maps to ``minInstancesPerNode = ceil(m / 2)``, since
    Spark's minimum applies to each child instead; unlimited depth maps to 30.
    Approximates scikit-learn's forest: compare quality, not trees."""
    return RandomForest(
        inputCols=cols, labelCol=label, numTrees=n_estimators,
        maxDepth=UNLIMITED_DEPTH if max_depth is None else max_depth,
        minInstancesPerNode=max(1, -(-min_samples_split // 2)), seed=seed,
    )


class RandomForest(Estimator, HasInputCols, HasLabelCol, HasSeed, _Persist):
    """Spark ML random forest on assembled raw features; returns a
    ``PipelineModel`` (assembler, forest)."""

    numTrees = Param(Params._dummy(), "numTrees", "trees", TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "depth", TypeConverters.toInt)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "rows per child", TypeConverters.toInt)

    @keyword_only
    def __init__(self, inputCols=None, labelCol="is_high_risk", numTrees=100, maxDepth=5, minInstancesPerNode=1, seed=42):
        super().__init__()
        self._setDefault(labelCol="is_high_risk", numTrees=100, maxDepth=5, minInstancesPerNode=1, seed=42)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> PipelineModel:
        cols, label = self.getInputCols(), self.getLabelCol()
        assembler = VectorAssembler(inputCols=cols, outputCol="features", handleInvalid="keep")
        rf = RandomForestClassifier(
            featuresCol="features", labelCol=label, numTrees=self.getOrDefault("numTrees"),
            maxDepth=self.getOrDefault("maxDepth"), minInstancesPerNode=self.getOrDefault("minInstancesPerNode"),
            seed=self.getOrDefault("seed"),
            # Rows keep their node from level to level, instead of walking down every tree again.
            cacheNodeIds=True,
        )
        data = assembler.transform(df).select("features", F.col(label).cast("double").alias(label))
        # Each row is compared with every tree at each level, so even a table of one small file is work for all cores.
        cores = df.sparkSession.sparkContext.defaultParallelism
        if data.rdd.getNumPartitions() < cores:
            data = data.repartition(cores)
        return PipelineModel(stages=[assembler, rf.fit(data)])


def with_probabilities(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add ``class_0_prob``, ``class_1_prob`` and ``predicted_class``
    (1 = high risk when ``class_1_prob > 0.5``)."""
    out = model.transform(df)
    p1 = vector_to_array("probability")[1]
    return out.withColumn("class_1_prob", p1).withColumn("class_0_prob", 1.0 - F.col("class_1_prob")).withColumn(
        "predicted_class", (F.col("class_1_prob") > 0.5).cast("int")
    )


def logistic_terms(model: PipelineModel) -> list[tuple[str, float, float, float]]:
    """(term, coefficient, mean, scale) per feature plus the intercept."""
    scaler = next(s for s in model.stages if isinstance(s, ZScalerModel))
    lr = model.stages[-1]
    stats = scaler.stats()
    rows = [(c, float(w), stats[c][0], stats[c][1]) for c, w in zip(scaler.getInputCols(), lr.coefficients.toArray())]
    rows.append(("intercept", float(lr.intercept), 0.0, 1.0))
    return rows


def sample_candidates(grid: dict, n: int, seed: int = 42) -> list[dict]:
    """``n`` distinct random combinations from a parameter grid (all if fewer)."""
    keys = list(grid)
    combos = [[]]
    for k in keys:
        combos = [c + [v] for c in combos for v in grid[k]]
    rng = random.Random(seed)
    picked = combos if len(combos) <= n else rng.sample(combos, n)
    return [dict(zip(keys, c)) for c in picked]


def cross_validate(
    estimator: Estimator, param_maps: list[dict], train: DataFrame, fold_col: str = "fold",
    label: str = "is_high_risk", folds: int = 3, parallelism: int = 8,
) -> CrossValidatorModel:
    """Fit every candidate on each fold's complement, score the fold with the
    exact ROC AUC, and refit the best mean (first on ties) on all rows.

    The fits of all folds run side by side; Spark's ``CrossValidator`` ends one fold before the next.
    """
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability", labelCol=label, metricName="areaUnderROC", numBins=0
    )
    data = train.withColumn(fold_col, F.col(fold_col).cast("int")).cache()
    try:
        found = {r[0] for r in data.select(fold_col).distinct().collect()}
        if found != set(range(folds)):
            raise ValueError(f"expected rows in each of the folds 0 to {folds - 1} and no others, got {found}")

        def auc(params: dict, fold: int) -> float:
            model = estimator.fit(data.where(F.col(fold_col) != fold), params)
            return evaluator.evaluate(model.transform(data.where(F.col(fold_col) == fold)))

        fits = [partial(auc, params, fold) for params in param_maps for fold in range(folds)]
        aucs = side_by_side(train.sparkSession, fits, parallelism)
        means = [sum(aucs[i:i + folds]) / folds for i in range(0, len(aucs), folds)]
        return CrossValidatorModel(estimator.fit(data, param_maps[means.index(max(means))]), means)
    finally:
        data.unpersist()


def logistic_param_maps(est: LogisticC, cs: list[float]) -> list[dict]:
    return ParamGridBuilder().addGrid(est.C, cs).build()


def forest_param_maps(est: RandomForest, candidates: list[dict]) -> list[dict]:
    maps = []
    for c in candidates:
        depth = c.get("max_depth")
        maps.append({
            est.numTrees: int(c["n_estimators"]),
            est.maxDepth: UNLIMITED_DEPTH if depth is None else int(depth),
            est.minInstancesPerNode: max(1, -(-int(c["min_samples_split"]) // 2)),
        })
    return maps


def params_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)
