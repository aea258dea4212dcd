"""Weight of Evidence (WoE) encoding and Information Value (IV).

For a categorical column and a 0/1 label (0 = good, 1 = bad), each level gets
``woe = ln(good_share / bad_share)`` where the shares are the level's counts,
each increased by 0.5, over the column's totals of those smoothed counts.
The smoothing keeps empty cells finite.  Null is a level of its own; levels
not seen in the fit encode to 0.  ``iv = sum((good_share - bad_share) * woe)``.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.param.shared import HasInputCols, HasLabelCol
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.features import TableModel, _Persist
from riskframe.operators.models import logistic_terms
from riskframe.operators.profile import stack
from riskframe.session import materialize

SMOOTHING = 0.5


def woe_table(df: DataFrame, cols: list[str], label: str = "is_high_risk") -> DataFrame:
    """(column_name, value, good, bad, woe) per level; rows with a null label
    are ignored.  Column totals come from a small aggregate joined by
    broadcast (one row per column)."""
    s = stack(df.filter(F.col(label).isNotNull()), cols, keep=[label])
    cells = s.groupBy("column_name", "value").agg(
        F.count(F.when(F.col(label) == 0, F.lit(1))).alias("good"),
        F.count(F.when(F.col(label) == 1, F.lit(1))).alias("bad"),
    )
    totals = cells.groupBy("column_name").agg(
        F.sum(F.col("good") + SMOOTHING).alias("_tg"),
        F.sum(F.col("bad") + SMOOTHING).alias("_tb"),
        F.count(F.lit(1)).alias("_levels"),
    )
    out = cells.join(F.broadcast(totals), "column_name")
    gs = (F.col("good") + SMOOTHING) / F.col("_tg")
    bs = (F.col("bad") + SMOOTHING) / F.col("_tb")
    return out.select(
        "column_name", "value", "good", "bad", F.log(gs / bs).alias("woe"),
        gs.alias("good_share"), bs.alias("bad_share"), F.col("_levels").alias("n_levels"),
    )


def information_value(table: DataFrame) -> DataFrame:
    """(column_name, n_levels, iv) from a ``woe_table`` result."""
    return table.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("n_levels"),
        F.sum((F.col("good_share") - F.col("bad_share")) * F.col("woe")).alias("iv"),
    )


class WoEEncoder(Estimator, HasInputCols, HasLabelCol, _Persist):
    """Learn a WoE value per level of each column against a 0/1 label."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, labelCol: str = "is_high_risk"):
        super().__init__()
        self._setDefault(labelCol="is_high_risk")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "WoEModel":
        cols = self.getInputCols()
        table = woe_table(df, cols, self.getLabelCol()).select("column_name", "value", "woe")
        return WoEModel(inputCols=cols).with_table(materialize(table, "woe"))


class WoEModel(TableModel, HasInputCols):
    """``table`` holds the fitted WoE: column_name, value (null is a level too) and woe.

    Spark broadcasts it if it is small; else it joins by shuffle and splits the
    partitions of frequent values.
    """

    @keyword_only
    def __init__(self, inputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        """Replace each encoded column with its WoE (a double)."""
        for c in self.getInputCols():
            levels = self.table.where(F.col("column_name") == c).select(
                F.col("value").alias("_level"), F.col("woe").alias("_woe"))
            df = df.join(levels, F.col(c).cast("string").eqNullSafe(F.col("_level")), "left").withColumn(
                c, F.coalesce("_woe", F.lit(0.0))).drop("_level", "_woe")
        return df

    def long(self, df: DataFrame, key: str = "TransactionId", keep: list[str] = ()) -> DataFrame:
        """(key, column_name, value, woe, *keep): one row per input row and column."""
        levels = self.table.select(
            F.col("column_name").alias("_column"), F.col("value").alias("_level"), F.col("woe").alias("_woe"))
        same = (F.col("column_name") == F.col("_column")) & F.col("value").eqNullSafe(F.col("_level"))
        return stack(df, self.getInputCols(), keep=[key, *keep]).join(levels, same, "left").select(
            key, "column_name", "value", F.coalesce("_woe", F.lit(0.0)).alias("woe"), *keep)


def scorecard(model: PipelineModel) -> DataFrame:
    """(column_name, value, woe, points): what each level adds to the log-odds of high risk.

    ``model`` is a ``WoEModel`` followed by the logistic model of its columns.  The row ``intercept``
    and the points of a payment's levels add up to its log-odds.
    """
    table = model.stages[0].table
    terms = table.sparkSession.createDataFrame(logistic_terms(model), "column_name string, _w double, _mean double, _scale double")
    levels = table.join(F.broadcast(terms), "column_name").select(
        "column_name", "value", "woe", (F.col("_w") * (F.col("woe") - F.col("_mean")) / F.col("_scale")).alias("points"))
    nothing = F.lit(None)
    return levels.union(terms.where("column_name = 'intercept'").select(
        "column_name", nothing.cast("string"), nothing.cast("double"), "_w"))
