"""Exploratory profiling jobs over the payment table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import profile as prof
from riskframe.operators.drift import population_stability
from riskframe.sources.schemas import ENCODED_CATEGORICAL_COLUMNS, IDENTIFIER_AND_CATEGORY_COLUMNS, NUMERIC_COLUMNS
from riskframe.sources.tables import load

FRAUD_COLUMNS = ["CurrencyCode", "ProviderId", "ProductCategory", "ChannelId", "PricingStrategy"]


def _payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "payments")


def preview_report(spark, data_dir):
    """The first five payments by TransactionId, unchanged."""
    return prof.preview(_payments(spark, data_dir))


def table_overview_report(spark, data_dir):
    """Each column with position, type, row count and present values."""
    return prof.table_overview(_payments(spark, data_dir))


def numeric_summary_report(spark, data_dir):
    """count, mean, std, min, exact quartiles and max of numeric columns."""
    return prof.numeric_summary(_payments(spark, data_dir), NUMERIC_COLUMNS)


def numeric_summary_approx_report(spark, data_dir):
    """The numeric summary with sketch-based quartiles."""
    return prof.numeric_summary(_payments(spark, data_dir), NUMERIC_COLUMNS, approximate=True)


def skewness_report(spark, data_dir):
    """Bias-adjusted skewness of the numeric columns."""
    return prof.skewness(_payments(spark, data_dir), NUMERIC_COLUMNS)


def missing_report(spark, data_dir):
    """Missing count and percentage of columns that have gaps."""
    return prof.missing_report(_payments(spark, data_dir))


def histogram_report(spark, data_dir):
    """Equal-width histograms of the numeric columns."""
    return prof.histogram(_payments(spark, data_dir), NUMERIC_COLUMNS)


def density_curve_report(spark, data_dir):
    """Gaussian kernel densities of the numeric columns on 200 points."""
    return prof.density_curve(_payments(spark, data_dir), NUMERIC_COLUMNS)


def top_categories_report(spark, data_dir):
    """Ten most frequent values of each identifier and categorical column."""
    counts = prof.category_counts(_payments(spark, data_dir), IDENTIFIER_AND_CATEGORY_COLUMNS)
    return prof.top_values(counts, IDENTIFIER_AND_CATEGORY_COLUMNS, 10)


def category_counts_report(spark, data_dir):
    """Row count of every value of each identifier and categorical column."""
    return prof.category_counts(_payments(spark, data_dir), IDENTIFIER_AND_CATEGORY_COLUMNS)


def correlation_matrix_report(spark, data_dir):
    """Pearson correlation of every ordered pair of numeric columns."""
    return prof.correlation_matrix(_payments(spark, data_dir), NUMERIC_COLUMNS)


def box_statistics_report(spark, data_dir):
    """Box-plot statistics from exact quartiles."""
    return prof.box_statistics(_payments(spark, data_dir), NUMERIC_COLUMNS)


def box_statistics_approx_report(spark, data_dir):
    """Box-plot statistics from sketch-based quartiles."""
    return prof.box_statistics(_payments(spark, data_dir), NUMERIC_COLUMNS, approximate=True)


def iqr_outliers_report(spark, data_dir):
    """Payment values outside their column's 1.5 IQR fences."""
    return prof.iqr_outliers(_payments(spark, data_dir), NUMERIC_COLUMNS)


def fraud_rate_by_category_report(spark, data_dir):
    """Confirmed-fraud rate for each value of the categorical columns."""
    return prof.fraud_rate_by_category(_payments(spark, data_dir), FRAUD_COLUMNS)


def eda_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole profile as one long table: (section, column_name, item, value, text).

    Sections: overview, summary, skewness, missing, histogram, density, top,
    correlation, box, outliers (count per column).
    """
    tx = _payments(spark, data_dir)

    def part(section, df, column, item, value, text=None):
        return df.select(
            F.lit(section).alias("section"),
            F.col(column).cast("string").alias("column_name"),
            item.cast("string").alias("item"),
            value.cast("double").alias("value"),
            (text if text is not None else F.lit(None)).cast("string").alias("text"),
        )

    ov = prof.table_overview(tx)
    summ = prof.numeric_summary(tx, NUMERIC_COLUMNS).unpivot(
        "column_name", ["count", "mean", "std", "min", "q25", "median", "q75", "max"], "item", "value"
    )
    sk = prof.skewness(tx, NUMERIC_COLUMNS)
    miss = prof.missing_report(tx)
    hist = prof.histogram(tx, NUMERIC_COLUMNS)
    dens = prof.density_curve(tx, NUMERIC_COLUMNS)
    top = prof.top_values(prof.category_counts(tx, IDENTIFIER_AND_CATEGORY_COLUMNS), IDENTIFIER_AND_CATEGORY_COLUMNS, 10)
    corr = prof.correlation_matrix(tx, NUMERIC_COLUMNS)
    box = prof.box_statistics(tx, NUMERIC_COLUMNS).unpivot(
        "column_name", ["q1", "median", "q3", "iqr", "whisker_low", "whisker_high", "outlier_count"], "item", "value"
    )
    parts = [
        part("overview", ov, "column_name", F.col("data_type"), F.col("non_null_count"), F.col("row_count")),
        part("summary", summ, "column_name", F.col("item"), F.col("value")),
        part("skewness", sk, "column_name", F.lit("skewness"), F.col("skewness")),
        part("missing", miss, "column_name", F.lit("missing_pct"), F.col("missing_pct"), F.col("missing_count")),
        part("histogram", hist, "column_name", F.col("bin"), F.col("count"),
             F.concat_ws(",", F.col("lower").cast("string"), F.col("upper").cast("string"))),
        part("density", dens, "column_name", F.col("point"), F.col("density"), F.col("x")),
        part("top", top, "column_name", F.col("rank"), F.col("count"), F.col("value")),
        part("correlation", corr, "column_a", F.col("column_b"), F.col("correlation"), F.col("n_pairs")),
        part("box", box.where("item != 'outlier_count'"), "column_name", F.col("item"), F.col("value")),
        part("outliers", box.where("item = 'outlier_count'"), "column_name", F.lit("count"), F.col("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def population_stability_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far current payments have moved from the labelled extract, feature by feature."""
    return population_stability(load(spark, data_dir, "labeled_transactions"), load(spark, data_dir, "payments"),
                                ENCODED_CATEGORICAL_COLUMNS, ["Amount", "Value"])
