"""Seeded, exact, stratified train/test splits and cross-validation folds.

Rows are ordered within their label class by the hexadecimal MD5 of
``"<seed>:<key>"``; the first ``round(fraction * class size)`` (halves up)
are the test rows.  The order is reproducible in any engine and on any
partitioning.  Rows are range-partitioned by class and hash and sorted once, so
no class is ever held by one task; copies of a key share a hash and are ordered
by their row number, which a written table fixes, so that they can be parted too.
"""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.numeric import clean_double
from riskframe.operators.joins import lookup_join
from riskframe.operators.ordering import with_rank
from riskframe.session import materialize


def order_hash(key: Column, seed: int = 42) -> Column:
    return F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))


def rounded_count(size: int, fraction: float) -> int:
    return int((Decimal(size) * Decimal(str(fraction))).quantize(Decimal(1), rounding=ROUND_HALF_UP))


def positions(df: DataFrame, class_col: str, key_col: str, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """Each row of ``df`` with ``_pos`` (0-based position within its class in
    hash order) and a table of class sizes (class, ``_size``)."""
    rows = materialize(
        df.withColumn("_uid", F.monotonically_increasing_id()).withColumn("_h", order_hash(F.col(key_col), seed))
    )
    return class_positions(rows, class_col, ["_h", "_uid"])


def class_positions(rows: DataFrame, class_col: str, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """``rows`` with ``_pos`` instead of the ``order`` columns, and the class sizes."""
    ranked = with_rank(rows, [class_col, *order], "_rank")
    classes = materialize(ranked.groupBy(class_col).agg(F.min("_rank").alias("_first"), F.count(F.lit(1)).alias("_size")))
    placed = ranked.join(F.broadcast(classes.select(class_col, "_first")), class_col)
    return placed.withColumn("_pos", F.col("_rank") - F.col("_first")).drop("_rank", "_first", *order), classes.drop("_first")


def _quota_table(sizes: DataFrame, class_col: str, fraction: float) -> DataFrame:
    rows = sizes.collect()  # one row per class
    data = [(r[class_col], rounded_count(r["_size"], fraction)) for r in rows]
    kind = sizes.schema[class_col].dataType.simpleString()
    return sizes.sparkSession.createDataFrame(data, f"{class_col} {kind}, _quota long")


def stratified_split(
    df: DataFrame, label: str = "is_high_risk", key: str = "TransactionId", fraction: float = 0.2,
    seed: int = 42, folds: int = 3,
) -> DataFrame:
    """Add ``split`` ('test' / 'train') and, for train rows, ``fold``
    (position among the class's train rows modulo ``folds``)."""
    placed, sizes = positions(df, label, key, seed)
    quota = F.broadcast(_quota_table(sizes, label, fraction))
    out = placed.join(quota, label)
    is_test = F.col("_pos") < F.col("_quota")
    return out.select(
        *df.columns,
        F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.when(~is_test, F.pmod(F.col("_pos") - F.col("_quota"), F.lit(folds))).cast("int").alias("fold"),
    )


def stratified_group_split(
    df: DataFrame, group: str = "CustomerId", label: str = "is_high_risk", fraction: float = 0.2, seed: int = 42,
    folds: int = 3,
) -> DataFrame:
    """Split whole groups (customers): a group's class is its largest label;
    groups are ordered by hash within class and the first share is test.
    Train groups also get a ``fold`` (their position among the class's train
    groups modulo ``folds``), so cross-validation keeps customers whole too."""
    rows = df.filter(F.col(group).isNotNull())
    groups = rows.groupBy(group).agg(F.max(label).alias("_class"), F.count(F.lit(1)).alias("_rows"))
    keyed = groups.select("*", order_hash(F.col(group), seed).alias("_h"))
    placed, sizes = class_positions(keyed, "_class", ["_h"])
    quota = F.broadcast(_quota_table(sizes, "_class", fraction))
    is_test = F.col("_pos") < F.col("_quota")
    decided = placed.join(quota, "_class").select(
        group, "_rows",
        F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split"),
        F.when(~is_test, F.pmod(F.col("_pos") - F.col("_quota"), F.lit(folds))).cast("int").alias("fold"),
    )
    return lookup_join(
        rows, decided.select(group, "split", "fold"), group,
        key_rows=decided.select(group, "_rows"), spread_by=["TransactionId"],
    )


FEATURES = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]


def usable(features: list[str] = FEATURES, label: str = "is_high_risk") -> Column:
    """Whether a row can be trained on: a 0/1 label and every feature present."""
    return reduce(and_, [clean_double(F.col(f)).isNotNull() for f in features], F.col(label).isin(0, 1))


def training_frame(labeled: DataFrame, features: list[str] = FEATURES, label: str = "is_high_risk",
                   key: str = "TransactionId", keep: list[str] = ()) -> DataFrame:
    """Model input: key, numeric features as doubles, label; rows with a 0/1
    label and every feature present."""
    return labeled.filter(usable(features, label)).select(
        key, *keep, *[clean_double(F.col(f)).alias(f) for f in features], F.col(label).cast("int").alias(label)
    )
