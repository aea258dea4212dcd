"""Gapless global positions in a sort order, without sorting in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number of a partition in its low bits


def stored_row() -> Column:
    """File and place of a row in a table read from files: the same each time it is read.

    Tells rows apart, equal ones too, without writing the table again with numbers.
    """
    return F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("at"))


def with_rank(df: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Add ``name``: the row's position (long, from 0) in the order of ``keys``.

    Rows are range-partitioned and sorted, and that order is written out; only the
    row counts of the partitions are then summed.  Give keys that tell rows apart
    (a hash of the row key last), so that no range holds one large group.
    Rows with equal keys get neighbouring positions in any order.
    """
    ordered = materialize(
        df.repartitionByRange(*keys).sortWithinPartitions(*keys)
        .withColumn("__at", F.monotonically_increasing_id()),
        "ordered",
    )
    part, row = F.shiftright("__at", _ROW_BITS), F.col("__at").bitwiseAND((1 << _ROW_BITS) - 1)
    starts = (
        ordered.groupBy(part.alias("__part")).agg((F.max(row) + 1).alias("__rows"))
        .withColumn("__start", F.sum("__rows").over(Window.orderBy("__part")) - F.col("__rows"))
        .select("__part", "__start")
    )
    return (
        ordered.withColumn("__part", part).join(F.broadcast(starts), "__part")
        .withColumn(name, F.col("__start") + row)
        .drop("__part", "__start", "__at")
    )
