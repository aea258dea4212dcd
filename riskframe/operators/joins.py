"""Many-to-one lookups that survive hot keys.

Payments are heavily skewed: one system account may hold a third of all rows.
A plain shuffle join on the customer key would send all of that customer's
rows to one task.  ``lookup_join`` spreads each hot key's rows over several
salt values and replicates only the hot keys' lookup rows, so every join task
receives a bounded share.  Rows with a null key (which never match) are spread
over all tasks instead of piling into the partition of the null hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target number of big-side rows per join task for a hot key.  A join task sorts its rows in
# memory, where a payment takes some 400 bytes.
DEFAULT_ROWS_PER_SPLIT = 200_000
# Upper bound on the number of hot keys that are broadcast.
MAX_HOT_KEYS = 200_000


def hot_keys(
    key_rows: DataFrame, key: str, rows_col: str, rows_per_split: int, max_hot_keys: int = MAX_HOT_KEYS
) -> DataFrame:
    """Keys whose row count exceeds ``rows_per_split``, with their salt count.

    There are fewer than ``total_rows / rows_per_split`` of them; the split
    size is raised when needed so that at most ``max_hot_keys`` keys qualify,
    which bounds what gets broadcast.
    """
    total = key_rows.agg(F.sum(rows_col)).first()[0] or 0
    threshold = max(int(rows_per_split), -(-int(total) // max_hot_keys))
    return key_rows.filter(F.col(rows_col) > threshold).select(
        key, F.ceil(F.col(rows_col) / F.lit(threshold)).cast("int").alias("_splits")
    )


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    key: str,
    *,
    key_rows: DataFrame,
    rows_col: str = "_rows",
    spread_by: list[str] | Column,
    rows_per_split: int = DEFAULT_ROWS_PER_SPLIT,
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Left-join ``small`` (one row per key) onto every row of ``big``.

    ``key_rows`` gives the number of ``big`` rows per key (usually a by-product
    of the aggregation that built ``small``).  ``spread_by`` names columns, or
    gives a column, that vary between rows of one key; its hash picks the salt.
    Keys with more than ``rows_per_split`` rows are split, at most ``max_hot_keys``
    of them; neither changes the result.
    The result has ``big``'s columns followed by ``small``'s non-key columns and
    exactly one row per ``big`` row.
    """
    hot = F.broadcast(hot_keys(key_rows, key, rows_col, rows_per_split, max_hot_keys))
    spread = spread_by if isinstance(spread_by, Column) else F.xxhash64(*spread_by)
    salted_big = big.join(hot, key, "left").withColumn(
        "_salt",
        F.when(F.col(key).isNull(), spread)
        .when(F.col("_splits").isNull(), F.lit(0))
        .otherwise(F.pmod(spread, F.col("_splits")))
        .cast("long"),
    ).drop("_splits")
    salted_small = small.join(hot, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(F.col("_splits"), F.lit(1)).cast("long") - 1))
    ).drop("_splits")
    small_cols = [c for c in small.columns if c != key]
    joined = salted_big.join(salted_small, [key, "_salt"], "left")
    return joined.select(*big.columns, *small_cols)
