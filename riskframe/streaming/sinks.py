"""Exactly-once sink helpers for ``foreachBatch`` queries.

Each micro-batch is written to its own ``batch=<id>`` folder with overwrite,
so a batch replayed after a restart replaces its earlier (possibly partial)
output instead of adding to it; the query checkpoint guarantees every batch
id is committed once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    df.write.mode("overwrite").format(fmt).save(batch_path(root, batch_id))


def latest_per_key(updates: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """Current table from an update log: for each key, the values written by
    its newest batch (one aggregate, no global ordering)."""
    newest = updates.groupBy(key).agg(F.max_by(F.struct(*value_cols), F.col("batch")).alias("_v"))
    return newest.select(key, *[F.col(f"_v.{c}").alias(c) for c in value_cols])


def run_stream(writer, checkpoint: str, every: str | None = None):
    """Start a query and wait for its end: when all that is available now is processed, or,
    with ``every`` (such as "10 seconds"), when somebody stops it.  Started again with the same
    ``checkpoint``, it goes on where it stopped."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    q = writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()
    q.awaitTermination()
    return q
