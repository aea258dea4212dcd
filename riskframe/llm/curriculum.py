"""Mixing of sources by weights that change over training.

Each source has a weight that moves in a straight line from the start of training to
its end.  The weight's integral is the source's share of all words; its running
integral says how many of the source's words are due by any moment.  Inverting that
demand at a document's place in its source's stream gives the moment at which the
document is due, and sorting by that moment gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import materialize

#: (weight at the start, weight at the end), dealt to the sources in turn; the means are 3, 1 and 2.
SCHEDULES = ((4.5, 1.5), (0.5, 1.5), (2.0, 2.0))

#: Documents of a source that are put in order together; larger sources are cut by a hash.
_ROWS_PER_RUN = 100_000


def source_targets(
    df: DataFrame, source: str, size: str, schedules=SCHEDULES, share: float = 1.5, most: int = 2,
) -> DataFrame:
    """One row per source: its size, schedule and target (words to take).

    Targets divide ``share`` times all words by weight.  No target exceeds ``most``
    times its source's size; what a source can't take is shared among the others by
    weight.  Sources take the schedules in turn by code point, null last.
    """
    turn = F.pmod(F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last())) - 1, len(schedules))
    pick = lambda end: F.get(F.array(*[F.lit(float(s[end])) for s in schedules]), F.col("__turn"))
    sources = (
        df.groupBy(source).agg(F.sum(size).alias("source_size"), F.count("*").alias("__rows"))
        .withColumn("__turn", turn).withColumns({"__from": pick(0), "__to": pick(1)})
        .withColumn("__weight", (F.col("__from") + F.col("__to")) / 2)
        .withColumn("__full_at", most * F.col("source_size") / F.col("__weight"))
    )
    # Raise the words per unit of weight until all are dealt: sources fill up in the order of __full_at.
    order = Window.orderBy("__full_at", "__turn", F.col(source).asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    left = F.least(F.lit(share), F.lit(float(most))) * F.sum("source_size").over(whole) - most * F.coalesce(
        F.sum("source_size").over(before), F.lit(0))
    rest = F.sum("__weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    sources = sources.withColumn("__unit", left / rest)
    unit = F.min(F.when(F.col("__unit") <= F.col("__full_at"), F.struct("__full_at", "__unit"))).over(whole)
    full = most * F.col("source_size").cast("double")
    return sources.withColumn("__unit", unit["__unit"]).withColumn(
        "target", F.coalesce(F.least(full, F.col("__unit") * F.col("__weight")), full)
    ).drop("__turn", "__weight", "__full_at", "__unit")


def _due(share: Column, start: Column, end: Column) -> Column:
    """The moment (0 to 1) by which ``share`` of a source's words are due."""
    reached = F.sqrt(start * start + (end * end - start * start) * share)
    return share * (start + end) / (start + reached)


def curriculum(
    df: DataFrame, source: str, size: str, key: list[str], schedules=SCHEDULES, share: float = 1.5, most: int = 2,
) -> DataFrame:
    """Say for every row how often the mix takes it and when.

    Adds ``source_size``, ``target``, ``taken`` (words taken, repeats counted) and
    ``positions`` (one moment between 0 and 1 for each time that the row is taken,
    an empty array if never).  A source's documents are streamed in the order of a
    hash of ``key``, again from the start when they are used up, until the target is
    reached; a document is taken if its middle lies before that point, so a source
    misses its target by half a document at most.  Documents without words count
    nothing.  Columns with these four names are replaced.
    """
    df = df.drop("source_size", "target", "taken", "positions")
    df = materialize(df.withColumn("__mix", F.xxhash64(*key)), "sized")
    sources = materialize(source_targets(df, source, size, schedules, share, most), "targets")
    rows = sources.agg(F.max("__rows")).first()[0] or 0
    runs = max(1, -(-rows // _ROWS_PER_RUN))
    sources = sources.drop("__rows").withColumnRenamed(source, "__source")
    df = df.withColumn("__run", F.pmod("__mix", F.lit(runs)))
    starts = df.groupBy(source, "__run").agg(F.sum(size).alias("__start")).withColumn(
        "__start", F.sum("__start").over(Window.partitionBy(source).orderBy("__run")) - F.col("__start"))
    starts = starts.join(sources, F.col(source).eqNullSafe(F.col("__source"))).drop("__source").withColumnsRenamed(
        {source: "__source", "__run": "__of_run"})
    middle = (
        F.col("__start") + F.sum(size).over(Window.partitionBy(source, "__run").orderBy("__mix", *key).rowsBetween(
            Window.unboundedPreceding, 0)) - F.col(size) / 2
    )
    placed = df.join(starts, F.col(source).eqNullSafe(F.col("__source")) & (F.col("__run") == F.col("__of_run")))
    placed = placed.withColumn("__middle", middle)
    share_at = lambda turn: (F.col("__middle") + turn * F.col("source_size")) / F.col("target")
    due = [F.when(share_at(i) < 1, _due(share_at(i), F.col("__from"), F.col("__to"))) for i in range(most)]
    return (
        placed.withColumn("positions", F.when(F.col("target") > 0, F.array_compact(F.array(*due))).otherwise(
            F.array().cast("array<double>")))
        .withColumn("taken", (F.col(size) * F.size("positions")).cast("long"))
        .drop("__mix", "__run", "__of_run", "__source", "__start", "__middle", "__from", "__to")
    )


def training_order(mixed: DataFrame, position: str = "position") -> DataFrame:
    """The mix as a training run reads it: a row for each time that a document is
    taken, sorted by its moment (``position``) over all partitions."""
    return mixed.withColumn(position, F.explode("positions")).drop("positions").orderBy(position)
