"""Positions, running totals and latest values within groups, without putting a whole group in one task.

A ``Window.partitionBy(group)`` sends every row of a group to one task, so a group holding
a third of the data becomes one straggler. Instead the rows are range-partitioned on the
full sort key, so a large group spreads over many consecutive partitions, each sorted
locally. A row's position is its index inside its partition's run of the group plus the
number of rows of that group in earlier partitions; those counts form a small table with
one row per (partition, group) run. Running totals and latest values go on from earlier
partitions in the same way. Group columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duebook.session import bounded_broadcast


def _in_ranges(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], partitions: int | None = None) -> DataFrame:
    """The rows sorted by group and order across partitions, with ``_part`` and ``_idx`` for their place."""
    sort_key = [F.col(g) for g in group] + [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (df.repartitionByRange(*sort_key) if partitions is None
              else df.repartitionByRange(partitions, *sort_key)).sortWithinPartitions(*sort_key)
    # Checkpointed so that all later steps read the very same partitioning, whatever AQE
    # decides for each reader of the range shuffle.
    return (ranged.withColumn("_part", F.spark_partition_id())
            .withColumn("_idx", F.monotonically_increasing_id())
            .checkpoint(eager=True))


def _go_on(tagged: DataFrame, runs: DataFrame, group: Sequence[str]) -> DataFrame:
    """Add what ``runs`` carries over from earlier partitions.

    Only the first group of a partition can have begun in an earlier one, so this is at most
    one row for each partition.
    """
    return tagged.join(F.broadcast(runs), ["_part", *group], "left")


def running_total(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], value: str, out: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the rows of the same group up to and with each row."""
    tagged = _in_ranges(df, group, order)
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = tagged.groupBy("_part", *group).agg(F.sum(value).alias("_sum")).withColumn("_before", F.sum("_sum").over(before))
    rows = _go_on(tagged, runs.where("_before IS NOT NULL").drop("_sum"), group)
    own = Window.partitionBy("_part", *group).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0)
    return rows.withColumn(out, F.sum(value).over(own) + F.coalesce("_before", F.lit(0))).drop("_part", "_idx", "_before")


def carry_forward(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], values: Sequence[str], own: bool = True) -> DataFrame:
    """Replace each of ``values`` by its latest non-null value in the same group.

    Looks at the rows up to and with each row, or only at those before it if ``own`` is false.
    """
    tagged = _in_ranges(df, group, order)
    ends = [F.max_by(v, F.when(F.col(v).isNotNull(), F.col("_idx"))).alias(f"_last_{v}") for v in values]
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = tagged.groupBy("_part", *group).agg(*ends).select("_part", *group, *[F.last(f"_last_{v}", ignorenulls=True).over(before).alias(f"_last_{v}") for v in values])
    rows = _go_on(tagged, runs.where(" OR ".join(f"_last_{v} IS NOT NULL" for v in values)), group)
    sofar = Window.partitionBy("_part", *group).orderBy("_idx").rowsBetween(Window.unboundedPreceding, 0 if own else -1)
    latest = {v: F.coalesce(F.last(v, ignorenulls=True).over(sofar), f"_last_{v}") for v in values}
    return rows.withColumns(latest).drop("_part", "_idx", *[f"_last_{v}" for v in values])


def positions(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    out: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``out``: 1 + the number of rows of the same group ordered before the row.

    ``order`` should break every tie within a group so the result is deterministic.
    Without ``partitions`` the range shuffle uses the session's shuffle partitions and AQE
    may merge small neighbouring ranges (still correct: partition ids are read after the
    rows are checkpointed). Runs one job to sample the range bounds and one to checkpoint
    the tagged rows.
    """
    tagged = _in_ranges(df, group, order, partitions)
    runs = tagged.groupBy("_part", *group).agg(
        F.min("_idx").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    # One row per (partition, group) run: broadcast after a size check, so the ranked rows
    # are not shuffled again; beyond the bound the join shuffles on (partition, group).
    ranked = tagged.join(bounded_broadcast(runs), ["_part", *group], "inner")
    pos = (F.col("_idx") - F.col("_first") + F.col("_before") + F.lit(1)).cast("int")
    return ranked.withColumn(out, pos).drop("_part", "_idx", "_first", "_before")
