"""Positions in a sorted order without gathering rows in one task.

``row_number()`` over a window with no partition (or over a group that may
hold a third of all rows) runs in a single task. Here the rows are instead
range-partitioned and sorted by Spark, each row is tagged with its
partition and its index inside the partition, and positions are the index
plus the number of rows in earlier partitions (of the same group). The only
small table is one row per (partition, group) pair.

The tagged rows are checkpointed to the shared checkpoint directory so the
tags stay fixed if a stage is recomputed after an executor is lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlytics.sources.workdir import join_small, reliable_checkpoint

# Columns added by :func:`tag_sorted`: partition index and index within it.
PID, IDX = "_pos_pid", "_pos_idx"


def tag_sorted(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort ``df`` by ``order`` (range-partitioned) and add ``PID`` and ``IDX``:
    the partition of each row and its index inside that partition. Earlier
    partitions hold earlier rows. Checkpointed, so the tags are fixed.
    """
    ordered = df.orderBy(*order)
    mid = F.monotonically_increasing_id()
    pid = F.spark_partition_id()
    # monotonically_increasing_id() is (partition index << 33) + row index.
    tagged = ordered.select(
        "*", pid.alias(PID), (mid - F.shiftleft(pid.cast("long"), 33)).alias(IDX)
    )
    return reliable_checkpoint(tagged)


def with_position(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add a 1-based ``name`` column: the row's place in ``order`` (within its
    ``group`` if given). ``order`` must start with the group columns when a
    group is given, so each group's rows are contiguous in the sort.
    """
    return positions_of(tag_sorted(df, order), df.columns, group, name)


def positions_of(
    tagged: DataFrame, columns: Sequence[str], group: Sequence[str] = (), name: str = "position"
) -> DataFrame:
    """``columns`` of rows tagged by :func:`tag_sorted`, with their 1-based
    place in the sort order (within ``group``, whose columns must lead it).
    """
    group = list(group)
    per_part = tagged.groupBy(PID, *group).agg(
        F.count(F.lit(1)).alias("_n"), F.min(IDX).alias("_first")
    )
    w = Window.partitionBy(*group).orderBy(PID).rowsBetween(Window.unboundedPreceding, -1)
    keys = [PID, *group]
    renamed = {k: f"_pos_key{i}" for i, k in enumerate(keys)}
    offsets = per_part.select(
        *[F.col(k).alias(renamed[k]) for k in keys],
        "_first",
        F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"),
    )
    # One row per (partition, group) pair: at most partitions + groups rows.
    cond = [F.col(k).eqNullSafe(F.col(renamed[k])) for k in keys]
    joined = join_small(tagged, offsets, cond, "inner")
    position = (F.col("_before") + F.col(IDX) - F.col("_first") + 1).cast("long")
    return joined.select(*[F.col(f"`{c}`") for c in columns], position.alias(name))


def carry_last(df: DataFrame, group: str, order: Sequence[str], value: str) -> DataFrame:
    """``df`` with each null of ``value`` replaced by the last known one before it, by
    ``order`` within its ``group`` (a column without nulls), if there is any.

    The rows are sorted over all partitions. A group that spans several takes the value
    known at the end of the partitions before, of which there is one row each.
    """
    tagged = tag_sorted(df, [F.col(c) for c in (group, *order)])
    known = F.last(value, ignorenulls=True).over(Window.partitionBy(PID, group).orderBy(IDX))
    within = tagged.withColumn("_known", known)
    end = F.max_by(F.struct(F.col(group).alias("group"), F.col("_known").alias("value")), IDX)
    ends = within.groupBy(F.col(PID).alias("_pos_part")).agg(end.alias("_end"))
    earlier = Window.orderBy("_pos_part").rowsBetween(Window.unboundedPreceding, -1)
    last_known = F.last(F.when(F.col("_end.value").isNotNull(), F.col("_end")), ignorenulls=True).over(earlier)
    carried = ends.select("_pos_part", last_known.alias("_carried"))
    joined = join_small(within, carried, F.col(PID) == F.col("_pos_part"))
    before = F.when(F.col("_carried.group") == F.col(group), F.col("_carried.value"))
    return joined.withColumn(value, F.coalesce("_known", before)).select(*[F.col(f"`{c}`") for c in df.columns])
