"""Ordered operations on groups that are too large for a single task.

A regular window sends an entire group to one task. Hot groups are instead range-partitioned into equal-sized
slices, regardless of the value distribution. Slices are processed independently, and only their totals are
combined, to give each slice the aggregate of the preceding ones.

A totals table has one row per group and slice. Groups are hot keys and slices are consecutive ranges, so it has
at most MAX_HOT_KEYS + MAX_SLICES rows and is safe to broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import broadcast, spark_partition_id

from barkeep.operators.skew import find_hot_keys, get_shuffle_partitions
from barkeep.scratch import materialize

SLICE_COLUMN = "_slice"
MAX_SLICES = 100_000


def apply_ordered_by_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    group_fn: Callable[[DataFrame], DataFrame],
    slice_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `group_fn` to regular groups and `slice_fn` to hot groups, then union the results.

    `slice_fn` receives rows with SLICE_COLUMN, which is non-decreasing in `order_cols` order; ties may span slices.
    `df` is read more than once, so materialize it if it is expensive to compute.
    """
    hot_keys = find_hot_keys(df, group_cols)
    if hot_keys is None:
        return group_fn(df)
    range_partitioned = (
        df.join(hot_keys, list(group_cols), "left_semi")
        .withColumn("_tie_break", spark_partition_id())
        .repartitionByRange(_slice_count(df), *group_cols, *order_cols, "_tie_break")
    )
    # Materialize because range boundaries are resampled each time the plan runs.
    slices = materialize(
        range_partitioned.select(*df.columns, spark_partition_id().alias(SLICE_COLUMN))
    )
    regular_result = group_fn(
        df.join(hot_keys, list(group_cols), "left_anti").select(*df.columns)
    )
    return regular_result.unionByName(slice_fn(slices).select(*regular_result.columns))


def preceding_slices_window(group_cols: Sequence[str]) -> WindowSpec:
    """Return a window over the group's preceding slices in a totals table."""
    return (
        Window.partitionBy(*group_cols)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def join_slice_totals(
    slices: DataFrame, totals: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join `slices` to `totals`, with one partition per slice, ready for a window by slice and group."""
    return slices.repartitionById(_slice_count(slices), SLICE_COLUMN).join(
        broadcast(totals), [SLICE_COLUMN, *group_cols]
    )


def _slice_count(df: DataFrame) -> int:
    return min(get_shuffle_partitions(df.sparkSession), MAX_SLICES)
