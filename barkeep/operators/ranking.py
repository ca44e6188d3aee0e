"""Skew-aware ranking that avoids sending a large group to a single task.

A week contains every symbol in the market, and on its first day they all tie at a gain of 0, so neither groups nor
ties can be assumed to be small. A row's rank is 1 plus the number of rows in its group with a higher score.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc_nulls_last,
    lag,
    rank,
    when,
    zeroifnull,
)

from barkeep.operators.barrier import with_optimizer_barrier
from barkeep.operators.dedupe import latest_per_key
from barkeep.operators.slices import (
    SLICE_COLUMN,
    preceding_slices_window,
    apply_ordered_by_group,
    join_slice_totals,
)
from barkeep.scratch import materialize


def rank_within(
    df: DataFrame, group_cols: Sequence[str], score_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank within its group as `rank_col`. Null scores tie for last."""

    def rank_groups(groups: DataFrame) -> DataFrame:
        return groups.withColumn(rank_col, _rank(group_cols, score_col))

    def rank_slices(slices: DataFrame) -> DataFrame:
        preceding_ties = when(
            col(score_col).eqNullSafe(col("_open_score")), col("_open_rows")
        )
        rank_offset = zeroifnull("_rows_ahead") - zeroifnull(preceding_ties)
        joined = join_slice_totals(
            slices,
            _summarize_preceding_slices(slices, group_cols, score_col),
            group_cols,
        )
        return joined.withColumn(
            rank_col, rank_offset + _rank([SLICE_COLUMN, *group_cols], score_col)
        )

    return apply_ordered_by_group(
        materialize(df),
        group_cols,
        [desc_nulls_last(score_col)],
        rank_groups,
        rank_slices,
    )


def top_k_per_period(
    df: DataFrame, period_cols: Sequence[str], score_col: str, rank_col: str, k: int
) -> DataFrame:
    """Return rows ranked `k` or better per calendar period, adding `rank_col`. Keep ties and drop null scores.

    Each task shuffles only its top k scores per period. The overall top k, whose size is bounded by the calendar,
    are broadcast and joined back to the input, so even a very large set of tied rows is never shuffled.
    """
    scored = with_optimizer_barrier(df).where(col(score_col).isNotNull())
    top_scores = latest_per_key(
        scored.select(*period_cols, score_col), period_cols, [score_col], k
    )
    ranks = top_scores.withColumn(rank_col, _rank(period_cols, score_col)).distinct()
    return scored.join(broadcast(ranks), [*period_cols, score_col]).select(
        *df.columns, rank_col
    )


def _rank(partition_cols: Sequence[str], score_col: str) -> Column:
    return (
        rank()
        .over(Window.partitionBy(*partition_cols).orderBy(desc_nulls_last(score_col)))
        .cast("bigint")
    )


def _summarize_preceding_slices(
    slices: DataFrame, group_cols: Sequence[str], score_col: str
) -> DataFrame:
    """For each group and slice, return the preceding slices' row count, last score and tie count at that score."""
    slice_key = [SLICE_COLUMN, *group_cols]
    last_score = when(count(score_col) == count("*"), F.min(score_col))
    last_scores = slices.groupBy(*slice_key).agg(last_score.alias("_last_score"))
    totals = (
        slices.join(broadcast(last_scores), slice_key)
        .groupBy(*slice_key, "_last_score")
        .agg(
            count("*").alias("_rows"),
            count_if(col(score_col).eqNullSafe(col("_last_score"))).alias("_tail"),
        )
    )
    running_tie_count = F.sum("_tail").over(
        Window.partitionBy(*group_cols, "_last_score").orderBy(SLICE_COLUMN)
    )
    slice_window = Window.partitionBy(*group_cols).orderBy(SLICE_COLUMN)
    return totals.withColumn("_tie", running_tie_count).select(
        *slice_key,
        F.sum("_rows").over(preceding_slices_window(group_cols)).alias("_rows_ahead"),
        lag("_last_score").over(slice_window).alias("_open_score"),
        lag("_tie").over(slice_window).alias("_open_rows"),
    )
