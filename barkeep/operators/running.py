"""Running aggregates over groups of any size. Ties in `order_cols` are broken arbitrarily."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, lit

from barkeep.operators.slices import (
    SLICE_COLUMN,
    preceding_slices_window,
    apply_ordered_by_group,
    join_slice_totals,
)


def running_sum(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    exprs: Mapping[str, Column | str],
) -> DataFrame:
    """Add a per-group running sum, including the current row, for each output name -> expression in `exprs`."""

    def null_safe_add(left: Column, right: Column) -> Column:
        return coalesce(left + right, left, right)

    return _running_aggregate(
        df, group_cols, order_cols, exprs, F.sum, null_safe_add, last_row=0
    )


def running_count(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str], output_col: str
) -> DataFrame:
    """Add the 1-based row number within each group as `output_col`."""
    return running_sum(df, group_cols, order_cols, {output_col: lit(1)})


def running_max(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    exprs: Mapping[str, Column | str],
    inclusive: bool = True,
) -> DataFrame:
    """Add a running maximum for each output name -> expression in `exprs`. Include the current row if `inclusive`."""
    return _running_aggregate(
        df,
        group_cols,
        order_cols,
        exprs,
        F.max,
        greatest,
        last_row=0 if inclusive else -1,
    )


def _running_aggregate(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    exprs: Mapping[str, Column | str],
    agg_fn: Callable[[Column | str], Column],
    combine_fn: Callable[[Column, Column], Column],
    last_row: int,
) -> DataFrame:
    def build_window_cols(*partition_cols: str) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, last_row)
        )
        return {name: agg_fn(expr).over(window) for name, expr in exprs.items()}

    def aggregate_slices(slices: DataFrame) -> DataFrame:
        preceding_totals = (
            slices.groupBy(SLICE_COLUMN, *group_cols)
            .agg(*[agg_fn(expr).alias(name) for name, expr in exprs.items()])
            .withColumns(
                {
                    name: agg_fn(name).over(preceding_slices_window(group_cols))
                    for name in exprs
                }
            )
        )
        combined = {
            name: combine_fn(col(name), slice_agg)
            for name, slice_agg in build_window_cols(SLICE_COLUMN, *group_cols).items()
        }
        return join_slice_totals(slices, preceding_totals, group_cols).withColumns(
            combined
        )

    return apply_ordered_by_group(
        df,
        group_cols,
        order_cols,
        lambda groups: groups.withColumns(build_window_cols(*group_cols)),
        aggregate_slices,
    )
