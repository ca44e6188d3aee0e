"""Window expressions partitioned by symbol and ordered by date.

A price table has one row per symbol and day, so each window partition has at most 366 rows per year, regardless of
table size. All windows share the same partitioning and ordering, so together they need one shuffle and one sort.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, lag, lead, try_divide


def symbol_date_window() -> WindowSpec:
    return Window.partitionBy("symbol").orderBy("date")


def trailing_rows_window(n: int) -> WindowSpec:
    """Return a window over the current and n - 1 preceding rows. The frame counts rows, not calendar days."""
    if n < 1:
        raise ValueError(f"A window needs at least one row, not {n}.")
    return symbol_date_window().rowsBetween(1 - n, 0)


def so_far() -> WindowSpec:
    return symbol_date_window().rowsBetween(Window.unboundedPreceding, 0)


def lag_by_date(column: Column | str, offset: int = 1) -> Column:
    """Return the value `offset` rows earlier, regardless of date gaps. Nulls are not skipped."""
    return lag(column, offset).over(symbol_date_window())


def lead_by_date(column: Column | str) -> Column:
    return lead(column).over(symbol_date_window())


def moving_average(column: Column | str, n: int) -> Column:
    """Return the mean of the non-null values in the last n rows as a double. Decimals are summed exactly first."""
    frame = trailing_rows_window(n)
    return try_divide(
        F.sum(column).over(frame).cast("double"), count(column).over(frame)
    )


def rounded_moving_average(column: Column | str, n: int) -> Column:
    """Return the moving average of decimal prices, rounded half away from zero to two places."""
    return F.round(avg(column).over(trailing_rows_window(n)), 2).cast("double")
