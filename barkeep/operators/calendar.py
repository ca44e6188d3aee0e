"""Trading calendar derived from the price data.

These tables have one row per date or week, regardless of the number of symbols. This bounds the size of the
unpartitioned windows that number them and makes them safe to broadcast.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    desc,
    lit,
    row_number,
    unix_date,
)

from barkeep.functions.dates import is_weekday, week_key


def build_trading_calendar(prices: DataFrame) -> DataFrame:
    """Return one row per date in `prices`, including weekends. A trading day is a weekday with data for any symbol.

    `day_no` counts the trading days up to and including the date; `days_after` counts those after it.
    """
    date_window = Window.orderBy("date")
    is_trading = col("is_trading")
    return (
        prices.select("date")
        .distinct()
        .withColumn("is_trading", is_weekday(col("date")))
        .withColumn("day_no", count_if(is_trading).over(date_window))
        .withColumn(
            "days_after", F.max("day_no").over(Window.partitionBy()) - col("day_no")
        )
    )


def number_weeks(prices: DataFrame) -> DataFrame:
    """Return each distinct `week` key in `prices` with its sequence number, `week_no`."""
    weeks = prices.select(week_key().alias("week")).distinct()
    return weeks.withColumn("week_no", row_number().over(Window.orderBy("week")))


def filter_recent_weeks(prices: DataFrame, n: int) -> DataFrame:
    """Filter `prices` to the latest `n` weeks that have data.

    These weeks start within the latest 7 * n distinct dates. The dates are collected from the date column alone, so
    the cutoff can be pushed down to the scan as a literal.
    """
    recent_dates = prices.select("date").distinct().orderBy(desc("date")).limit(7 * n)
    days = recent_dates.select(
        week_key().alias("week"), unix_date("date").alias("number")
    ).collect()
    recent_weeks = sorted({day.week for day in days})[-n:]
    first_day = min(
        (day.number for day in days if day.week in recent_weeks), default=None
    )
    return prices.where(col("date") >= date_from_unix_date(lit(first_day)))
