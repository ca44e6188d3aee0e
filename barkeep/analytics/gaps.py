"""Detect and fill gaps in price history. A trading day is a weekday on which any symbol has a row.

Only the trading calendar, which has one row per date, is broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    explode,
    last,
    lit,
    sequence,
    when,
)

from barkeep.functions.history import lead_by_date, lag_by_date, so_far
from barkeep.operators.calendar import build_trading_calendar
from barkeep.schemas import PRICE_KEY

# Number of days returned by a compact fetch.
COMPACT_DAYS = 100


def build_fetch_worklist(
    watchlists: DataFrame, prices: DataFrame, compact_days: int = COMPACT_DAYS
) -> DataFrame:
    """Return each watchlist symbol's lag in trading days and the fetch action needed to catch up."""
    list_counts = watchlists.groupBy("symbol").agg(
        count_distinct("list_id").alias("n_lists")
    )
    latest_dates = prices.groupBy("symbol").agg(F.max("date").alias("last_date"))
    calendar = (
        build_trading_calendar(prices)
        .select("date", "days_after")
        .toDF("last_date", "days_behind")
    )
    days_behind = col("days_behind")
    action = (
        when(days_behind.isNull(), "backfill")
        .when(days_behind == 0, "none")
        .when(days_behind <= compact_days, "compact")
        .otherwise("full")
    )
    return (
        list_counts.join(latest_dates, "symbol", "left")
        .join(broadcast(calendar), "last_date", "left")
        .select("symbol", "n_lists", "last_date", days_behind, action.alias("action"))
    )


def find_missing_days(prices: DataFrame) -> DataFrame:
    """Return each gap between a symbol's consecutive rows, with the number of missing trading days."""
    return (
        _with_trading_day_index(
            prices.select(*PRICE_KEY), build_trading_calendar(prices)
        )
        .select(
            "symbol",
            lag_by_date("date").alias("after_date"),
            col("date").alias("before_date"),
            (col("days_before") - lag_by_date("day_no")).alias("n_missing"),
        )
        .where(col("n_missing") > 0)
    )


def forward_fill_prices(prices: DataFrame) -> DataFrame:
    """Forward-fill closes for every trading day from a symbol's first row to its last.

    Each row is exploded into the trading days up to the next row, avoiding a cross join of symbols and dates.
    """
    calendar = build_trading_calendar(prices)
    price_date = when(col("price").isNotNull(), col("date"))
    spans = _with_trading_day_index(
        prices.select(*PRICE_KEY, "price"), calendar
    ).select(
        "symbol",
        last("price", ignorenulls=True).over(so_far()).alias("price"),
        F.max(price_date).over(so_far()).alias("price_date"),
        (col("days_before") + 1).alias("first_day"),
        coalesce(lead_by_date("days_before"), "day_no").alias("last_day"),
    )
    trading_days = calendar.where("is_trading").select("day_no", "date")
    is_filled = coalesce(col("price_date") < col("date"), lit(False))
    return (
        spans.where(col("first_day") <= col("last_day"))
        .withColumn("day_no", explode(sequence("first_day", "last_day")))
        .join(broadcast(trading_days), "day_no")
        .select(*PRICE_KEY, "price", "price_date", is_filled.alias("filled"))
    )


def _with_trading_day_index(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add the count of trading days through each row's date (`day_no`) and strictly before it (`days_before`)."""
    days_before = col("day_no") - col("is_trading").cast("int")
    return df.join(
        broadcast(calendar.select("date", "day_no", days_before.alias("days_before"))),
        "date",
    )
