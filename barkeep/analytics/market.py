"""Daily and weekly market-wide aggregates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, percentile_approx

from barkeep.analytics.trends import daily_changes
from barkeep.functions.dates import week_key, week_label
from barkeep.functions.history import trailing_rows_window, lag_by_date


def breadth(prices: DataFrame, window_size: int = 7) -> DataFrame:
    """Count advancing, declining, unchanged and above-moving-average symbols per day, with cumulative net advances."""
    price = col("price")
    prev_close = col("before")
    rolling_stats = prices.select(
        "date",
        "price",
        lag_by_date(price).alias("before"),
        F.sum(price).over(trailing_rows_window(window_size)).alias("total"),
        count(price).over(trailing_rows_window(window_size)).cast("int").alias("n"),
    )
    daily_counts = rolling_stats.groupBy("date").agg(
        count("*").alias("n_symbols"),
        count_if(price > prev_close).alias("n_up"),
        count_if(price < prev_close).alias("n_down"),
        count_if(price == prev_close).alias("n_flat"),
        count_if(price * col("n") > col("total")).alias("n_above_avg"),
    )
    # An unpartitioned window is safe here because there is only one row per date.
    return daily_counts.withColumn(
        "net_advances", F.sum(col("n_up") - col("n_down")).over(Window.orderBy("date"))
    )


def change_quantiles(
    prices: DataFrame, percentiles: tuple[int, ...] = (5, 50, 95), accuracy: int = 1_000
) -> DataFrame:
    """Estimate percentiles of daily percent changes per week using mergeable sketches (rank error 1 / `accuracy`)."""
    estimates = percentile_approx(
        "pct_change", [percentile / 100 for percentile in percentiles], accuracy
    )
    weekly_stats = (
        daily_changes(prices)
        .where(col("pct_change").isNotNull())
        .groupBy(week_key().alias("week"))
        .agg(count("*").alias("n_changes"), estimates.alias("estimates"))
    )
    return weekly_stats.select(
        week_label(col("week")).alias("week"),
        "n_changes",
        *[
            col("estimates")[i].alias(f"p{percentile:02d}")
            for i, percentile in enumerate(percentiles)
        ],
    )
