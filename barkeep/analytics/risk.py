"""Per-symbol risk metrics: volatility, drawdowns and rolling highs and lows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lead,
    least,
    lit,
    stddev_samp,
    struct,
    when,
)

from barkeep.analytics.trends import daily_changes, positive_prices
from barkeep.functions.arithmetic import exact_ratio, percent_change
from barkeep.functions.history import trailing_rows_window, so_far
from barkeep.operators.spans import with_prior_extremes
from barkeep.schemas import PRICE_KEY


def volatility(prices: DataFrame, window_size: int = 20) -> DataFrame:
    """Compute the sample standard deviation of percent changes over the last `window_size` rows (not annualised)."""
    return daily_changes(prices).select(
        *PRICE_KEY,
        "pct_change",
        count("pct_change").over(trailing_rows_window(window_size)).alias("n_changes"),
        stddev_samp("pct_change")
        .over(trailing_rows_window(window_size))
        .alias(f"volatility_{window_size}d"),
    )


def max_drawdowns(prices: DataFrame) -> DataFrame:
    """Return each symbol's maximum drawdown with its peak, trough and recovery dates.

    The price history is split into episodes, each starting on a day that reaches the running maximum. Only an
    episode's minimum price can be the trough, and the start of the next episode is its recovery date.
    """
    price, peak = col("price"), col("peak")
    episodes = (
        positive_prices(prices)
        .withColumn("peak", F.max(price).over(so_far()))
        .withColumn("start", F.max(when(price == peak, col("date"))).over(so_far()))
        .groupBy("symbol", "peak", "start")
        .agg(F.min(struct("price", "date")).alias("trough"))
    )
    episode_window = Window.partitionBy("symbol").orderBy("peak", "start")
    trough_price = col("trough.price")
    candidates = episodes.select(
        "symbol",
        when(trough_price < peak, exact_ratio(trough_price, peak)).alias("share_kept"),
        col("trough.date").alias("trough_date"),
        (-percent_change(trough_price, peak)).alias("max_drawdown"),
        F.min("start").over(Window.partitionBy("symbol", "peak")).alias("peak_date"),
        lead("start").over(episode_window).alias("recovery_date"),
    )
    drawdown = struct(
        "share_kept", "trough_date", "max_drawdown", "peak_date", "recovery_date"
    )
    worst = candidates.groupBy("symbol").agg(
        F.min(when(col("share_kept").isNotNull(), drawdown)).alias("worst")
    )
    return worst.select(
        "symbol",
        coalesce("worst.max_drawdown", lit(0.0)).alias("max_drawdown"),
        "worst.peak_date",
        "worst.trough_date",
        "worst.recovery_date",
    )


def highs_and_lows(prices: DataFrame, weeks: int = 52) -> DataFrame:
    """Return the highest and lowest close over the trailing `weeks`, flagging closes that set a new high or low."""
    price, false_lit = col("price"), lit(False)
    return with_prior_extremes(
        prices.select(*PRICE_KEY, "price"), days=7 * weeks
    ).select(
        *PRICE_KEY,
        "price",
        greatest(price, "prior_high").alias(f"high_{weeks}w"),
        least(price, "prior_low").alias(f"low_{weeks}w"),
        coalesce(price > col("prior_high"), false_lit).alias("new_high"),
        coalesce(price < col("prior_low"), false_lit).alias("new_low"),
    )
