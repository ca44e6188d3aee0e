"""Per-symbol moving averages, price changes and trend indicators.

`prices` has one row per `symbol` and `date`, with a decimal `price` unless stated otherwise.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    greatest,
    last,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    when,
)

from barkeep.functions.arithmetic import (
    direction,
    percent_change,
    rounded_percent_change,
)
from barkeep.functions.dates import monday_of, week_key, week_label
from barkeep.functions.history import (
    symbol_date_window,
    trailing_rows_window,
    moving_average,
    lag_by_date,
    rounded_moving_average,
    so_far,
)
from barkeep.functions.parsing import finite_or_null, parse_date
from barkeep.operators.dedupe import latest_per_key
from barkeep.operators.smoothing import with_smoothed
from barkeep.schemas import PRICE_KEY

# Maximum lookback of `with_indicators` in rows, including the current row.
INDICATOR_ROWS = 7


def typed_closes(closes: DataFrame) -> DataFrame:
    """Clean the three-column closes table: drop rows with invalid dates and set non-finite closes to null."""
    typed = closes.withColumns(
        {"date": parse_date("date"), "close_price": finite_or_null("close_price")}
    )
    return typed.where(col("date").isNotNull())


def positive_prices(prices: DataFrame) -> DataFrame:
    """Filter to positive closes, for which ratios and returns are defined."""
    return prices.where(col("price") > 0).select(*PRICE_KEY, "price")


def sorted_moving_average(
    prices: DataFrame, n: int, price_col: str = "price"
) -> DataFrame:
    """Compute the n-row moving average of a decimal or double column, sorted by symbol and date."""
    average = moving_average(price_col, n).alias(f"moving_avg_{n}d")
    return (
        _repartition_by_symbol_range(prices)
        .select(*PRICE_KEY, price_col, average)
        .orderBy(*PRICE_KEY)
    )


def sorted_percent_change(prices: DataFrame, price_col: str = "price") -> DataFrame:
    """Compute the previous close and percent change of a decimal or double column, sorted by symbol and date."""
    with_previous = _repartition_by_symbol_range(prices).select(
        *PRICE_KEY, price_col, lag_by_date(price_col).alias("prev_close")
    )
    return with_previous.withColumn(
        "pct_change", percent_change(col(price_col), col("prev_close"))
    ).orderBy(*PRICE_KEY)


def daily_changes(prices: DataFrame) -> DataFrame:
    """Compute the absolute and percent change from each symbol's previous row, regardless of date gaps."""
    price = col("price")
    prev_close = col("prev_close")
    with_previous = prices.select(
        *PRICE_KEY,
        price,
        lag_by_date("date").alias("prev_date"),
        lag_by_date(price).alias("prev_close"),
    )
    return with_previous.withColumns(
        {
            "price_change": price - prev_close,
            "pct_change": percent_change(price, prev_close),
        }
    )


def latest_days(prices: DataFrame, days: int, window_size: int = 5) -> DataFrame:
    """Return each symbol's latest rows with the rounded moving average, previous close and percent change.

    The latest row has `recency` 1. Each task keeps only the rows needed for the lookback, so the rest of the
    history is never shuffled.
    """
    recent_prices = latest_per_key(
        prices.select(*PRICE_KEY, "price"),
        ["symbol"],
        ["date"],
        days + max(window_size - 1, 1),
    )
    return (
        recent_prices.select(
            "*",
            row_number()
            .over(Window.partitionBy("symbol").orderBy(desc("date")))
            .alias("recency"),
            rounded_moving_average("price", window_size).alias(
                f"moving_avg_{window_size}d"
            ),
            lag_by_date("price").alias("prev_close"),
        )
        .where(col("recency") <= days)
        .withColumns(
            {
                "pct_change": rounded_percent_change(col("price"), col("prev_close")),
                "prev_close": F.round("prev_close", 2).cast("double"),
            }
        )
    )


def with_indicators(prices: DataFrame) -> DataFrame:
    """Add the week label, 5- and 7-row moving averages, daily percent change and week-to-date gain."""
    price, week = col("price"), col("week")
    is_week_start = ~week.eqNullSafe(lag_by_date("week"))
    # Wrap the price in a struct so that a null first price is also forward-filled through its week.
    week_open = last(when(col("_starts_week"), struct("price")), ignorenulls=True).over(
        so_far()
    )["price"]
    return (
        prices.withColumn("week", week_key())
        .withColumns(
            {
                "moving_avg_5d": moving_average(price, 5),
                "moving_avg_7d": moving_average(price, 7),
                "_previous": lag_by_date(price),
                "_starts_week": is_week_start,
            }
        )
        .withColumn("_week_open", week_open)
        .withColumns(
            {
                "pct_change": percent_change(price, col("_previous")),
                "week_to_date_gain": percent_change(price, col("_week_open")),
                "week": week_label(week),
            }
        )
        .drop("_previous", "_starts_week", "_week_open")
    )


def weekly_bars(prices: DataFrame) -> DataFrame:
    """Aggregate to one OHLC bar per symbol and Monday-to-Sunday week. Weeks are not split at year boundaries."""
    return prices.groupBy("symbol", monday_of(col("date")).alias("week_start")).agg(
        count("*").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        min_by("open", "date").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("price", "date").alias("price"),
    )


def crossovers(
    prices: DataFrame, fast_period: int = 5, slow_period: int = 7
) -> DataFrame:
    """Find the dates on which the fast moving average crosses the slow one. Equality alone is not a crossover."""
    fast_sum = col("fast_sum")
    slow_sum = col("slow_sum")
    with_direction = (
        prices.where(col("price").isNotNull())
        .select(
            *PRICE_KEY,
            F.sum("price").over(trailing_rows_window(fast_period)).alias("fast_sum"),
            F.sum("price").over(trailing_rows_window(slow_period)).alias("slow_sum"),
            row_number().over(symbol_date_window()).alias("place"),
        )
        .withColumn(
            "direction", direction(fast_sum * slow_period, slow_sum * fast_period)
        )
        .where((col("place") >= slow_period) & col("direction").isNotNull())
    )
    return (
        with_direction.withColumn("earlier_side", lag_by_date("direction"))
        .where(col("direction") != col("earlier_side"))
        .select(
            *PRICE_KEY,
            "direction",
            (fast_sum.cast("double") / fast_period).alias(f"moving_avg_{fast_period}d"),
            (slow_sum.cast("double") / slow_period).alias(f"moving_avg_{slow_period}d"),
        )
    )


def streaks(prices: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of rising or falling closes. An unchanged or null price ends a streak; a date gap does not."""
    with_direction = prices.select(
        *PRICE_KEY, "price", lag_by_date("price").alias("before")
    ).withColumn("direction", direction(col("price"), col("before")))
    direction_change_date = when(
        ~col("direction").eqNullSafe(lag_by_date("direction")), col("date")
    )
    return (
        with_direction.withColumn("turning_date", direction_change_date)
        .withColumn("start_date", F.max("turning_date").over(so_far()))
        .where(col("direction").isNotNull())
        .groupBy("symbol", "start_date", "direction")
        .agg(
            F.max("date").alias("end_date"),
            count("*").alias("n_days"),
            (max_by("price", "date") - min_by("before", "date")).alias("total_change"),
        )
        .where(col("n_days") >= min_days)
        .select(
            "symbol", "start_date", "end_date", "direction", "n_days", "total_change"
        )
    )


def exponential_averages(
    prices: DataFrame, spans: tuple[int, ...] = (5, 7)
) -> DataFrame:
    """Compute an exponential moving average over the full history for each span n, with alpha = 2 / (n + 1)."""
    closes = (
        prices.select(*PRICE_KEY, "price")
        .repartition("symbol")
        .withColumn("close", col("price").cast("double"))
    )
    return with_smoothed(
        closes, {f"ema_{n}d": ("close", 2 / (n + 1)) for n in spans}
    ).drop("close")


def relative_strength(prices: DataFrame, n: int = 14) -> DataFrame:
    """Compute Wilder's RSI from the n-th change on: smoothed gains as a percentage of smoothed gains plus losses."""
    change, zero = col("change"), lit(0)
    changes = (
        positive_prices(prices)
        .withColumns(
            {
                "change": col("price") - lag_by_date("price"),
                "place": row_number().over(symbol_date_window()),
            }
        )
        .withColumns({"gain": greatest(change, zero), "loss": greatest(-change, zero)})
    )

    def seed_with_mean(column: str) -> Column:
        """Seed the smoothing with the simple mean of `column` over the first n changes."""
        initial_mean = F.sum(column).over(so_far()).cast("double") / n
        return (
            when(col("place") == n + 1, initial_mean)
            .otherwise(col(column).cast("double"))
            .alias(column)
        )

    seeded = (
        changes.select(
            *PRICE_KEY, "place", seed_with_mean("gain"), seed_with_mean("loss")
        )
        .where(col("place") > n)
        .drop("place")
    )
    smoothed = with_smoothed(seeded, {"up": ("gain", 1 / n), "down": ("loss", 1 / n)})
    return smoothed.select(
        *PRICE_KEY, (try_divide("up", col("up") + col("down")) * 100).alias(f"rsi_{n}d")
    )


def _repartition_by_symbol_range(prices: DataFrame) -> DataFrame:
    """Range-partition by symbol so the per-symbol window and the final sort share one shuffle."""
    return prices.repartitionByRange("symbol")
