"""Data quality checks for stored price bars."""

from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from barkeep.analytics.trends import positive_prices
from barkeep.functions.dates import is_weekday
from barkeep.functions.history import lead_by_date, lag_by_date
from barkeep.functions.parsing import is_invalid_price, parse_date, parse_price
from barkeep.schemas import PRICE_KEY, OHLC_COLUMNS


def find_inconsistent_bars(prices: DataFrame) -> DataFrame:
    """Return bars that fail at least one check, with a flag per check. Null comparisons do not count as failures."""
    high, low = col("high"), col("low")
    checks = {
        "has_null": reduce(or_, [col(name).isNull() for name in OHLC_COLUMNS]),
        "not_positive": least(*OHLC_COLUMNS) <= 0,
        "high_below_low": high < low,
        "outside_range": (greatest("open", "price") > high)
        | (least("open", "price") < low),
        "on_weekend": ~is_weekday(col("date")),
    }
    flags = prices.select(
        *PRICE_KEY,
        *[coalesce(check, lit(False)).alias(name) for name, check in checks.items()]
    )
    return flags.where(reduce(or_, map(col, checks)))


def detect_price_jumps(
    prices: DataFrame, factor: Decimal = Decimal("1.5")
) -> DataFrame:
    """Detect and classify closes that rise or fall from the previous close by a ratio of at least `factor`.

    A 'spike' reverts the next day, which is labelled a 'rebound'. A 'shift' persists, as after a stock split. A jump
    on a symbol's last row is 'unconfirmed'.
    """

    def is_jump(left_col: str, right_col: str) -> Column:
        return (col(left_col) >= col(right_col) * factor) | (
            col(right_col) >= col(left_col) * factor
        )

    windowed = positive_prices(prices).select(
        "*",
        lag_by_date("price").alias("prev_close"),
        lag_by_date("price", 2).alias("two_back"),
        lead_by_date("price").alias("next"),
    )
    jump_type = (
        when(~is_jump("price", "two_back"), "rebound")
        .when(col("next").isNull(), "unconfirmed")
        .when(~is_jump("next", "prev_close"), "spike")
        .otherwise("shift")
    )
    return windowed.where(is_jump("price", "prev_close")).select(
        *PRICE_KEY, "price", "prev_close", jump_type.alias("kind")
    )


def reconcile(legacy: DataFrame, prices: DataFrame) -> DataFrame:
    """Count equal, different, unmatched and unparseable closes per symbol across the untyped and typed tables.

    Uses a union and aggregation instead of a join so that unparseable rows are counted before the shuffle.
    """
    comparable_date = when(~is_invalid_price("price"), parse_date("date"))
    parsed_legacy = legacy.select(
        "symbol", comparable_date.alias("date"), parse_price("price").alias("price")
    )
    combined = parsed_legacy.withColumn("is_legacy", lit(True)).unionByName(
        prices.select(*PRICE_KEY, "price", lit(False).alias("is_legacy"))
    )
    is_legacy = col("is_legacy")
    comparisons = combined.groupBy(*PRICE_KEY).agg(
        count_if(is_legacy).alias("n_legacy"),
        bool_or(~is_legacy).alias("in_current"),
        F.max(when(is_legacy, col("price")))
        .eqNullSafe(F.max(when(~is_legacy, col("price"))))
        .alias("agree"),
    )
    is_parseable = col("date").isNotNull()
    in_current = col("in_current")
    prices_match = col("agree")
    in_legacy = is_parseable & (col("n_legacy") > 0)
    return comparisons.groupBy("symbol").agg(
        F.sum(when(is_parseable, 0).otherwise(col("n_legacy"))).alias("n_unreadable"),
        count_if(in_legacy & in_current & prices_match).alias("n_equal"),
        count_if(in_legacy & in_current & ~prices_match).alias("n_different"),
        count_if(in_legacy & ~in_current).alias("n_only_legacy"),
        count_if(~in_legacy & in_current).alias("n_only_current"),
    )
