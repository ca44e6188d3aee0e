"""Rank symbols by their gain over a period.

Gain is measured from a symbol's first close in the period to its last, so a single-day period has a gain of 0. It is
null if either close is null or the first is 0; null gains rank last. Weeks are labelled yyyy-WW. Sorted results use
the symbol as the final sort key so that large groups of ties can be split across tasks.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_if,
    desc,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    nullif,
    struct,
    trunc,
    unix_date,
    when,
)

from barkeep.functions.arithmetic import (
    exact_ratio,
    percent_change,
    rounded_percent_change,
)
from barkeep.functions.dates import (
    monday_of,
    week_key,
    week_label,
    week_number,
    zero_pad,
)
from barkeep.functions.history import lag_by_date
from barkeep.operators.calendar import filter_recent_weeks, number_weeks
from barkeep.operators.ranking import rank_within, top_k_per_period
from barkeep.operators.skew import skew_join
from barkeep.schemas import PRICE_KEY
from barkeep.scratch import materialize

PERIODS = ("month", "quarter", "year")


def first_and_last_closes(
    prices: DataFrame, period: Column, price_col: str = "price"
) -> DataFrame:
    """Compute `n_days`, `first_close` and `last_close` per symbol and `period`, using map-side aggregation."""
    return prices.groupBy(period, "symbol").agg(
        count("*").alias("n_days"),
        min_by(price_col, "date").alias("first_close"),
        max_by(price_col, "date").alias("last_close"),
    )


def weekly_gains(prices: DataFrame) -> DataFrame:
    """Compute `weekly_gain` per `week` key and symbol, rounded to two decimal places."""
    closes = first_and_last_closes(prices, _week())
    return closes.select("week", "symbol", _rounded_gain().alias("weekly_gain"))


def recent_weekly_ranks(prices: DataFrame, weeks: int = 4) -> DataFrame:
    """Rank all symbols by rounded gain in each of the latest weeks, sorted by week descending, then by rank."""
    ranked = rank_within(
        weekly_gains(filter_recent_weeks(prices, weeks)),
        ["week"],
        "weekly_gain",
        "rank_in_week",
    )
    return with_week_labels(ranked).orderBy(desc("week"), "rank_in_week", "symbol")


def weekly_rank_history(prices: DataFrame) -> DataFrame:
    """Return closes, unrounded gain and rank per symbol and week. Gains are ranked as exact fractions."""
    first_close = col("first_close")
    last_close = col("last_close")
    gains = first_and_last_closes(prices, _week()).withColumns(
        {
            "weekly_gain": percent_change(last_close, first_close),
            "ratio": exact_ratio(last_close, first_close),
        }
    )
    ranked = rank_within(gains, ["week"], "ratio", "rank_in_week")
    return with_week_labels(ranked.drop("ratio"))


def ranks_by_week_number(
    closes: DataFrame, price_col: str = "close_price"
) -> DataFrame:
    """Rank symbols by the unrounded gain of a double column, treating a week number across all years as one period."""
    weekly_closes = first_and_last_closes(
        closes, week_number().alias("week"), price_col
    )
    gain = percent_change(col("last_close"), col("first_close"))
    gains = weekly_closes.select("week", "symbol", gain.alias("weekly_gain"))
    ranked = rank_within(gains, ["week"], "weekly_gain", "rank_in_week")
    return ranked.withColumn("week", zero_pad(col("week"), 2)).orderBy(
        "week", "rank_in_week", "symbol"
    )


def calendar_week_ranks(prices: DataFrame) -> DataFrame:
    """Rank symbols by rounded gain per Monday-to-Sunday week. Unlike labelled weeks, these can span a year boundary."""
    weekly_closes = first_and_last_closes(
        prices, monday_of(col("date")).alias("week_start")
    )
    gains = weekly_closes.select(
        "week_start", "symbol", _rounded_gain().alias("weekly_gain")
    )
    return rank_within(gains, ["week_start"], "weekly_gain", "rank_in_week")


def watchlist_ranks(
    watchlists: DataFrame, prices: DataFrame, weeks: int = 4
) -> DataFrame:
    """Rank symbols within each watchlist for the latest weeks. Gains are computed once and reused across watchlists."""
    members = watchlists.select("list_id", "symbol").distinct()
    joined = skew_join(
        members,
        weekly_gains(filter_recent_weeks(prices, weeks)),
        ["symbol"],
        spread_by=["list_id"],
    )
    gains = joined.select("list_id", "week", "symbol", "weekly_gain")
    return with_week_labels(
        rank_within(gains, ["list_id", "week"], "weekly_gain", "rank_in_list")
    )


def rank_movement(prices: DataFrame) -> DataFrame:
    """Return each symbol's rank change from the previous market week and its cumulative count of weeks ranked first."""
    ranked = rank_within(weekly_gains(prices), ["week"], "weekly_gain", "rank_in_week")
    rank = col("rank_in_week")
    week_no = col("week_no")
    window = Window.partitionBy("symbol").orderBy("week")
    rank_history = ranked.join(broadcast(number_weeks(prices)), "week").select(
        "week",
        "symbol",
        rank,
        when(lag(week_no).over(window) == week_no - 1, lag(rank).over(window)).alias(
            "prev_rank"
        ),
        count_if((rank == 1) & col("weekly_gain").isNotNull())
        .over(window)
        .alias("wins_so_far"),
    )
    return with_week_labels(rank_history).select(
        "week",
        "symbol",
        rank,
        "prev_rank",
        (col("prev_rank") - rank).alias("places_gained"),
        "wins_so_far",
    )


def restated_weeks(prices: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return published weekly gains changed by `corrections` (one price per key), with their old and new ranks.

    Unaffected weeks are filtered out before the first shuffle using a broadcast week list bounded by the calendar size.
    """
    corrections = materialize(corrections.select(*PRICE_KEY, "price", _week()))
    affected_weeks = broadcast(corrections.select("week").distinct())
    published = prices.select(*PRICE_KEY, "price", _week()).join(
        affected_weeks, "week", "left_semi"
    )
    combined = published.withColumn("corrected", lit(False)).unionByName(
        corrections.withColumn("corrected", lit(True))
    )

    # Double the day number so a correction can sort immediately before or after the row it replaces.
    sort_key = unix_date("date") * 2
    correction_offset = col("corrected").cast("int")
    published_sort_key = when(~col("corrected"), sort_key)
    closes = combined.groupBy("week", "symbol").agg(
        min_by("price", published_sort_key).alias("old_first"),
        max_by("price", published_sort_key).alias("old_last"),
        min_by("price", sort_key - correction_offset).alias("new_first"),
        max_by("price", sort_key + correction_offset).alias("new_last"),
        (count(published_sort_key) > 0).alias("was_published"),
    )
    gains = closes.select(
        "week",
        "symbol",
        "was_published",
        rounded_percent_change(col("old_last"), col("old_first")).alias("old"),
        rounded_percent_change(col("new_last"), col("new_first")).alias("new"),
    ).withColumn("changed", col("was_published") & ~col("old").eqNullSafe(col("new")))

    versions = gains.unpivot(
        ["week", "symbol", "was_published", "changed"],
        ["old", "new"],
        "version",
        "gain",
    )
    eligible_gains = versions.where(col("was_published") | (col("version") == "new"))
    ranked = rank_within(eligible_gains, ["week", "version"], "gain", "rank").where(
        "changed"
    )

    def pivot_column(version: str, column: str) -> Column:
        return F.max(when(col("version") == version, col(column))).alias(
            f"{version}_{column}"
        )

    pivot_exprs = [
        pivot_column(version, column)
        for column in ("gain", "rank")
        for version in ("old", "new")
    ]
    return with_week_labels(ranked.groupBy("week", "symbol").agg(*pivot_exprs))


def period_leaders(prices: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k rounded gains per month, quarter and year, with ties. Longer periods roll up from months."""
    monthly_closes = first_and_last_closes(
        prices, trunc("date", "month").alias("month")
    )
    rollup_periods = array(
        *[
            struct(
                lit(period).alias("period"),
                trunc("month", period).alias("period_start"),
            )
            for period in PERIODS
        ]
    )
    gains = (
        monthly_closes.select("*", inline(rollup_periods))
        .groupBy("period", "period_start", "symbol")
        .agg(
            min_by("first_close", "month").alias("first_close"),
            max_by("last_close", "month").alias("last_close"),
        )
        .select("period", "period_start", "symbol", _rounded_gain().alias("gain"))
    )
    return top_k_per_period(
        gains, ["period", "period_start"], "gain", "rank_in_period", k
    )


def top_movers(prices: DataFrame, k: int = 5) -> DataFrame:
    """Return each day's top k gainers and top k losers by rounded percent change, with ties."""
    change = col("pct_change")
    changes = (
        prices.select("date", "symbol", "price", lag_by_date("price").alias("before"))
        .withColumn("pct_change", rounded_percent_change(col("price"), col("before")))
        .select(
            "date",
            "symbol",
            when(change > 0, "gainer").otherwise("loser").alias("side"),
            "price",
            change,
            nullif(F.abs(change), lit(0.0)).alias("size"),
        )
    )
    return top_k_per_period(changes, ["date", "side"], "size", "rank_in_day", k).drop(
        "size"
    )


def with_week_labels(df: DataFrame) -> DataFrame:
    return df.withColumn("week", week_label(col("week")))


def _week() -> Column:
    return week_key().alias("week")


def _rounded_gain() -> Column:
    return rounded_percent_change(col("last_close"), col("first_close"))
