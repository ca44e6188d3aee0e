"""Moving averages, price changes and other indicators over each symbol's price history."""

from datetime import date
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barkeep.analytics import gaps, portfolios, quality, risk, trends
from barkeep.schemas import PRICE_KEY
from barkeep.sources.tables import InputTables
from barkeep.sql import run_sql

FEATURED_SYMBOL = "ZYVRO"

# A null parameter disables the corresponding filter.
CLOSE_RANGES_SQL = """
    SELECT
        symbol, count(*) AS n_days, min(date) AS first_date, max(date) AS last_date,
        min(price) AS low_close, max(price) AS high_close
    FROM stocks
    WHERE (:leave_out IS NULL OR symbol != :leave_out)
        AND (:since IS NULL OR date >= :since)
        AND (:min_price IS NULL OR price >= :min_price)
    GROUP BY symbol
"""


def sample_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-day moving average for every symbol in the three-column `closes` table."""
    return trends.sorted_moving_average(
        trends.typed_closes(InputTables(spark, data_dir).closes), 5, "close_price"
    )


def sample_pct_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the day-over-day percent change for every symbol in the three-column `closes` table."""
    return trends.sorted_percent_change(
        trends.typed_closes(InputTables(spark, data_dir).closes), "close_price"
    )


def symbol_recent_moving_avg(
    spark: SparkSession, data_dir: str, symbol: str = FEATURED_SYMBOL
) -> DataFrame:
    """Return a symbol's last ten trading days with the five-day moving average, oldest first."""
    return _get_last_ten_days(spark, data_dir, symbol).select(
        *PRICE_KEY, "price", "moving_avg_5d"
    )


def symbol_recent_pct_change(
    spark: SparkSession, data_dir: str, symbol: str = FEATURED_SYMBOL
) -> DataFrame:
    """Return a symbol's last ten trading days with the previous close and percent change, oldest first."""
    return _get_last_ten_days(spark, data_dir, symbol).select(
        *PRICE_KEY, "price", "prev_close", "pct_change"
    )


def latest_days_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every symbol's last ten trading days with the moving average and percent change."""
    return trends.latest_days(InputTables(spark, data_dir).stocks, 10).drop(
        "prev_close"
    )


def moving_avg_7d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seven-day moving average for every symbol and day."""
    return trends.sorted_moving_average(InputTables(spark, data_dir).stocks, 7)


def day_over_day_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the absolute and percent price change from the previous trading day."""
    return trends.daily_changes(InputTables(spark, data_dir).stocks)


def weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices into one OHLC bar per symbol and calendar week."""
    return trends.weekly_bars(InputTables(spark, data_dir).stocks)


def moving_avg_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a symbol's five-day moving average crosses its seven-day moving average."""
    return trends.crossovers(InputTables(spark, data_dir).stocks)


def crossover_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest holding each symbol only while its five-day average exceeds its seven-day average, vs. buy-and-hold."""
    return portfolios.crossover_backtest(InputTables(spark, data_dir).stocks)


def sql_with_parameters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's date and close ranges by running one parameterized query with three parameter sets.

    The first applies no filters, the second applies all three, and the third shows that a SQL injection attempt is
    treated as a literal value.
    """
    param_sets = [
        {"leave_out": None, "since": None, "min_price": None},
        {
            "leave_out": FEATURED_SYMBOL,
            "since": date(2025, 1, 2),
            "min_price": Decimal("10.0000"),
        },
        {
            "leave_out": f"{FEATURED_SYMBOL}' OR '1'='1",
            "since": None,
            "min_price": Decimal("0.0001"),
        },
    ]
    results = [
        run_sql(spark, data_dir, CLOSE_RANGES_SQL, params) for params in param_sets
    ]
    return reduce(
        DataFrame.union,
        [df.select(lit(n).alias("call_no"), "*") for n, df in enumerate(results, 1)],
    )


def gain_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of three or more consecutive rising or falling closes."""
    return trends.streaks(InputTables(spark, data_dir).stocks)


def exponential_moving_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five- and seven-day exponential moving averages of the close."""
    return trends.exponential_averages(InputTables(spark, data_dir).stocks)


def relative_strength_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fourteen-day relative strength index (RSI)."""
    return trends.relative_strength(InputTables(spark, data_dir).stocks)


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the twenty-day rolling volatility of the daily percent change."""
    return risk.volatility(InputTables(spark, data_dir).stocks)


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's maximum drawdown and its recovery date."""
    return risk.max_drawdowns(InputTables(spark, data_dir).stocks)


def year_high_low(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 52-week high and low close for each day, flagging new highs and lows."""
    return risk.highs_and_lows(InputTables(spark, data_dir).stocks)


def fetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how stale each watchlist ticker is and whether a 100-day fetch can backfill the gap.

    A full history is many times larger, so it is requested only when needed.
    """
    tables = InputTables(spark, data_dir)
    return gaps.build_fetch_worklist(tables.watchlists, tables.stocks)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing trading days in each symbol's history.

    Moving averages and changes use row-based windows, so a gap silently extends them over more days.
    """
    return gaps.find_missing_days(InputTables(spark, data_dir).stocks)


def filled_daily_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a forward-filled close for every symbol and trading day.

    Filling gaps with the last known close lets thinly traded symbols be compared day by day.
    """
    return gaps.forward_fill_prices(InputTables(spark, data_dir).stocks)


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bars with inconsistent values or invalid dates.

    Ingestion validates only that values are numeric, so it does not reject these bars.
    """
    return quality.find_inconsistent_bars(InputTables(spark, data_dir).stocks)


def price_jump_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag jumps in the unadjusted close, distinguishing one-day spikes from persistent level shifts.

    Either kind, such as a bad tick or a stock split, would otherwise top the leaderboards as a huge gain or loss.
    """
    return quality.detect_price_jumps(InputTables(spark, data_dir).stocks)


def _get_last_ten_days(spark: SparkSession, data_dir: str, symbol: str) -> DataFrame:
    history = InputTables(spark, data_dir).stocks.where(col("symbol") == symbol)
    return trends.latest_days(history, 10).orderBy("date").limit(10)
