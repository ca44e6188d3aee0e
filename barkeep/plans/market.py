"""Cross-symbol analytics: rankings, market breadth, portfolios and correlations."""

from pyspark.sql import DataFrame, SparkSession

from barkeep.analytics import comovement, leaderboards, market, portfolios
from barkeep.analytics.trends import typed_closes
from barkeep.sources.tables import InputTables
from barkeep.sources.writes import get_latest_writes


def recent_weekly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all symbols by rounded weekly gain for the four most recent weeks."""
    return leaderboards.recent_weekly_ranks(InputTables(spark, data_dir).stocks)


def sample_weekly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the symbols in the `closes` table by unrounded gain within each week number."""
    return leaderboards.ranks_by_week_number(
        typed_closes(InputTables(spark, data_dir).closes)
    )


def weekly_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first close, last close, unrounded gain and rank per symbol and week."""
    return leaderboards.weekly_rank_history(InputTables(spark, data_dir).stocks)


def calendar_week_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rounded gain and rank per symbol and calendar week, without splitting weeks at year boundaries."""
    return leaderboards.calendar_week_ranks(InputTables(spark, data_dir).stocks)


def watchlist_weekly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the symbols within each watchlist for the four most recent weeks."""
    tables = InputTables(spark, data_dir)
    return leaderboards.watchlist_ranks(tables.watchlists, tables.stocks)


def weekly_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each symbol's change in weekly rank and how often it has ranked first."""
    return leaderboards.rank_movement(InputTables(spark, data_dir).stocks)


def weekly_rank_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the published weekly gains and ranks that change when corrected bars are loaded.

    This identifies the leaderboards that need to be republished.
    """
    tables = InputTables(spark, data_dir)
    return leaderboards.restated_weeks(
        tables.stocks, get_latest_writes(tables.bar_writes)
    )


def period_gain_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten performers for each calendar month, quarter and year."""
    return leaderboards.period_leaders(InputTables(spark, data_dir).stocks)


def daily_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's five biggest gainers and five biggest losers."""
    return leaderboards.top_movers(InputTables(spark, data_dir).stocks)


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols that advanced, declined or closed above their seven-day average each day.

    This distinguishes market-wide moves from moves in a few symbols.
    """
    return market.breadth(InputTables(spark, data_dir).stocks)


def approx_change_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 5th, 50th and 95th percentiles of daily percent changes per week."""
    return market.change_quantiles(InputTables(spark, data_dir).stocks)


def watchlist_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily growth and index value (base 100) of each watchlist as an equal-weighted portfolio."""
    tables = InputTables(spark, data_dir)
    return portfolios.list_performance(tables.watchlists, tables.stocks)


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairwise correlations of daily changes for tickers on the same watchlist."""
    tables = InputTables(spark, data_dir)
    return comovement.correlations(tables.watchlists, tables.stocks)


def co_moving_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group correlated watchlist tickers into connected components.

    A watchlist whose tickers all belong to one component is less diversified than it appears.
    """
    tables = InputTables(spark, data_dir)
    return comovement.co_moving_groups(tables.watchlists, tables.stocks)
