"""Backtests and portfolio returns, using only positive closes, with no rounding or transaction costs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    last,
    max_by,
    min_by,
    product,
    row_number,
    when,
    zeroifnull,
)

from barkeep.analytics.trends import positive_prices
from barkeep.functions.history import (
    symbol_date_window,
    lead_by_date,
    trailing_rows_window,
    lag_by_date,
    so_far,
)
from barkeep.operators.skew import skew_join, estimate_task_count
from barkeep.schemas import PRICE_KEY

START_VALUE = 100.0

# Estimated join fan-out: the number of daily rows matched by each watchlist member.
_DAYS_PER_SYMBOL = 250


def crossover_backtest(prices: DataFrame, fast: int = 5, slow: int = 7) -> DataFrame:
    """Backtest holding each symbol while its fast moving average exceeds its slow one, against buy-and-hold.

    Both strategies start on the first day with a full slow window. A trade enters at the close of a signal day and
    exits at the next close without the signal, or at the final close. The averages are compared exactly.
    """
    price = col("price")
    next_price = col("next_price")
    is_held = col("held")
    signal = (
        F.sum(price).over(trailing_rows_window(fast)) * slow
        > F.sum(price).over(trailing_rows_window(slow)) * fast
    )
    positions = (
        positive_prices(prices)
        .withColumns(
            {
                "held": signal,
                "next_price": lead_by_date(price),
                "place": row_number().over(symbol_date_window()),
            }
        )
        .where((col("place") >= slow) & next_price.isNotNull())
        .withColumn("enters", is_held & ~lag_by_date(is_held).eqNullSafe(True))
        .withColumn("exits", is_held & ~lead_by_date(is_held).eqNullSafe(True))
        .withColumn(
            "entry", last(when(col("enters"), price), ignorenulls=True).over(so_far())
        )
    )
    trade_factor = when(col("exits"), _ratio(next_price, col("entry"))).otherwise(1.0)
    return positions.groupBy("symbol").agg(
        count_if(is_held).alias("days_held"),
        count_if("exits").alias("n_trades"),
        count_if(col("exits") & (next_price > col("entry"))).alias("n_wins"),
        (START_VALUE * product(trade_factor)).alias("strategy_value"),
        (START_VALUE * _ratio(max_by(next_price, "date"), min_by(price, "date"))).alias(
            "hold_value"
        ),
    )


def list_performance(watchlists: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each watchlist's compounded value as an equal-weighted portfolio of the members trading each day.

    Daily price ratios are computed once per symbol and reused across watchlists. The compounding window is bounded
    by the calendar size, as each watchlist has one row per date by then. Partition counts scale with row counts.
    """
    spark = prices.sparkSession
    closes = positive_prices(prices)
    members = watchlists.select("list_id", "symbol").distinct()
    n_closes, n_holdings = _count_closes(members, closes)
    n_partitions = estimate_task_count(spark, max(n_closes, n_holdings))
    ratios = (
        closes.repartition(estimate_task_count(spark, n_closes), "symbol")
        .select(*PRICE_KEY, _ratio(col("price"), lag_by_date("price")).alias("ratio"))
        .dropna()
    )
    cumulative_window = (
        Window.partitionBy("list_id")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        skew_join(
            members,
            ratios,
            ["symbol"],
            spread_by=["list_id"],
            weight=_DAYS_PER_SYMBOL,
            tasks=n_partitions,
        )
        .repartition(n_partitions, "list_id", "date")
        .groupBy("list_id", "date")
        .agg(count("*").alias("n_symbols"), avg("ratio").alias("day_factor"))
        .repartition(n_partitions, "list_id")
        .withColumn(
            "index_value", START_VALUE * product("day_factor").over(cumulative_window)
        )
    )


def _count_closes(members: DataFrame, closes: DataFrame) -> tuple[int, int]:
    """Return the row count of `closes` before and after a join with the watchlist members."""
    day_counts = closes.groupBy("symbol").agg(count("*").alias("n_days"))
    list_counts = members.groupBy("symbol").agg(count("*").alias("n_lists"))
    totals = [
        zeroifnull(F.sum(n_rows))
        for n_rows in (col("n_days"), col("n_days") * col("n_lists"))
    ]
    return tuple(day_counts.join(list_counts, "symbol", "left").agg(*totals).first())


def _ratio(end_price: Column, start_price: Column) -> Column:
    return end_price.cast("double") / start_price.cast("double")
