"""Tests that the join fan-out from a symbol on every watchlist is distributed across tasks."""

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from barkeep.analytics.portfolios import list_performance
from barkeep.schemas import STOCKS, WATCHLISTS
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_price_history,
    table,
    collect_tuples,
)


def test_parallelism_exceeds_shuffle_partitions_with_many_watchlists(narrow_spark):
    watchlists_df = table(
        narrow_spark,
        WATCHLISTS,
        *[(list_id, slot, "A") for list_id in range(200) for slot in (1, 2)]
    )
    performance_df = list_performance(
        watchlists_df,
        make_df(narrow_spark, STOCKS, make_price_history("A", list(range(1, 22)))),
    )
    expected = [
        (list_id, day(n), 1, (n + 1) / n, 100.0 * (n + 1))
        for list_id in range(200)
        for n in range(1, 21)
    ]
    assert_same_rows(collect_tuples(performance_df), expected)
    assert (
        performance_df.groupBy(spark_partition_id())
        .count()
        .agg(F.max("count"))
        .first()[0]
        < len(expected) / 8
    )
