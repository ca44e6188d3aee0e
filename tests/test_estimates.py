"""Tests that sketch-based queries stay within their stated error bounds of the exact results."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, date_add, inline, lit, struct, when

from barkeep.analytics.market import change_quantiles
from barkeep.analytics.write_log import distinct_key_estimates, frequent_symbols
from barkeep.plans.load_reports import approx_distinct_keys, approx_frequent_symbols
from barkeep.plans.market import approx_change_quantiles
from tests.support import NOON, day, run_sql, collect_sorted_tuples, collect_tuples


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def assert_frequent(
    reported: list[tuple], exact_counts: dict[str, int], total: int
) -> None:
    assert {symbol for symbol, _, _ in reported} >= {
        symbol for symbol, n in exact_counts.items() if n >= total * 0.005
    }
    for symbol, estimate, total_rows in reported:
        assert total_rows == total
        assert (
            exact_counts[symbol]
            >= total * 0.0025
            >= abs(estimate - exact_counts[symbol])
        )


def test_change_quantiles_rank_error_is_within_one_percent(spark, folder):
    changes_sql = """
        SELECT strftime(date, '%Y-%W'), list(change ORDER BY change)
        FROM (
            SELECT date, (price::DOUBLE / nullif(lag(price) OVER history, 0) - 1) * 100 AS change
            FROM stocks
            WINDOW history AS (PARTITION BY symbol ORDER BY date)
        )
        WHERE change IS NOT NULL
        GROUP BY 1
    """
    changes_by_week = dict(collect_tuples(run_sql(changes_sql, folder)))
    result = collect_tuples(approx_change_quantiles(spark, folder))
    assert sorted(row[:2] for row in result) == sorted(
        (week, len(values)) for week, values in changes_by_week.items()
    )
    for week, n, *estimates in result:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.05, 0.5, 0.95), estimates):
            low = changes_by_week[week][max(math.floor((quantile - 0.01) * n), 1) - 1]
            high = changes_by_week[week][
                min(math.ceil((quantile + 0.01) * n) + 1, n) - 1
            ]
            assert low - abs(low) * 1e-6 <= estimate <= high + abs(high) * 1e-6


def test_change_quantiles_are_accurate_when_week_exceeds_sketch_size(spark):
    daily_closes = array(
        struct(lit(day(0)), lit(100)), struct(lit(day(1)), col("id") + 100)
    )
    prices = (
        spark.range(100_000)
        .select("id", inline(daily_closes))
        .toDF("symbol", "date", "price")
    )
    ((_, n, *estimates),) = collect_tuples(change_quantiles(prices))
    assert n == 100_000 and estimates == pytest.approx(
        [5_000, 50_000, 95_000], abs=1_000
    )


def test_distinct_key_estimates_are_within_five_percent(spark, folder):
    exact_counts_sql = """
        WITH keys AS (SELECT fetched_at::DATE AS day, symbol, date FROM bar_writes WHERE date IS NOT NULL)
        SELECT
            day, count(*), count(DISTINCT symbol), count(DISTINCT (symbol, date)),
            (SELECT count(DISTINCT (symbol, date)) FROM keys AS earlier WHERE earlier.day <= keys.day)
        FROM keys
        GROUP BY day
        ORDER BY day
    """
    estimates = collect_sorted_tuples(approx_distinct_keys(spark, folder))
    for actual, expected in zip(
        estimates, collect_tuples(run_sql(exact_counts_sql, folder)), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_distinct_key_estimates_are_accurate_when_cardinality_exceeds_sketch_size(
    spark,
):
    writes = spark.range(1_200_000).select(
        (col("id") % 800_000).cast("string").alias("symbol"),
        lit(day(0)).alias("date"),
        date_add(lit(NOON.date()), (col("id") >= 600_000).cast("int")).alias(
            "fetched_at"
        ),
    )
    first_day, second_day = collect_sorted_tuples(
        distinct_key_estimates(writes), "fetch_day", "approx_keys", "approx_keys_so_far"
    )
    assert [*first_day[1:], *second_day[1:]] == pytest.approx(
        [600_000, 600_000, 600_000, 800_000], rel=0.05
    )


def test_frequent_symbols_include_all_heavy_hitters_and_exclude_rare_symbols(
    spark, folder
):
    exact_counts = dict(
        collect_tuples(
            run_sql("SELECT symbol, count(*) FROM bar_writes GROUP BY symbol", folder)
        )
    )
    assert_frequent(
        collect_tuples(approx_frequent_symbols(spark, folder)),
        exact_counts,
        sum(exact_counts.values()),
    )


def test_frequent_symbols_are_found_when_cardinality_exceeds_sketch_size(spark):
    bucket = col("id") % 10_000
    symbol = (
        when(bucket < 3_300, "third")
        .when(bucket < 3_350, "just in")
        .when(bucket < 3_374, "just out")
    )
    writes = spark.range(1_000_000, numPartitions=16).select(
        symbol.otherwise(F.hex("id")).alias("symbol")
    )
    exact_counts = {"third": 330_000, "just in": 5_000, "just out": 2_400}
    assert_frequent(collect_tuples(frequent_symbols(writes)), exact_counts, 1_000_000)
