"""Tests for column expressions, using Python's datetime and fractions modules as the reference."""

import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col, date_add, expr, lit

from barkeep.functions.arithmetic import (
    exact_ratio,
    percent_change,
    rounded_percent_change,
)
from barkeep.functions.dates import monday_of, seconds_between, week_key, week_label
from barkeep.functions.history import trailing_rows_window, moving_average
from barkeep.functions.parsing import finite_or_null, parse_date, parse_price
from barkeep.schemas import PRICE_TYPE, STOCKS
from tests.support import (
    make_df,
    make_price_history,
    money,
    collect_sorted_tuples,
    collect_tuples,
)

MAX_PRICE = Decimal("99999999999999.9999")
MIN_POSITIVE_PRICE = Decimal("0.0001")


def evaluate_expression(spark, values: list, data_type: str, expression) -> list:
    df = make_df(spark, {"value": data_type}, [{"value": value} for value in values])
    return [result for (result,) in collect_tuples(df.select(expression))]


@pytest.fixture(scope="module")
def price_pairs(spark):
    rng = random.Random(1)

    def generate_price() -> Decimal:
        return (
            rng.choice((1, 1, -1))
            * rng.randrange(1, 10 ** rng.randint(1, 18))
            * MIN_POSITIVE_PRICE
        )

    rounding_ties = [
        (Decimal(20_000 + step), Decimal(20_000)) for step in range(-9, 10)
    ]
    near_rounding_ties = [
        (
            Decimal("20001000000000") + step * MIN_POSITIVE_PRICE,
            Decimal("20000000000000"),
        )
        for step in (-1, 0, 1)
    ]
    equal_ratios = [
        (Decimal("10.10"), Decimal("10")),
        (Decimal("30.30"), Decimal("30")),
    ]
    nearly_equal_ratios = [
        (MAX_PRICE, MAX_PRICE - MIN_POSITIVE_PRICE),
        (MAX_PRICE - MIN_POSITIVE_PRICE, MAX_PRICE - 2 * MIN_POSITIVE_PRICE),
    ]
    extremes = [
        (MAX_PRICE, MIN_POSITIVE_PRICE),
        (-MAX_PRICE, MAX_PRICE),
        (MIN_POSITIVE_PRICE, -MAX_PRICE),
        (Decimal(0), MAX_PRICE),
    ]
    random_pairs = [(generate_price(), generate_price()) for _ in range(3_000)]
    pairs = [
        *rounding_ties,
        *near_rounding_ties,
        *equal_ratios,
        *nearly_equal_ratios,
        *extremes,
        *random_pairs,
    ]
    return make_df(
        spark,
        {"now": PRICE_TYPE, "before": PRICE_TYPE},
        [{"now": a, "before": b} for a, b in pairs],
    )


def test_week_labels_match_strftime_over_sixty_years(spark):
    dates_df = spark.range(22_000).select(
        date_add(lit(date(1990, 1, 1)), col("id").cast("int")).alias("date")
    )
    for day, label, monday in collect_tuples(
        dates_df.select("date", week_label(week_key()), monday_of(col("date")))
    ):
        assert label == day.strftime("%Y-%W")
        assert monday.weekday() == 0 and 0 <= (day - monday).days < 7


def test_seconds_between_rounds_down_and_ignores_dst(spark):
    start = expr("TIMESTAMP_NTZ '2026-03-08 01:59:00.5'")
    end_times = [datetime(2026, 3, 8, 1, 59, 1), datetime(2026, 3, 8, 3, 0, 0, 500_000)]
    assert evaluate_expression(
        spark, end_times, "timestamp_ntz", seconds_between(start, col("value"))
    ) == [0, 3660]


def test_parse_date_accepts_only_valid_iso_dates(spark):
    # Synthetic invalid dates.
    invalid_dates = [
        "2025-02-29",
        "2025-1-5",
        "2025-01-05 ",
        "2025-01-05\n",
        "2025-01-05T10",
        "2025",
        "0000-01-01",
        "",
        None,
    ]
    parsed = evaluate_expression(
        spark,
        ["2024-02-29", "0001-01-01", *invalid_dates],
        "string",
        parse_date("value"),
    )
    assert parsed == [date(2024, 2, 29), date.min, *[None] * len(invalid_dates)]


def test_parse_price_rounds_half_up_and_rejects_invalid_or_overflowing_values(spark):
    valid_prices = {
        " 1.5 ": "1.5",
        "+.5": "0.5",
        "7.": "7",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.000049": "0",
        "2479700e-4": "247.97",
        "5E-5": "0.0001",
        "0e999": "0",
        "1e-999999999": "0",
        str(MAX_PRICE): MAX_PRICE,
    }
    # Synthetic invalid numbers.
    invalid_prices = [
        "",
        "NaN",
        "Infinity",
        "1,204.5",
        "None",
        "1 2",
        "0x10",
        "1e",
        "1e-9d",
        "1e999999999",
        f"{MAX_PRICE}5",
        None,
    ]
    parsed = evaluate_expression(
        spark, [*valid_prices, *invalid_prices], "string", parse_price("value")
    )
    assert parsed == [*map(money, valid_prices.values()), *[None] * len(invalid_prices)]


def test_non_finite_doubles_become_null(spark):
    values = [1.5, -1e308, math.nan, math.inf, -math.inf, None]
    assert evaluate_expression(spark, values, "double", finite_or_null("value")) == [
        1.5,
        -1e308,
        None,
        None,
        None,
        None,
    ]


def test_rounded_percent_change_is_exact(price_pairs):
    change = rounded_percent_change(col("now"), col("before"))
    for current, previous, actual in collect_tuples(price_pairs.select("*", change)):
        basis_points = (Fraction(current) / Fraction(previous) - 1) * 10_000
        expected = (
            math.copysign(math.floor(abs(basis_points) + Fraction(1, 2)), basis_points)
            / 100
        )
        assert actual == (
            expected if abs(expected) < 1e12 else pytest.approx(expected, rel=1e-15)
        )


def test_exact_ratio_matches_fraction_ordering_and_equality(price_pairs):
    sorted_df = price_pairs.withColumn(
        "key", exact_ratio(col("now"), col("before"))
    ).orderBy("key")
    sorted_ratios = [
        (Fraction(current) / Fraction(previous), key)
        for current, previous, key in collect_tuples(sorted_df)
    ]
    for (ratio, sort_key), (next_ratio, next_sort_key) in zip(
        sorted_ratios, sorted_ratios[1:]
    ):
        assert ratio <= next_ratio
        assert (ratio == next_ratio) == (sort_key == next_sort_key)


@pytest.mark.parametrize("ratio", [percent_change, rounded_percent_change, exact_ratio])
def test_ratio_is_null_for_zero_denominator_or_null_input(spark, ratio):
    price = lit(5).cast(PRICE_TYPE)
    assert evaluate_expression(
        spark, [money(0), None], PRICE_TYPE, ratio(price, col("value"))
    ) == [None, None]
    assert evaluate_expression(
        spark, [None], PRICE_TYPE, ratio(col("value"), price)
    ) == [None]


def test_null_price_counts_toward_moving_average_window_size(spark):
    prices = make_df(
        spark, STOCKS, make_price_history("A", [None, 2, 4, None, None, 10])
    )
    averages = collect_sorted_tuples(prices.select("date", moving_average("price", 2)))
    assert [average for _, average in averages] == [None, 2, 3, 4, None, 10]


def test_trailing_window_requires_at_least_one_row():
    with pytest.raises(ValueError, match="at least one row"):
        trailing_rows_window(0)
