"""Test the analytics on a small dataset, with expected values computed outside Spark using exact decimals."""

from datetime import date, timedelta

import pytest

from barkeep.analytics.leaderboards import ranks_by_week_number, recent_weekly_ranks
from barkeep.analytics.trends import (
    latest_days,
    sorted_moving_average,
    sorted_percent_change,
    typed_closes,
)
from barkeep.schemas import CLOSES, STOCKS
from tests.support import bar, make_df, collect_sorted_tuples, collect_tuples

# Synthetic closing prices from FIXTURES.md, section 2: three symbols on the weekdays from 1 to 16 June 2026.
DAYS = [
    date(2026, 6, 1) + timedelta(days=offset) for offset in range(16) if offset % 7 < 5
]
SERIES = {
    "AAPL": [
        300.00,
        303.50,
        301.20,
        305.80,
        307.34,
        309.10,
        306.40,
        311.75,
        314.20,
        312.90,
        318.05,
        320.40,
    ],
    "MSFT": [
        410.00,
        412.30,
        408.90,
        415.60,
        416.67,
        419.20,
        414.80,
        421.50,
        423.10,
        420.75,
        425.90,
        428.40,
    ],
    "NVDA": [
        120.00,
        124.50,
        122.10,
        128.30,
        131.00,
        129.40,
        133.80,
        138.20,
        135.60,
        140.10,
        144.30,
        142.00,
    ],
}
ROWS = [
    (symbol, trade_date, close)
    for symbol, series in SERIES.items()
    for trade_date, close in zip(DAYS, series)
]


@pytest.fixture(scope="module")
def closes(spark):
    rows = [
        {"symbol": symbol, "date": str(trade_date), "close_price": close}
        for symbol, trade_date, close in ROWS
    ]
    return typed_closes(make_df(spark, CLOSES, rows))


@pytest.fixture(scope="module")
def prices(spark):
    return make_df(spark, STOCKS, [bar(*row) for row in ROWS])


def collect_symbol_column(df, symbol: str, column: str) -> list:
    return [
        value
        for row_symbol, value in collect_tuples(df, "symbol", column)
        if row_symbol == symbol
    ]


def approx_four_places(values: list):
    return pytest.approx(values, abs=5.1e-5)


def test_moving_averages(closes, prices):
    expected_5d = [
        300,
        301.75,
        301.5667,
        302.625,
        303.568,
        305.388,
        305.968,
        308.078,
        309.758,
        310.87,
        312.66,
        315.46,
    ]
    expected_7d = [
        410,
        411.15,
        410.4,
        411.7,
        412.694,
        413.7783,
        413.9243,
        415.5671,
        417.11,
        418.8029,
        420.2743,
        421.95,
    ]
    assert collect_symbol_column(
        sorted_moving_average(closes, 5, "close_price"), "AAPL", "moving_avg_5d"
    ) == approx_four_places(expected_5d)
    assert collect_symbol_column(
        sorted_moving_average(prices, 7), "MSFT", "moving_avg_7d"
    ) == approx_four_places(expected_7d)


def test_percent_changes(closes):
    expected = [
        None,
        3.75,
        -1.9277,
        5.0778,
        2.1044,
        -1.2214,
        3.4003,
        3.2885,
        -1.8813,
        3.3186,
        2.9979,
        -1.5939,
    ]
    assert collect_symbol_column(
        sorted_percent_change(closes, "close_price"), "NVDA", "pct_change"
    ) == approx_four_places(expected)


def test_ranks_by_week_number(closes):
    weeks, symbols, gains, ranks = zip(*collect_tuples(ranks_by_week_number(closes)))
    assert weeks == ("22",) * 3 + ("23",) * 3 + ("24",) * 3 and ranks == (1, 2, 3) * 3
    assert symbols == (
        "NVDA",
        "AAPL",
        "MSFT",
        "NVDA",
        "AAPL",
        "MSFT",
        "AAPL",
        "MSFT",
        "NVDA",
    )
    assert gains == approx_four_places(
        [9.1667, 2.4467, 1.6268, 8.2689, 1.2294, 0.3698, 0.7389, 0.587, -1.5939]
    )


def test_recent_weekly_ranks_returns_latest_two_weeks_with_rounded_gains(prices):
    assert collect_tuples(recent_weekly_ranks(prices, weeks=2)) == [
        ("2026-24", "AAPL", 0.74, 1),
        ("2026-24", "MSFT", 0.59, 2),
        ("2026-24", "NVDA", -1.59, 3),
        ("2026-23", "NVDA", 8.27, 1),
        ("2026-23", "AAPL", 1.23, 2),
        ("2026-23", "MSFT", 0.37, 3),
    ]


def test_latest_days_includes_earlier_rows_in_window_metrics(prices):
    latest_df = latest_days(prices, days=2).where("symbol = 'NVDA'")
    assert collect_sorted_tuples(
        latest_df, "recency", "date", "moving_avg_5d", "prev_close", "pct_change"
    ) == [
        (1, DAYS[-1], 140.04, 144.3, -1.59),
        (2, DAYS[-2], 138.4, 140.1, 3.0),
    ]
