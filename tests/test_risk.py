"""Tests for drawdowns against exact fractions, using prices too close for doubles or the SQL definition to distinguish."""

import random
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

from barkeep.analytics.risk import max_drawdowns
from barkeep.schemas import STOCKS
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    make_price_history,
    collect_tuples,
)

PRICES = [
    Decimal(text)
    for text in ("0.0001", "1", "3", "9", "99999999999999.9998", "99999999999999.9999")
]


def reference_max_drawdown(prices: list[Decimal]) -> tuple:
    peaks = list(accumulate(prices, max))
    drawdowns = [
        1 - Fraction(price) / Fraction(peak) for price, peak in zip(prices, peaks)
    ]
    trough_idx = drawdowns.index(max(drawdowns))
    if not drawdowns[trough_idx]:
        return 0.0, None, None, None
    recovery_date = next(
        (
            day(i)
            for i in range(trough_idx, len(prices))
            if prices[i] >= peaks[trough_idx]
        ),
        None,
    )
    return (
        float(drawdowns[trough_idx] * 100),
        day(prices.index(peaks[trough_idx])),
        day(trough_idx),
        recovery_date,
    )


def test_finds_max_drawdown_and_breaks_ties_by_earliest_date(spark):
    rng = random.Random(1)
    closes_by_symbol = {
        f"S{n}": rng.choices(PRICES, k=rng.randint(1, 9)) for n in range(500)
    }
    prices_df = make_df(
        spark,
        STOCKS,
        [
            row
            for symbol, closes in closes_by_symbol.items()
            for row in make_price_history(symbol, closes)
        ],
    )
    expected = [
        (symbol, *reference_max_drawdown(closes))
        for symbol, closes in closes_by_symbol.items()
    ]
    assert_same_rows(collect_tuples(max_drawdowns(prices_df)), expected)
