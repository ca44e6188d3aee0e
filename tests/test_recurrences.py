"""Tests for smoothed indicators against a row-by-row reference, including histories that span many Arrow batches."""

from statistics import fmean

import pytest

from barkeep.plans.indicators import exponential_moving_avg, relative_strength_index
from tests.support import assert_same_rows, read_price_histories, collect_tuples

FIXTURE_CASES = [
    ("spark", "data_dir"),
    ("crowded_spark", "awkward_dir"),
    ("spark", "empty_dir"),
]


@pytest.fixture(params=FIXTURE_CASES, ids=lambda fixture_names: fixture_names[1])
def setting(request):
    return [request.getfixturevalue(name) for name in request.param]


def test_ema_matches_reference(setting):
    def update_ema(ema: float | None, price, span: int) -> float | None:
        if price is None:
            return ema
        alpha = 1 if ema is None else 2 / (span + 1)
        return alpha * float(price) + (1 - alpha) * (ema or 0)

    expected = []
    for symbol, closes in read_price_histories(setting[1]).items():
        fast_ema = slow_ema = None
        for bar_date, price in closes:
            fast_ema = update_ema(fast_ema, price, 5)
            slow_ema = update_ema(slow_ema, price, 7)
            expected.append((symbol, bar_date, price, fast_ema, slow_ema))
    assert_same_rows(collect_tuples(exponential_moving_avg(*setting)), expected)


def test_rsi_matches_reference(setting):
    expected = []
    for symbol, closes in read_price_histories(setting[1], "price > 0").items():
        deltas = [
            float(close - prev_close)
            for (_, prev_close), (_, close) in zip(closes, closes[1:])
        ]
        for i in range(14, len(closes)):
            if i == 14:
                avg_gain = fmean(max(delta, 0) for delta in deltas[:14])
                avg_loss = fmean(max(-delta, 0) for delta in deltas[:14])
            else:
                delta = deltas[i - 1]
                avg_gain = (13 * avg_gain + max(delta, 0)) / 14
                avg_loss = (13 * avg_loss + max(-delta, 0)) / 14
            expected.append(
                (
                    symbol,
                    closes[i][0],
                    (
                        100 * avg_gain / (avg_gain + avg_loss)
                        if avg_gain + avg_loss
                        else None
                    ),
                )
            )
    assert_same_rows(collect_tuples(relative_strength_index(*setting)), expected)
