"""Tests that the models outperform their baselines on held-out days and have no look-ahead bias."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, dayofweek, signum, when

from barkeep.learning.clusters import cluster_symbols
from barkeep.learning.daily_range import backtest_range
from barkeep.learning.direction import backtest_direction
from barkeep.plans.models import (
    FIRST_TEST_DAY,
    next_day_direction,
    next_range_forecast,
    symbol_clusters,
)
from barkeep.schemas import STOCKS
from barkeep.sources.tables import InputTables
from tests.support import (
    assert_same_rows,
    day,
    make_df,
    read_price_histories,
    make_price_history,
    run_sql,
    collect_sorted_tuples,
    collect_tuples,
)


@pytest.fixture(params=["data_dir", "awkward_dir", "empty_dir"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def log_loss(labels: np.ndarray, probabilities: np.ndarray | float) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def direction_examples(folder: str) -> list[tuple]:
    return [
        (symbol, bar_date, next_price > price, next_date)
        for symbol, closes in read_price_histories(folder, "price > 0").items()
        for (bar_date, price), (next_date, next_price) in zip(closes[1:], closes[2:])
    ]


def test_every_holdout_example_has_probability_strictly_between_zero_and_one(
    spark, folder
):
    predictions = collect_tuples(next_day_direction(spark, folder))
    expected = [
        example[:3]
        for example in direction_examples(folder)
        if example[1] >= FIRST_TEST_DAY
    ]
    assert_same_rows([row[:3] for row in predictions], expected)
    assert all(0 < row[3] < 1 for row in predictions)


def test_direction_model_beats_class_prior_baseline_and_reports_both_losses(
    spark, data_dir
):
    backtest = backtest_direction(InputTables(spark, data_dir).stocks, FIRST_TEST_DAY)
    labels, probabilities = map(
        np.array, zip(*collect_tuples(backtest.predictions, "went_up", "prob_up"))
    )
    train_labels = [
        went_up
        for _, _, went_up, next_date in direction_examples(data_dir)
        if next_date < FIRST_TEST_DAY
    ]
    model_loss = log_loss(labels, probabilities)
    baseline_loss = log_loss(labels, np.mean(train_labels))
    assert collect_tuples(backtest.scores) == [
        pytest.approx((len(train_labels), True, len(labels), model_loss, baseline_loss))
    ]
    assert model_loss < baseline_loss


def test_every_holdout_example_has_finite_range_forecast(spark, folder):
    examples_sql = f"""
        SELECT symbol, date, lead((high - low)::DOUBLE / price * 100) OVER (PARTITION BY symbol ORDER BY date) AS later
        FROM stocks
        WHERE 0 < low AND price BETWEEN low AND high
        QUALIFY later IS NOT NULL AND date >= '{FIRST_TEST_DAY}'
    """
    predictions = collect_tuples(next_range_forecast(spark, folder))
    assert_same_rows(
        [row[:3] for row in predictions], collect_tuples(run_sql(examples_sql, folder))
    )
    assert all(0 <= row[3] < float("inf") for row in predictions)


def test_range_model_beats_persistence_baseline_by_ten_percent(spark, data_dir):
    backtest = backtest_range(InputTables(spark, data_dir).stocks, FIRST_TEST_DAY)
    actual, forecast = map(
        np.array, zip(*collect_tuples(backtest.predictions, "next_range", "forecast"))
    )
    scores = backtest.scores.first()
    assert scores.mean_absolute_error == pytest.approx(np.abs(actual - forecast).mean())
    assert scores.mean_absolute_error <= 0.9 * scores.baseline_mean_absolute_error


@pytest.mark.parametrize("backtest", [backtest_direction, backtest_range])
@pytest.mark.parametrize("last_known", [FIRST_TEST_DAY, date(2025, 9, 1)])
def test_predictions_have_no_look_ahead_bias(spark, awkward_dir, backtest, last_known):
    def predict_through_cutoff(prices_df) -> list[tuple]:
        predictions_df = backtest(prices_df, FIRST_TEST_DAY).predictions.where(
            col("date") <= last_known
        )
        return collect_sorted_tuples(
            predictions_df, "symbol", "date", predictions_df.columns[-1]
        )

    stocks_df = InputTables(spark, awkward_dir).stocks
    factor = when(col("date") > last_known, dayofweek("date")).otherwise(1)
    # Shift high, low and price by the same amount so that each bar's validity is unchanged.
    shifted_columns = {
        name: col(name) + signum(name).cast("int") * (factor - 1)
        for name in ("high", "low", "price")
    }
    before = predict_through_cutoff(stocks_df)
    after = predict_through_cutoff(stocks_df.withColumns(shifted_columns))
    assert before and [row[:2] for row in before] == [row[:2] for row in after]
    assert [row[2] for row in before] == pytest.approx([row[2] for row in after])


def test_cluster_features_match_reference(spark, folder):
    expected = []
    for symbol, closes in read_price_histories(folder, "price > 0").items():
        pct_returns = np.array(
            [
                float(close / prev_close - 1) * 100
                for (_, prev_close), (_, close) in zip(closes, closes[1:])
            ]
        )
        if len(pct_returns) >= 20:
            expected.append(
                (
                    symbol,
                    np.minimum(np.abs(pct_returns), 20).mean(),
                    (pct_returns > 0).mean(),
                )
            )
    assert_same_rows(
        collect_tuples(symbol_clusters(spark, folder).drop("cluster")), expected
    )


def test_clusters_are_compact_and_converged(spark, data_dir):
    rows = np.array(collect_tuples(symbol_clusters(spark, data_dir).drop("symbol")))
    points = (rows[:, :2] - rows[:, :2].mean(axis=0)) / rows[:, :2].std(axis=0)
    cluster_ids = rows[:, 2].astype(int)
    assert set(cluster_ids) == {0, 1, 2, 3}
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(4)]
    )
    nearest_ids = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_ids == cluster_ids).mean() >= 0.95
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= (points**2).sum() / 2


@pytest.mark.parametrize("n_examples", [3, 49])
def test_models_fit_on_small_training_sets(spark, n_examples):
    alternating_bars = [
        {**row, "high": row["price"] * 2 - 9}
        for row in make_price_history("A", [10, 11] * 30)
    ]
    direction_backtest = backtest_direction(
        make_df(spark, STOCKS, alternating_bars), day(n_examples + 2)
    )
    range_backtest = backtest_range(
        make_df(spark, STOCKS, alternating_bars), day(n_examples + 1)
    )
    for backtest in (direction_backtest, range_backtest):
        assert collect_tuples(backtest.scores, "n_training", "is_fitted") == [
            (n_examples, True)
        ]
    assert all(
        (prob_up > 0.5) == went_up
        for went_up, prob_up in collect_tuples(
            direction_backtest.predictions, "went_up", "prob_up"
        )
    )
    assert (
        range_backtest.scores.first().mean_absolute_error
        < range_backtest.scores.first().baseline_mean_absolute_error / 2
    )


def test_scores_flag_unfitted_models_on_degenerate_data(spark):
    constant_df = make_df(
        spark,
        STOCKS,
        [*make_price_history("A", [5] * 25), *make_price_history("B", [5] * 25)],
    )
    no_examples = backtest_direction(constant_df, day(0))
    single_class = backtest_direction(constant_df, day(9))
    for backtest in (no_examples, single_class, backtest_range(constant_df, day(0))):
        assert collect_tuples(backtest.scores, "is_fitted") == [(False,)]
    assert set(collect_tuples(no_examples.predictions, "prob_up")) == {(0.5,)}
    assert set(
        collect_tuples(backtest_range(constant_df, day(9)).predictions, "forecast")
    ) == {(0,)}
    assert collect_sorted_tuples(cluster_symbols(constant_df)) == [
        ("A", 0, 0, 0),
        ("B", 0, 0, 0),
    ]
