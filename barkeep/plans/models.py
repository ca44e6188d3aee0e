"""Machine learning models trained on the stored prices."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barkeep.learning.clusters import cluster_symbols
from barkeep.learning.daily_range import backtest_range
from barkeep.learning.direction import backtest_direction
from barkeep.learning.holdout import Backtest
from barkeep.sources.tables import InputTables
from barkeep.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

FIRST_TEST_DAY = date(2025, 7, 1)


def next_day_direction(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_TEST_DAY
) -> DataFrame:
    """Predict the probability that the next close is higher, for each day on or after `cutoff`."""
    return _report_backtest(
        spark,
        "direction",
        backtest_direction(InputTables(spark, data_dir).stocks, cutoff),
    )


def next_range_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = FIRST_TEST_DAY
) -> DataFrame:
    """Forecast the next daily range for each day on or after `cutoff`."""
    return _report_backtest(
        spark, "range", backtest_range(InputTables(spark, data_dir).stocks, cutoff)
    )


def symbol_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group symbols into four clusters by volatility and frequency of up days."""
    return cluster_symbols(InputTables(spark, data_dir).stocks)


def _report_backtest(spark: SparkSession, model: str, backtest: Backtest) -> DataFrame:
    """Store and log the model and baseline scores, then return the predictions."""
    scores = Warehouse.scratch(spark, f"{model}-model").record_report(
        "test_scores", backtest.scores
    )
    log.info("Test scores of the %s model: %s", model, scores.first().asDict())
    return backtest.predictions
