"""Forecast a symbol's next daily range using linear regression on its recent ranges."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    greatest,
    least,
    lit,
    log1p,
)

from barkeep.functions.history import lead_by_date, moving_average
from barkeep.learning.holdout import Backtest, split_train_test
from barkeep.schemas import PRICE_KEY

# Daily, weekly and monthly windows, as in the heterogeneous autoregressive (HAR) volatility model (Corsi, 2009).
HORIZONS = (1, 5, 20)


def backtest_range(prices: DataFrame, cutoff: date) -> Backtest:
    """Train on data before `cutoff` and produce a `forecast` for each test day. The baseline is the current range.

    The range is high minus low as a percentage of the close. The model is fitted on log(1 + range), where least
    squares approximates the median, which minimizes absolute error.
    """
    training, test = split_train_test(_build_examples(prices), cutoff)
    n_examples = training.count()

    if n_examples:
        estimator = LinearRegression(solver="normal", regParam=1e-6)
        model = estimator.fit(
            training.select(log1p("next_range").alias("label"), _feature_vector())
        )
        forecast = greatest(lit(0.0), expm1(least("prediction", lit(100.0))))
        scored = model.transform(test.select("*", _feature_vector())).withColumn(
            "forecast", forecast
        )
    else:
        scored = test.withColumn("forecast", col("range"))

    metrics = scored.agg(
        lit(n_examples).alias("n_training"),
        lit(n_examples > 0).alias("is_fitted"),
        count("*").alias("n_test"),
        avg(F.abs(col("forecast") - col("next_range"))).alias("mean_absolute_error"),
        avg(F.abs(col("range") - col("next_range"))).alias(
            "baseline_mean_absolute_error"
        ),
    )
    return Backtest(scored.select(*PRICE_KEY, "next_range", "forecast"), metrics)


def _build_examples(prices: DataFrame) -> DataFrame:
    high = col("high")
    low = col("low")
    price = col("price")
    ranges = prices.where((low > 0) & price.between(low, high)).select(
        *PRICE_KEY,
        ((high - low).cast("double") / price.cast("double") * 100).alias("range")
    )
    return ranges.select(
        "*",
        lead_by_date("date").alias("next_date"),
        lead_by_date("range").alias("next_range"),
        array(*[moving_average(log1p("range"), n) for n in HORIZONS]).alias("signals"),
    )


def _feature_vector() -> Column:
    return array_to_vector(col("signals")).alias("features")
