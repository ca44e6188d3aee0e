"""Predict the probability that a symbol's next close is higher using logistic regression."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    log,
    signum,
    when,
)

from barkeep.analytics.trends import positive_prices
from barkeep.functions.history import lead_by_date, moving_average, lag_by_date
from barkeep.learning.holdout import Backtest, split_train_test
from barkeep.schemas import PRICE_KEY

_PROBABILITY_EPSILON = 1e-4


def backtest_direction(prices: DataFrame, cutoff: date) -> Backtest:
    """Train on data before `cutoff` and predict `prob_up` for each test day. The baseline is the training base rate."""
    training, test = split_train_test(_build_examples(prices), cutoff)
    n_examples, n_positive = training.agg(count("*"), count_if("went_up")).first()
    base_rate = lit(n_positive / n_examples if n_examples else 0.5)

    is_fitted = 0 < n_positive < n_examples
    if is_fitted:
        estimator = LogisticRegression(regParam=1e-4, maxIter=30, tol=1e-4)
        model = estimator.fit(
            training.select(
                col("went_up").cast("double").alias("label"), _feature_vector()
            )
        )
        scored = model.transform(test.select("*", _feature_vector())).withColumn(
            "prob_up", vector_to_array("probability")[1]
        )
    else:
        scored = test.withColumn("prob_up", base_rate)

    predictions = scored.select(
        *PRICE_KEY, "went_up", _clip_probability(col("prob_up")).alias("prob_up")
    )
    metrics = predictions.agg(
        lit(n_examples).alias("n_training"),
        lit(is_fitted).alias("is_fitted"),
        count("*").alias("n_test"),
        _log_loss(col("prob_up")).alias("log_loss"),
        _log_loss(_clip_probability(base_rate)).alias("baseline_log_loss"),
    )
    return Backtest(predictions, metrics)


def _build_examples(prices: DataFrame) -> DataFrame:
    """Build the label and backward-looking features for each row that has a previous price."""
    price, log_return = col("price"), col("step")
    returns = positive_prices(prices).select(
        *PRICE_KEY,
        lead_by_date("date").alias("next_date"),
        (lead_by_date(price) > price).alias("went_up"),
        log(price.cast("double") / lag_by_date(price).cast("double")).alias("step"),
        log(price.cast("double") / moving_average(price, 7)).alias("above_average"),
    )
    rolling_stats = returns.where(log_return.isNotNull()).select(
        "*",
        coalesce(lag_by_date(log_return), lit(0.0)).alias("step_before"),
        (moving_average(least(F.abs(log_return), lit(0.2)), 20) + 1e-4).alias(
            "usual_step"
        ),
        moving_average((log_return == 0).cast("int"), 20).alias("share_flat"),
    )

    def scale_and_clip(column: str) -> Column:
        """Scale by the symbol's recent volatility and clip, so a single bad tick cannot dominate the fit."""
        return greatest(lit(-3.0), least(lit(3.0), col(column) / col("usual_step")))

    outlier_sign = when(F.abs(log_return) > 1, signum(log_return)).otherwise(0.0)
    features = array(
        *map(scale_and_clip, ("step", "step_before", "above_average")),
        "share_flat",
        outlier_sign,
    )
    return rolling_stats.select(
        *PRICE_KEY, "next_date", "went_up", features.alias("signals")
    )


def _feature_vector() -> Column:
    return array_to_vector(col("signals")).alias("features")


def _clip_probability(probability: Column) -> Column:
    return greatest(
        lit(_PROBABILITY_EPSILON), least(lit(1 - _PROBABILITY_EPSILON), probability)
    )


def _log_loss(prob_up: Column) -> Column:
    return avg(-log(when(col("went_up"), prob_up).otherwise(1 - prob_up)))
