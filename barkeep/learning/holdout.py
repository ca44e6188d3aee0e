"""Time-based train/test split that prevents data leakage from the test period."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barkeep.scratch import materialize


@dataclass(frozen=True)
class Backtest:
    """Test-period predictions and a single row of model and baseline metrics.

    `is_fitted` in `scores` is false if no model could be fitted; predictions then fall back to the baseline.
    """

    predictions: DataFrame
    scores: DataFrame


def split_train_test(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split labeled examples into training (`next_date` before `cutoff`) and test (`date` on or after it) sets."""
    examples = materialize(df.where(col("next_date").isNotNull()))
    return examples.where(col("next_date") < cutoff), examples.where(
        col("date") >= cutoff
    )
