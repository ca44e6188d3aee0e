"""K-means clustering of symbols by mean absolute daily change and share of up days."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, least, lit, stddev_pop, struct

from barkeep.analytics.trends import daily_changes, positive_prices
from barkeep.scratch import materialize

FEATURE_COLUMNS = ("mean_move", "up_share")

# Cap absolute daily changes at this percentage to limit the effect of stock splits and bad ticks.
MOVE_LIMIT = 20.0


def cluster_symbols(
    prices: DataFrame, k: int = 4, min_changes: int = 20, seed: int = 1
) -> DataFrame:
    """Return the features and `cluster` (0 to k - 1) of each symbol with at least `min_changes` daily changes."""
    change = col("pct_change")
    symbol_features = materialize(
        daily_changes(positive_prices(prices))
        .where(change.isNotNull())
        .groupBy("symbol")
        .agg(
            count("*").alias("n_changes"),
            avg(least(F.abs(change), lit(MOVE_LIMIT))).alias("mean_move"),
            avg((change > 0).cast("int")).alias("up_share"),
        )
        .where(col("n_changes") >= min_changes)
        .drop("n_changes")
    )
    stats = symbol_features.agg(
        *[struct(avg(name), stddev_pop(name)) for name in FEATURE_COLUMNS]
    ).first()
    if not any(stddev for _, stddev in stats):
        return symbol_features.withColumn("cluster", lit(0))

    standardized = [
        (col(name) - mean) / stddev if stddev else lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats)
    ]
    assembled = symbol_features.withColumn(
        "features", array_to_vector(array(*standardized))
    )
    model = KMeans(k=k, seed=seed, maxIter=50, tol=5e-3, predictionCol="cluster").fit(
        assembled
    )
    return model.transform(assembled).drop("features")
