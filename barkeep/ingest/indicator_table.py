"""Daily indicators table: a full build, followed by incremental refreshes after each load."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, lit, when

from barkeep.analytics.trends import INDICATOR_ROWS, with_indicators
from barkeep.functions.history import symbol_date_window, trailing_rows_window
from barkeep.schemas import PRICE_KEY
from barkeep.scratch import materialize
from barkeep.storage.warehouse import Warehouse


def build_indicators(warehouse: Warehouse, prices: DataFrame) -> None:
    """Rebuild the indicators table from `prices`. Readers see the previous build until this one completes."""
    started_builds = warehouse.progress("indicators_begun")
    build_number = max(started_builds.finished(), default=0) + 1
    started_builds.record(build_number)
    warehouse.indicator_build(build_number).append(
        materialize(with_indicators(prices.select(*PRICE_KEY, "price")))
    )
    warehouse.progress("indicators").record(build_number)


def refresh_indicators(warehouse: Warehouse, updates: DataFrame) -> DataFrame:
    """Incrementally refresh the table from `updates`, the current price of each key written by a load.

    A row is `touched` if its key is new or its price changed. Only touched rows and the rows whose lookback window
    includes one are recomputed, upserted and returned. Earlier rows within the maximum lookback serve as input.
    """
    table = warehouse.indicators
    table.open_for_writing()
    updates = materialize(updates.select(*PRICE_KEY, "price"))
    stored = table.read().select(
        *PRICE_KEY, col("price").alias("old_price"), lit(True).alias("was_stored")
    )
    history = stored.join(updates.select("symbol").distinct(), "symbol", "left_semi")
    combined = history.unionByName(
        updates.withColumn("was_loaded", lit(True)), allowMissingColumns=True
    )

    was_loaded = count("was_loaded") > 0
    was_stored = count("was_stored") > 0
    new_price = F.max("price")
    old_price = F.max("old_price")
    # Repartition by symbol so the aggregation and the subsequent windows share one shuffle.
    current = (
        combined.repartition("symbol")
        .groupBy(*PRICE_KEY)
        .agg(
            when(was_loaded, new_price).otherwise(old_price).alias("price"),
            (was_loaded & ~(was_stored & new_price.eqNullSafe(old_price))).alias(
                "touched"
            ),
        )
    )
    any_touched = bool_or("touched")
    lookback = INDICATOR_ROWS - 1
    input_rows = current.withColumns(
        {
            "affected": any_touched.over(trailing_rows_window(INDICATOR_ROWS)),
            "needed": any_touched.over(
                symbol_date_window().rowsBetween(-lookback, lookback)
            ),
        }
    ).where("needed")
    refreshed = materialize(
        with_indicators(input_rows).where("affected").drop("affected", "needed")
    )
    table.upsert(refreshed)
    return refreshed
