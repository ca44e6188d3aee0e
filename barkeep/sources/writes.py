"""The write log of flattened rows staged for the load step. Most keys appear many times."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from barkeep.operators.dedupe import latest_per_key
from barkeep.schemas import PRICE_KEY

# Deduplication keeps the last write per key in this order, regardless of landing time.
WRITE_ORDER = ("fetched_at", "write_id")


def filter_dated(writes: DataFrame) -> DataFrame:
    """Return the writes with a non-null date, and therefore a complete key."""
    return writes.where(col("date").isNotNull())


def filter_undated(writes: DataFrame) -> DataFrame:
    return writes.where(col("date").isNull())


def get_latest_writes(writes: DataFrame) -> DataFrame:
    """Return the most recently fetched write for each symbol and date."""
    return latest_per_key(filter_dated(writes), PRICE_KEY, WRITE_ORDER)


def landing_interval_filters(cutoffs: Sequence[datetime]) -> list[Column]:
    """Return a `landed_at` filter per interval: before the first cutoff, between cutoffs, and from the last onward."""
    before_cutoffs = [
        col("landed_at") < lit(cutoff.isoformat()).cast("timestamp_ntz")
        for cutoff in sorted(cutoffs)
    ]
    bounds = [lit(False), *before_cutoffs, lit(True)]
    return [upper & ~lower for lower, upper in zip(bounds, bounds[1:])]
