"""Deduplication by key.

Unless the input is already partitioned by key, each task deduplicates its own rows before the shuffle, so a hot key
is shuffled only once per task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc_nulls_last


class DuplicateKeyError(Exception):
    """Raised when a key that should be unique occurs more than once."""


def require_unique(df: DataFrame, key_cols: Sequence[str]) -> None:
    """Raise `DuplicateKeyError`, with an example, if any key occurs more than once."""
    duplicate = df.groupBy(*key_cols).count().where(col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(
            f"The key {tuple(duplicate)[:-1]} occurs {duplicate['count']} times."
        )


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str], n: int = 1
) -> DataFrame:
    """Return the `n` rows with the highest version for each key. Null versions are treated as oldest."""
    return _first_n_per_key(
        df, key_cols, [desc_nulls_last(name) for name in version_cols], n
    )


def earliest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the lowest version for each key."""
    return _first_n_per_key(df, key_cols, [asc(name) for name in version_cols], 1)


def distinct_rows(df: DataFrame, n_partitions: int) -> DataFrame:
    """Deduplicate high-cardinality rows, such as IDs, after repartitioning into `n_partitions`.

    Map-side deduplication would remove little and hold nearly every row of an input split in memory.
    """
    return df.repartition(n_partitions, *df.columns).distinct()


def _first_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_cols: list[Column], n: int
) -> DataFrame:
    # Spark plans a filter on row_number as a group limit on both sides of the shuffle.
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_cols))
    return df.withColumn("_place", row_number).where(col("_place") <= n).drop("_place")
