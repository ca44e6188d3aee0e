"""Helpers to materialize, join and sample DataFrames of any size and skew, using only built-in Spark functions."""

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    broadcast,
    col,
    lit,
    pmod,
    xxhash64,
    zeroifnull,
)

from barkeep.scratch import new_scratch_path

# Default broadcast threshold, as a count of numeric values (about 32 MB). The session config overrides it.
MAX_BROADCAST_VALUES = 4_000_000
MAX_BROADCAST_VALUES_SETTING = "spark.barkeep.llm.maxBroadcastValues"

# A group is hot if it has more than MIN_HOT_ROWS rows and more than 1 / MAX_HOT_GROUPS of the rows across all groups.
MIN_HOT_ROWS = 128
MAX_HOT_GROUPS = 50_000

ARROW_BATCH_BYTES = 4 << 20
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to a few megabytes, unless the session already sets a size.

    An executor holds several off-heap copies of each task's batch, and the default batch size is up to 64 MB.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` to shared scratch storage and read it back, so it is computed once and survives executor loss."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum number of numeric values allowed in a broadcast table."""
    return int(spark.conf.get(MAX_BROADCAST_VALUES_SETTING, str(MAX_BROADCAST_VALUES)))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its value count is within the broadcast threshold.

    `df` should be materialized and contain only numeric and numeric array columns.
    """
    array_sizes = [
        zeroifnull(array_size(name))
        for name, dtype in df.dtypes
        if dtype.startswith("array")
    ]
    n_values = df.agg(F.sum(sum(array_sizes, lit(2 * len(df.columns))))).first()[0] or 0
    return broadcast(df) if n_values <= get_broadcast_threshold(df.sparkSession) else df


def join_groups(
    df: DataFrame,
    groups: DataFrame,
    keys: Sequence[str],
    size_col: str,
    how: str = "inner",
) -> DataFrame:
    """Skew-join `df` to the materialized table `groups`, whose `size_col` column holds each group's row count.

    Hot groups, of which there are fewer than MAX_HOT_GROUPS, are broadcast so their rows avoid the shuffle. Rows with
    a null join key also avoid it. Only the remaining rows are shuffled, so no task gets a disproportionate share.
    `how` must be "inner" or "left".
    """
    total_rows = groups.agg(F.sum(size_col)).scalar()
    hot_groups = broadcast(
        groups.where(
            (col(size_col) > MIN_HOT_ROWS)
            & (col(size_col) > total_rows / MAX_HOT_GROUPS)
        )
    )
    cold_joined = (
        df.dropna(subset=list(keys))
        .join(hot_groups, list(keys), "left_anti")
        .join(groups, list(keys), how)
    )
    joined = cold_joined.unionByName(df.join(hot_groups, list(keys)))
    if how == "inner":
        return joined
    null_key_rows = df.where(reduce(or_, [col(name).isNull() for name in keys]))
    return joined.unionByName(null_key_rows, allowMissingColumns=True)


def join_edits(texts: DataFrame, edits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left-join `texts` to the materialized table `edits` using null-safe equality on `keys`.

    Texts are shuffled only if `edits` is too large to broadcast.
    """
    renamed_edits = broadcast_if_small(edits).withColumnsRenamed(
        {name: f"_{name}" for name in keys}
    )
    join_condition = reduce(
        and_, [col(name).eqNullSafe(col(f"_{name}")) for name in keys]
    )
    return texts.join(renamed_edits, join_condition, "left").drop(
        *[f"_{name}" for name in keys]
    )


def bounded_sample(df: DataFrame, max_rows: int, total_rows: int) -> DataFrame:
    """Deterministically sample up to `max_rows` of the `total_rows` rows by taking the lowest `doc_id` hashes."""
    hash_range = 2**53
    id_hash = pmod(xxhash64("doc_id"), lit(hash_range))
    candidates = df.where(
        id_hash < min(1.0, 2 * max_rows / max(total_rows, 1)) * hash_range
    )
    return candidates.orderBy(id_hash, *df.columns).limit(max_rows)
