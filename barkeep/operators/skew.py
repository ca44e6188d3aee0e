"""Data skew handling: balance task load when one key accounts for a large fraction of the rows.

Each operator first detects hot keys. If there are none, it runs a regular Spark join or window. Otherwise only the
hot keys are distributed across multiple tasks. Detection affects only where rows are processed, never which ones:
both paths return the same complete result.
"""

import math
from collections.abc import Sequence

import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

# A key is hot if it has more than ROWS_PER_TASK rows and would fill over half of an average shuffle partition.
# The session setting overrides both conditions with a single row count threshold.
ROWS_PER_TASK = 50_000
ROWS_PER_TASK_SETTING = "spark.barkeep.rowsPerTask"

# A task that sorts or groups rows receives at most roughly this multiple of ROWS_PER_TASK.
SALT_BUCKETS_PER_TASK = 20

MAX_HOT_KEYS = 10_000
MAX_SALT_BUCKETS = 16_384

# Key counts are estimated from a random sample, sized so that a key at the hot threshold appears about this often.
_HOT_KEY_SAMPLE_HITS = 100


def get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_task_capacity(spark: SparkSession) -> int:
    """Return the number of rows a task can sort or group in memory with headroom."""
    return SALT_BUCKETS_PER_TASK * get_rows_per_task(spark)


def estimate_task_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate the task count for `n_rows` that keeps each task within capacity and uses the available cores.

    Spark sizes tasks by compressed bytes and never adds shuffle partitions, so its tasks grow with the input.
    """
    usable_cores = min(
        spark.sparkContext.defaultParallelism,
        math.ceil(n_rows / get_rows_per_task(spark)),
    )
    return max(2, usable_cores, math.ceil(n_rows / get_task_capacity(spark)))


def find_hot_keys(
    df: DataFrame, key_cols: Sequence[str], weight: int = 1
) -> DataFrame | None:
    """Return the hot keys with their salt bucket counts (`_lanes`), or None if there are none.

    The result has at most MAX_HOT_KEYS rows, so it is safe to broadcast; a key cut off by that limit has less than
    1 / MAX_HOT_KEYS of the rows. Keys containing nulls are excluded. The key columns of `df` are read eagerly, so
    materialize them if they are expensive to compute.

    A row that will be replicated or widened counts `weight` times. Its key's share of the input then no longer
    reflects its share of the work, so only the row count threshold applies.
    """
    spark = df.sparkSession
    rows_per_bucket = max(1, get_rows_per_task(spark) // weight)
    sample_fraction = min(1.0, _HOT_KEY_SAMPLE_HITS / rows_per_bucket)
    top_keys = (
        df.select(*key_cols)
        .dropna()
        .sample(sample_fraction, seed=0)
        .groupingSets([list(key_cols), []], *key_cols)
        .agg((count("*") / sample_fraction).alias("_rows"))
        .where(col("_rows") > rows_per_bucket)
        .orderBy(desc("_rows"))
        .limit(MAX_HOT_KEYS + 1)
    )
    # The single row with a null key is the grand total.
    counts = top_keys.toArrow()
    hot_keys = counts.drop_null()
    if (
        hot_keys.num_rows
        and weight == 1
        and spark.conf.get(ROWS_PER_TASK_SETTING, None) is None
    ):
        hot_keys = hot_keys.filter(
            pc.field("_rows")
            > pc.max(counts["_rows"]).as_py() / get_shuffle_partitions(spark) / 2
        )
    if not hot_keys.num_rows:
        return None
    n_buckets = least(ceil(col("_rows") / rows_per_bucket), lit(MAX_SALT_BUCKETS))
    return broadcast(
        spark.createDataFrame(hot_keys, top_keys.schema).select(
            *key_cols, n_buckets.alias("_lanes")
        )
    )


def skew_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    weight: int = 1,
    tasks: int | None = None,
) -> DataFrame:
    """Equi-join `facts` to `lookup`, salting the hot keys in `facts` with a hash of `spread_by`.

    `lookup` must have few rows per key. Only its hot-key rows are replicated, once per salt bucket. `tasks` sets
    the join's partition count. If there are hot keys and `weight` > 1, the inputs are repartitioned even without
    `tasks`: Spark might otherwise broadcast `facts`, leaving all of a key's buckets in the task that holds its
    `lookup` rows.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return repeated lookup rows.")
    hot_keys = find_hot_keys(facts, on, weight)
    join_keys = list(on)
    if hot_keys is not None:
        facts = _assign_salt(facts, hot_keys, on, spread_by, "_lane")
        lookup = _replicate_across_salts(lookup, hot_keys, on, "_lane")
        join_keys.append("_lane")
        if weight > 1 and tasks is None:
            tasks = get_shuffle_partitions(facts.sparkSession)
    if tasks is not None:
        facts = facts.repartition(tasks, *join_keys)
        lookup = lookup.repartition(tasks, *join_keys)
    return facts.join(lookup, join_keys, how).drop("_lane")


def salt_join_inputs(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    weight: int = 1,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a `skew_join` with salt column `lane`, so several joins can share one hot key scan."""
    hot_keys = find_hot_keys(facts, on, weight)
    if hot_keys is None:
        return facts.withColumn("lane", lit(0)), lookup.withColumn("lane", lit(0))
    return _assign_salt(
        facts, hot_keys, on, spread_by, "lane"
    ), _replicate_across_salts(lookup, hot_keys, on, "lane")


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_spread_by: Sequence[str],
    right_spread_by: Sequence[str],
) -> DataFrame:
    """Inner equi-join inputs that may be skewed on either or both sides, using a grid of salt buckets per hot key."""
    weight = math.isqrt(get_rows_per_task(left.sparkSession))
    left_hot_keys = find_hot_keys(left, on, weight)
    right_hot_keys = find_hot_keys(right, on, weight)
    salt_cols = []
    if left_hot_keys is not None:
        salt_cols.append("_left_lane")
        left = _assign_salt(left, left_hot_keys, on, left_spread_by, salt_cols[-1])
        right = _replicate_across_salts(right, left_hot_keys, on, salt_cols[-1])
    if right_hot_keys is not None:
        salt_cols.append("_right_lane")
        left = _replicate_across_salts(left, right_hot_keys, on, salt_cols[-1])
        right = _assign_salt(right, right_hot_keys, on, right_spread_by, salt_cols[-1])
    return left.join(right, [*on, *salt_cols]).drop(*salt_cols)


def use_all_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores before expensive per-row processing.

    Compressed JSON is small on disk but slow to parse, and all but one of a small file's splits may be empty.
    A large scan is returned unchanged, without a shuffle.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or df.rdd.getNumPartitions() > 2 * n_cores:
        return df
    return df.repartition(n_cores)


def _assign_salt(
    df: DataFrame,
    hot_keys: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    salt_col: str,
) -> DataFrame:
    """Assign each row a salt bucket. The partition ID spreads exact duplicates and is stable across task retries."""
    row_hash = xxhash64(spark_partition_id(), *spread_by)
    joined = df.join(hot_keys, list(on), "left")
    return joined.withColumn(salt_col, pmod(row_hash, coalesce("_lanes", lit(1)))).drop(
        "_lanes"
    )


def _replicate_across_salts(
    df: DataFrame, hot_keys: DataFrame, on: Sequence[str], salt_col: str
) -> DataFrame:
    """Replicate each row once per salt bucket of its key."""
    salts = sequence(lit(0), coalesce("_lanes", lit(1)) - 1)
    return (
        df.join(hot_keys, list(on), "left")
        .withColumn(salt_col, explode(salts))
        .drop("_lanes")
    )
