"""Pairwise comparison of the symbols in each watchlist, using tiles of bounded size.

Pairs are never generated by a join. Each symbol's time series, whose length is bounded by the calendar, is shuffled
once per tile, and each tile compares its series as one matrix. A short list is a single tile; a long one is split
into shards, with one tile per pair of shards.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    unix_date,
    xxhash64,
)

from barkeep.operators.skew import skew_join
from barkeep.scratch import materialize

SHARD_SIZE = 256

_TILE_KEY = ["list_id", "low_shard", "high_shard"]

# Approximate cost of processing a row that holds a full time series, relative to a regular row.
_SERIES_WEIGHT = 50


class Tile(NamedTuple):
    """A block of time series to compare pairwise.

    `symbols` is sorted by code point, and `values` is a symbols x days matrix with NaN for missing days. Days with
    data for only one symbol belong to no pair and are omitted, so a single long history does not widen the matrix.
    `pairs` is an upper-triangular symbols x symbols mask of this tile's pairs, so each appears once, in symbol order.
    """

    symbols: pa.Array
    values: np.ndarray
    pairs: np.ndarray


def compare_within_lists(
    watchlists: DataFrame,
    daily_values: DataFrame,
    min_days: int,
    compare_fn: Callable[[Tile], pa.Table],
    schema: str,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Apply `compare_fn` to every tile and return the combined rows. Each pair is compared once per shared list.

    `daily_values` has `symbol`, `date` and a double `value`. Symbols with fewer than `min_days` rows are excluded.
    """
    series = (
        daily_values.groupBy("symbol")
        .agg(
            collect_list(struct(unix_date("date").alias("day"), "value")).alias(
                "points"
            )
        )
        .where(size("points") >= min_days)
        .select(
            "symbol",
            col("points.day").alias("days"),
            col("points.value").alias("values"),
        )
    )
    tile_assignments = materialize(_assign_tiles(watchlists, shard_size))
    tiled_series = skew_join(
        tile_assignments, series, ["symbol"], spread_by=_TILE_KEY, weight=_SERIES_WEIGHT
    )
    return tiled_series.groupBy(*_TILE_KEY).applyInArrow(
        lambda table: compare_fn(_build_tile(table)), schema
    )


def _assign_tiles(watchlists: DataFrame, shard_size: int) -> DataFrame:
    """Return one row per watchlist symbol and tile it is assigned to."""
    members = watchlists.select("list_id", "symbol").distinct()
    shard_counts = (
        members.groupBy("list_id")
        .count()
        .where(col("count") > 1)
        .select("list_id", ceil(col("count") / shard_size).alias("n_shards"))
    )
    return (
        skew_join(
            members,
            shard_counts,
            ["list_id"],
            spread_by=["symbol"],
            weight=_SERIES_WEIGHT,
        )
        .withColumn("shard", pmod(xxhash64("symbol"), col("n_shards")))
        .withColumn("other", explode(sequence(lit(0), col("n_shards") - 1)))
        .select(
            "list_id",
            "symbol",
            "shard",
            least("shard", "other").alias("low_shard"),
            greatest("shard", "other").alias("high_shard"),
        )
    )


def _build_tile(table: pa.Table) -> Tile:
    table = table.sort_by("symbol")
    day_lists = table["days"].combine_chunks()
    value_lists = table["values"].combine_chunks()
    row_idx, days, values = (
        array.to_numpy()
        for array in (
            day_lists.value_parent_indices(),
            day_lists.flatten(),
            value_lists.flatten(),
        )
    )
    _, day_idx, symbols_per_day = np.unique(
        days, return_inverse=True, return_counts=True
    )
    is_shared = symbols_per_day[day_idx] > 1
    shared_days, col_idx = np.unique(days[is_shared], return_inverse=True)
    matrix = np.full((table.num_rows, len(shared_days)), np.nan)
    matrix[row_idx[is_shared], col_idx] = values[is_shared]
    shards = table["shard"].to_numpy()
    is_single_shard = table["low_shard"][0] == table["high_shard"][0]
    return Tile(
        table["symbol"].combine_chunks(),
        matrix,
        np.triu((shards[:, None] != shards) | is_single_shard, 1),
    )
