"""Correlation and co-movement analysis for symbols within a watchlist."""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, signum

from barkeep.analytics.trends import positive_prices
from barkeep.functions.arithmetic import percent_change, ticks
from barkeep.functions.history import lag_by_date
from barkeep.operators.components import connected_components, find_component_roots
from barkeep.operators.skew import skew_join
from barkeep.operators.tiles import SHARD_SIZE, Tile, compare_within_lists
from barkeep.schemas import PRICE_KEY
from barkeep.scratch import materialize


def correlations(
    watchlists: DataFrame,
    prices: DataFrame,
    min_days: int = 20,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Compute the Pearson correlation of daily changes for pairs sharing a watchlist and at least `min_days` dates.

    The correlation is null if either symbol's changes have zero variance on those dates.
    """
    list_correlations = compare_within_lists(
        watchlists,
        _changes(watchlists, prices),
        min_days,
        partial(_correlate_tile, min_days=min_days),
        "symbol_a string, symbol_b string, n_days bigint, correlation double",
        shard_size,
    )
    return list_correlations.groupBy("symbol_a", "symbol_b").agg(
        F.max("n_days").alias("n_days"), F.max("correlation").alias("correlation")
    )


def co_moving_groups(
    watchlists: DataFrame,
    prices: DataFrame,
    min_days: int = 40,
    min_agreement: Fraction = Fraction(3, 5),
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Label each watchlist symbol with the minimum symbol and the size of its co-movement group.

    Two symbols have an edge if they share a watchlist, both move on at least `min_days` common dates and move in
    the same direction on at least `min_agreement` of those dates. Groups are the connected components.
    """
    directions = (
        _changes(watchlists, prices)
        .where(col("value") != 0)
        .withColumn("value", signum("value"))
    )
    build_edges = partial(
        _build_tile_edges, min_days=min_days, min_agreement=min_agreement
    )
    edges = compare_within_lists(
        watchlists, directions, min_days, build_edges, "a string, b string", shard_size
    )
    members = materialize(
        connected_components(edges).withColumnRenamed("node", "symbol")
    )
    groups = members.groupBy("component").agg(
        F.min("symbol").alias("group_symbol"), count("*").alias("group_size")
    )
    symbol_groups = skew_join(members, groups, ["component"], spread_by=["symbol"])
    return (
        watchlists.select("symbol")
        .distinct()
        .join(symbol_groups, "symbol", "left")
        .select(
            "symbol",
            coalesce("group_symbol", "symbol").alias("group_symbol"),
            coalesce("group_size", lit(1)).alias("group_size"),
        )
    )


def _changes(watchlists: DataFrame, prices: DataFrame) -> DataFrame:
    """Return watchlist symbols' percent changes as `value`, using integer ticks so equal ratios give equal doubles."""
    watchlist_prices = positive_prices(prices).join(
        watchlists.select("symbol").distinct(), "symbol", "left_semi"
    )
    lagged = watchlist_prices.withColumn("ticks", ticks(col("price"))).withColumn(
        "before", lag_by_date("ticks")
    )
    return lagged.where(col("before").isNotNull()).select(
        *PRICE_KEY, percent_change(col("ticks"), col("before")).alias("value")
    )


def _correlate_tile(tile: Tile, min_days: int) -> pa.Table:
    has_value = ~np.isnan(tile.values)
    shared_days = has_value.astype(float) @ has_value.T
    pair_mask = tile.pairs & (shared_days >= min_days)
    result = np.full(pair_mask.shape, np.nan)
    for a in np.flatnonzero(pair_mask.any(axis=1)):
        values_b = tile.values[np.ix_(pair_mask[a], has_value[a])]
        values_a = np.where(np.isnan(values_b), np.nan, tile.values[a, has_value[a]])
        x = _center_rows(values_a)
        y = _center_rows(values_b)
        with np.errstate(invalid="ignore"):
            result[a, pair_mask[a]] = (x * y).sum(axis=1) / np.sqrt(
                (x * x).sum(axis=1) * (y * y).sum(axis=1)
            )
    a, b = np.nonzero(pair_mask)
    return pa.table(
        {
            "symbol_a": tile.symbols.take(a),
            "symbol_b": tile.symbols.take(b),
            "n_days": shared_days[a, b].astype(np.int64),
            "correlation": pa.array(np.clip(result[a, b], -1, 1), from_pandas=True),
        }
    )


def _center_rows(series: np.ndarray) -> np.ndarray:
    """Mean-center each row and fill NaNs with 0. Subtracting the minimum first makes constant rows exactly 0."""
    shifted = series - np.nanmin(series, axis=1, keepdims=True)
    return np.nan_to_num(shifted - np.nanmean(shifted, axis=1, keepdims=True))


def _build_tile_edges(tile: Tile, min_days: int, min_agreement: Fraction) -> pa.Table:
    """Emit one edge from each non-root symbol to its component root within the tile, preserving connectivity."""
    directions = np.nan_to_num(tile.values)
    n_shared = np.abs(directions) @ np.abs(directions).T
    n_agreeing = (n_shared + directions @ directions.T) / 2
    has_edge = (n_shared >= min_days) & (
        n_agreeing * min_agreement.denominator >= n_shared * min_agreement.numerator
    )
    roots = find_component_roots(len(directions), *np.nonzero(tile.pairs & has_edge))
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"a": tile.symbols.take(non_roots), "b": tile.symbols.take(roots[non_roots])}
    )
