"""Exact top-k inner product search using vector-approximation files (Weber, Schek and Blott, 1998).

Each dimension is quantized into equal-frequency cells, and a vector is approximated by its cell ids, a few bits
each. The cells alone give lower and upper bounds on its score. Exact vectors are then read in descending order of
upper bound, until no remaining candidate can displace the kth result.

Vectors are stored in pages, each quantized independently. A task scans one shard of pages for one block of queries
and uses the running kth score as a pruning threshold, so later pages need few exact reads. Both task inputs have a
fixed size, and a task returns only k rows per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from barkeep.llm.arrays import ranges, reuse_freed_memory
from barkeep.llm.bit_packing import pack_bits, unpack_bits
from barkeep.llm.frames import stored
from barkeep.operators.barrier import with_optimizer_barrier

# Maximum number of vector components per page or query block, and the number of pages per shard.
PAGE_COMPONENTS = 1 << 18
SHARD_PAGES = 16

# Number of (query, vector) pairs whose score bounds are computed in one batch.
_BOUNDS_PER_BATCH = 1 << 19
_INT64_INFO = np.iinfo(np.int64)
_PAGES_SCHEMA = "vec_ids array<bigint>, dimensions int, bits int, lows binary, highs binary, cells binary, vectors binary"
_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def to_fixed_point(embedding: Column, scale: int) -> Column:
    """Convert each component x to floor(scale * x) as a long. Null, non-finite and overflowing values become null."""

    def quantize(component: Column) -> Column:
        scaled = component.cast("double") * scale
        return when(F.abs(scaled) < 2.0**63, floor(scaled))

    return transform(embedding, quantize)


def build_index(
    vectors: DataFrame, bits: int = 5, page_components: int = PAGE_COMPONENTS
) -> DataFrame:
    """Build the approximation file for integer (`vec_id`, `vector`) rows, as a table of pages that can be saved.

    Rows with a null id, vector or component are dropped. No shuffle is required.
    """
    if not 1 <= bits <= 8:
        raise ValueError("A cell number takes 1 to 8 bits.")

    def build_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            max_dims = pc.max(pc.list_value_length(batch["vector"])).as_py() or 1
            rows_per_page = max(1, page_components // max_dims)
            for start in range(0, batch.num_rows, rows_per_page):
                yield _build_page_row(batch.slice(start, rows_per_page), bits)

    return _filter_valid_vectors(vectors).mapInArrow(build_pages, _PAGES_SCHEMA)


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    shard_components: int = SHARD_PAGES * PAGE_COMPONENTS,
) -> DataFrame:
    """Return the top k matches in `index` per (`vec_id`, `vector`) query, as `query_id`, `rank`, `vec_id`, `score`.

    The score is the exact inner product, with ties broken by ascending `vec_id`. A query never matches its own id,
    and returns all other vectors if there are fewer than k. Rows with nulls are dropped, as in `build_index`.
    Shorter vectors are zero-padded, and scores are clamped to the range of a long. Duplicate index rows are separate
    candidates; queries with the same id share one set of k results. Other columns are ignored, and the result is
    empty if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    pages = stored(index, "vector-index")
    queries = stored(_filter_valid_vectors(queries).distinct(), "vector-queries")
    index_components = (
        pages.agg(F.sum(size("vec_ids") * col("dimensions"))).first()[0] or 1
    )
    query_components = queries.agg(F.sum(size("vector") + 2 * k)).first()[0] or 1
    n_shards = ceil(index_components / shard_components)
    parallelism = index.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        ceil(query_components / PAGE_COMPONENTS), ceil(parallelism / n_shards)
    )

    def partition_by_tile(df: DataFrame, block: Column, shard: Column) -> DataFrame:
        tiles = df.select("*", block.alias("block"), shard.alias("shard"))
        tiles = tiles.withColumn(
            "tile", (col("block") * n_shards + col("shard")).cast("bigint")
        )
        return tiles.repartition(min(4 * n_blocks * n_shards, 64 * parallelism), "tile")

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0), lit(n - 1)))

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        top_k = TopK(
            block["vec_id"].to_numpy(),
            _to_padded_matrix(block["vector"].combine_chunks()),
            k,
        )
        for row in range(shard.num_rows):
            top_k.scan(Page.of(shard.slice(row, 1).to_pylist()[0]))
        return top_k.matches()

    blocks = partition_by_tile(
        queries, pmod(xxhash64("vec_id"), lit(n_blocks)), explode_range(n_shards)
    )
    shards = partition_by_tile(
        pages, explode_range(n_blocks), pmod(xxhash64("vec_ids"), lit(n_shards))
    )
    matches = (
        blocks.groupBy("tile")
        .cogroup(shards.groupBy("tile"))
        .applyInArrow(search_tile, _MATCHES_SCHEMA)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return matches.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


@dataclass(frozen=True)
class Page:
    """Vectors and their cell bounding boxes: each component is within `radii` of its value in `centres`."""

    vec_ids: np.ndarray
    centres: np.ndarray
    radii: np.ndarray
    vectors: np.ndarray

    @classmethod
    def of(cls, row: dict) -> "Page":
        vec_ids = np.array(row["vec_ids"], np.int64)
        n_dims = row["dimensions"]
        lows, highs = (
            np.frombuffer(row[field], "<f8").reshape(-1, n_dims)
            for field in ("lows", "highs")
        )
        # The second term covers all floating-point rounding error in the sums that produce the bounds.
        radii = (highs - lows) / 2 + (np.abs(lows) + np.abs(highs)) * (
            n_dims + 4
        ) * 2.0**-51
        cells = unpack_bits(row["cells"], row["bits"])[: len(vec_ids) * n_dims].reshape(
            -1, n_dims
        ), np.arange(n_dims)
        component_bytes = len(row["vectors"]) // (len(vec_ids) * n_dims)
        vectors = np.frombuffer(row["vectors"], f"<i{component_bytes}").reshape(
            -1, n_dims
        )
        return cls(vec_ids, ((lows + highs) / 2)[cells], radii[cells], vectors)


class TopK:
    """The running top k matches for each query in a block. `exact_reads` counts the exact scores computed."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._query_ids = query_ids
        self._queries = queries
        self._k = k
        self._scores, self._vec_ids = np.zeros((2, len(queries), k), np.int64)
        self._filled = np.zeros((len(queries), k), bool)
        self.exact_reads = 0
        reuse_freed_memory()

    def scan(self, page: Page) -> None:
        batch_size = max(1, _BOUNDS_PER_BATCH // len(page.vec_ids))
        for start in range(0, len(self._queries), batch_size):
            query_idx, vec_idx, upper = self._candidates(
                page, slice(start, start + batch_size)
            )
            rank = ranges(0, np.bincount(query_idx))
            # Score all queries' best remaining candidates together. The rank limit starts at k and doubles each round.
            rank_limit = self._k
            while len(query_idx):
                in_round = rank < rank_limit
                self._admit(
                    query_idx[in_round],
                    page.vec_ids[vec_idx[in_round]],
                    self._exact(query_idx[in_round], page, vec_idx[in_round]),
                )
                pending = ~in_round & (upper >= self._kth_scores()[query_idx])
                query_idx = query_idx[pending]
                vec_idx = vec_idx[pending]
                upper = upper[pending]
                rank = rank[pending]
                rank_limit *= 2

    def matches(self) -> pa.Table:
        query_ids = self._query_ids[np.nonzero(self._filled)[0]]
        vec_ids = self._vec_ids[self._filled]
        scores = self._scores[self._filled]
        return pa.table({"query_id": query_ids, "vec_id": vec_ids, "score": scores})

    def _candidates(
        self, page: Page, query_slice: slice
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return (query index, vector index, upper bound) for unpruned pairs, by query and then descending bound."""
        n_dims = min(self._queries.shape[1], page.centres.shape[1])
        queries = self._queries[query_slice, :n_dims].astype(np.float64)
        centres = page.centres[:, :n_dims].T
        radii = page.radii[:, :n_dims].T
        upper = queries @ centres
        radius = np.abs(queries) @ radii
        threshold = self._kth_scores()[query_slice]
        if np.isinf(threshold).any() and len(page.vec_ids) >= self._k:
            lower = np.where(
                self._query_ids[query_slice, None] != page.vec_ids,
                upper - radius,
                -np.inf,
            )
            threshold = np.maximum(
                threshold,
                np.partition(lower, -self._k)[:, -self._k].clip(max=_INT64_INFO.max),
            )
        upper += radius
        # Scores clamped to the int64 minimum tie regardless of their bounds.
        flat_idx = np.flatnonzero(
            upper >= np.where(threshold > _INT64_INFO.min, threshold, -np.inf)[:, None]
        )
        (query_idx, vec_idx), upper = np.divmod(
            flat_idx, len(page.vec_ids)
        ), upper.ravel()[flat_idx].clip(min=_INT64_INFO.min)
        order = np.lexsort((-upper, query_idx))
        order = order[
            (self._query_ids[query_slice][query_idx] != page.vec_ids[vec_idx])[order]
        ]
        return query_slice.start + query_idx[order], vec_idx[order], upper[order]

    def _exact(
        self, query_idx: np.ndarray, page: Page, vec_idx: np.ndarray
    ) -> np.ndarray:
        self.exact_reads += len(query_idx)
        n_dims = min(self._queries.shape[1], page.vectors.shape[1])
        scores = np.empty(len(query_idx), np.int64)
        batch_size = max(1, _BOUNDS_PER_BATCH // n_dims)
        for start in range(0, len(query_idx), batch_size):
            batch = slice(start, start + batch_size)
            scores[batch] = _inner_products(
                self._queries[query_idx[batch], :n_dims],
                page.vectors[vec_idx[batch], :n_dims],
            )
        return scores

    def _admit(
        self, query_idx: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
    ) -> None:
        meets_threshold = scores >= self._kth_scores()[query_idx]
        affected_queries = np.unique(query_idx[meets_threshold])
        row, rank = np.nonzero(self._filled[affected_queries])
        query_idx = np.concatenate([affected_queries[row], query_idx[meets_threshold]])
        vec_ids = np.concatenate(
            [self._vec_ids[affected_queries[row], rank], vec_ids[meets_threshold]]
        )
        scores = np.concatenate(
            [self._scores[affected_queries[row], rank], scores[meets_threshold]]
        )
        order = np.lexsort((vec_ids, ~scores, query_idx))
        rank = ranges(0, np.bincount(query_idx))
        top_idx = order[rank < self._k]
        rank = rank[rank < self._k]
        slots = query_idx[top_idx], rank
        self._scores[slots], self._vec_ids[slots], self._filled[slots] = (
            scores[top_idx],
            vec_ids[top_idx],
            True,
        )

    def _kth_scores(self) -> np.ndarray:
        return np.where(self._filled[:, -1], self._scores[:, -1], -np.inf)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = with_optimizer_barrier(
        vectors.select(
            col("vec_id").cast("bigint"), col("vector").cast("array<bigint>")
        )
    )
    return typed.where(
        col("vec_id").isNotNull()
        & forall("vector", lambda component: component.isNotNull())
    )


def _to_padded_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to the longest vector and to at least one column."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix


def _build_page_row(batch: pa.RecordBatch, bits: int) -> pa.RecordBatch:
    vectors = _to_padded_matrix(batch["vector"])
    order = np.argsort(vectors, axis=0)
    rank_to_cell = (np.arange(len(vectors)) << bits) // max(len(vectors), 1 << bits)
    cells = np.empty_like(vectors)
    np.put_along_axis(cells, order, rank_to_cell[:, None], axis=0)
    sorted_values = np.take_along_axis(vectors, order, axis=0).astype("<f8")
    cell_starts = np.unique(rank_to_cell, return_index=True)[1]
    storage_dtype = np.min_scalar_type(-int(np.abs(vectors).max()) - 1).newbyteorder(
        "<"
    )
    return pa.record_batch(
        {
            "vec_ids": [batch["vec_id"].to_numpy()],
            "dimensions": pa.array([vectors.shape[1]], pa.int32()),
            "bits": pa.array([bits], pa.int32()),
            "lows": [sorted_values[cell_starts].tobytes()],
            "highs": [
                sorted_values[np.append(cell_starts[1:], len(vectors)) - 1].tobytes()
            ],
            "cells": [pack_bits(cells.ravel(), bits)],
            "vectors": [vectors.astype(storage_dtype).tobytes()],
        }
    )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact row-wise inner products. If int64 could overflow, use Python integers and clamp the result."""
    right = right.astype(np.int64)
    if (
        int(np.abs(left).max()) * int(np.abs(right).max()) * left.shape[1]
        <= _INT64_INFO.max
    ):
        return np.einsum("ij,ij->i", left, right)
    return (
        (left.astype(object) * right.astype(object))
        .sum(axis=1)
        .clip(_INT64_INFO.min, _INT64_INFO.max)
        .astype(np.int64)
    )
