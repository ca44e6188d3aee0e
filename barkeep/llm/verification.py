"""Exact verification of Jaccard join candidates, in tiles of bounded size.

Each group is split into chunks. A task compares the shingle sets in one chunk and returns only the links of a
spanning forest, so it emits fewer links than documents. A group's first member is replicated to all of its chunks
and every other member to at most two, so this pass connects a large group of near-duplicates in linear time.

If a split group still has several components, members with too many unique shingles to match anything are pruned,
which removes texts that only share a passage. Remaining members outside the group's largest component are then
compared with all others, two chunks per tile, so no link is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from barkeep.llm.arrays import Ragged, lengths_to_offsets, slice_text_batches
from barkeep.llm.candidate_groups import count_unique_shingles
from barkeep.llm.frames import broadcast_if_small, join_groups, stored
from barkeep.llm.words import shingle_sets
from barkeep.operators.components import connected_components
from barkeep.operators.skew import get_shuffle_partitions, skew_join

# Target number of shingles per chunk. Each document adds an overhead of _DOCUMENT_WEIGHT shingles, and there is at
# most one chunk per _MIN_CHUNK_DOCUMENTS documents.
CHUNK_SHINGLES = 100_000

_DOCUMENT_WEIGHT = 250
_MIN_CHUNK_DOCUMENTS = 4
_LINKS_PER_BATCH = 10_000


@dataclass(frozen=True)
class CandidateVerifier:
    """Links similar documents within candidate groups. `sets` holds the `set_key` and `n_shingles` of each `doc_id`."""

    texts: DataFrame
    sets: DataFrame
    width: int
    percent: int
    chunk_shingles: int = CHUNK_SHINGLES

    def components(self, members: DataFrame, known_links: DataFrame) -> DataFrame:
        """Return (`doc_id`, `root`) for each linked document, where `root` is the smallest doc_id in its component."""
        weight = least(
            col("n_shingles") + _DOCUMENT_WEIGHT,
            lit(self.chunk_shingles / _MIN_CHUNK_DOCUMENTS),
        )
        members = members.withColumn("weight", ceil(weight))
        total_weight = F.sum("weight")
        n_chunks = when(
            total_weight > self.chunk_shingles, self._chunks(2 * total_weight)
        ).otherwise(1)
        groups = members.groupBy("group").agg(
            count("*").alias("n"),
            F.min("doc_id").alias("first"),
            n_chunks.alias("n_chunks"),
        )
        groups = stored(groups.where(col("n") > 1), "group-sizes")
        members = join_groups(members, groups, ["group"], "n")

        all_chunks = sequence(lit(0), col("n_chunks") - 1)
        hashed_chunks = array_distinct(
            array(_assign_chunk("n_chunks"), _assign_chunk("n_chunks", draw=1))
        )
        tiles = when(col("doc_id") == col("first"), all_chunks).otherwise(hashed_chunks)
        links = self._links(members.withColumn("root", col("doc_id")), tiles).union(
            known_links
        )
        roots = _find_component_roots(links)
        if groups.where(col("n_chunks") > 1).isEmpty():
            return roots
        split_members = members.where(col("n_chunks") > 1).join(roots, "doc_id", "left")
        labeled = stored(
            split_members.withColumn("root", coalesce("root", "doc_id")), "cut-groups"
        )
        has_multiple_roots = (F.min("root") != F.max("root")).alias("is_open")
        group_status = labeled.groupBy("group").agg(
            count("*").alias("n"), has_multiple_roots
        )
        unresolved = stored(group_status.where("is_open"), "open-groups")
        if unresolved.isEmpty():
            return roots
        new_links = self._links_across_chunks(
            self._hopeful(join_groups(labeled.drop("n"), unresolved, ["group"], "n"))
        )
        return (
            roots
            if new_links.isEmpty()
            else _find_component_roots(links.union(new_links))
        )

    def _hopeful(self, members: DataFrame) -> DataFrame:
        """Keep members with enough shared shingles to possibly match the smallest viable member of their group."""
        doc_ids = stored(members.select("doc_id").distinct(), "open-members")
        sets = self.sets.join(doc_ids, "doc_id")
        n_shingles = sets.agg(F.sum("n_shingles")).first()[0]
        unique_counts = count_unique_shingles(
            self.texts.join(broadcast_if_small(doc_ids), "doc_id"),
            self.width,
            n_shingles,
        )

        size = col("n_shingles")
        n_shared = col("n_shingles") - zeroifnull("n_unique")
        max_match_size = floor((100 + self.percent) * n_shared / self.percent) - size
        size_bounds = (
            sets.join(unique_counts, "set_key", "left")
            .where(100 * n_shared >= self.percent * size)
            .groupBy("doc_id")
            .agg(
                F.min(size).alias("size"),
                F.max(max_match_size).alias("largest_partner"),
            )
        )
        viable = stored(members.drop("n").join(size_bounds, "doc_id"), "viable-members")
        groups = viable.groupBy("group").agg(
            count("*").alias("n"), F.min("size").alias("smallest")
        )
        candidates = join_groups(
            viable, stored(groups, "viable-groups"), ["group"], "n"
        )
        return candidates.where(col("largest_partner") >= col("smallest"))

    def _links_across_chunks(self, members: DataFrame) -> DataFrame:
        """Find links between a group's chunks, skipping only pairs within its largest component (the core).

        Outer (non-core) chunks are numbered before core chunks, and each forms a tile with every later chunk.
        """
        members = stored(
            members.select("group", "doc_id", "weight", "root"), "hopeful-members"
        )
        component_sizes = members.groupBy("group", "root").agg(
            count("*").alias("n"), F.sum("weight").alias("weight")
        )
        tile_plans = component_sizes.groupBy("group").agg(
            F.sum("n").alias("n"),
            F.max(struct("weight", "root"))["root"].alias("core"),
            self._chunks(F.max("weight")).alias("n_inner"),
            self._chunks(F.sum("weight") - F.max("weight")).alias("n_outer"),
        )
        members_with_plan = join_groups(
            members,
            stored(tile_plans.where(col("n_outer") > 0), "tile-plans"),
            ["group"],
            "n",
        )

        n_outer = col("n_outer")
        n_chunks = col("n_outer") + col("n_inner")
        in_core = col("root") == col("core")
        chunk = when(in_core, n_outer + _assign_chunk("n_inner")).otherwise(
            _assign_chunk("n_outer")
        )
        paired_chunks = array_remove(
            sequence(lit(0), when(in_core, n_outer).otherwise(n_chunks) - 1), chunk
        )
        tiles = transform(
            paired_chunks,
            lambda other: least(chunk, other) * n_chunks + greatest(chunk, other),
        )
        return self._links(members_with_plan, tiles)

    def _links(self, members: DataFrame, tiles: Column) -> DataFrame:
        """Return links (`a`, `b`) between the `root`s of similar members that share a group and one of `tiles`."""
        width, percent = self.width, self.percent

        def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _find_links_in_tiles(batches, width, percent)

        assignments = stored(
            members.select("doc_id", "root", "group", explode(tiles).alias("tile")),
            "tile-members",
        )
        tiled_texts = self.texts.join(broadcast_if_small(assignments), "doc_id")
        # Use a fixed partition count, since a tile's size in bytes is a poor estimate of its compute cost.
        partitioned = tiled_texts.repartition(
            get_shuffle_partitions(tiled_texts.sparkSession), "group", "tile"
        )
        sorted_texts = partitioned.sortWithinPartitions("group", "tile", "doc_id")
        return stored(
            sorted_texts.mapInArrow(find_links, "a bigint, b bigint"), "similar-links"
        )

    def _chunks(self, weight: Column) -> Column:
        return ceil(weight / self.chunk_shingles)


def find_spanning_links(
    sets: list[np.ndarray], percent: int
) -> Iterator[tuple[int, int]]:
    """Yield index pairs that form a spanning forest of the similarity graph over the non-empty `sets`.

    Each visited set is compared with all unvisited sets at once, so a clique takes one vectorized comparison.
    """
    sizes = np.array([len(feature_set) for feature_set in sets])
    _, features, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    shared = Ragged(features, lengths_to_offsets(sizes)).where(counts[features] > 1)
    unvisited = np.flatnonzero(100 * shared.lengths >= percent * sizes)
    # A pair's overlap cannot exceed either set's total number of shared features.
    overlap_bound = (100 + percent) * shared.lengths
    stack = []
    feature_mask = np.zeros(len(counts), bool)
    while len(unvisited):
        if not stack:
            stack, unvisited = [unvisited[0]], unvisited[1:]
        current = stack.pop()
        threshold = percent * (sizes[current] + sizes[unvisited])
        is_similar = (
            np.minimum(overlap_bound[current], overlap_bound[unvisited]) >= threshold
        )
        if is_similar.any():
            current_features = shared.values[
                shared.offsets[current] : shared.offsets[current + 1]
            ]
            candidates = shared.take(unvisited[is_similar])
            feature_mask[current_features] = True
            overlaps = np.add.reduceat(
                feature_mask[candidates.values], candidates.offsets[:-1], dtype=np.int64
            )
            feature_mask[current_features] = False
            is_similar[is_similar] = (100 + percent) * overlaps >= threshold[is_similar]
            yield from ((current, other) for other in unvisited[is_similar])
            stack.extend(unvisited[is_similar])
            unvisited = unvisited[~is_similar]


def _assign_chunk(n_chunks_col: str, draw: int = 0) -> Column:
    return pmod(xxhash64(lit(draw), "group", "doc_id"), col(n_chunks_col))


def _find_links_in_tiles(
    batches: Iterator[pa.RecordBatch], width: int, percent: int
) -> Iterator[pa.RecordBatch]:
    def iter_shingle_sets() -> Iterator[tuple[tuple[int, int], int, np.ndarray]]:
        for batch in slice_text_batches(batches):
            tile_keys = zip(batch["group"].to_pylist(), batch["tile"].to_pylist())
            yield from zip(
                tile_keys, batch["root"].to_pylist(), shingle_sets(batch["text"], width)
            )

    def to_record_batch(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.array(list(pairs), np.int64).reshape(-1, 2).T.copy()),
            names=["a", "b"],
        )

    links: set[tuple[int, int]] = set()
    for _, tile in groupby(iter_shingle_sets(), key=itemgetter(0)):
        # Deduplicate rows so that each (root, shingle set) is held in memory only once.
        roots, sets = zip(
            *{
                (root, xxhash.xxh128_digest(shingles)): (root, shingles)
                for _, root, shingles in tile
            }.values()
        )
        links.update(
            (roots[a], roots[b])
            for a, b in find_spanning_links(list(sets), percent)
            if roots[a] != roots[b]
        )
        if len(links) >= _LINKS_PER_BATCH:
            yield to_record_batch(links)
            links.clear()
    yield to_record_batch(links)


def _find_component_roots(links: DataFrame) -> DataFrame:
    labels = stored(connected_components(links), "components")
    roots = labels.groupBy("component").agg(F.min("node").alias("root"))
    return skew_join(labels, roots, ["component"], spread_by=["node"]).select(
        col("node").alias("doc_id"), "root"
    )
