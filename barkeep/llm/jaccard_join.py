"""An exact self-join on the Jaccard similarity of word shingles, returned as connected components.

1. Documents with identical shingle sets are collapsed to a single representative.
2. PartEnum signatures assign the representatives to candidate groups, so that every similar pair shares a group.
3. Candidates in each group are verified exactly, and the resulting edges define the connected components.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, xxhash64

from barkeep.llm.arrays import slice_text_batches
from barkeep.llm.candidate_groups import candidate_groups, compute_set_keys
from barkeep.llm.frames import broadcast_if_small, join_groups, stored
from barkeep.llm.partenum import PartEnum
from barkeep.llm.tables import select_id_and_text
from barkeep.llm.verification import CHUNK_SHINGLES, CandidateVerifier
from barkeep.llm.words import shingle_sets

_PROFILES_SCHEMA = "doc_id bigint, n_shingles bigint, set_digest binary, set_key bigint, least_shared array<bigint>"


def find_similar_components(
    documents: DataFrame,
    width: int = 5,
    percent: int = 80,
    chunk_shingles: int = CHUNK_SHINGLES,
) -> DataFrame:
    """Return `doc_id`, `n_shingles` and `component_id` (the minimum doc_id in the component) for each input row.

    A document's shingles are its distinct n-grams of `width` words, or a single shingle if it has fewer words. Two
    documents share an edge if 100 * intersection >= `percent` * union. Shingles are compared by 64-bit hash; this
    is the only approximation.

    Text that is null or has no words yields an empty set and no edges. Long texts are not truncated. Rows that share
    a `doc_id` are treated as one document, which can match on any of its texts. A row with a null `doc_id` has no
    edges and a null `component_id`. Other columns are ignored, and empty input returns no rows.
    """
    scheme = PartEnum(percent)

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_profiles(batch, scheme, width)
            for batch in slice_text_batches(batches)
        )

    profiles = stored(
        select_id_and_text(documents).mapInArrow(profile_batches, _PROFILES_SCHEMA),
        "shingle-profiles",
    )
    distinct_sets = profiles.dropna(subset=["set_digest"]).groupBy(
        "set_digest", "set_key", "n_shingles", "least_shared"
    )
    distinct_sets = stored(
        distinct_sets.agg(F.min("doc_id").alias("doc_id"), count("*").alias("n")),
        "equal-sets",
    )
    n_shingles = profiles.agg(F.sum("n_shingles")).first()[0] or 0

    texts = select_id_and_text(documents).dropna(subset=["doc_id"])
    candidates = candidate_groups(
        texts, distinct_sets.drop("n"), scheme, width, n_shingles
    )
    verifier = CandidateVerifier(texts, distinct_sets, width, percent, chunk_shingles)
    roots = verifier.components(
        stored(candidates, "candidate-groups"),
        _link_duplicate_ids(profiles, distinct_sets),
    )

    root = coalesce("root", "doc_id")
    set_roots = distinct_sets.join(roots, "doc_id", "left").where(
        (col("n") > 1) | (root != col("doc_id"))
    )
    set_roots = stored(
        set_roots.select("set_digest", "n", root.alias("root")), "rooted-sets"
    )
    labelled = join_groups(profiles, set_roots, ["set_digest"], "n", how="left")
    return labelled.select("doc_id", "n_shingles", root.alias("component_id"))


def drop_near_duplicates(
    documents: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Drop near-duplicates, keeping the rows with the minimum `doc_id` in each `find_similar_components` component.

    Rows with a null `doc_id` are also kept, and all columns are preserved.
    """
    duplicates = find_similar_components(documents, width, percent).where(
        col("doc_id") != col("component_id")
    )
    duplicate_ids = broadcast_if_small(
        stored(duplicates.select("doc_id"), "near-copies")
    )
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _build_profiles(
    batch: pa.RecordBatch, scheme: PartEnum, width: int
) -> pa.RecordBatch:
    sets = shingle_sets(batch["text"], width)
    row_indices, bands = scheme.bands(sets.lengths)
    min_overlap = np.full((len(sets), 2), np.iinfo(np.int64).max)
    min_overlap[row_indices, bands % 2] = scheme.least_shared(
        sets.lengths[row_indices], bands
    )
    can_match = (sets.lengths > 0) & batch["doc_id"].is_valid().to_numpy(
        zero_copy_only=False
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": sets.lengths,
            "set_digest": pa.array(
                [xxhash.xxh128_digest(shingles) for shingles in sets],
                pa.binary(),
                mask=~can_match,
            ),
            "set_key": compute_set_keys(sets),
            "least_shared": pa.array(min_overlap.tolist(), pa.list_(pa.int64())),
        }
    )


def _link_duplicate_ids(profiles: DataFrame, distinct_sets: DataFrame) -> DataFrame:
    """Return edges from each doc_id with multiple distinct shingle sets to the representatives of those sets."""
    doc_sets = profiles.dropna(subset=["set_digest"]).select("doc_id", "set_digest")
    set_hash = xxhash64("set_digest")
    multi_set_ids = (
        doc_sets.groupBy("doc_id")
        .agg((F.min(set_hash) != F.max(set_hash)).alias("is_mixed"))
        .where("is_mixed")
    )
    if multi_set_ids.isEmpty():
        return doc_sets.select("doc_id", "doc_id").toDF("a", "b").limit(0)
    sets_to_link = (
        doc_sets.distinct()
        .join(multi_set_ids, "doc_id", "left_semi")
        .withColumnRenamed("doc_id", "a")
    )
    return sets_to_link.join(
        distinct_sets.select("set_digest", col("doc_id").alias("b")), "set_digest"
    ).select("a", "b")
