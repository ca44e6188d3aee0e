"""Build small candidate groups from PartEnum signatures so that every similar pair of documents shares a group.

Each signature is represented by its frequency and its `group`, the minimum doc_id that contains it. Prefix filtering
is applied per document: if it must share at least k signatures with any match, its k - 1 most frequent signatures are
dropped. Both documents of a similar pair therefore retain their rarest shared signature and are assigned to its group.
Candidate pairs are never materialized here.

There are nearly as many signatures as words, so they are shuffled as arrays, one per hash bucket, and identified by
32 bits within a bucket. A hash collision can only make a group larger.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, desc, get

from barkeep.llm.arrays import (
    Ragged,
    lengths_to_offsets,
    splitmix64,
    slice_text_batches,
)
from barkeep.llm.partenum import PartEnum
from barkeep.llm.words import shingle_sets
from barkeep.operators.skew import get_rows_per_task, get_shuffle_partitions

# Target bucket size. Each bucket is aggregated in memory, so the number of buckets scales with the corpus.
SIGNATURES_PER_BUCKET = 1_000_000
MIN_BUCKETS = 128
MAX_HOT_SIGNATURES = 1_000_000

# Hot signatures are detected on a random sample of documents, sized so that each appears about this many times.
_HOT_SIGNATURE_SAMPLE_HITS = 32
_POSTING_SLICE_BYTES = 2 << 20
_POSTINGS_SCHEMA = "bucket int, hashes binary, owners binary"
_SHARED_SIGNATURES_SCHEMA = (
    "doc_id bigint, parity int, frequency bigint, group bigint, n bigint"
)


def candidate_groups(
    texts: DataFrame,
    thresholds: DataFrame,
    scheme: PartEnum,
    width: int,
    n_shingles: int,
) -> DataFrame:
    """Return candidate group memberships (`group`, `doc_id`, `n_shingles`) for the documents in `thresholds`.

    The `n_shingles` argument is the total shingle count of `texts`. `thresholds` has the columns `doc_id`,
    `n_shingles` and `least_shared`. A document belongs to one band or two adjacent bands, so parity identifies the
    band, and `least_shared` holds the scheme's minimum signature overlap for the even and the odd band.
    """
    spark = texts.sparkSession
    n_buckets = 2 * (
        max(
            n_shingles // SIGNATURES_PER_BUCKET,
            get_shuffle_partitions(spark),
            MIN_BUCKETS,
        )
        // 2
    )
    hot_signatures = spark.sparkContext.broadcast(
        _find_hot_signatures(texts, scheme, width, n_buckets)
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _POSTING_SLICE_BYTES):
            keys, doc_ids = _compute_signature_keys(batch, scheme, width, n_buckets)
            yield _pack_postings(
                _salt_hot_keys(keys, doc_ids, n_buckets, hot_signatures.value["key"]),
                doc_ids,
            )

    def aggregate_bucket(postings: pa.Table) -> pa.Table:
        return _count_shared_signatures(postings, n_buckets, hot_signatures.value)

    # Buckets are evenly sized, so assign them round-robin; hash partitioning would overload some tasks.
    postings = texts.mapInArrow(emit_postings, _POSTINGS_SCHEMA).repartitionById(
        get_shuffle_partitions(spark), "bucket"
    )
    shared_signatures = postings.groupBy("bucket").applyInArrow(
        aggregate_bucket, _SHARED_SIGNATURES_SCHEMA
    )
    frequency_window = Window.partitionBy("doc_id", "parity").orderBy(
        desc("frequency"), desc("group")
    )
    return (
        shared_signatures.groupBy("doc_id", "parity", "frequency", "group")
        .agg(F.sum("n").alias("n"))
        .join(thresholds, "doc_id")
        .withColumn("so_far", F.sum("n").over(frequency_window))
        .where(col("so_far") >= get("least_shared", "parity"))
        .groupBy("group", "doc_id")
        .agg(F.max("n_shingles").alias("n_shingles"))
    )


def count_unique_shingles(texts: DataFrame, width: int, n_shingles: int) -> DataFrame:
    """Return (`set_key`, `n_unique`), a lower bound on the number of shingles in each set that no other text has.

    Sets with a count of zero are omitted. Each batch of texts emits a shingle once: with its set's key if only one
    set in the batch contains it, and with 0 otherwise.
    """
    n_buckets = n_shingles // SIGNATURES_PER_BUCKET + 1

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _POSTING_SLICE_BYTES):
            sets = shingle_sets(batch["text"], width)
            keys, first_indices, counts = np.unique(
                _keys(sets.values, n_buckets), return_index=True, return_counts=True
            )
            yield _pack_postings(
                keys,
                np.where(
                    counts == 1, compute_set_keys(sets)[sets.owners[first_indices]], 0
                ),
            )

    def aggregate_bucket(postings: pa.Table) -> pa.Table:
        shingles, owners = _unpack_postings(postings)
        _, first_indices, counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        set_keys = owners[first_indices[counts == 1]]
        return pa.table(
            list(np.unique(set_keys[set_keys != 0], return_counts=True)),
            names=["set_key", "n"],
        )

    bucket_counts = (
        texts.mapInArrow(emit_postings, _POSTINGS_SCHEMA)
        .groupBy("bucket")
        .applyInArrow(aggregate_bucket, "set_key bigint, n bigint")
    )
    return bucket_counts.groupBy("set_key").agg(F.sum("n").alias("n_unique"))


def compute_set_keys(sets: Ragged) -> np.ndarray:
    """Return a 64-bit fingerprint for each set of hashes."""
    return Ragged(sets.values.view(np.int64), sets.offsets).sums()


def _keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return a key per hash: a bucket ID below `n_buckets` in the high bits, followed by the hash's low 32 bits."""
    buckets = (hashes >> np.uint64(32)).view(np.int64) * n_buckets >> 32
    return buckets << 32 | hashes.view(np.int64) & 0xFFFFFFFF


def _compute_signature_keys(
    batch: pa.RecordBatch, scheme: PartEnum, width: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the key and doc_id of each signature. A signature's bucket has the same parity as its band."""
    sets = shingle_sets(batch["text"], width)
    row_indices, bands = scheme.bands(sets.lengths)
    signatures = scheme.signatures(sets.take(row_indices), bands)
    keys = _keys(signatures.values, n_buckets) & ~(1 << 32) | np.repeat(
        bands % 2 << 32, signatures.lengths
    )
    return keys, np.repeat(batch["doc_id"].to_numpy()[row_indices], signatures.lengths)


def _find_hot_signatures(
    texts: DataFrame, scheme: PartEnum, width: int, n_buckets: int
) -> dict[str, np.ndarray]:
    """Return `key`, `frequency` and `group` for up to MAX_HOT_SIGNATURES signatures that would skew a bucket.

    `frequency` and `group` are estimates. This does not affect correctness, since all documents use the same values.
    """

    def emit_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            yield pa.record_batch(
                list(_compute_signature_keys(batch, scheme, width, n_buckets)),
                names=["key", "doc_id"],
            )

    hot_threshold = get_rows_per_task(texts.sparkSession)
    sample_fraction = min(1.0, _HOT_SIGNATURE_SAMPLE_HITS / hot_threshold)
    hot_signatures = (
        texts.sample(sample_fraction, seed=0)
        .mapInArrow(emit_keys, "key bigint, doc_id bigint")
        .groupBy("key")
        .agg(
            ceil(count("*") / sample_fraction).alias("frequency"),
            F.min("doc_id").alias("group"),
        )
        .where(col("frequency") > hot_threshold)
        .orderBy(desc("frequency"), "key")
        .limit(MAX_HOT_SIGNATURES)
    )
    table = hot_signatures.toArrow().sort_by("key")
    return {name: table[name].to_numpy() for name in table.column_names}


def _salt_hot_keys(
    keys: np.ndarray, doc_ids: np.ndarray, n_buckets: int, hot_keys: np.ndarray
) -> np.ndarray:
    """Replace each hot key with a salted key: an extra bucket derived from doc_id, plus its index in `hot_keys`."""
    if not len(hot_keys):
        return keys
    hot_indices = np.searchsorted(hot_keys, keys)
    salt = (splitmix64(doc_ids) % np.uint64(n_buckets // 2)).view(np.int64)
    salted_keys = (n_buckets + 2 * salt + (keys >> 32) % 2) << 32 | hot_indices
    return np.where(hot_keys.take(hot_indices, mode="clip") == keys, salted_keys, keys)


def _pack_postings(keys: np.ndarray, owners: np.ndarray) -> pa.RecordBatch:
    """Pack postings into one row per bucket, serializing the keys' low 32 bits and their owners as binary."""
    buckets = (keys >> 32).astype(np.min_scalar_type(keys.max(initial=0) >> 32))
    order = np.argsort(buckets, kind="stable")
    bucket_sizes = np.bincount(buckets)
    nonempty_buckets = np.flatnonzero(bucket_sizes)

    def pack_by_bucket(values: np.ndarray) -> pa.Array:
        offsets = (
            lengths_to_offsets(bucket_sizes[nonempty_buckets]) * values.itemsize
        ).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values[order])]
        return pa.Array.from_buffers(pa.binary(), len(nonempty_buckets), buffers)

    columns = [
        nonempty_buckets.astype(np.int32),
        pack_by_bucket(keys.astype(np.uint32)),
        pack_by_bucket(owners),
    ]
    return pa.record_batch(columns, names=["bucket", "hashes", "owners"])


def _unpack_postings(postings: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    hashes, owners = (
        b"".join(postings[name].to_pylist()) for name in ("hashes", "owners")
    )
    return np.frombuffer(hashes, np.uint32), np.frombuffer(owners, np.int64)


def _count_shared_signatures(
    postings: pa.Table, n_buckets: int, hot_signatures: dict[str, np.ndarray]
) -> pa.Table:
    """Count one bucket's shared signatures (frequency above 1) as `n`, by document, frequency and group."""
    bucket = postings["bucket"][0].as_py()
    signatures, doc_ids = _unpack_postings(postings)
    if bucket >= n_buckets:
        frequency = hot_signatures["frequency"][signatures]
        group = hot_signatures["group"][signatures]
    else:
        order = np.argsort(signatures)
        signatures = signatures[order]
        doc_ids = doc_ids[order]
        run_starts = np.flatnonzero(np.append(True, signatures[1:] != signatures[:-1]))
        counts = np.diff(run_starts, append=len(signatures))
        frequency = np.repeat(counts, counts)
        group = np.repeat(np.minimum.reduceat(doc_ids, run_starts), counts)
    shared = pa.table(
        {"doc_id": doc_ids, "frequency": frequency, "group": group}
    ).filter(frequency > 1)
    shared_counts = shared.group_by(shared.column_names, use_threads=False).aggregate(
        [([], "count_all")]
    )
    parity = pa.array(np.full(shared_counts.num_rows, bucket % 2, np.int32))
    return shared_counts.rename_columns({"count_all": "n"}).add_column(
        1, "parity", parity
    )
