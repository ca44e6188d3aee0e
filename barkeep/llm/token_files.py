"""Store a tokenized corpus as binary shards, with token ids packed at the minimum bit width for the vocabulary.

Shard layout (little-endian):

    blocks         BLOCK_TOKENS bit-packed token ids each; the last block may be shorter
    block offsets  int64, the starting byte offset of each block, plus the end of the last
    doc_ids        int64, ascending
    token offsets  int64, the starting token offset of each document, plus the end of the last
    footer         see FOOTER_FORMAT

The `manifest` Parquet table in the same directory lists the shards. Each task attempt writes a uniquely named file,
and Spark commits only one attempt's manifest row, so orphaned files from a lost executor are never read.
"""

import struct
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barkeep.llm.arrays import Ragged, lengths_to_offsets, slice_text_batches
from barkeep.llm.bit_packing import min_bit_width, pack_bits, unpack_bits
from barkeep.llm.tables import select_id_and_text
from barkeep.llm.vocabularies import read_vocabulary, broadcast_encoder
from barkeep.storage import folders

BLOCK_TOKENS = 1 << 16
MAGIC = b"BKTOKEN1"
# Bits per token id, tokens per block, block count, document count, MAGIC.
FOOTER_FORMAT = "<4q8s"
FOOTER_BYTES = struct.calcsize(FOOTER_FORMAT)
MANIFEST_SCHEMA = "file string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint"

_TOKENS_PER_BATCH = 1 << 20


def write_token_files(
    documents: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    end_id: int,
    n_shards: int | None = None,
) -> None:
    """Tokenize each text, append `end_id`, and write the token ids to `output_dir` in ascending `doc_id` order.

    Texts are range-partitioned before encoding, since they are smaller than their token ids. Each partition becomes
    a shard; Spark picks the partition count unless `n_shards` is set. Fails if `output_dir` already has a manifest.

    Null or empty text encodes to just `end_id`, and long text spans multiple blocks. Rows with a null `doc_id` cannot
    be ordered and are dropped. Rows with the same `doc_id` are all written, ordered by text. Other columns are
    ignored. Empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    bits = min_bit_width(max(read_vocabulary(tokenizer_path).size, end_id + 1))
    get_encoder = broadcast_encoder(spark, tokenizer_path)
    folders.make_folder(spark, output_dir)
    uri = folders.qualify_uri(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = slice_text_batches(batches)
        encoded_batches = (
            (
                batch["doc_id"].to_numpy().copy(),
                get_encoder().encode(batch["text"], end_id),
            )
            for batch in slices
        )
        if (first_batch := next(encoded_batches, None)) is not None:
            file_name = f"shard-{first_batch[0][0]}-{uuid.uuid4().hex[:12]}.bin"
            file_system, path = FileSystem.from_uri(f"{uri}/{file_name}")
            with file_system.open_output_stream(path) as file:
                shard_stats = write_shard(
                    file, chain([first_batch], encoded_batches), bits
                )
            yield pa.RecordBatch.from_pylist([{"file": file_name, **shard_stats}])

    texts = select_id_and_text(documents).where(col("doc_id").isNotNull())
    partitioned = (
        texts.repartitionByRange(n_shards, "doc_id")
        if n_shards
        else texts.repartitionByRange("doc_id")
    )
    partitioned.sortWithinPartitions("doc_id", "text").mapInArrow(
        write_partition, MANIFEST_SCHEMA
    ).write.parquet(f"{output_dir}/manifest")


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read token shards into one row per document: `doc_id`, `start` (global token offset), `n_tokens` and `ids`.

    `ids` holds little-endian uint32 values; decode it with `np.frombuffer(ids, "<u4")`. If `doc_ids` is given as an
    inclusive (min, max) range, only the shards and blocks that overlap that range are read.
    """
    min_doc_id, max_doc_id = doc_ids or (-(2**63), 2**63 - 1)
    uri = folders.qualify_uri(spark, input_dir)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            file_system, path = FileSystem.from_uri(f"{uri}/{entry['file']}")
            with file_system.open_input_file(path) as file:
                yield from _read_document_batches(
                    TokenShard(file), entry["start"], min_doc_id, max_doc_id
                )

    # The unpartitioned window is safe because the manifest has at most one row per write task.
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    shard_start = F.sum("n_tokens").over(Window.orderBy("first_doc_id")) - col(
        "n_tokens"
    )
    overlaps_range = (col("last_doc_id") >= min_doc_id) & (
        col("first_doc_id") <= max_doc_id
    )
    shards = (
        manifest.withColumn("start", shard_start)
        .where(overlaps_range)
        .repartition(max(1, manifest.where(overlaps_range).count()))
    )
    return shards.mapInArrow(
        read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def write_shard(
    file: pa.NativeFile, encoded_batches: Iterable[tuple[np.ndarray, Ragged]], bits: int
) -> dict[str, int]:
    """Write (doc_ids, token ids) batches as a shard and return its manifest stats. Requires at least one document."""
    doc_ids = []
    lengths = []
    block_sizes = []
    pending = np.empty(0, np.uint32)
    for batch_doc_ids, token_ids in encoded_batches:
        doc_ids.append(batch_doc_ids)
        lengths.append(token_ids.lengths)
        pending = np.concatenate([pending, token_ids.values])
        while len(pending) > BLOCK_TOKENS:
            block_sizes.append(file.write(pack_bits(pending[:BLOCK_TOKENS], bits)))
            pending = pending[BLOCK_TOKENS:]
    block_sizes.append(file.write(pack_bits(pending, bits)))

    all_doc_ids = np.concatenate(doc_ids)
    token_offsets = lengths_to_offsets(np.concatenate(lengths))
    file.write(
        np.concatenate(
            [lengths_to_offsets(np.array(block_sizes)), all_doc_ids, token_offsets]
        )
        .astype("<i8")
        .tobytes()
    )
    file.write(
        struct.pack(
            FOOTER_FORMAT, bits, BLOCK_TOKENS, len(block_sizes), len(all_doc_ids), MAGIC
        )
    )
    return {
        "first_doc_id": int(all_doc_ids[0]),
        "last_doc_id": int(all_doc_ids[-1]),
        "n_documents": len(all_doc_ids),
        "n_tokens": int(token_offsets[-1]),
    }


class TokenShard:
    """Random-access reader for an open shard file, suitable for a training data loader."""

    def __init__(self, file: pa.NativeFile):
        footer_offset = file.size() - FOOTER_BYTES
        if footer_offset < 0 or not (
            footer := file.read_at(FOOTER_BYTES, footer_offset)
        ).endswith(MAGIC):
            raise ValueError("The file is not a complete token shard.")
        self.bits, self._block_tokens, n_blocks, n_documents, _ = struct.unpack(
            FOOTER_FORMAT, footer
        )
        index_size = 8 * (n_blocks + 2 * n_documents + 2)
        index = np.frombuffer(
            file.read_at(index_size, footer_offset - index_size), "<i8"
        )
        self._block_offsets, self.doc_ids, self.token_offsets = np.split(
            index, [n_blocks + 1, -n_documents - 1]
        )
        self._file = file

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the token ids in [`start`, `end`), fetching the blocks that contain them in a single read."""
        if not 0 <= start <= end <= self.token_offsets[-1]:
            raise IndexError(f"The shard has {self.token_offsets[-1]} ids.")
        first_block, offset_in_block = divmod(start, self._block_tokens)
        start_byte, end_byte = self._block_offsets[
            [first_block, -(-end // self._block_tokens)]
        ].tolist()
        packed = self._file.read_at(end_byte - start_byte, start_byte)
        return unpack_bits(packed, self.bits)[
            offset_in_block : offset_in_block + end - start
        ]

    def document(self, doc_id: int) -> np.ndarray:
        doc_idx = np.searchsorted(self.doc_ids, doc_id)
        if doc_id not in self.doc_ids[doc_idx : doc_idx + 1]:
            raise KeyError(doc_id)
        return self.tokens(*self.token_offsets[doc_idx : doc_idx + 2])


def _read_document_batches(
    shard: TokenShard, shard_start: int, min_doc_id: int, max_doc_id: int
) -> Iterator[pa.RecordBatch]:
    batch_start = np.searchsorted(shard.doc_ids, min_doc_id)
    stop = np.searchsorted(shard.doc_ids, max_doc_id, "right")
    while batch_start < stop:
        batch_end = min(
            stop,
            np.searchsorted(
                shard.token_offsets,
                shard.token_offsets[batch_start] + _TOKENS_PER_BATCH,
            ),
        )
        offsets = shard.token_offsets[batch_start : batch_end + 1]
        token_ids = Ragged(
            shard.tokens(offsets[0], offsets[-1]).astype("<u4", copy=False),
            offsets - offsets[0],
        )
        yield pa.record_batch(
            {
                "doc_id": shard.doc_ids[batch_start:batch_end],
                "start": shard_start + offsets[:-1],
                "n_tokens": token_ids.lengths,
                "ids": pa.array(
                    [doc_tokens.tobytes() for doc_tokens in token_ids], pa.binary()
                ),
            }
        )
        batch_start = batch_end
