"""Harmonic bin packing (Lee and Lee, 1985) of tokenized documents into training sequences.

A piece longer than 1/(k + 1) and at most 1/k of the capacity is in size class k, and any k such pieces fit in one
sequence. Each worker keeps one open sequence per class and emits it at k pieces, with no search or coordination
between workers. Standard harmonic packing can waste up to half of a sequence; two splitting rules avoid this:

- A document that would leave too much of its slot unused is split so its head exactly fills a slot of the next class.
- Pieces in the last (smallest) class are concatenated and split at sequence boundaries. At the end of the input, the
  pieces of all open sequences are handled the same way, so each partition has at most one underfilled final sequence.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    crc32,
    inline,
    monotonically_increasing_id,
    substring,
)
from pyspark.sql.pandas.types import from_arrow_schema

from barkeep.llm.arrays import slice_text_batches
from barkeep.llm.tables import select_id_and_text
from barkeep.llm.vocabularies import broadcast_encoder

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCES_SCHEMA = pa.schema(
    [("n_tokens", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(_PIECE_TYPE))]
)
_TOKENS_PER_BATCH = 1 << 20


class Piece(NamedTuple):
    """A contiguous span of token `ids` at offset `start` in a document of `doc_tokens` tokens."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        """Split after `length` tokens. The head is copied so that buffering it does not keep its batch in memory."""
        head = Piece(self.doc_id, self.start, self.doc_tokens, self.ids[:length].copy())
        return head, Piece(
            self.doc_id, self.start + len(head.ids), self.doc_tokens, self.ids[length:]
        )


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs documents into sequences of `capacity` tokens.

    A piece is not split if the unused fraction of its slot is at most `slack`. With a `slack` of 0.5 or more, only
    long documents and pieces in the last size class are split.
    """

    capacity: int = 4096
    classes: int = 16
    slack: float = 0.03

    def __post_init__(self):
        if self.capacity < 1 or self.classes < 2 or self.slack < 0:
            raise ValueError(
                "Packing needs a positive capacity, two classes or more, and no negative slack."
            )

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Yield each packed sequence as a list of pieces."""
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        concat_buffer: list[Piece] = []
        for size_class, piece in chain.from_iterable(map(self._classified, documents)):
            if size_class >= self.classes:
                yield from self._lay_end_to_end(piece, concat_buffer)
            else:
                open_sequences[size_class].append(piece)
                if len(open_sequences[size_class]) == size_class:
                    yield open_sequences.pop(size_class)
        for piece in chain.from_iterable(open_sequences.values()):
            yield from self._lay_end_to_end(piece, concat_buffer)
        if concat_buffer:
            yield concat_buffer

    def _classified(self, remainder: Piece) -> Iterator[tuple[int, Piece]]:
        while length := min(len(remainder.ids), self.capacity):
            size_class = self.capacity // length
            if size_class < self.classes and length < (1 - self.slack) * (
                self.capacity // size_class
            ):
                size_class += 1
            head, remainder = remainder.cut(self.capacity // size_class)
            yield size_class, head

    def _lay_end_to_end(
        self, remainder: Piece, sequence: list[Piece]
    ) -> Iterator[list[Piece]]:
        while len(remainder.ids):
            free_capacity = self.capacity - sum(len(piece.ids) for piece in sequence)
            head, remainder = remainder.cut(free_capacity)
            sequence.append(head)
            if len(head.ids) == free_capacity:
                yield sequence.copy()
                sequence.clear()


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    end_id: int,
    packer: HarmonicPacker = HarmonicPacker(),
    pad_id: int = 0,
) -> DataFrame:
    """Tokenize each text, append `end_id`, and pack the tokens, returning one row per sequence.

    `sequence_id` is unique but not consecutive. `ids` holds `packer.capacity` little-endian uint32 values: `n_tokens`
    token IDs padded with `pad_id`. `pieces` lists (`doc_id`, `start`, `length`, `doc_tokens`, `offset`) in order.

    Each input partition is packed independently, with no shuffle. Partitions are sorted first so that task retries
    produce the same sequences. Every token belongs to exactly one piece.

    Null or empty text encodes to just `end_id`, and long texts fill whole sequences. A null `doc_id` is preserved,
    duplicate rows are each packed, other columns are ignored, and empty input returns no rows.
    """
    get_encoder = broadcast_encoder(documents.sparkSession, tokenizer_path)

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in slice_text_batches(batches):
            for doc_id, ids in zip(
                batch["doc_id"].to_pylist(), get_encoder().encode(batch["text"], end_id)
            ):
                yield Piece(doc_id, 0, len(ids), ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = (
            _build_sequence_row(pieces, packer.capacity, pad_id)
            for pieces in packer.pack(tokenize(batches))
        )
        while rows := list(islice(sequences, _TOKENS_PER_BATCH // packer.capacity + 1)):
            yield pa.RecordBatch.from_pylist(rows, _SEQUENCES_SCHEMA)

    sorted_texts = select_id_and_text(documents).sortWithinPartitions("doc_id", "text")
    sequences = sorted_texts.mapInArrow(
        pack_partition, from_arrow_schema(_SEQUENCES_SCHEMA)
    )
    return sequences.select(monotonically_increasing_id().alias("sequence_id"), "*")


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode packed `sequences` into one row per piece, with its slice of `ids` and the slice's CRC32 checksum."""
    pieces = sequences.select("sequence_id", "ids", inline("pieces"))
    piece_ids = substring(
        "ids", (4 * col("offset") + 1).cast("int"), (4 * col("length")).cast("int")
    )
    return pieces.withColumn("ids", piece_ids).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def _build_sequence_row(pieces: list[Piece], capacity: int, pad_id: int) -> dict:
    *offsets, n_tokens = accumulate((len(piece.ids) for piece in pieces), initial=0)
    ids = np.full(capacity, pad_id, "<u4")
    np.concatenate([piece.ids for piece in pieces], out=ids[:n_tokens])
    spans = [
        (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        for piece, offset in zip(pieces, offsets)
    ]
    return {"n_tokens": n_tokens, "ids": ids.tobytes(), "pieces": spans}
