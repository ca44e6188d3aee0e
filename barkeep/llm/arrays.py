"""NumPy views of Arrow batches and array utilities shared by the operators."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class Ragged:
    """A ragged array of variable-length lists, where list i is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        bounds = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(bounds, bounds[1:]))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The parent list index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        starts = self.offsets[indices]
        lengths = self.offsets[1:][indices] - starts
        return Ragged(self.values[ranges(starts, lengths)], lengths_to_offsets(lengths))

    def sums(self) -> np.ndarray:
        """Return the int64 sum of each list of integers or booleans."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def where(self, mask: np.ndarray) -> "Ragged":
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.offsets])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the cumulative sum of `lengths` with a leading zero."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Return a collision-free 64-bit hash of each integer, using the SplitMix64 constants."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(factor)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return two 64-bit hashes per non-empty byte range: one of its eight-byte prefix and one of the full range."""
    word_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )

    def hash_chunks(offsets: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        return splitmix64(
            word_view[offsets] << (8 * np.maximum(8 - bytes_left, 0)).view(np.uint64)
        )

    prefix_hashes = hash_chunks(starts, lengths)
    hashes = prefix_hashes + lengths.view(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    n_extra_chunks = (lengths[long_indices] - 1) // 8
    range_indices = np.repeat(long_indices, n_extra_chunks)
    chunk_offsets = 8 * ranges(1, n_extra_chunks)
    chunk_hashes = hash_chunks(
        starts[range_indices] + chunk_offsets, lengths[range_indices] - chunk_offsets
    )
    np.add.at(
        hashes, range_indices, splitmix64(chunk_hashes + chunk_offsets.view(np.uint64))
    )
    return prefix_hashes, splitmix64(hashes)


def utf8_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy view of the UTF-8 bytes of `texts`, which must not contain nulls."""
    binary = texts.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    return Ragged(
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
    )


def utf8_strings(texts: Ragged) -> pa.Array:
    """Convert UTF-8 bytes to an Arrow string array. Inverse of `utf8_bytes`."""
    buffers = [None, pa.py_buffer(texts.offsets), pa.py_buffer(texts.values)]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)


def reuse_freed_memory() -> None:
    """Make the allocator reuse freed arrays instead of returning them to the OS, avoiding repeated page faults.

    The C allocator retains free memory up to twice the size of the largest block freed so far.
    """
    np.empty(20 << 20, np.uint8)


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most `max_bytes` of `text` plus one row, to bound per-task memory usage."""
    reuse_freed_memory()
    for batch in batches:
        byte_offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())[
            :-1
        ]
        starts = np.unique(byte_offsets // max_bytes, return_index=True)[1].tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)
