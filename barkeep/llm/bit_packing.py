"""Fixed-width bit packing of unsigned integers, least significant bit first. Eight values occupy `bit_width` bytes."""

from collections.abc import Iterator

import numpy as np


def min_bit_width(n_values: int) -> int:
    """Return the minimum bit width needed to represent `n_values` distinct values."""
    return max(1, (n_values - 1).bit_length())


def pack_bits(values: np.ndarray, bit_width: int) -> bytes:
    """Pack `values` into bytes, zero-padding to a multiple of eight values. Each must be less than 2 ** bit_width."""
    if len(values) and int(values.max()) >> bit_width:
        raise ValueError(f"{values.max()} does not fit in {bit_width} bits.")
    unpacked = (
        np.pad(values.astype(np.uint32), (0, -len(values) % 8)).reshape(-1, 8).T.copy()
    )
    packed = np.zeros((bit_width, unpacked.shape[1]), np.uint8)
    for value_index, byte_index, shift in _value_byte_overlaps(bit_width):
        packed[byte_index] |= _shift_bits(unpacked[value_index], shift).astype(np.uint8)
    return packed.T.tobytes()


def unpack_bits(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack the output of `pack_bits` into uint32 values, including the padding."""
    byte_columns = np.frombuffer(packed, np.uint8).reshape(-1, bit_width).T.copy()
    unpacked = np.zeros((8, byte_columns.shape[1]), np.uint32)
    for value_index, byte_index, shift in _value_byte_overlaps(bit_width):
        unpacked[value_index] |= _shift_bits(
            byte_columns[byte_index].astype(np.uint32), -shift
        )
    unpacked &= np.uint32((1 << bit_width) - 1)
    return unpacked.T.ravel()


def _value_byte_overlaps(bit_width: int) -> Iterator[tuple[int, int, int]]:
    """Yield (value index, byte index, value's bit offset from that byte) for each overlap in an eight-value group."""
    if not 1 <= bit_width <= 32:
        raise ValueError("A value takes 1 to 32 bits.")
    for value_index in range(8):
        first_bit = value_index * bit_width
        for byte_index in range(first_bit // 8, (first_bit + bit_width - 1) // 8 + 1):
            yield value_index, byte_index, first_bit - 8 * byte_index


def _shift_bits(values: np.ndarray, shift: int) -> np.ndarray:
    return values << np.uint32(shift) if shift >= 0 else values >> np.uint32(-shift)
