"""Vectorized word tokenization and shingling, with words and shingles represented as 64-bit hashes.

Words are delimited by ASCII whitespace (space and U+0009 to U+000D). Only A to Z are lowercased.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barkeep.llm.arrays import (
    Ragged,
    hash_byte_ranges,
    lengths_to_offsets,
    ranges,
    splitmix64,
    utf8_bytes,
)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into words. Word i is `texts.values[starts[i]:ends[i]]`; `hashes` holds each text's word hashes."""

    texts: Ragged
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged


def split_words(texts: pa.Array) -> TokenizedTexts:
    lowered = utf8_bytes(pc.ascii_lower(texts))
    data = lowered.values
    in_word = np.zeros(len(data) + 2, bool)
    in_word[1:-1] = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    is_boundary = ~(in_word[:-1] & in_word[1:])
    is_boundary[lowered.offsets] = True
    starts = np.flatnonzero(is_boundary & in_word[1:])
    ends = np.flatnonzero(is_boundary & in_word[:-1])
    _, hashes = hash_byte_ranges(data, starts, ends - starts)
    return TokenizedTexts(
        lowered, starts, ends, Ragged(hashes, np.searchsorted(starts, lowered.offsets))
    )


def shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return each text's distinct `width`-word shingles as sorted hashes.

    A text with fewer than `width` words has one shingle, and a text with no words has none.
    """
    word_hashes = split_words(texts).hashes
    # Zero-pad each text so that a short text's only shingle does not include words from the next text.
    starts = lengths_to_offsets(word_hashes.lengths + width)
    padded = np.zeros(starts[-1] + width, np.uint64)
    padded[ranges(starts[:-1], word_hashes.lengths)] = word_hashes.values
    rolling_hash = padded[:-width].copy()
    for shift in range(1, width):
        rolling_hash *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hash += padded[shift : shift - width]

    counts = np.maximum(word_hashes.lengths - width + 1, word_hashes.lengths > 0)
    shingles = Ragged(
        splitmix64(rolling_hash[ranges(starts[:-1], counts)]),
        lengths_to_offsets(counts),
    )
    for text_shingles in shingles:
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles.values) + 1, bool)
    is_first_occurrence[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_first_occurrence[shingles.offsets] = True
    return shingles.where(is_first_occurrence[:-1])
