"""Caching wrappers for public tokenizers that encode each distinct pre-token once rather than at every occurrence.

A pre-token is a span of text whose boundaries no token can cross, so a text's token ids are the concatenated ids of
its pre-tokens. Pre-tokens repeat so often that only a small fraction of them reach the tokenizer library.
"""

import json
import os
import string
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark.sql import SparkSession

from barkeep.llm.arrays import (
    Ragged,
    hash_byte_ranges,
    lengths_to_offsets,
    utf8_bytes,
    utf8_strings,
)

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# Per-worker cache limits on pre-tokens and their token ids (about 100 MB). Exceeding either clears the cache.
MAX_REMEMBERED = 2_000_000
MAX_REMEMBERED_IDS = 12_000_000

_PRE_TOKENS_PER_STEP = 1 << 16
_PRE_TOKENS_PER_CALL = 128

# Normalizer and pre-tokenizer pipelines, as written in a tokenizer's JSON file, that guarantee a token boundary
# before whitespace and between a letter and a punctuation mark.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PIPELINES = (
    [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}],
    [
        {"type": "NFC"},
        {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
        {"type": "Lowercase"},
        {
            "type": "Split",
            "pattern": {"Regex": _WORD_PATTERN},
            "behavior": "Removed",
            "invert": True,
        },
        {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
    ],
)

# The character that represents a space in a byte-level vocabulary.
_BYTE_LEVEL_SPACE = "Ġ"

# A SentencePiece model message whose normalizer has no character map, adds no leading space and trims no
# whitespace. Concatenated protobuf messages are merged, so appending this to a model disables normalization.
_NORMALIZER_OFF = b"\x1a\x06\x12\x00\x18\x00\x20\x00"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get(TOKENIZER_DIR_VARIABLE)
    if not folder:
        raise ValueError(
            f"Set {TOKENIZER_DIR_VARIABLE} to the folder that holds {name}."
        )
    return str(Path(folder) / name)


class JsonVocabulary:
    """A `tokenizers` `.json` vocabulary. Texts are split only if its pipeline is known to respect word boundaries."""

    def __init__(self, content: bytes):
        self._library = tokenizers.Tokenizer.from_buffer(content)
        self._library.no_padding()
        self._library.no_truncation()
        vocab = self._library.get_vocab()
        self.size = max(vocab.values()) + 1
        self._word_end = getattr(self._library.model, "end_of_word_suffix", None) or ""
        self._marks_edge = np.zeros(self.size, bool)
        for token, token_id in vocab.items():
            self._marks_edge[token_id] = (
                token.endswith(self._word_end)
                if self._word_end
                else token.startswith(_BYTE_LEVEL_SPACE)
            )
        self._may_cut, self._is_cut = np.zeros((256, 256), bool), self._is_wordwise(
            json.loads(content)
        )
        if self._is_cut:
            self._may_cut[0x21:, list(string.whitespace.encode())] = True
            self._may_cut[
                np.ix_(list(string.ascii_letters.encode()), list(b".,;:!?"))
            ] = True
            for added_token in self._library.get_added_tokens_decoder().values():
                _forbid_splits_in_token(added_token.content, self._may_cut)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts and the offset of each text's first pre-token."""
        text_bytes = utf8_bytes(texts)
        splits = _find_split_positions(text_bytes.values, self._may_cut)
        # Non-ASCII whitespace is two bytes starting with C2, or three starting with E1 to E3. Do not split runs of it.
        two_back = text_bytes.values.take(splits - 2, mode="clip")
        three_back = text_bytes.values.take(splits - 3, mode="clip")
        return _split_texts(
            text_bytes,
            splits[(two_back != 0xC2) & ((three_back < 0xE1) | (three_back > 0xE3))],
        )

    def encode(self, pre_tokens: pa.Array) -> Ragged:
        """Return each pre-token's token ids. Plain words are concatenated first, which halves the tokenizer's work."""
        is_plain = (
            pc.match_substring_regex(pre_tokens, r"^ \pL+$").to_numpy(
                zero_copy_only=False
            )
            & self._is_cut
        )
        plain_words = pre_tokens.filter(is_plain).to_pylist()
        others = pre_tokens.filter(~is_plain).to_pylist()
        ids = _to_ragged(
            self._encode_each(["".join(batch)])[0]
            for batch in _batch_pre_tokens(plain_words)
        ).values
        # Each word has one boundary token. Extra ones mean the tokenizer split a pre-token into several words.
        boundary_idx = np.flatnonzero(self._marks_edge[ids])
        if len(boundary_idx) != len(plain_words):
            return _to_ragged(self._encode_each(pre_tokens.to_pylist()))
        offsets = (
            np.append(0, boundary_idx + 1)
            if self._word_end
            else np.append(boundary_idx, len(ids))
        )
        other_ids = _to_ragged(self._encode_each(others))
        combined = Ragged(
            np.append(ids, other_ids.values),
            np.append(offsets, len(ids) + other_ids.offsets[1:]),
        )
        return combined.take(
            np.where(
                is_plain, np.cumsum(is_plain), len(plain_words) + np.cumsum(~is_plain)
            )
            - 1
        )

    def strings(self) -> list[str]:
        """Return the text of every token, with and without a leading space."""
        decoder = self._library.decoder or tokenizers.decoders.ByteLevel()
        decoded = {
            decoder.decode([token.removesuffix(self._word_end)])
            for token in self._library.get_vocab()
        }
        return sorted(
            decoded | {f" {text}" for text in decoded if not text.startswith(" ")}
        )

    def _encode_each(self, texts: list[str]) -> list[list[int]]:
        batches = (
            self._library.encode_batch_fast(batch, add_special_tokens=False)
            for batch in _batch_pre_tokens(texts)
        )
        return [encoding.ids for encodings in batches for encoding in encodings]

    @staticmethod
    def _is_wordwise(config: dict) -> bool:
        stages = [
            (config.get("normalizer"), "normalizers"),
            (config.get("pre_tokenizer"), "pretokenizers"),
        ]
        steps = [
            step
            for stage, steps_key in stages
            if stage
            for step in stage.get(steps_key, [stage])
        ]
        steps = [
            {name: value for name, value in step.items() if name != "trim_offsets"}
            for step in steps
        ]
        flags = ("lstrip", "rstrip", "single_word", "normalized")
        has_token_flags = any(
            added_token[flag]
            for added_token in config["added_tokens"]
            for flag in flags
        )
        return steps in _WORDWISE_PIPELINES and not has_token_flags


class PieceVocabulary:
    """A SentencePiece `.model` vocabulary. Normalized text is split between bytes never adjacent in any piece."""

    def __init__(self, content: bytes):
        self._normalizer = sentencepiece.SentencePieceProcessor(model_proto=content)
        self._library = sentencepiece.SentencePieceProcessor(
            model_proto=content + _NORMALIZER_OFF
        )
        self.size = self._library.get_piece_size()
        self._may_cut = np.zeros((256, 256), bool)
        if self._library.is_byte(self._library.piece_to_id("<0x00>")):
            self._may_cut[:, :0x80] = self._may_cut[:, 0xC0:] = True
        else:
            # Without byte fallback, adjacent unknown characters merge into one token.
            self._may_cut[:, 0x20] = True
        for piece in self.strings():
            _forbid_splits_in_token(piece, self._may_cut)

    def pre_tokens(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the pre-tokens of all texts and the offset of each text's first pre-token."""
        normalized = [
            self._normalizer.normalize(text).replace("▁", " ")
            for text in texts.to_pylist()
        ]
        text_bytes = utf8_bytes(pa.array(normalized, pa.large_string()))
        return _split_texts(
            text_bytes, _find_split_positions(text_bytes.values, self._may_cut)
        )

    def encode(self, pre_tokens: pa.Array) -> Ragged:
        """Return each pre-token's token ids."""
        return _to_ragged(self._library.encode(pre_tokens.to_pylist(), num_threads=1))

    def strings(self) -> list[str]:
        """Return the text of every token."""
        return [
            piece.replace("▁", " ")
            for piece in self._library.id_to_piece(list(range(self.size)))
        ]


Vocabulary = JsonVocabulary | PieceVocabulary


class Encoder:
    """Encodes texts to the same ids as the underlying tokenizer, without its BOS or EOS tokens.

    Token ids are cached per pre-token in a hash table backed by NumPy arrays, which avoids a Python object per
    entry. The cache key is the pre-token's first eight bytes and a 64-bit hash of all its bytes.
    """

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        capacity = MAX_REMEMBERED + _PRE_TOKENS_PER_STEP
        self._slots = np.full(2 * capacity, -1, np.int32)
        self._n_entries = 0
        self._keys = np.empty((capacity, 2), np.uint64)
        self._ids = Ragged(
            np.empty(MAX_REMEMBERED_IDS, np.uint32), np.zeros(capacity + 1, np.int64)
        )

    def encode(self, texts: pa.Array, end_id: int) -> Ragged:
        """Return each text's token ids with `end_id` appended."""
        pre_tokens, text_offsets = self.vocabulary.pre_tokens(texts)
        batches = [self._ids.take(entries) for entries in self._entries(pre_tokens)]
        id_offsets = lengths_to_offsets(
            np.concatenate([batch.lengths for batch in batches])
        )[text_offsets]
        ids = np.insert(
            np.concatenate([batch.values for batch in batches]), id_offsets[1:], end_id
        )
        return Ragged(ids, id_offsets + np.arange(len(id_offsets)))

    def count(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the number of tokens in each pre-token."""
        offsets = self._ids.offsets
        return np.concatenate(
            [
                offsets[entries + 1] - offsets[entries]
                for entries in self._entries(pre_tokens)
            ]
        )

    def _entries(self, pre_tokens: pa.Array) -> Iterator[np.ndarray]:
        """Yield the pre-tokens' cache entry indices in batches. Indices are only valid until the next batch."""
        for start in range(0, max(len(pre_tokens), 1), _PRE_TOKENS_PER_STEP):
            if (
                self._n_entries > MAX_REMEMBERED
                or self._ids.offsets[self._n_entries] > MAX_REMEMBERED_IDS
            ):
                self._slots[:], self._n_entries = -1, 0
            batch = pre_tokens.slice(start, _PRE_TOKENS_PER_STEP)
            n_cached = self._n_entries
            entries, misses = self._find_or_add(utf8_bytes(batch))
            if len(misses):
                self._store(n_cached, self.vocabulary.encode(batch.take(misses)))
            yield entries

    def _find_or_add(self, pre_tokens: Ragged) -> tuple[np.ndarray, np.ndarray]:
        """Return each pre-token's entry and each new entry's pre-token index, using vectorized linear probing."""
        prefixes, hashes = hash_byte_ranges(
            pre_tokens.values, pre_tokens.offsets[:-1], pre_tokens.lengths
        )
        slots = (hashes >> np.uint64(32)).view(np.int64) * len(self._slots) >> 32
        entries = np.empty(len(slots), np.int64)
        pending = np.arange(len(slots))
        misses = [np.empty(0, np.int64)]
        while len(pending):
            at_empty_slot = np.flatnonzero(self._slots[slots] < 0)
            to_insert = at_empty_slot[
                np.unique(slots[at_empty_slot], return_index=True)[1]
            ]
            added = self._n_entries + np.arange(len(to_insert))
            (
                self._slots[slots[to_insert]],
                self._keys[added, 0],
                self._keys[added, 1],
            ) = (added, prefixes[to_insert], hashes[to_insert])
            self._n_entries += len(added)
            misses.append(pending[to_insert])

            entries[pending] = probed = self._slots[slots]
            keys = self._keys.take(probed, axis=0)
            collisions = np.flatnonzero(
                (keys[:, 0] != prefixes) | (keys[:, 1] != hashes)
            )
            pending = pending[collisions]
            prefixes = prefixes[collisions]
            hashes = hashes[collisions]
            slots = (slots[collisions] + 1) % len(self._slots)
        return entries, np.concatenate(misses)

    def _store(self, first_entry: int, ids: Ragged) -> None:
        offsets = self._ids.offsets
        start = offsets[first_entry]
        end = offsets[first_entry] + len(ids.values)
        if end > len(self._ids.values):
            self._ids = Ragged(np.resize(self._ids.values, end), offsets)
        self._ids.values[start:end] = ids.values
        offsets[first_entry : first_entry + len(ids) + 1] = start + ids.offsets


def read_vocabulary(path: str) -> Vocabulary:
    return _get_vocabulary_class(path)(Path(path).read_bytes())


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], Encoder]:
    """Return a function that gets the worker process's encoder, which is reused across tasks.

    The file (a few megabytes) is read on the driver and broadcast, so executors do not need a local copy.
    """
    vocab_class = _get_vocabulary_class(path)
    broadcast = spark.sparkContext.broadcast({"content": Path(path).read_bytes()})

    def get_encoder() -> Encoder:
        # A task has one core; the library would otherwise start a thread for every core on the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        worker_cache = broadcast.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = Encoder(vocab_class(worker_cache["content"]))
        return worker_cache["encoder"]

    return get_encoder


def _get_vocabulary_class(path: str) -> type[Vocabulary]:
    class_by_suffix = {".json": JsonVocabulary, ".model": PieceVocabulary}
    if Path(path).suffix not in class_by_suffix:
        raise ValueError(
            f"{path} is neither a .json file of tokenizers nor a .model file of SentencePiece."
        )
    return class_by_suffix[Path(path).suffix]


def _batch_pre_tokens(texts: list[str]) -> Iterator[list[str]]:
    return (
        texts[start : start + _PRE_TOKENS_PER_CALL]
        for start in range(0, len(texts), _PRE_TOKENS_PER_CALL)
    )


def _to_ragged(id_lists: Iterable[list[int]]) -> Ragged:
    lists = list(id_lists)
    return Ragged(
        np.fromiter(chain.from_iterable(lists), np.uint32),
        lengths_to_offsets(np.fromiter(map(len, lists), int)),
    )


def _forbid_splits_in_token(token: str, can_split: np.ndarray) -> None:
    encoded = token.encode()
    for pair in zip(encoded, encoded[1:]):
        can_split[pair] = False


def _find_split_positions(data: np.ndarray, can_split: np.ndarray) -> np.ndarray:
    """Return the positions between adjacent bytes a and b where `can_split[a, b]` is true."""
    pairs = data[:-1].astype(np.uint16) << 8 | data[1:]
    return np.flatnonzero(can_split.ravel()[pairs]) + 1


def _split_texts(texts: Ragged, splits: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[splits] = is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return utf8_strings(Ragged(texts.values, boundaries)), np.searchsorted(
        boundaries, texts.offsets
    )
