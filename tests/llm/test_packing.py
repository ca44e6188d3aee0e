from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from barkeep.llm.packing import HarmonicPacker, Piece, pack_documents
from barkeep.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_documents,
    generate_documents,
)

TOKENIZER = "word_bpe_49k.json"


def pack_lengths(packer: HarmonicPacker, lengths) -> list[list[Piece]]:
    return list(
        packer.pack(
            Piece(doc_id, 0, length, np.arange(length))
            for doc_id, length in enumerate(lengths)
        )
    )


def layout(sequences: list[list[Piece]]) -> list[list[tuple[int, int]]]:
    return [
        [(piece.doc_id, len(piece.ids)) for piece in sequence] for sequence in sequences
    ]


def test_size_class_k_sequence_is_emitted_after_k_pieces():
    sequences = pack_lengths(
        HarmonicPacker(60, classes=5, slack=0.5), [25, 16, 40, 17, 30, 20]
    )
    assert layout(sequences) == [
        [(2, 40)],
        [(0, 25), (4, 30)],
        [(1, 16), (3, 17), (5, 20)],
    ]


def test_splits_document_to_fill_smaller_slot_when_padding_exceeds_slack():
    sequences = pack_lengths(HarmonicPacker(60, classes=5, slack=0.05), [40, 58, 95])
    assert layout(sequences) == [
        [(1, 58)],
        [(2, 60)],
        [(0, 30), (2, 30)],
        [(0, 10), (2, 5)],
    ]


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.integers(1, 300)),
    st.integers(1, 100),
    st.integers(2, 20),
    st.sampled_from([0, 0.03, 0.5]),
)
def test_packs_each_token_once_without_exceeding_capacity(
    lengths, capacity, n_classes, slack
):
    sequences = pack_lengths(HarmonicPacker(capacity, n_classes, slack), lengths)
    assert all(
        0 < sum(len(piece.ids) for piece in sequence) <= capacity
        for sequence in sequences
    )
    pieces = [piece for sequence in sequences for piece in sequence]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    packed_tokens = sorted(
        (piece.doc_id, position) for piece in pieces for position in piece.ids.tolist()
    )
    assert packed_tokens == [
        (doc_id, position)
        for doc_id, length in enumerate(lengths)
        for position in range(length)
    ]


def test_padding_is_under_one_percent():
    lengths = np.random.default_rng(0).lognormal(6.5, 1.1, 5_000).astype(int) + 1
    assert lengths.sum() > 0.99 * 4096 * len(pack_lengths(HarmonicPacker(), lengths))


def test_packed_token_ids_match_reference_tokenizer(large_spark):
    rows = [
        *generate_documents(80),
        *make_edge_case_documents(),
        (5_000, "far longer than a sequence " * 5_000),
    ]
    corpus_df = documents(large_spark, rows)
    sequences = pack_documents(
        corpus_df, resolve_tokenizer_path(TOKENIZER), 2, HarmonicPacker(512), pad_id=7
    )
    actual, sequences = Counter(), sequences.collect()
    for sequence in sequences:
        ids, offset = np.frombuffer(sequence.ids, "<u4").tolist(), 0
        for piece in sequence.pieces:
            assert piece.offset == offset
            indexed_tokens = enumerate(ids[offset : offset + piece.length], piece.start)
            actual.update(
                (piece.doc_id, piece.doc_tokens, *token) for token in indexed_tokens
            )
            offset += piece.length
        assert offset == sequence.n_tokens and ids[offset:] == [7] * (512 - offset)

    encoded = zip(rows, reference_token_ids(TOKENIZER, [text for _, text in rows]))
    assert actual == Counter(
        (row[0], len(ids) + 1, *token)
        for row, ids in encoded
        for token in enumerate([*ids, 2])
    )
    assert len({sequence.sequence_id for sequence in sequences}) == len(sequences)


def test_empty_input_returns_no_sequences_and_zero_capacity_raises(spark):
    assert pack_documents(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER), 2
    ).isEmpty()
    with pytest.raises(ValueError):
        HarmonicPacker(capacity=0)
