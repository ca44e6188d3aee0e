from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest

from barkeep.llm.arrays import Ragged, lengths_to_offsets
from barkeep.llm.bit_packing import min_bit_width, pack_bits, unpack_bits
from barkeep.llm.token_files import (
    BLOCK_TOKENS,
    TokenShard,
    read_token_files,
    write_shard,
    write_token_files,
)
from barkeep.llm.vocabularies import resolve_tokenizer_path
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    make_edge_case_documents,
    generate_documents,
)
from tests.support import collect_sorted_tuples


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_is_little_endian_and_round_trips(bits):
    values = np.append(
        np.random.default_rng(bits).integers(0, 2**bits, 20), 2**bits - 1
    )
    packed = pack_bits(values, bits)
    assert packed == sum(
        int(value) << bits * index for index, value in enumerate(values)
    ).to_bytes(3 * bits, "little")
    assert unpack_bits(packed, bits).tolist() == [*values, 0, 0, 0]


def test_bit_width_is_minimal_and_overflow_raises():
    assert [
        min_bit_width(vocab_size)
        for vocab_size in (1, 2, 32_000, 32_768, 32_769, 50_257)
    ] == [1, 1, 15, 15, 16, 16]
    with pytest.raises(ValueError, match="does not fit"):
        pack_bits(np.array([8]), 3)


@pytest.mark.parametrize(
    ("name", "bits"), [("byte_bpe_50k.json", 16), ("piece_bpe_32k.model", 15)]
)
def test_round_trip_matches_reference_tokenizer(large_spark, tmp_path, name, bits):
    rows = [
        *make_edge_case_documents(),
        *generate_documents(40, first_id=-20),
        (500, "so long that it spans blocks " * 15_000),
    ]
    output_dir = str(tmp_path / "token files")
    write_token_files(
        documents(large_spark, rows),
        output_dir,
        resolve_tokenizer_path(name),
        end_id=0,
        n_shards=3,
    )

    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in rows if doc_id is not None
    )
    doc_token_ids = [
        np.array([*ids, 0], "<u4")
        for ids in reference_token_ids(name, [text for _, text in sorted_rows])
    ]
    offsets = accumulate(map(len, doc_token_ids), initial=0)
    expected = [
        (doc_id, offset, len(ids), ids.tobytes())
        for (doc_id, _), offset, ids in zip(sorted_rows, offsets, doc_token_ids)
    ]
    shards = list(tmp_path.rglob("*.bin"))
    assert len(shards) == 3 and {
        TokenShard(pa.OSFile(str(shard))).bits for shard in shards
    } == {bits}
    # Simulate a partial shard left by a failed task attempt.
    (shards[0].parent / "shard-0-lost.bin").write_bytes(shards[0].read_bytes()[:100])
    assert collect_sorted_tuples(read_token_files(large_spark, output_dir)) == expected
    filtered_df = read_token_files(large_spark, output_dir, doc_ids=(3, 500))
    assert collect_sorted_tuples(filtered_df) == [
        row for row in expected if 3 <= row[0] <= 500
    ]


def test_shard_supports_random_access_by_token_range_and_doc_id():
    ids = (
        np.random.default_rng(0).integers(0, 2**11, 2 * BLOCK_TOKENS).astype(np.uint32)
    )
    sink = pa.BufferOutputStream()
    write_shard(
        sink,
        [
            (
                np.array([4, 9]),
                Ragged(ids, lengths_to_offsets(np.array([len(ids) - 5, 5]))),
            )
        ],
        bits=11,
    )
    content = sink.getvalue()
    shard = TokenShard(pa.BufferReader(content))
    assert content.size < len(ids) * 11 / 8 + 200
    for start, end in [
        (0, 0),
        (3, 11),
        (BLOCK_TOKENS - 1, BLOCK_TOKENS + 1),
        (0, len(ids)),
        (len(ids), len(ids)),
    ]:
        assert np.array_equal(shard.tokens(start, end), ids[start:end])
    assert np.array_equal(shard.document(9), ids[-5:])
    with pytest.raises(KeyError):
        shard.document(5)
    with pytest.raises(ValueError, match="not a complete"):
        TokenShard(pa.BufferReader(content[:-1]))


def test_empty_input_round_trips(spark, tmp_path):
    write_token_files(
        documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path("byte_bpe_50k.json"),
        end_id=0,
    )
    assert read_token_files(spark, str(tmp_path)).isEmpty()
