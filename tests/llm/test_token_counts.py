from collections import Counter

import pytest

from barkeep.llm.token_counts import count_tokens, find_single_token_strings
from barkeep.llm.vocabularies import read_vocabulary, resolve_tokenizer_path
from tests.llm.corpus import (
    TOKENIZERS,
    documents,
    reference_token_ids,
    make_edge_case_documents,
    generate_documents,
)
from tests.support import collect_tuples

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"


@pytest.mark.parametrize("name", TOKENIZERS)
def test_counts_match_reference_tokenizer(large_spark, name):
    rows = [
        *generate_documents(60),
        *make_edge_case_documents(),
        (5_000, "a long text, said again.\n" * 20_000),
    ]
    doc_token_ids = reference_token_ids(name, [text for _, text in rows])
    expected = [
        (doc_id, len((text or "").encode()), len(ids))
        for (doc_id, text), ids in zip(rows, doc_token_ids)
    ]
    counts_df = count_tokens(documents(large_spark, rows), resolve_tokenizer_path(name))
    assert Counter(
        collect_tuples(counts_df, "doc_id", "n_bytes", "n_tokens")
    ) == Counter(expected)


def test_single_token_strings_exclude_special_and_byte_tokens():
    single_tokens = set(
        find_single_token_strings(
            read_vocabulary(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
        )
    )
    assert {" the", "ing", ","} <= single_tokens and not {
        "<s>",
        "<unk>",
        "<0x0A>",
    } & single_tokens


def test_single_token_strings_are_counted_without_bpe_merges(spark):
    counts_df = count_tokens(
        documents(spark, [(1, "the house, the tarimonel")]),
        resolve_tokenizer_path(SENTENCEPIECE_MODEL),
    )
    assert collect_tuples(counts_df, "n_whole") == [(4,)]


def test_empty_input_returns_no_rows(spark):
    assert count_tokens(
        documents(spark, []), resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    ).isEmpty()
