"""Test the corpus queries and pipeline against the tables in the test data directory."""

import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barkeep.llm import queries
from barkeep.llm.definitions import read_sql_definition
from barkeep.llm.frames import stored
from barkeep.llm.tables import SCHEMAS, read_table
from tests.llm.corpus import reference_token_ids
from tests.llm.test_jaccard_join import brute_force_components
from tests.support import collect_sorted_tuples, collect_tuples


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    return dict(
        sorted(
            collect_tuples(
                pq.read_table(
                    f"{data_dir}/documents.parquet", columns=["doc_id", "text"]
                )
            )
        )
    )


def checksum(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def assert_valid_packing(pieces: list[tuple], texts: dict[int, str]) -> None:
    doc_token_ids = {
        doc_id: [*ids, 2]
        for doc_id, ids in zip(
            texts, reference_token_ids("word_bpe_49k.json", texts.values())
        )
    }
    packed_counts = Counter()
    sequences = defaultdict(list)
    for doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset in sorted(
        pieces
    ):
        ids = doc_token_ids[doc_id]
        assert (start, ids_crc32, doc_tokens) == (
            packed_counts[doc_id],
            checksum(ids[start : start + length]),
            len(ids),
        )
        packed_counts[doc_id] += length
        sequences[sequence_id].append((offset, length))
    assert packed_counts == {doc_id: len(ids) for doc_id, ids in doc_token_ids.items()}
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert (
            offsets == tuple(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= 4096
        )
    assert packed_counts.total() > 0.95 * 4096 * len(sequences)


@pytest.mark.parametrize(
    "name",
    ["common_lines", "exact_copies", "near_copy_components", "nearest_embeddings"],
)
def test_query_matches_sql_definition(spark, data_dir, name):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        expected = connection.sql(read_sql_definition(name)).to_arrow_table()
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert sorted(collect_tuples(actual)) == sorted(collect_tuples(expected))


def test_toxicity_classifier_meets_f1_threshold_on_holdout_set(spark, data_dir):
    scores = (
        queries.toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    confusion = Counter((row.toxic, row.predicted) for row in scores if row.held_out)
    assert (
        2 * confusion[1, 1] / (2 * confusion[1, 1] + confusion[0, 1] + confusion[1, 0])
        > 0.7
    )


def test_token_files_round_trip_corpus_in_order(spark, data_dir, texts):
    doc_token_ids = [
        [*ids, 0] for ids in reference_token_ids("byte_bpe_50k.json", texts.values())
    ]
    expected = zip(
        texts,
        accumulate(map(len, doc_token_ids), initial=0),
        map(len, doc_token_ids),
        map(checksum, doc_token_ids),
    )
    assert collect_sorted_tuples(
        queries.token_file_round_trip(spark, data_dir)
    ) == list(expected)


def test_token_counts_match_sentencepiece(spark, data_dir, texts):
    counts = map(len, reference_token_ids("piece_bpe_32k.model", texts.values()))
    expected = [
        (doc_id, len(text.encode()), n, n > 4096)
        for (doc_id, text), n in zip(texts.items(), counts)
    ]
    assert (
        collect_sorted_tuples(
            queries.document_token_counts(spark, data_dir).drop("n_whole")
        )
        == expected
    )


def test_packed_pieces_cover_all_tokens_with_low_padding(spark, data_dir, texts):
    assert_valid_packing(collect_tuples(queries.packed_pieces(spark, data_dir)), texts)


def test_each_pipeline_stage_transforms_previous_output(spark, data_dir, texts):
    corpus_df = read_table(spark, data_dir, "documents")
    stage_dfs = [corpus_df]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], data_dir), name))
    assert all(df.dtypes == corpus_df.dtypes for df in stage_dfs[:-1])
    non_toxic, exact_deduped, near_deduped, mixed = (
        collect_sorted_tuples(df, "doc_id", "text") for df in stage_dfs[1:-1]
    )

    assert set(non_toxic) < set(texts.items()) and len(non_toxic) > 0.8 * len(texts)
    assert exact_deduped == sorted(
        {text: (doc_id, text) for doc_id, text in non_toxic}.values()
    )
    assert near_deduped == [
        (root, texts[root])
        for root in sorted({row[2] for row in brute_force_components(exact_deduped)})
    ]
    assert set(mixed) < set(near_deduped) and len(set(mixed)) == len(mixed)
    n_words = [
        sum(len(text.split()) + 1 for _, text in rows) for rows in (mixed, near_deduped)
    ]
    assert n_words[0] / n_words[1] == pytest.approx(
        corpus_pipeline.MIX.budget, abs=0.02
    )
    assert_valid_packing(collect_tuples(stage_dfs[-1].drop("ids")), dict(mixed))
    assert all(
        zlib.crc32(ids) == ids_crc32
        for ids, ids_crc32 in collect_tuples(stage_dfs[-1], "ids", "ids_crc32")
    )
