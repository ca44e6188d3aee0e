import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from barkeep.llm import frames, verification
from barkeep.llm.arrays import Ragged, lengths_to_offsets
from barkeep.llm.jaccard_join import drop_near_duplicates, find_similar_components
from barkeep.llm.partenum import PartEnum
from barkeep.llm.verification import find_spanning_links
from barkeep.llm.words import shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    Document,
    documents,
    make_edge_case_documents,
    generate_documents,
    words,
)
from tests.support import collect_sorted_tuples, collect_tuples


def shingles(text: str | None) -> set[tuple[bytes, ...]]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def reference_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(component_ids[node] for node in edge)
        if low < high:
            component_ids = {
                node: low if root == high else root
                for node, root in component_ids.items()
            }
    return component_ids


def is_similar(left: set, right: set, threshold_percent: int = 80) -> bool:
    return bool(left & right) and 100 * len(left & right) >= threshold_percent * len(
        left | right
    )


def brute_force_components(rows: list[Document]) -> list[tuple]:
    shingled_docs = [(doc_id, shingles(text)) for doc_id, text in rows]
    valid_docs = [row for row in shingled_docs if row[0] is not None]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(valid_docs, 2)
        if is_similar(left, right)
    ]
    component_ids = reference_components(dict(valid_docs), edges)
    return [
        (doc_id, len(shingle_set), component_ids.get(doc_id))
        for doc_id, shingle_set in shingled_docs
    ]


def make_adversarial_corpus() -> list[Document]:
    """Build a corpus with similarity chains across size bands, near-threshold pairs, duplicates and shared passages."""
    rng = random.Random(0)
    chain_words, original, passage, long_doc = (
        words(rng, n) for n in (90, 100, 60, 30_000)
    )
    texts = [
        chain_words[:size]
        for size in (1, 4, 5, 6, 7, 8, 9, 12, 14, 20, 24, 29, 35, 44, 54, 67, 82)
    ]
    for _ in range(110):
        edit_positions = set(rng.sample(range(0, 100, 9), rng.randint(2, 5)))
        texts.append(
            [
                "other" if position in edit_positions else word
                for position, word in enumerate(original)
            ]
        )
    texts += [passage + words(rng, rng.randint(4, 25)) for _ in range(70)]
    texts += [*[words(rng, 30)] * 140, long_doc, long_doc[:24_001], long_doc[6_000:]]
    rng.shuffle(texts)
    rows = [
        *enumerate(map(" ".join, texts)),
        *generate_documents(30, seed=1, first_id=500),
        *make_edge_case_documents(),
    ]
    return [*rows, (None, rows[0][1]), (700, "ONE\ttext"), (701, "and  another")]


def test_shingle_hashing_preserves_intersection_sizes():
    texts = [
        *EDGE_CASE_TEXTS[1:],
        "A b c D e f",
        "a\tb\nc d e",
        "abcdefgh1",
        "abcdefgh2",
        "x" * 2_999,
        "É",
        "é",
    ]
    hashed = [set(hashes.tolist()) for hashes in shingle_sets(pa.array(texts), 5)]
    raw = list(map(shingles, texts))
    assert [[len(left & right) for left in hashed] for right in hashed] == [
        [len(a & b) for a in raw] for b in raw
    ]


@pytest.mark.parametrize(
    "scheme",
    [
        PartEnum(),
        PartEnum(50, parts=4),
        PartEnum(95, parts=2, surplus=1),
        PartEnum(100),
    ],
)
def test_sets_at_threshold_meet_minimum_signature_overlap(scheme):
    rng = np.random.default_rng(0)
    for union_size in [*range(1, 120), *rng.integers(120, 5_000, 60)]:
        features = rng.integers(0, 2**64, union_size, np.uint64)
        hamming_distance = union_size * (100 - scheme.percent) // 100
        for n_left_only in {0, hamming_distance // 2, hamming_distance}:
            pair = [
                features[: union_size - hamming_distance + n_left_only],
                features[n_left_only:],
            ]
            sets = Ragged(
                np.concatenate(pair),
                lengths_to_offsets(
                    np.array([len(feature_set) for feature_set in pair])
                ),
            )
            members, bands = scheme.bands(sets.lengths)
            band = np.repeat(bands[:2].min(), 2)
            assert sorted(members[bands == band[0]]) == [0, 1]
            assert (
                len(np.intersect1d(*scheme.signatures(sets, band)))
                >= scheme.least_shared(sets.lengths, band).max()
            )
            assert scheme.least_shared(sets.lengths[members], bands).min() >= 1


def test_spanning_links_form_spanning_forest_of_similarity_graph():
    rng = random.Random(0)
    for _ in range(200):
        sets = [
            set(rng.sample(range(12), rng.randint(1, 12)))
            for _ in range(rng.randint(1, 15))
        ]
        pairs = [
            (a, b)
            for a, b in combinations(range(len(sets)), 2)
            if is_similar(sets[a], sets[b], 70)
        ]
        edges = list(
            find_spanning_links(
                [np.array(sorted(feature_set)) for feature_set in sets], 70
            )
        )
        expected = reference_components(range(len(sets)), pairs)
        assert reference_components(range(len(sets)), edges) == expected
        assert len(edges) == len(sets) - len(set(expected.values()))


def test_components_match_brute_force(spark):
    rows = make_adversarial_corpus()
    assert Counter(
        collect_tuples(find_similar_components(documents(spark, rows)))
    ) == Counter(brute_force_components(rows))


def test_components_match_brute_force_with_hot_signatures_and_tiled_groups(large_spark):
    rows = [row for row in make_adversarial_corpus() if len(row[1] or "") < 10_000]
    components_df = find_similar_components(
        documents(large_spark, rows), chunk_shingles=2_000
    )
    assert Counter(collect_tuples(components_df)) == Counter(
        brute_force_components(rows)
    )


@pytest.fixture
def seats(monkeypatch) -> list[int]:
    """Record the number of text-to-tile assignments in each verification pass."""

    def stored_spy(df, purpose):
        stored_df = frames.stored(df, purpose)
        counts.extend([stored_df.count()] if purpose == "tile-members" else [])
        return stored_df

    counts = []
    monkeypatch.setattr(verification, "stored", stored_spy)
    return counts


def test_texts_sharing_only_a_passage_are_not_compared_across_chunks(spark, seats):
    rng = random.Random(0)
    passage = words(rng, 60)
    rows = [
        (doc_id, " ".join([*passage, str(doc_id), *words(rng, rng.randint(9, 20))]))
        for doc_id in range(600)
    ]
    components_df = find_similar_components(
        documents(spark, rows), chunk_shingles=10_000
    )
    assert (
        components_df.where("doc_id = component_id").count() == 600
        and seats[0] > 600
        and seats[1:] == [0]
    )


def test_near_duplicate_cluster_connects_in_one_pass_when_first_document_is_dissimilar(
    spark, seats
):
    rng = random.Random(0)
    original = words(rng, 100)
    suffixes = [" ".join(words(rng, 25)), *map(str, range(1, 600))]
    rows = [
        (doc_id, " ".join([*original, suffix]))
        for doc_id, suffix in enumerate(suffixes)
    ]
    components_df = find_similar_components(
        documents(spark, rows), chunk_shingles=10_000
    )
    assert collect_sorted_tuples(components_df.groupBy("component_id").count()) == [
        (0, 1),
        (1, 599),
    ] and not any(seats[1:])


def test_drop_near_duplicates_keeps_one_full_row_per_component(spark):
    text = " ".join(words(random.Random(0), 40))
    unmatched_rows = [(5, None), (6, None), (7, text[:99]), (None, text)]
    corpus_df = documents(
        spark, [(3, text), (2, f"{text} more"), (4, text), *unmatched_rows]
    )
    deduped_df = drop_near_duplicates(corpus_df)
    assert deduped_df.dtypes == corpus_df.dtypes and collect_sorted_tuples(
        deduped_df, "doc_id"
    ) == [(None,), (2,), (5,), (6,), (7,)]


def test_empty_input_returns_no_rows(spark):
    assert find_similar_components(documents(spark, [])).isEmpty()
