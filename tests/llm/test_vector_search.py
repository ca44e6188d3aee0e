import numpy as np
import pytest
from pyspark.sql.functions import col

from barkeep.llm.vector_search import Page, TopK, build_index, to_fixed_point, search
from tests.llm.corpus import with_clashing_columns
from tests.support import collect_sorted_tuples, collect_tuples


def vectors(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "vec_id bigint, vector array<bigint>").coalesce(2)
    )


def brute_force_top_k(rows, queries, k: int) -> list[tuple]:
    def filter_valid(records):
        return [
            (vec_id, vector)
            for vec_id, vector in records
            if None not in (vec_id, vector) and None not in vector
        ]

    def clamped_dot_product(left, right) -> int:
        return max(-(2**63), min(2**63 - 1, sum(a * b for a, b in zip(left, right))))

    matches = []
    for query_id, query in sorted(dict(filter_valid(queries)).items()):
        top_k = sorted(
            (-clamped_dot_product(query, vector), vec_id)
            for vec_id, vector in filter_valid(rows)
            if vec_id != query_id
        )[:k]
        matches += [
            (query_id, rank, vec_id, -negated_score)
            for rank, (negated_score, vec_id) in enumerate(top_k, 1)
        ]
    return matches


@pytest.mark.parametrize(
    ("bits", "page_components", "shard_components"),
    [(5, 1 << 18, 1 << 22), (1, 400, 1_500)],
)
def test_search_matches_brute_force(spark, bits, page_components, shard_components):
    rng = np.random.default_rng(0)
    random_vectors = rng.integers(-40, 40, (400, 8)).tolist()
    tied_vectors = rng.integers(-1, 2, (100, 8)).tolist()
    regular_vectors = [*random_vectors, *tied_vectors, *[[30] * 8] * 200]
    edge_cases = [
        None,
        [],
        [1, None],
        [0] * 8,
        [5],
        [-3] * 11,
        [2**62, 1],
        [-(2**62), 2**40],
        [2**62, 2],
        [2**31] * 8,
    ]
    rows = [
        *zip(rng.permutation(len(regular_vectors)).tolist(), regular_vectors),
        *enumerate(edge_cases, 1_000),
        (None, [9] * 8),
    ]
    rows += rows[:2]
    queries = [*rows[::9], *rows[-13:]]
    index_df = build_index(vectors(spark, rows), bits, page_components)
    matches_df = search(index_df, vectors(spark, queries), 7, shard_components)
    assert collect_sorted_tuples(matches_df) == brute_force_top_k(rows, queries, 7)


def test_returns_all_other_vectors_when_fewer_than_k(spark):
    vectors_df = vectors(spark, [(1, [1, 2]), (2, [-3, 0]), (3, [0, 1])])
    assert collect_sorted_tuples(
        search(build_index(vectors_df), vectors_df.where("vec_id = 1"), 20)
    ) == [(1, 1, 3, 2), (1, 2, 2, -3)]


def test_score_bounds_prune_most_exact_reads(spark):
    matrix = np.floor(np.random.default_rng(0).normal(0, 8, (6_000, 32))).astype(
        np.int64
    )
    top_k = TopK(np.arange(50), matrix[:50], k=10)
    for page in build_index(vectors(spark, list(enumerate(matrix.tolist())))).collect():
        top_k.scan(Page.of(page.asDict()))
    assert top_k.matches().num_rows == 500 and top_k.exact_reads < 0.03 * 50 * len(
        matrix
    )


def test_to_fixed_point_floors_components_and_maps_invalid_values_to_null(spark):
    components = [0.5, -0.001, 1 / 64, None, float("nan"), float("-inf"), 1e30]
    embedding_df = spark.createDataFrame([(components,)], "embedding array<float>")
    assert collect_tuples(
        embedding_df.select(to_fixed_point(col("embedding"), 64))
    ) == [([32, -1, 1, None, None, None, None],)]


def test_empty_index_or_query_set_returns_no_rows(spark):
    vectors_df = vectors(spark, [(1, [1]), (2, [2])])
    empty_df = vectors(spark, [])
    assert not collect_tuples(
        search(build_index(empty_df), vectors_df, 3)
    ) and not collect_tuples(search(build_index(vectors_df), empty_df, 3))
