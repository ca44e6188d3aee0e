"""Tests that skew-aware operators match their naive equivalents and distribute hot keys across tasks."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from barkeep.operators.components import connected_components
from barkeep.operators.ranking import rank_within, top_k_per_period
from barkeep.operators.running import running_max, running_sum
from barkeep.operators.skew import (
    ROWS_PER_TASK_SETTING,
    find_hot_keys,
    many_to_many_join,
    skew_join,
)
from tests.support import make_df, collect_sorted_tuples, collect_tuples

COLUMNS = {"id": "bigint", "key": "string", "value": "bigint"}


@pytest.fixture(scope="module")
def session(spark):
    """Return a session with 50 rows per task and with automatic broadcasts and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "50")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(scope="module")
def rows() -> list[dict]:
    """Return skewed rows with two hot keys and many rare keys. About half the values tie at 0 and a quarter are null."""
    rng = random.Random(1)
    return [
        {
            "id": row_id,
            "key": rng.choice(
                ["hot", "hot", "hot", "warm", f"cold {rng.randrange(80)}"]
            ),
            "value": rng.choice([0, 0, None, rng.randrange(-30, 30)]),
        }
        for row_id in range(3_000)
    ]


def largest_task_share(df) -> float:
    """Return the largest fraction of the hot key's rows processed by a single task in the final stage."""
    rows_per_task = Counter(
        partition_id
        for key, partition_id in collect_tuples(df.select("key", spark_partition_id()))
        if key == "hot"
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def brute_force_ranks(rows: list[dict]) -> dict[int, int]:
    def outranks(left: int | None, right: int | None) -> bool:
        return left is not None and (right is None or left > right)

    value_counts = Counter((row["key"], row["value"]) for row in rows)
    return {
        row["id"]: 1
        + sum(
            n
            for (key, value), n in value_counts.items()
            if key == row["key"] and outranks(value, row["value"])
        )
        for row in rows
    }


def test_finds_hot_keys_in_large_table(spark):
    df = spark.range(900_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 5_000).alias("key")
    )
    ((key, n_salts),) = collect_tuples(find_hot_keys(df, ["key"]))
    assert key == -1 and 5 <= n_salts <= 8
    assert find_hot_keys(df.where("key >= 0"), ["key"]) is None


def test_frequent_keys_are_not_hot_when_each_task_has_many_keys(spark):
    assert (
        find_hot_keys(
            spark.range(8_000_000).select((col("id") % 80).alias("key")), ["key"]
        )
        is None
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_regular_join(session, rows, how):
    facts_df = make_df(session, COLUMNS, [*rows, {"id": -1, "key": None, "value": 1}])
    keys = ["hot", "hot", "cold 1", "absent", None]
    lookup_df = make_df(
        session,
        {"key": "string", "tag": "int"},
        [{"key": key, "tag": n} for n, key in enumerate(keys)],
    )
    joined_df = skew_join(facts_df, lookup_df, ["key"], ["id"], how)
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        facts_df.join(lookup_df, "key", how)
    )


def test_skew_join_distributes_exact_duplicates(session):
    duplicates_df = session.range(4_000, numPartitions=64).select(
        lit("hot").alias("key"), (col("id") * 0).alias("id")
    )
    lookup_df = make_df(session, {"key": "string"}, [{"key": "hot"}])
    assert (
        largest_task_share(skew_join(duplicates_df, lookup_df, ["key"], ["id"])) < 0.35
    )


def test_skew_join_rejects_full_join_to_avoid_duplicating_unmatched_lookup_rows(
    session, rows
):
    facts_df = make_df(session, COLUMNS, rows)
    with pytest.raises(ValueError, match="full join"):
        skew_join(facts_df, facts_df, ["key"], ["id"], "full")


def test_many_to_many_join_distributes_hot_key_on_either_side(session, rows):
    large_df = make_df(session, COLUMNS, rows[:400])
    for n_hot_rows in (2, 40):
        small_df = make_df(
            session,
            COLUMNS,
            [{**row, "key": "hot"} for row in rows[:n_hot_rows]] + rows[:9],
        )
        small_df = small_df.select("key", col("id").alias("other"))
        expected = collect_sorted_tuples(large_df.join(small_df, "key"), "id", "other")
        for joined_df in (
            many_to_many_join(large_df, small_df, ["key"], ["id"], ["other"]),
            many_to_many_join(small_df, large_df, ["key"], ["other"], ["id"]),
        ):
            assert collect_sorted_tuples(joined_df, "id", "other") == expected
            assert largest_task_share(joined_df) < 0.35


def test_ranks_are_exact_when_ties_span_partitions(session, rows):
    ranked_df = rank_within(
        make_df(session, COLUMNS, rows).repartition(16), ["key"], "value", "rank"
    )
    assert dict(collect_tuples(ranked_df, "id", "rank")) == brute_force_ranks(rows)
    assert largest_task_share(ranked_df.where("rank > 0")) < 0.35


@pytest.mark.parametrize("k", [1, 3, 200])
def test_top_k_includes_ties_and_excludes_nulls(session, rows, k):
    ranks = brute_force_ranks(rows)
    expected = {
        row["id"]: ranks[row["id"]]
        for row in rows
        if row["value"] is not None and ranks[row["id"]] <= k
    }
    top_k_df = top_k_per_period(
        make_df(session, COLUMNS, rows), ["key"], "value", "rank", k
    )
    assert collect_sorted_tuples(top_k_df, "id", "rank") == sorted(expected.items())


def test_running_aggregates_accumulate_across_partitions(session, rows):
    df = make_df(session, COLUMNS, rows)
    running_sum_df = running_sum(df, ["key"], ["id"], {"total": "value"})
    running_max_df = running_max(
        df, ["key"], ["id"], {"best": "value"}, inclusive=False
    )
    sum_by_id = dict(collect_tuples(running_sum_df, "id", "total"))
    max_by_id = dict(collect_tuples(running_max_df, "id", "best"))

    def ignore_nulls(agg_func):
        return lambda acc, x: (
            x if acc is None else acc if x is None else agg_func((acc, x))
        )

    for key in {row["key"] for row in rows}:
        ids, values = zip(
            *[(row["id"], row["value"]) for row in rows if row["key"] == key]
        )
        assert [sum_by_id[row_id] for row_id in ids] == list(
            accumulate(values, ignore_nulls(sum))
        )
        assert [max_by_id[row_id] for row_id in ids] == list(
            accumulate((None, *values[:-1]), ignore_nulls(max))
        )
    assert largest_task_share(running_sum_df.where("total IS NOT NULL")) < 0.35


@pytest.mark.parametrize("shrink_first", [False, True])
def test_connected_components_of_chain_star_and_pair_graphs(
    spark, session, shrink_first
):
    chain_nodes = [
        f"link {number}" for number in random.Random(1).sample(range(400), 400)
    ]
    star_leaves = [f"ray {number}" for number in range(200)]
    edges = [
        *zip(chain_nodes, chain_nodes[1:]),
        *[("hub", leaf) for leaf in star_leaves],
        ("x", "y"),
        ("y", "x"),
        ("alone", "alone"),
    ]
    edges_df = make_df(
        session if shrink_first else spark,
        {"a": "string", "b": "string"},
        [{"a": a, "b": b} for a, b in edges],
    )
    nodes_by_component = {}
    for node, component in collect_tuples(connected_components(edges_df)):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [chain_nodes, ["hub", *star_leaves], ["x", "y"]])
    )


def test_skew_join_distributes_high_fan_out_key_even_if_facts_are_broadcast(spark):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "50")
    facts_df = make_df(
        session, COLUMNS, [{"id": n, "key": "0"} for n in range(2_000)]
    ).drop("value")
    lookup_df = session.range(100_000, numPartitions=1).select(
        (col("id") % 10_000).cast("string").alias("key")
    )
    joined_df = skew_join(facts_df, lookup_df, ["key"], spread_by=["id"], weight=10)
    rows_per_task = Counter(collect_tuples(joined_df.select(spark_partition_id())))
    assert rows_per_task.total() == 20_000 and max(rows_per_task.values()) < 20_000 / 4
