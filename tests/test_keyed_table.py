from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.sql.functions import col, lit

from barkeep.schemas import PRICE_KEY, STOCKS
from barkeep.storage.keyed_table import KeyedTable, TableLayout, LayoutMismatchError
from tests.support import (
    bar,
    collect_closes,
    list_data_files,
    day,
    make_df,
    max_stage_tasks,
    collect_sorted_tuples,
    collect_tuples,
)

COLUMNS = {**STOCKS, "version": "int"}
LAYOUT = TableLayout(COLUMNS, PRICE_KEY, "year(date)", ("version",))
LAST_YEAR = day(-30)


def make_versioned_df(spark, *rows: tuple):
    return make_df(
        spark, COLUMNS, [{**bar(*row), "version": version} for *row, version in rows]
    )


@pytest.fixture
def table(spark, tmp_path) -> KeyedTable:
    table = KeyedTable(spark, str(tmp_path / "prices"), LAYOUT)
    table.upsert(make_versioned_df(spark, ("A", LAST_YEAR, 1, 5), ("A", day(0), 2, 5)))
    return table


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path / "prices"), LAYOUT)
    table.create()
    assert table.read().dtypes == table.read([2026]).dtypes == list(COLUMNS.items())
    assert table.read().isEmpty() and table.read([2026]).isEmpty()


def test_rejects_non_table_directory_or_mismatched_layout(spark, tmp_path, table):
    with pytest.raises(LayoutMismatchError, match="not empty"):
        KeyedTable(spark, str(tmp_path), LAYOUT).upsert(table.read())
    with pytest.raises(LayoutMismatchError, match="another layout"):
        KeyedTable(
            spark, table.path, TableLayout(STOCKS, PRICE_KEY, "year(date)")
        ).create()


def test_upsert_replaces_entire_row_with_highest_version(spark, table):
    table.upsert(
        make_versioned_df(
            spark, ("A", LAST_YEAR, 9, 4), ("A", day(0), 9, 6), ("A", day(0), None, 7)
        )
    )
    assert collect_sorted_tuples(table.read()) == [
        ("A", LAST_YEAR, 1, 1, 1, 1, 5),
        ("A", day(0), None, None, None, None, 7),
    ]


def test_upsert_writes_only_changed_rows_without_rewriting_files(spark, table):
    files_before = list_data_files(table.path)
    for noop_batch in ([], [("A", day(0), 2, 5), ("A", LAST_YEAR, 9, 4)]):
        table.upsert(make_versioned_df(spark, *noop_batch))
        assert list_data_files(table.path) == files_before
    table.upsert(make_versioned_df(spark, ("a", day(0), 3, 1), ("A", day(0), 2, 5)))
    (new_file,) = list_data_files(table.path) ^ files_before
    assert pq.read_metadata(new_file).num_rows == 1
    assert collect_closes(table.read()) == [
        ("A", LAST_YEAR, 1),
        ("A", day(0), 2),
        ("a", day(0), 3),
    ]


def test_upsert_updates_version_of_unchanged_values_and_prefers_incoming_row_on_tie(
    spark, table
):
    for price, version, expected in ((2, 7, 2), (8, 6, 2), (9, 7, 9), (2, 7, 2)):
        table.upsert(make_versioned_df(spark, ("A", day(0), price, version)))
        assert collect_tuples(table.read([2026]), "price", "version") == [(expected, 7)]


def test_large_upsert_with_hot_key_limits_rows_per_task(narrow_spark, table):
    table = replace(table, spark=narrow_spark)
    new_rows = [(f"S{n % 80}", day(n // 80), 1, 6) for n in range(4_000)]
    hot_key_rows = [("A", day(0), version, version) for version in range(6, 1_000)]
    batch_df = make_versioned_df(narrow_spark, *new_rows, *hot_key_rows).coalesce(1)
    assert max_stage_tasks(narrow_spark, lambda: table.upsert(batch_df)) >= 4_000 / 200
    assert collect_closes(table.read()) == [
        ("A", LAST_YEAR, 1),
        ("A", day(0), 999),
        *sorted(row[:3] for row in new_rows),
    ]


def test_null_version_does_not_overwrite_row_even_if_rest_of_batch_is_newer(
    spark, table
):
    table.upsert(make_versioned_df(spark, ("A", day(0), 9, None), ("A", day(1), 3, 8)))
    assert collect_closes(table.read([2026])) == [("A", day(0), 2), ("A", day(1), 3)]


def test_compaction_rewrites_only_changed_partitions_as_plain_parquet(spark, table):
    files_before = list_data_files(table.path)
    table.upsert(make_versioned_df(spark, ("A", day(0), 3, 6), ("A", day(400), 4, 1)))
    expected = [("A", LAST_YEAR, 1), ("A", day(0), 3), ("A", day(400), 4)]
    assert (collect_closes(table.read()), table.partitions()) == (
        expected,
        {2025, 2026, 2027},
    )
    table.compact()
    assert {
        file.parent.name for file in list_data_files(table.path) & files_before
    } == {"part=2025"}
    assert (
        collect_closes(spark.read.parquet(table.path))
        == collect_closes(table.read())
        == expected
    )
    assert not any("_changes" in file for file in table.read().inputFiles())
    table.upsert(make_versioned_df(spark, ("A", day(0), 5, 7)))
    assert collect_closes(KeyedTable.at(spark, table.path).read([2026])) == [
        ("A", day(0), 5)
    ]
    table.replace_partitions(make_versioned_df(spark, ("B", day(0), 6, 1)))
    assert collect_closes(table.read([2026])) == [("B", day(0), 6)]


def test_clustered_table_splits_largest_partition_into_sorted_key_ranges(
    spark, tmp_path
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    table = KeyedTable(session, str(tmp_path), replace(LAYOUT, clustered=True))
    rows = [
        ("A", LAST_YEAR, 1, 1),
        *[(f"S{n % 97}", day(n // 97), 1, 1) for n in range(2_000)],
    ]
    for version in range(2):
        table.upsert(
            make_versioned_df(session, *rows).withColumn("version", lit(version))
        )
        table.compact()
        keys_per_file = [
            collect_tuples(pq.read_table(file, columns=list(PRICE_KEY)))
            for file in sorted(list_data_files(tmp_path / "part=2026"))
        ]
        assert sum(keys_per_file, []) == sorted(row[:2] for row in rows[1:])
        assert max(map(len, keys_per_file)) < len(rows) / 5


def test_insert_absent_does_not_overwrite_existing_rows(spark, table):
    files_before = list_data_files(table.path)
    table.insert_absent(
        make_versioned_df(
            spark, ("A", day(0), 9, 9), ("B", day(0), 3, 1), ("B", day(0), 4, 2)
        )
    )
    assert collect_closes(table.read()) == [
        ("A", LAST_YEAR, 1),
        ("A", day(0), 2),
        ("B", day(0), 4),
    ]
    assert list_data_files(table.path) > files_before


def test_failed_write_leaves_table_unchanged(spark, table):
    closes_before = collect_closes(table.read())
    files_before = list_data_files(table.path)
    # This setting makes Spark reject ancient dates, but only when a task tries to write one.
    strict_session = spark.newSession()
    strict_session.conf.set("spark.sql.parquet.datetimeRebaseModeInWrite", "EXCEPTION")
    with pytest.raises(Exception, match="WRITE_ANCIENT_DATETIME"):
        KeyedTable(strict_session, table.path, LAYOUT).upsert(
            make_versioned_df(
                strict_session, ("A", day(0), 9, 9), ("A", day(-300_000), 9, 9)
            )
        )
    assert (collect_closes(table.read()), list_data_files(table.path)) == (
        closes_before,
        files_before,
    )


def test_task_retries_do_not_lose_or_duplicate_rows(spark, table):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made-up loss of an executor")

    batch_df = make_versioned_df(
        spark, *[("B", day(n), n, 1) for n in range(40)]
    ).repartition(4)
    table.upsert(batch_df.mapInArrow(fail_first_attempt, batch_df.schema))
    assert collect_closes(table.read().where(col("symbol") == "B")) == collect_closes(
        batch_df
    )


def test_append_ignores_uncommitted_files_from_killed_job(spark, table):
    batch_df = make_versioned_df(spark, ("B", day(0), 3, 1))
    orphaned_task_dir = Path(
        table.path, "_temporary", "0", "task_1_0001_m_000000", "part=2026"
    )
    orphaned_task_dir.mkdir(parents=True)
    pq.write_table(batch_df.toArrow(), orphaned_task_dir / "part-00000.parquet")
    table.insert_absent(batch_df)
    assert collect_closes(table.read()) == [
        ("A", LAST_YEAR, 1),
        ("A", day(0), 2),
        ("B", day(0), 3),
    ]


@pytest.mark.parametrize(
    "killed",
    ["while staging", "before the swap", "with the old file gone", "with one file in"],
)
def test_next_writer_recovers_interrupted_swap_only_if_staging_completed(
    spark, table, tmp_path, killed
):
    staging_dir = Path(table.path, ".spark-staging-job7")
    partition_dir = Path(table.path, "part=2026")
    staged_files = [
        staging_dir / partition_dir.name / f"part-{symbol}-job7.parquet"
        for symbol in "AB"
    ]
    staged_files[0].parent.mkdir(parents=True)
    for file, symbol in zip(staged_files, "AB"):
        pq.write_table(make_versioned_df(spark, (symbol, day(0), 9, 9)).toArrow(), file)
    if killed != "while staging":
        (staging_dir / "_SUCCESS").touch()
    if killed.startswith("with"):
        partition_dir.rename(tmp_path / "old")
    if killed == "with one file in":
        partition_dir.mkdir()
        staged_files[0].rename(partition_dir / staged_files[0].name)

    table.open_for_writing()
    expected_2026 = (
        [("A", day(0), 2)]
        if killed == "while staging"
        else [("A", day(0), 9), ("B", day(0), 9)]
    )
    assert collect_closes(table.read()) == [("A", LAST_YEAR, 1), *expected_2026]
    for price in (3, 4):
        table.upsert(make_versioned_df(spark, ("C", day(0), price, price)))
    assert collect_closes(table.read([2026])) == [*expected_2026, ("C", day(0), 4)]


WRITE_STRATEGY = st.tuples(
    st.sampled_from("Aa"),
    st.sampled_from([LAST_YEAR, day(0)]),
    st.none() | st.integers(-9, 9),
)


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    writes=st.lists(WRITE_STRATEGY, min_size=4, max_size=12),
    chance=st.randoms(use_true_random=False),
)
def test_upserts_are_idempotent_and_order_independent(
    spark, tmp_path_factory, writes, chance
):
    table = KeyedTable(spark, str(tmp_path_factory.mktemp("prices")), LAYOUT)
    versioned_rows = [(*write, version) for version, write in enumerate(writes)] * 2
    chance.shuffle(versioned_rows)
    for start in range(3):
        table.upsert(make_versioned_df(spark, *versioned_rows[start::3]))
    latest_prices = {(symbol, bar_date): price for symbol, bar_date, price in writes}
    assert collect_closes(table.read()) == [
        (*key, latest_prices[key]) for key in sorted(latest_prices)
    ]
