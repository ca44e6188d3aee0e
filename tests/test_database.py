"""Tests for the external database table, backed by a SQLite file."""

import sqlite3
from contextlib import closing
from functools import partial

import pytest
from pyspark.errors import PythonException

from barkeep.schemas import STOCKS
from barkeep.storage.database import DatabaseTable
from tests.support import (
    collect_closes,
    make_df,
    make_price_history,
    collect_sorted_tuples,
)


@pytest.fixture
def connect(tmp_path):
    return partial(sqlite3.connect, tmp_path / "prices.db", timeout=60)


def test_upsert_replaces_by_key_and_preserves_precision(crowded_spark, connect):
    table = DatabaseTable(connect, placeholder="?", connections=3)
    initial_df = make_df(
        crowded_spark,
        STOCKS,
        [
            *make_price_history("A", [1] * 20),
            *make_price_history("O'B", ["99999999999999.9999", 2]),
        ],
    )
    updates_df = make_df(
        crowded_spark, STOCKS, make_price_history("O'B", [None, "0.0001"], first_day=1)
    )
    for bars, expected_counts in (
        (initial_df, [("A", 20), ("O'B", 2)]),
        (updates_df, [("O'B", 2)]),
        (updates_df, [("O'B", 2)]),
    ):
        table.create(price_type="TEXT")
        assert collect_sorted_tuples(table.upsert(bars)) == expected_counts
    assert table.read(initial_df).count() == 23
    assert collect_closes(
        table.read(
            updates_df.union(
                make_df(crowded_spark, STOCKS, make_price_history("ABSENT", [1]))
            )
        )
    ) == [
        ("O'B", "2026-01-05", "99999999999999.9999"),
        ("O'B", "2026-01-06", None),
        ("O'B", "2026-01-07", "0.0001"),
    ]


def test_upsert_is_atomic_per_symbol(spark, connect):
    table = DatabaseTable(connect, placeholder="?", connections=1)
    table.create(price_type="TEXT NOT NULL")
    with pytest.raises(PythonException, match="NOT NULL"):
        table.upsert(
            make_df(
                spark,
                STOCKS,
                [*make_price_history("A", [1, 2]), *make_price_history("B", [1, None])],
            )
        )
    with closing(connect()) as connection:
        assert connection.execute("SELECT symbol FROM stocks").fetchall() == [
            ("A",),
            ("A",),
        ]


def test_upsert_batches_inserts_and_commits_once_per_symbol(spark, connect, tmp_path):
    log_path = tmp_path / "statements.txt"

    def log_statement(statement: str) -> None:
        with log_path.open("a") as file:
            print(statement.split()[0], file=file)

    def connect_and_trace() -> sqlite3.Connection:
        connection = connect()
        connection.set_trace_callback(log_statement)
        return connection

    table = DatabaseTable(connect, placeholder="?")
    table.create(price_type="TEXT")
    rows = [*make_price_history("A", list(range(250))), *make_price_history("B", [1])]
    DatabaseTable(connect_and_trace, placeholder="?", connections=1).upsert(
        make_df(spark, STOCKS, rows)
    )
    assert log_path.read_text().split() == [
        "BEGIN",
        "INSERT",
        "INSERT",
        "INSERT",
        "COMMIT",
        "BEGIN",
        "INSERT",
        "COMMIT",
    ]
    expected = [
        (row["symbol"], str(row["date"]), f"{row['price']}.0000") for row in rows
    ]
    assert collect_closes(table.read(make_df(spark, STOCKS, rows))) == expected


def test_rejects_sql_injection_in_table_name(connect):
    with pytest.raises(ValueError, match="plain table name"):
        DatabaseTable(connect, name="stocks; SELECT 1")
