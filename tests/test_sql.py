from datetime import date
from decimal import Decimal

from barkeep import sql
from barkeep.sql import create_sql_session
from tests.support import assert_same_rows, run_sql, collect_tuples


def test_strftime_matches_python_for_dates_and_strings(spark, awkward_dir):
    session = create_sql_session(spark, awkward_dir)
    pattern = "%Y-%W %m/%d %j %w"
    for trade_date, formatted in collect_tuples(
        session.sql(f"SELECT DISTINCT date, strftime('{pattern}', date) FROM stocks")
    ):
        assert formatted == trade_date.strftime(pattern)
    string_input_query = (
        "SELECT strftime('%W', '2026-01-01') AS good, strftime('%W', 'someday') AS bad"
    )
    assert collect_tuples(session.sql(string_input_query)) == [("00", None)]


def test_weekly_window_query_returns_null_on_division_by_zero(spark, awkward_dir):
    query_template = """
        SELECT symbol, date, CAST(price AS DOUBLE) / {} AS share
        FROM (
            SELECT *, first_value(price) OVER (PARTITION BY symbol, strftime('%Y-%W', date) ORDER BY date) AS opening
            FROM stocks
        )
    """
    actual_df = create_sql_session(spark, awkward_dir).sql(
        query_template.format("opening")
    )
    assert_same_rows(
        collect_tuples(actual_df),
        collect_tuples(
            run_sql(query_template.format("nullif(opening, 0)"), awkward_dir)
        ),
    )


def test_create_sql_session_does_not_modify_parent_session(spark, awkward_dir):
    create_sql_session(spark, awkward_dir)
    assert spark.conf.get(
        "spark.sql.ansi.enabled"
    ) == "true" and not spark.catalog.tableExists("stocks")


def test_bound_parameters_preserve_types_and_prevent_sql_injection(spark, awkward_dir):
    params = {
        "a": "'; DROP VIEW stocks -- :b ? {c} ${d} \\",
        "b": date(2025, 1, 2),
        "c": Decimal("0.0001"),
        "d": None,
    }
    assert tuple(
        sql.run_sql(spark, awkward_dir, "SELECT :a, :b, :c, :d", params).first()
    ) == tuple(params.values())
    count_query = "SELECT count(DISTINCT symbol) FROM stocks WHERE symbol IN (?, ?)"
    assert collect_tuples(
        sql.run_sql(spark, awkward_dir, count_query, ['Å,"Q"', "abc') OR ('1'='1"])
    ) == [(1,)]
