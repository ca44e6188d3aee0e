"""End-to-end CLI tests using mock quote service responses and a dummy API key."""

import pytest

from barkeep import cli
from barkeep.catalog import named_queries
from barkeep.sources.quote_service import Response
from barkeep.sources.tables import InputTables
from barkeep.storage.csv_export import read_export
from barkeep.storage.warehouse import Warehouse
from barkeep.streaming.boards import QuoteBoard
from tests.support import (
    collect_closes,
    day,
    document,
    collect_sorted_tuples,
    collect_tuples,
)


def run_cli(*args) -> None:
    cli.main([str(arg) for arg in args])


def test_lists_all_queries_with_descriptions(capsys):
    run_cli("queries")
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert set(descriptions) == set(named_queries())


def test_fetch_loads_successful_responses_and_reports_failures(warehouse, monkeypatch):
    ok_response = Response(200, document({day(0): "1"}))

    def mock_client(request):
        return ok_response if request.symbol == "A" else Response(500, "")

    monkeypatch.setattr(cli, "http_client", lambda url, api_key: mock_client)
    fetch_args = [
        "fetch",
        "--warehouse",
        warehouse.root,
        "--url",
        "https://quotes.example",
        "--retries",
        0,
        "--symbols",
    ]
    monkeypatch.delenv(cli.API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=cli.API_KEY_VARIABLE):
        run_cli(*fetch_args, "A")
    monkeypatch.setenv(cli.API_KEY_VARIABLE, "made-up-key")
    with pytest.raises(SystemExit, match="1 of the tickers"):
        run_cli(*fetch_args, "A", "B")
    assert collect_closes(warehouse.bars()) == [("A", day(0), 1)]


def test_loads_queries_and_exports_warehouse(
    spark, warehouse, awkward_dir, tmp_path, capsys
):
    warehouse_args = ["--warehouse", warehouse.root]
    run_cli("setup", *warehouse_args)
    run_cli("load", "prices", f"{awkward_dir}/stocks.parquet", *warehouse_args)
    run_cli(
        "load",
        "responses",
        f"{awkward_dir}/responses.parquet",
        "--on-error",
        "reject-bar",
        *warehouse_args,
    )
    expected = collect_sorted_tuples(
        named_queries()["ingest_with_quarantine"](spark, awkward_dir).drop(
            "response_id"
        )
    )
    assert collect_sorted_tuples(warehouse.bars()) == expected

    run_cli("indicators", *warehouse_args)
    run_cli("export", tmp_path / "csv", *warehouse_args)
    run_cli("stream", "quote-board", tmp_path / "landing", *warehouse_args)
    assert (
        warehouse.indicators.read().count()
        == read_export(spark, str(tmp_path / "csv")).count()
        == len(expected)
    )
    assert QuoteBoard(warehouse).read().count() == len({row[0] for row in expected})

    run_cli(
        "query",
        "symbol_recent_moving_avg",
        "--symbol",
        "abc",
        "--data",
        warehouse.root,
        "--output",
        tmp_path / "out",
    )
    assert (
        collect_tuples(spark.read.parquet(str(tmp_path / "out")), "symbol")
        == [("abc",)] * 10
    )
    capsys.readouterr()
    run_cli("sql", "SELECT count(*) FROM stocks", "--data", warehouse.root)
    assert str(len(expected)) in capsys.readouterr().out
    run_cli(
        "sql",
        "SELECT :on + 1, :none",
        "--param",
        "on:date=2026-01-31",
        "--param",
        "none",
        "--data",
        warehouse.root,
    )
    assert "2026-02-01" in capsys.readouterr().out

    run_cli("compact", *warehouse_args)
    assert (
        collect_sorted_tuples(
            spark.read.parquet(warehouse.prices.path), *warehouse.bars().columns
        )
        == expected
    )


def test_prices_round_trip_through_database(
    spark, warehouse, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setenv(cli.DATABASE_VARIABLE, str(tmp_path / "prices.db"))
    database_args = ["--module", "sqlite3", "--connections", 2]
    target_warehouse = Warehouse(spark, str(tmp_path / "copy"))
    run_cli(
        "load", "prices", f"{awkward_dir}/stocks.parquet", "--warehouse", warehouse.root
    )
    run_cli(
        "push", "--warehouse", warehouse.root, "--price-type", "TEXT", *database_args
    )
    run_cli(
        "pull",
        "--warehouse",
        target_warehouse.root,
        "--watchlists",
        f"{awkward_dir}/watchlists.parquet",
        *database_args,
    )
    assert collect_sorted_tuples(target_warehouse.bars()) == collect_sorted_tuples(
        InputTables(spark, awkward_dir).stocks
    )
