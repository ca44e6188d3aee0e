"""Command-line interface. See `python -m barkeep --help`."""

import argparse
import importlib
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from barkeep.catalog import named_queries
from barkeep.ingest.daily import Run, fetch_and_load
from barkeep.ingest.files import load_files
from barkeep.ingest.indicator_table import build_indicators
from barkeep.ingest.legacy import migrate
from barkeep.ingest.prices import import_prices, set_up
from barkeep.ingest.responses import OnError, load_responses
from barkeep.ingest.strict_runs import load_runs_strictly
from barkeep.ingest.untyped import load_responses_as_text
from barkeep.ingest.writes import append_strictly, load_writes
from barkeep.session import build_session
from barkeep.sources.quote_service import FetchPolicy, http_client
from barkeep.sources.tables import InputTables, read_table
from barkeep.sql import run_sql
from barkeep.storage.csv_export import export_sorted
from barkeep.storage.database import DatabaseTable
from barkeep.storage.warehouse import Warehouse
from barkeep.streaming.boards import QuoteBoard, WeeklyLeaderboard
from barkeep.streaming.counters import start_fetch_health, start_load_counts
from barkeep.streaming.loads import start_response_load, start_write_load

# Secrets are read from environment variables to keep them out of process lists and job logs.
API_KEY_VARIABLE = "BARKEEP_API_KEY"
DATABASE_VARIABLE = "BARKEEP_DATABASE"

# Single-table Parquet loads: maps each load kind to its input table and load function.
TABLE_LOADS = {
    "prices": ("stocks", import_prices),
    "legacy": ("legacy_stocks", migrate),
    "responses-as-text": ("responses", load_responses_as_text),
    "writes": ("bar_writes", load_writes),
    "new-writes": ("bar_writes", append_strictly),
}
STREAMS = {
    "responses": start_response_load,
    "writes": start_write_load,
    "fetch-health": start_fetch_health,
    "load-counts": start_load_counts,
}
BOARDS = {"quote-board": QuoteBoard, "leaderboard": WeeklyLeaderboard}
PARAMETER_TYPES = {
    "text": str,
    "int": int,
    "decimal": Decimal,
    "date": date.fromisoformat,
}

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command is None:
        for name, query in sorted(named_queries().items()):
            print(f"{name:28}{query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barkeep").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        settings=dict(options.conf)
    )
    result = options.command(spark, options)
    if result is not None:
        _output_result(result, options)


def _setup(spark: SparkSession, options: Options) -> None:
    """Create the price table if it does not exist."""
    set_up(_open_warehouse(spark, options))


def _fetch(spark: SparkSession, options: Options) -> None:
    """Run the daily job: fetch tickers, then land and load the responses. Exit with 1 if a ticker fails all attempts."""
    client = http_client(options.url, _read_secret(API_KEY_VARIABLE))
    run = Run(
        options.run_id,
        options.list_id,
        "schedule" if options.scheduled else "manual",
        options.output_size,
    )
    policy = FetchPolicy(
        options.retries,
        options.retry_delay,
        options.connections,
        options.requests_per_minute,
    )
    outcomes = fetch_and_load(
        _open_warehouse(spark, options),
        _create_symbols_df(spark, options),
        client,
        run,
        policy,
    )
    _output_result(outcomes, options)
    if n_failed := outcomes.where(col("outcome") == "failed").count():
        raise SystemExit(
            f"No usable answer for {n_failed} of the tickers; the others are loaded."
        )


def _load(spark: SparkSession, options: Options) -> DataFrame | None:
    """Load a Parquet table, a folder of JSON files, or the recorded runs of a data folder."""
    warehouse = _open_warehouse(spark, options)
    if options.kind == "responses":
        return load_responses(
            warehouse,
            read_table(spark, "responses", options.path),
            OnError(options.on_error),
        )
    if options.kind == "files":
        return load_files(warehouse, options.path)
    if options.kind == "runs":
        tables = InputTables(spark, options.path)
        return load_runs_strictly(
            warehouse, tables.flow_runs, tables.watchlists, tables.responses
        )
    table, load = TABLE_LOADS[options.kind]
    return load(warehouse, read_table(spark, table, options.path))


def _stream(spark: SparkSession, options: Options) -> None:
    """Stream from a landing folder, resuming from the job's last checkpoint."""
    warehouse = _open_warehouse(spark, options)
    if options.job in STREAMS:
        query = STREAMS[options.job](warehouse, options.folder, options.every)
    else:
        set_up(warehouse)
        board = BOARDS[options.job](warehouse)
        board.seed(warehouse.prices.read())
        query = board.follow(options.folder, options.every)
    query.awaitTermination()


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact incremental changes into the tables' partitions to keep reads fast."""
    _open_warehouse(spark, options).compact()


def _indicators(spark: SparkSession, options: Options) -> None:
    """Rebuild the indicator table from the price table."""
    warehouse = _open_warehouse(spark, options)
    build_indicators(warehouse, warehouse.bars())


def _export(spark: SparkSession, options: Options) -> None:
    """Write the price table to a new folder of sorted CSV files."""
    export_sorted(_open_warehouse(spark, options).bars(), options.folder)


def _push(spark: SparkSession, options: Options) -> DataFrame:
    """Upsert the price table into an external database."""
    table = _database_table(options)
    table.create(options.price_type)
    return table.upsert(_open_warehouse(spark, options).bars())


def _pull(spark: SparkSession, options: Options) -> None:
    """Backfill missing days in the price table from an external database."""
    migrate(
        _open_warehouse(spark, options),
        _database_table(options).read(_create_symbols_df(spark, options)),
    )


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a named query."""
    query = named_queries()[options.name]
    if options.symbol is None:
        return query(spark, options.data)
    if "symbol" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} is not about one symbol.")
    return query(spark, options.data, symbol=options.symbol)


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run a SQL statement against the tables in a folder."""
    return run_sql(spark, options.data, options.statement, dict(options.param))


def _open_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.symbol_buckets)


def _create_symbols_df(spark: SparkSession, options: Options) -> DataFrame:
    if options.watchlists:
        return read_table(spark, "watchlists", options.watchlists).select("symbol")
    return spark.range(1).select(explode(lit(options.symbols)).alias("symbol"))


def _database_table(options: Options) -> DatabaseTable:
    module = importlib.import_module(options.module)
    placeholder = "?" if module.paramstyle == "qmark" else "%s"
    connect = partial(module.connect, _read_secret(DATABASE_VARIABLE))
    return DatabaseTable(connect, options.table, placeholder, options.connections)


def _read_secret(env_var: str) -> str:
    if not os.environ.get(env_var, "").strip():
        raise SystemExit(f"This command needs the environment variable {env_var}.")
    return os.environ[env_var]


def _parse_setting(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse a SQL parameter given as NAME=TEXT, NAME:TYPE=VALUE, or NAME alone for null."""
    declaration, has_value, value = text.partition("=")
    name, _, type_name = declaration.partition(":")
    try:
        return name, PARAMETER_TYPES[type_name or "text"](value) if has_value else None
    except (KeyError, ValueError, ArithmeticError):
        raise argparse.ArgumentTypeError(
            f"{text} gives no value of a type in {list(PARAMETER_TYPES)}"
        ) from None


def _output_result(result: DataFrame, options: Options) -> None:
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    warehouse, data, tickers, database, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="where the tables are stored",
    )
    warehouse.add_argument(
        "--symbol-buckets",
        type=int,
        default=1,
        metavar="N",
        help="partitions per year, as set up",
    )
    data.add_argument(
        "--data",
        required=True,
        metavar="FOLDER",
        help="a warehouse or a folder of input tables",
    )
    ticker_group = tickers.add_mutually_exclusive_group(required=True)
    ticker_group.add_argument("--symbols", nargs="+", metavar="SYMBOL")
    ticker_group.add_argument(
        "--watchlists", metavar="PATH", help="a Parquet table of ticker lists"
    )
    database.add_argument(
        "--module",
        required=True,
        help=f"a DB-API module; it connects to ${DATABASE_VARIABLE}",
    )
    database.add_argument("--table", default=DatabaseTable.name)
    database.add_argument("--connections", type=int, default=DatabaseTable.connections)
    result.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the whole result to this new Parquet folder",
    )
    result.add_argument(
        "--rows", type=int, default=20, help="without --output, how many rows to show"
    )

    parser = argparse.ArgumentParser(
        prog="barkeep", description="Load daily price bars and analyse them, on Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=_parse_setting,
        default=[],
        metavar="KEY=VALUE",
        help="for Spark",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("setup", _setup, warehouse)

    fetch = add_command("fetch", _fetch, warehouse, tickers, result)
    fetch.add_argument(
        "--url",
        required=True,
        help=f"the service's query endpoint; the key is ${API_KEY_VARIABLE}",
    )
    fetch.add_argument("--output-size", choices=("compact", "full"), default="compact")
    fetch.add_argument(
        "--run-id",
        type=int,
        default=Run().run_id,
        help="unique per run; by default the time",
    )
    fetch.add_argument(
        "--list-id",
        type=int,
        default=Run.list_id,
        help="the list that the requests are counted for",
    )
    fetch.add_argument(
        "--scheduled",
        action="store_true",
        help="record the run as scheduled, not manual",
    )
    fetch.add_argument("--retries", type=int, default=FetchPolicy.retries)
    fetch.add_argument(
        "--retry-delay",
        type=float,
        default=FetchPolicy.retry_delay_seconds,
        metavar="SECONDS",
    )
    fetch.add_argument("--connections", type=int, default=FetchPolicy.connections)
    fetch.add_argument("--requests-per-minute", type=float)

    load = add_command("load", _load, warehouse, result)
    load.add_argument("kind", choices=("responses", "files", "runs", *TABLE_LOADS))
    load.add_argument("path")
    policies = [policy.value for policy in OnError]
    load.add_argument(
        "--on-error",
        choices=policies,
        default=policies[0],
        help="for the kind 'responses'",
    )

    stream = add_command("stream", _stream, warehouse)
    stream.add_argument("job", choices=(*STREAMS, *BOARDS))
    stream.add_argument("folder")
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, e.g. '5 minutes'; else stop when caught up",
    )

    add_command("compact", _compact, warehouse)
    add_command("indicators", _indicators, warehouse)
    add_command("export", _export, warehouse).add_argument("folder")
    add_command("push", _push, warehouse, database, result).add_argument(
        "--price-type", default="NUMERIC"
    )
    add_command("pull", _pull, warehouse, database, tickers)

    commands.add_parser("queries", help="List the named queries.").set_defaults(
        command=None
    )
    query = add_command("query", _query, data, result)
    query.add_argument("name", choices=named_queries(), metavar="name")
    query.add_argument("--symbol", help="for the queries about one symbol")
    sql = add_command("sql", _sql, data, result)
    sql.add_argument("statement")
    sql.add_argument(
        "--param",
        action="append",
        type=_parse_parameter,
        default=[],
        metavar="NAME[:TYPE][=VALUE]",
    )
    return parser
