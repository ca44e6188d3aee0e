"""Streaming jobs. Each replays a recorded table in arrival order."""

from pyspark.sql import DataFrame, SparkSession

from barkeep.plans.loads import create_seeded_warehouse
from barkeep.schemas import BAR_COLUMNS
from barkeep.scratch import new_scratch_path
from barkeep.sources.tables import InputTables
from barkeep.storage.warehouse import Warehouse
from barkeep.streaming.boards import QuoteBoard, WeeklyLeaderboard
from barkeep.streaming.counters import (
    fetch_health,
    load_counts,
    start_fetch_health,
    start_load_counts,
)
from barkeep.streaming.landing import replay
from barkeep.streaming.loads import start_response_load, start_write_load


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents into the price table, stopping the query after each increment, and return the table."""
    tables = InputTables(spark, data_dir)
    folder = new_scratch_path(spark, "landing")
    warehouse = create_seeded_warehouse(tables, "stream-ingest")
    replay(tables.responses, folder, lambda: start_response_load(warehouse, folder))
    return warehouse.bars()


def stream_upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the flattened rows into the price table and return it with each row's fetch time."""
    tables = InputTables(spark, data_dir)
    folder = new_scratch_path(spark, "landing")
    warehouse = create_seeded_warehouse(tables, "stream-upsert")
    replay(tables.bar_writes, folder, lambda: start_write_load(warehouse, folder))
    return warehouse.prices.read().select(*BAR_COLUMNS, "fetched_at")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly counts of successful, throttled and failed responses, updated as they arrive."""
    warehouse = Warehouse.scratch(spark, "fetch-health")
    folder = new_scratch_path(spark, "landing")
    replay(
        InputTables(spark, data_dir).responses,
        folder,
        lambda: start_fetch_health(warehouse, folder),
    )
    return fetch_health(warehouse).read()


def stream_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows written per fetch day and ticker. Counts stay correct across redeliveries and restarts."""
    warehouse = Warehouse.scratch(spark, "load-counts")
    folder = new_scratch_path(spark, "landing")
    replay(
        InputTables(spark, data_dir).bar_writes,
        folder,
        lambda: start_load_counts(warehouse, folder),
    )
    return load_counts(warehouse).read()


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live view of each symbol's latest close, five-day average and percent change."""
    return _run_view_stream(
        QuoteBoard(Warehouse.scratch(spark, "quote-board")),
        InputTables(spark, data_dir),
    )


def stream_weekly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a live view of the top ten symbols by weekly gain for the four most recent weeks."""
    return _run_view_stream(
        WeeklyLeaderboard(Warehouse.scratch(spark, "leaderboard")),
        InputTables(spark, data_dir),
    )


def _run_view_stream(
    view: QuoteBoard | WeeklyLeaderboard, tables: InputTables
) -> DataFrame:
    folder = new_scratch_path(tables.spark, "landing")
    view.seed(tables.stocks)
    replay(tables.bar_writes, folder, lambda: view.follow(folder))
    return view.read()
