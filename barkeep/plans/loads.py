"""Batch load jobs. Each loads the input tables into storage and returns a result read back from it."""

import logging
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from barkeep.analytics.fetch_log import fetch_outcome
from barkeep.analytics.leaderboards import recent_weekly_ranks
from barkeep.ingest.files import land_latest_bodies, load_files
from barkeep.ingest.indicator_table import build_indicators, refresh_indicators
from barkeep.ingest.legacy import migrate
from barkeep.ingest.prices import (
    summarize_coverage,
    import_prices,
    set_up,
    compute_control_totals,
)
from barkeep.ingest.responses import OnError, load_responses
from barkeep.ingest.scheduled import (
    entry_results,
    land_scheduled_responses,
    run_schedule,
)
from barkeep.ingest.strict_runs import load_runs_strictly
from barkeep.ingest.untyped import import_legacy_prices, load_responses_as_text
from barkeep.ingest.writes import (
    append_strictly,
    load_incrementally,
    load_with_audit,
    load_writes,
)
from barkeep.schemas import BAR_COLUMNS, PRICE_KEY
from barkeep.scratch import materialize, new_scratch_path
from barkeep.sources.documents import read_envelopes
from barkeep.sources.recorded_replies import RecordedReplies
from barkeep.sources.tables import InputTables
from barkeep.sources.writes import get_latest_writes
from barkeep.storage.csv_export import export_sorted, read_export
from barkeep.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

LAST_SCHEDULED_DAY = date(2026, 1, 30)


def price_table_setup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price table's control totals after creation, after loading, and after rerunning setup.

    Every load starts with setup, so setup must be idempotent. The last two rows demonstrate this.
    """
    warehouse = Warehouse.scratch(spark, "setup")

    def snapshot_totals(stage: str) -> DataFrame:
        return materialize(
            compute_control_totals(warehouse.bars()).select(
                lit(stage).alias("stage"), "*"
            )
        )

    set_up(warehouse)
    created_totals = snapshot_totals("created")
    import_prices(warehouse, InputTables(spark, data_dir).stocks)
    loaded_totals = snapshot_totals("loaded")
    set_up(warehouse)
    return created_totals.union(loaded_totals).union(snapshot_totals("setup_repeated"))


def daily_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, flatten and upsert the fetched documents, then return the price table.

    This is the main job. It records failed responses with their reason and reports the rows written.
    """
    tables = InputTables(spark, data_dir)
    warehouse = create_seeded_warehouse(tables, "daily-ingest")
    load_responses(warehouse, tables.responses)
    return warehouse.bars()


def first_run_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty warehouse from the documents and return the coverage per symbol.

    This is the initial load of a new installation: it creates the table, then loads all fetched history.
    """
    warehouse = Warehouse.scratch(spark, "backfill")
    load_responses(warehouse, InputTables(spark, data_dir).responses)
    return summarize_coverage(warehouse.bars())


def ingest_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every valid bar and return the price table with each row's source response ID.

    Invalid bars and documents are quarantined with a reason, so one invalid bar does not block a ticker's other bars.
    """
    tables = InputTables(spark, data_dir)
    warehouse = create_seeded_warehouse(tables, "quarantine")
    load_responses(warehouse, tables.responses, OnError.REJECT_BAR)
    return warehouse.prices.read().select(
        *BAR_COLUMNS, col("source_id").alias("response_id")
    )


def ingest_stop_on_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run's watchlist in order, stopping at the first failure, and return the outcome per run.

    Data fetched before the failure is upserted, and the failure reason is recorded.
    """
    tables = InputTables(spark, data_dir)
    warehouse = create_seeded_warehouse(tables, "strict-runs")
    outcomes = load_runs_strictly(
        warehouse, tables.flow_runs, tables.watchlists, tables.responses
    )
    return outcomes.select(
        "run_id", "status", "tickers_loaded", "rows_written", "failed_symbol"
    )


def ingest_skip_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each run atomically, skipping API error responses, and return the untyped table.

    This supports consumers of the legacy table, which stores dates and values as raw strings.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "untyped")
    import_legacy_prices(warehouse, tables.legacy_stocks)
    load_responses_as_text(warehouse, tables.responses)
    return warehouse.legacy_prices.read().select(*BAR_COLUMNS)


def ingest_to_weekly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: load the fetched documents, then rank symbols for the four latest stored weeks."""
    tables = InputTables(spark, data_dir)
    warehouse = create_seeded_warehouse(tables, "daily-ingest")
    load_responses(warehouse, tables.responses)
    return recent_weekly_ranks(warehouse.recent_bars(weeks=4), weeks=4)


def scheduled_fetch_and_load(
    spark: SparkSession, data_dir: str, until: date = LAST_SCHEDULED_DAY
) -> DataFrame:
    """Run the schedule up to `until` and return the stored result for each watchlist ticker in each run.

    This is the full pipeline: it fetches from the recorded replies, loads the prices, and records each run with its
    watchlist and the state of each extract, transform and load task.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "scheduled")
    run_schedule(
        warehouse,
        tables.list_schedules,
        tables.watchlists,
        RecordedReplies(tables.service_replies),
        until,
    )
    return entry_results(warehouse)


def live_fetch_with_retries(
    spark: SparkSession, data_dir: str, until: date = LAST_SCHEDULED_DAY
) -> DataFrame:
    """Fetch every watchlist ticker each weekday at 18:00 and return the landed responses' times and outcomes.

    Each ticker is retried up to three times, 20 seconds apart. Recorded replies simulate the service; the `fetch`
    command applies the same retry policy to the live service.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "fetch")
    service = RecordedReplies(tables.service_replies)
    land_scheduled_responses(
        warehouse, tables.list_schedules, tables.watchlists, service, until
    )
    envelopes = read_envelopes(InputTables(spark, warehouse.root).responses)
    return envelopes.select(
        "symbol",
        "attempt",
        "fetched_at",
        "http_status",
        fetch_outcome().alias("outcome"),
    )


def landed_files_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each ticker's latest response as a JSON file and return a new price table loaded from those files.

    This is the ingestion path for fetchers that write plain files. Files that fail to load are recorded with a reason.
    """
    folder = new_scratch_path(spark, "landing")
    warehouse = Warehouse.scratch(spark, "landed-files")
    land_latest_bodies(InputTables(spark, data_dir).responses, folder)
    load_files(warehouse, folder)
    return warehouse.bars()


def upsert_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the flattened rows, keeping the latest fetch per key, and return the price table."""
    tables = InputTables(spark, data_dir)
    warehouse = create_seeded_warehouse(tables, "upsert")
    load_writes(warehouse, tables.bar_writes)
    return warehouse.bars()


def load_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the flattened rows and return audit counts of inserted, updated and stale rows per batch and ticker.

    The price table holds only the latest version of each row; the audit accounts for every write.
    """
    tables = InputTables(spark, data_dir)
    audit = load_with_audit(
        create_seeded_warehouse(tables, "receipts"), tables.bar_writes
    )
    log.info("The load wrote %d rows", audit.rows_written)
    return audit.per_ticker


def ingest_resume_after_stop(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2026, 1, 21)
) -> DataFrame:
    """Simulate failure recovery: load in two increments, fail before the second is recorded, then resume.

    `loaded_in` is the increment that each row came from, or 0 for pre-existing rows.
    """
    tables = InputTables(spark, data_dir)
    warehouse = create_seeded_warehouse(tables, "resume")

    def fail_on_second_increment(increment: int) -> None:
        if increment == 2:
            raise InterruptedError(f"stopped in increment {increment}")

    try:
        load_incrementally(
            warehouse,
            tables.bar_writes,
            [cutoff],
            after_writing=fail_on_second_increment,
        )
    except InterruptedError as error:
        log.info("The load was %s; starting it again", error)
    load_incrementally(Warehouse(spark, warehouse.root), tables.bar_writes, [cutoff])
    return warehouse.prices.read().select(
        *BAR_COLUMNS, coalesce("increment", lit(0)).alias("loaded_in")
    )


def strict_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert batches under a primary key constraint and return each batch's outcome and any rejection reason.

    This is for imports that must not modify existing rows. Each batch is inserted atomically.
    """
    tables = InputTables(spark, data_dir)
    return append_strictly(
        create_seeded_warehouse(tables, "strict-append"), tables.bar_writes
    )


def legacy_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the parseable rows of the untyped table and return the price table with each row's origin.

    Existing rows are never overwritten and unparseable rows are quarantined, so the legacy table can be retired safely.
    """
    tables = InputTables(spark, data_dir)
    warehouse = create_seeded_warehouse(tables, "migration")
    migrate(warehouse, tables.legacy_stocks, check_key=False)
    origin = when(col("origin") == "legacy", "legacy").otherwise("current")
    return warehouse.prices.read().select(*BAR_COLUMNS, origin.alias("origin"))


def sorted_price_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the price table to sorted CSV files and read it back with each row's position in the export.

    The files are for tools that can't read Parquet; the round trip shows that precision and whitespace are preserved.
    """
    folder = new_scratch_path(spark, "export")
    export_sorted(InputTables(spark, data_dir).stocks, folder)
    return read_export(spark, folder)


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the stored table of moving averages, daily change and week-to-date gain.

    The table is precomputed so that consumers don't have to run the window functions themselves.
    """
    warehouse = Warehouse.scratch(spark, "indicators")
    build_indicators(warehouse, InputTables(spark, data_dir).stocks)
    return warehouse.indicators.read()


def indicator_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the indicator table from the flattened rows and return the rewritten rows.

    Most incoming rows match what is stored, so only new or changed days and the six rows after each are written.
    """
    tables = InputTables(spark, data_dir)
    warehouse = Warehouse.scratch(spark, "indicator-refresh")
    build_indicators(warehouse, tables.stocks)
    refreshed = refresh_indicators(warehouse, get_latest_writes(tables.bar_writes))
    return refreshed.select(
        *PRICE_KEY, "price", "touched", "moving_avg_7d", "pct_change"
    )


def create_seeded_warehouse(tables: InputTables, purpose: str) -> Warehouse:
    """Create a warehouse whose price table is seeded with a copy of `stocks`. The source is never modified."""
    warehouse = Warehouse.scratch(tables.spark, purpose)
    import_prices(warehouse, tables.stocks, check_key=False)
    return warehouse
