"""Read-only reports on API fetches and data loads."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from barkeep.analytics import fetch_log, payloads, quality, schedule, write_log
from barkeep.sources.tables import InputTables


def payload_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each fetched payload into typed rows, one per valid daily bar."""
    return payloads.valid_bars(InputTables(spark, data_dir).responses)


def payload_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return responses that contain no daily series, with the reason given by the API.

    The API reports throttling and unknown tickers with HTTP 200, so the status code alone does not identify them.
    """
    return payloads.failed_responses(InputTables(spark, data_dir).responses)


def bar_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bars that fail type conversion in otherwise usable payloads, with the first invalid field."""
    return payloads.failed_bars(InputTables(spark, data_dir).responses)


def symbol_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers whose response symbol differs from the symbol their bars are stored under."""
    return payloads.symbol_mismatches(InputTables(spark, data_dir).responses)


def ingest_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows written per run and ticker, with run-level totals."""
    return payloads.run_totals(InputTables(spark, data_dir).responses)


def retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each run's failed tickers, the failure reason, and whether a retry succeeded."""
    return fetch_log.retry_outcomes(InputTables(spark, data_dir).responses)


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run's duration and its listed, requested, recovered and failed tickers.

    Includes runs that aborted or never received a response, which reports based only on responses miss.
    """
    tables = InputTables(spark, data_dir)
    run_lists = tables.optional("run_lists")
    return fetch_log.run_summaries(
        tables.flow_runs,
        tables.watchlists if run_lists is None else run_lists,
        tables.responses,
    )


def request_quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each watchlist's daily request count, including retries, with the quota of 25.

    A watchlist that exceeds the quota or the per-minute rate limit receives throttling messages instead of prices.
    """
    tables = InputTables(spark, data_dir)
    return fetch_log.quota_usage(tables.responses, tables.flow_runs)


def missed_scheduled_runs(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Find weekdays on which a watchlist's scheduled run did not start, up to `as_of` or the last run of any kind.

    A run that never starts logs no failure, so it appears in no other report.
    """
    tables = InputTables(spark, data_dir)
    return schedule.missed_runs(
        tables.flow_runs, tables.optional("list_schedules"), as_of
    )


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the days a load inserts, updates or rewrites unchanged for each symbol.

    Fetches overlap by design, so the number of rows written says little about how much data changed.
    """
    tables = InputTables(spark, data_dir)
    return write_log.change_counts(tables.bar_writes, tables.stocks)


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report writes with duplicate keys within a batch, and which record deduplication would keep."""
    return write_log.key_violations(InputTables(spark, data_dir).bar_writes)


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows written and distinct days covered, per ticker and in total."""
    return write_log.load_counts(InputTables(spark, data_dir).bar_writes)


def price_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of closes that overlapping loads overwrote with a different value.

    An upsert keeps only the latest value; this shows what readers may have seen earlier.
    """
    tables = InputTables(spark, data_dir)
    return write_log.price_revisions(tables.bar_writes, tables.stocks)


def prices_as_of_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest close available for each run's tickers as of the run's start time.

    This point-in-time view reconstructs the data behind a decision, even if the table has since been overwritten.
    """
    tables = InputTables(spark, data_dir)
    return write_log.prices_as_of(
        tables.flow_runs, tables.watchlists, tables.bar_writes, tables.stocks
    )


def legacy_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile closes in the untyped legacy table against the current table, per symbol.

    Run this before a migration, which resolves conflicts in favour of the current table.
    """
    tables = InputTables(spark, data_dir)
    return quality.reconcile(tables.legacy_stocks, tables.stocks)


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct symbols and keys loaded, per fetch day and cumulatively.

    The estimates size an upsert in a single pass, without the shuffle that exact counts would require.
    """
    return write_log.distinct_key_estimates(InputTables(spark, data_dir).bar_writes)


def approx_frequent_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for at least 0.5% of all writes.

    These are reloaded far more often than one fetch a day would explain.
    """
    return write_log.frequent_symbols(InputTables(spark, data_dir).bar_writes)
