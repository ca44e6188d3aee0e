"""Inspect fetched payloads without loading them. Duplicate responses are counted once.

Each report passes only the required columns to the parser and shuffles parsed fields rather than raw bodies.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, size, trim, upper, when

from barkeep.operators.barrier import with_optimizer_barrier
from barkeep.operators.skew import skew_join, use_all_cores
from barkeep.schemas import BAR_COLUMNS
from barkeep.scratch import materialize
from barkeep.sources.documents import (
    bad_bars,
    flatten,
    is_fully_valid,
    is_usable,
    read_documents,
    read_envelopes,
    stated_symbol,
)

_RESPONSE_COLUMNS = ("response_id", "symbol", "http_status", "body")


def valid_bars(responses: DataFrame) -> DataFrame:
    """Return all valid bars from usable responses, before any upsert."""
    usable = (
        read_documents(responses.select(*_RESPONSE_COLUMNS))
        .where(is_usable())
        .select("response_id", "symbol", "bars")
    )
    return flatten(usable.dropDuplicates(["response_id"])).select(
        "response_id", *BAR_COLUMNS
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Return responses without a daily series, with the failure type and the reason reported by the API."""
    envelopes = read_envelopes(responses.select(*_RESPONSE_COLUMNS))
    return (
        envelopes.where(~is_usable())
        .select("response_id", "symbol", "problem", "reason")
        .distinct()
    )


def failed_bars(responses: DataFrame) -> DataFrame:
    """Return bars in usable responses that fail type conversion, with the first invalid field."""
    documents = read_documents(responses.select(*_RESPONSE_COLUMNS))
    return (
        bad_bars(documents)
        .select("response_id", "date_text", "symbol", "field", "problem")
        .distinct()
    )


def run_totals(responses: DataFrame) -> DataFrame:
    """Count rows written per run and ticker, alongside each run's total row and ticker counts."""
    documents = read_documents(responses.select("run_id", *_RESPONSE_COLUMNS))
    n_rows = when(is_fully_valid(), size("bars")).otherwise(0).alias("n_rows")
    per_response = documents.select(
        "response_id", "run_id", "symbol", n_rows
    ).distinct()
    per_ticker = materialize(
        per_response.groupBy("run_id", "symbol").agg(
            F.sum("n_rows").alias("rows_written")
        )
    )
    per_run = per_ticker.groupBy("run_id").agg(
        F.sum("rows_written").alias("run_rows"), count("*").alias("run_tickers")
    )
    return skew_join(per_ticker, per_run, ["run_id"], spread_by=["symbol"])


def symbol_mismatches(responses: DataFrame) -> DataFrame:
    """Find tickers whose response metadata reports a different symbol, with response counts and fetch time ranges.

    Bars are stored under the requested symbol, so these tickers may contain another listing's prices.
    `same_spelling` flags symbols that differ only in case or leading and trailing spaces.
    """
    successful = responses.where(col("http_status") < 400).select(
        "response_id", "symbol", "fetched_at", "body"
    )
    parsed = (
        use_all_cores(successful)
        .withColumn("stated_symbol", stated_symbol())
        .drop("body")
    )
    requested = col("symbol")
    reported = col("stated_symbol")
    return (
        with_optimizer_barrier(parsed)
        .where(requested != reported)
        .groupBy("symbol", "stated_symbol")
        .agg(
            count_distinct("response_id").alias("n_responses"),
            F.min("fetched_at").alias("first_fetched_at"),
            F.max("fetched_at").alias("last_fetched_at"),
        )
        .withColumn("same_spelling", upper(trim(requested)) == upper(trim(reported)))
    )
