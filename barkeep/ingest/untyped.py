"""Load the legacy untyped table without retries or value validation. Each run is all-or-nothing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    element_at,
    exists,
    inline,
    lit,
    map_keys,
    map_values,
    reverse,
    size,
    when,
)

from barkeep.concurrency import run_concurrently
from barkeep.ingest.prices import count_rows, report_rows_written
from barkeep.operators.skew import skew_join
from barkeep.scratch import materialize
from barkeep.sources.documents import BAR_KEYS, is_usable, read_as_text
from barkeep.storage.warehouse import VERSION_ORDER, Warehouse


def import_legacy_prices(warehouse: Warehouse, legacy_stocks: DataFrame) -> None:
    """Import an existing untyped table, keyed by symbol and date, without overwriting stored rows."""
    unversioned = legacy_stocks.withColumns(dict.fromkeys(VERSION_ORDER, lit(None)))
    warehouse.legacy_prices.insert_absent(unversioned, unique=True)


def load_responses_as_text(warehouse: Warehouse, responses: DataFrame) -> DataFrame:
    """Upsert first-attempt responses into the untyped table as strings; record and return the row counts.

    A JSON object without the series key is an error message: its ticker is skipped and the run continues. Any other
    body that is not a series of complete bars invalidates its entire run. Both are recorded in `skipped_responses`.
    """
    documents = materialize(_classified(responses.where(col("attempt") == 1)))
    invalid_runs = (
        documents.where(col("problem") == "voids_run").select("run_id").distinct()
    )
    usable = documents.where(is_usable())
    accepted = skew_join(
        usable, invalid_runs, ["run_id"], spread_by=["response_id"], how="left_anti"
    )
    bars = accepted.select(
        "symbol", "fetched_at", col("response_id").alias("source_id"), inline("series")
    ).select(
        "symbol",
        col("key").alias("date"),
        *[_last_value(col("value"), key).alias(name) for name, key in BAR_KEYS.items()],
        *VERSION_ORDER,
    )
    counts, *_ = run_concurrently(
        warehouse.spark,
        lambda: count_rows(accepted, size("series")),
        lambda: warehouse.legacy_prices.upsert(materialize(bars)),
        lambda: warehouse.skipped_responses.insert_absent(
            documents.where(~is_usable())
        ),
    )
    return report_rows_written(warehouse, counts)


def _classified(responses: DataFrame) -> DataFrame:
    """Parse each response's `series`, ignoring HTTP status, and set `problem` to 'skipped', 'voids_run' or null."""
    documents = read_as_text(responses.withColumn("http_status", lit(200)))
    required_keys = lit(list(BAR_KEYS.values()))
    is_incomplete = exists(
        "series",
        lambda entry: size(array_except(required_keys, _keys(entry["value"]))) > 0,
    )
    is_error_message = (col("problem") == "no_series") & ~col("has_series_key")
    return documents.withColumn("incomplete", is_incomplete).withColumns(
        {
            "problem": when(is_error_message, "skipped").when(
                ~is_usable() | col("incomplete"), "voids_run"
            ),
            "reason": when(
                col("incomplete"), "a bar lacks one of its four keys"
            ).otherwise(col("reason")),
        }
    )


def _keys(bar: Column) -> Column:
    """Return the bar's keys, or an empty array if it is not a JSON object."""
    return coalesce(map_keys(bar), array())


def _last_value(bar: Column, key: str) -> Column:
    """Return the bar's last value for `key`. A plain map lookup would return the first if the key is duplicated."""
    position_from_end = array_position(reverse(map_keys(bar)), key).cast("int")
    return element_at(map_values(bar), -position_from_end)
