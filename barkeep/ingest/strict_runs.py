"""Fail-fast load: each run processes its watchlist in order and stops at the first failure.

To avoid looping over tickers or joining a run to its entire watchlist, only its responses are joined to the list.
An entry is loaded if its position equals the running count of successes, which means no earlier entry is missing.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, size, when, zeroifnull

from barkeep.concurrency import run_concurrently
from barkeep.ingest.prices import set_up, with_lineage
from barkeep.operators.dedupe import earliest_per_key
from barkeep.operators.running import running_count
from barkeep.operators.skew import get_rows_per_task, skew_join, salt_join_inputs
from barkeep.scratch import materialize, written
from barkeep.sources.documents import (
    flatten,
    is_usable,
    read_documents,
    with_failure_reason,
)
from barkeep.storage.warehouse import Warehouse

# The initial attempt plus three retries.
MAX_ATTEMPTS = 4


def load_runs_strictly(
    warehouse: Warehouse,
    runs: DataFrame,
    watchlists: DataFrame,
    responses: DataFrame,
    max_attempts: int = MAX_ATTEMPTS,
) -> DataFrame:
    """Upsert the bars each run fetched before its first failed entry; record and return each run's outcome.

    Each entry uses the earliest usable response among its attempts. It fails if there is none or a bar is invalid.
    """
    set_up(warehouse)
    with written(
        read_documents(responses.where(col("attempt") <= max_attempts)), "documents"
    ) as documents:
        first_responses, (runs, entries) = run_concurrently(
            warehouse.spark,
            lambda: materialize(_select_first_responses(documents)),
            lambda: _prepare_runs_and_entries(runs, watchlists),
        )
        loaded = materialize(_get_loaded_entries(runs, entries, first_responses))
        # No need to deduplicate documents here: the upsert keeps one row per key.
        accepted = documents.join(
            loaded.select("response_id").distinct(), "response_id", "left_semi"
        )
        _, outcomes = run_concurrently(
            warehouse.spark,
            lambda: warehouse.prices.upsert(
                materialize(with_lineage(flatten(accepted), "response", "response_id"))
            ),
            lambda: warehouse.record_report(
                "run_outcomes",
                _compute_run_outcomes(runs, entries, first_responses, loaded),
            ),
        )
        return outcomes


def _prepare_runs_and_entries(
    runs: DataFrame, watchlists: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return runs and watchlist entries with their position (`place`). Lists with many runs are salted via `lane`."""
    entries = running_count(watchlists, ["list_id"], ["slot"], "place")
    return salt_join_inputs(
        runs.select("run_id", "list_id"),
        entries,
        ["list_id"],
        ["run_id"],
        _fan_out_factor(runs),
    )


def _fan_out_factor(df: DataFrame) -> int:
    """Return the largest n for which joining n runs to n entries fits within the target rows per task."""
    return math.isqrt(get_rows_per_task(df.sparkSession))


def _select_first_responses(documents: DataFrame) -> DataFrame:
    """Return the first usable response per run and symbol, falling back to the first failure to report its reason."""
    order_by = ["unusable", "fetched_at", "response_id"]
    summaries = with_failure_reason(
        documents.withColumn("unusable", ~is_usable())
    ).select(
        "run_id",
        "symbol",
        *order_by,
        "problem",
        "reason",
        size("bars.date").alias("n_rows")
    )
    return earliest_per_key(summaries, ["run_id", "symbol"], order_by)


def _get_loaded_entries(
    runs: DataFrame, entries: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return one row per entry loaded by each run, with the `response_id` and `n_rows` of the response used."""
    valid_responses = responses.where(col("problem").isNull()).select(
        "run_id", "symbol", "response_id", "n_rows"
    )
    run_responses = skew_join(valid_responses, runs, ["run_id"], spread_by=["symbol"])
    join_keys = ["list_id", "lane", "symbol"]
    succeeded = materialize(
        skew_join(
            entries,
            run_responses,
            join_keys,
            spread_by=["place"],
            weight=_fan_out_factor(runs),
        )
    )
    return running_count(succeeded, ["run_id"], ["place"], "count").where(
        col("count") == col("place")
    )


def _compute_run_outcomes(
    runs: DataFrame, entries: DataFrame, responses: DataFrame, loaded: DataFrame
) -> DataFrame:
    """Return each run's status and totals. A run failed if its watchlist has an entry after the last one loaded."""
    totals = (
        loaded.unionByName(runs, allowMissingColumns=True)
        .groupBy("run_id", "list_id", "lane")
        .agg(
            count("place").alias("tickers_loaded"),
            zeroifnull(F.sum("n_rows")).alias("rows_written"),
        )
    )
    is_failed = col("symbol").isNotNull()
    return (
        totals.withColumn("place", col("tickers_loaded") + 1)
        .join(entries, ["list_id", "lane", "place"], "left")
        .join(responses, ["run_id", "symbol"], "left")
        .select(
            "run_id",
            when(is_failed, "failed").otherwise("completed").alias("status"),
            "tickers_loaded",
            "rows_written",
            col("symbol").alias("failed_symbol"),
            col("slot").alias("failed_slot"),
            when(is_failed, coalesce("problem", lit("no_response"))).alias("problem"),
            "reason",
        )
    )
