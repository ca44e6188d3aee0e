"""End-to-end scheduled job: fetch quotes for every due run and load them into the price table.

All runs are processed together as DataFrames. Each ticker is fetched and parsed once per day, regardless of how many
watchlists contain it, and a failed ticker does not block the others.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_format,
    isnull,
    lit,
    make_dt_interval,
    posexplode,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from barkeep.analytics.schedule import due_days
from barkeep.concurrency import run_concurrently
from barkeep.ingest.prices import summarize_coverage, set_up, with_lineage
from barkeep.ingest.run_log import record_watchlists
from barkeep.operators.dedupe import earliest_per_key
from barkeep.operators.skew import skew_join
from barkeep.schemas import RESPONSES
from barkeep.scratch import materialize, written
from barkeep.sources.documents import (
    flatten,
    is_fully_valid,
    is_usable,
    read_documents,
    with_failure_reason,
)
from barkeep.sources.recorded_replies import RecordedReplies
from barkeep.storage.warehouse import Warehouse

RUN_HOUR = 18
STAGES = ("extract", "transform", "load")

# Maps requests (`symbol`, `day`) to the attempts that received a response, adding `attempt`, `http_status` and `body`.
FetchService = Callable[[DataFrame], DataFrame]

_REQUEST_KEY = ["symbol", "day"]


def run_schedule(
    warehouse: Warehouse,
    schedules: DataFrame,
    watchlists: DataFrame,
    service: FetchService,
    until: date,
) -> DataFrame:
    """Execute unrecorded runs due up to `until`; record and return their ticker and row counts.

    Each watchlist entry uses the first usable response for its day, which is loaded only if every bar is valid. Bars
    from later days take precedence. Runs are recorded last, so an interrupted job can be restarted safely and
    rerunning a completed job loads nothing.
    """
    set_up(warehouse)
    warehouse.runs.open_for_writing()
    runs = materialize(
        _due_runs(schedules, until).join(warehouse.runs.read(), "run_id", "left_anti")
    )
    # A watchlist runs at most once per day, so the join fan-out per entry is bounded by the number of days.
    entries = materialize(skew_join(watchlists, runs, ["list_id"], spread_by=["slot"]))

    with written(
        read_documents(service(entries.select(*_REQUEST_KEY).distinct())), "documents"
    ) as documents:
        first_responses = materialize(_select_first_responses(documents))
        accepted = documents.where(is_fully_valid()).join(
            first_responses, [*_REQUEST_KEY, "attempt"], "left_semi"
        )
        bars = with_lineage(
            flatten(accepted).withColumn("fetched_at", _scheduled_start_time("day")),
            "schedule",
            "attempt",
        )
        outcomes = skew_join(
            entries,
            first_responses,
            _REQUEST_KEY,
            spread_by=["run_id", "slot"],
            how="left",
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.prices.upsert(bars),
            lambda: record_watchlists(warehouse, entries),
            lambda: warehouse.run_tasks.upsert(_build_task_rows(outcomes)),
        )
    warehouse.runs.append(runs)

    totals = outcomes.groupBy("run_id").agg(
        count("*").alias("n_tickers"), F.sum("n_rows").alias("rows_written")
    )
    report = (
        runs.select("run_id", "list_id", "day").join(totals, "run_id", "left").fillna(0)
    )
    return warehouse.record_report("run_totals", report)


def land_scheduled_responses(
    warehouse: Warehouse,
    schedules: DataFrame,
    watchlists: DataFrame,
    service: RecordedReplies,
    until: date,
) -> None:
    """Run only the extract step: land the response to every attempt for each due ticker, to be loaded later.

    Each day's fetches form one run, whose ID is the date as yyyyMMdd. Rerunning a day appends duplicate responses.
    """
    entries = skew_join(
        watchlists, due_days(schedules, lit(until)), ["list_id"], spread_by=["slot"]
    )
    ended_at = _scheduled_start_time("day") + make_dt_interval(secs=col("seconds"))
    responses = service.attempts(
        materialize(entries.select(*_REQUEST_KEY).distinct())
    ).withColumns(
        {
            "response_id": xxhash64(*_REQUEST_KEY, "attempt"),
            "run_id": date_format("day", "yyyyMMdd").cast("bigint"),
            "fetched_at": ended_at,
            "landed_at": ended_at,
        }
    )
    responses.select(*RESPONSES).write.mode("append").parquet(
        warehouse.responses_folder
    )


def entry_results(warehouse: Warehouse) -> DataFrame:
    """Return each scheduled run entry's outcome and the sum of its symbol's closing prices, using only stored data."""
    outcomes = (
        warehouse.run_tasks.read()
        .groupBy("run_id", "slot")
        .agg(
            F.max(when(col("state") == "failed", col("stage"))).alias("failed_stage"),
            F.sum("n_rows").alias("rows_written"),
        )
    )
    price_sums = summarize_coverage(warehouse.bars()).select("symbol", "price_sum")
    entries = skew_join(
        warehouse.run_lists.read(),
        price_sums,
        ["symbol"],
        spread_by=["run_id", "slot"],
        how="left",
    )
    day = col("started_at").cast("date").alias("day")
    results = entries.join(outcomes, ["run_id", "slot"])
    return results.select(
        "list_id", day, "slot", "symbol", "failed_stage", "rows_written", "price_sum"
    )


def _due_runs(schedules: DataFrame, until: date) -> DataFrame:
    """Return due runs with IDs hashed from list and day. IDs are negative to avoid collisions with manual runs."""
    return due_days(schedules, lit(until)).withColumns(
        {
            "run_id": xxhash64("list_id", "day").bitwiseOR(-(2**63)),
            "started_at": _scheduled_start_time("day"),
            "kind": lit("schedule"),
            "output_size": lit("compact"),
        }
    )


def _scheduled_start_time(date_col: str) -> Column:
    return col(date_col).cast("timestamp_ntz") + make_dt_interval(hours=lit(RUN_HOUR))


def _select_first_responses(documents: DataFrame) -> DataFrame:
    """Return the first usable response per request, falling back to the first failure to report its reason."""
    flagged = documents.withColumns(
        {"unusable": ~is_usable(), "n_rows": when(is_fully_valid(), size("bars.date"))}
    )
    summaries = with_failure_reason(flagged).select(
        *_REQUEST_KEY, "attempt", "unusable", "problem", "reason", "n_rows"
    )
    return earliest_per_key(summaries, _REQUEST_KEY, ["unusable", "attempt"])


def _build_task_rows(outcomes: DataFrame) -> DataFrame:
    """Explode each entry's outcome into one row per stage. `n_rows` is zero except for a completed load stage."""
    is_extracted = col("unusable").eqNullSafe(False)
    step = col("step")
    failed_step = (
        when(~is_extracted, 0).when(isnull("n_rows"), 1).otherwise(len(STAGES))
    )
    is_failed = step == failed_step
    return outcomes.select(
        "*", posexplode(lit(list(STAGES))).alias("step", "stage")
    ).withColumns(
        {
            "state": when(step < failed_step, "completed")
            .when(is_failed, "failed")
            .otherwise("skipped"),
            "problem": when(is_failed, coalesce("problem", lit("no_answer"))),
            "reason": when(is_failed, col("reason")),
            "n_rows": when(col("stage") == "load", zeroifnull("n_rows")).otherwise(0),
        }
    )
