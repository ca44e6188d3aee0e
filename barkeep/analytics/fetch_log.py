"""Fetch metrics for runs, retries and request quota usage. Duplicate responses are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from barkeep.functions.dates import seconds_between
from barkeep.operators.running import running_sum
from barkeep.operators.skew import skew_join
from barkeep.scratch import materialize
from barkeep.sources.documents import is_usable, read_envelopes

# Maximum number of requests the API allows per day.
DAILY_REQUEST_QUOTA = 25

# Possible outcomes for a ticker in a run: a usable response on the first attempt, after a retry, or never.
OUTCOMES = ("first_try", "recovered", "failed")


def retry_outcomes(responses: DataFrame) -> DataFrame:
    """Return the failed attempt count, last failure reason and recovery time per run and ticker."""
    return _summarize_ticker_attempts(responses).drop("ended_at")


def run_summaries(
    runs: DataFrame, watchlists: DataFrame, responses: DataFrame
) -> DataFrame:
    """Summarize each recorded run with its watchlist size, requested ticker count, outcome counts and duration.

    Fewer requested than listed tickers means the run stopped early or was interrupted. `seconds` spans its start to its
    last response. If `watchlists` has a `run_id`, like a warehouse's `run_lists`, each run uses its own list snapshot.
    """
    outcome_cols = [f"n_{outcome}" for outcome in OUTCOMES]
    run_stats = (
        _summarize_ticker_attempts(responses)
        .groupBy("run_id")
        .agg(
            count("*").alias("n_asked"),
            *[
                count_if(col("outcome") == outcome).alias(name)
                for outcome, name in zip(OUTCOMES, outcome_cols)
            ],
            F.max("ended_at").alias("ended_at"),
        )
    )
    join_key = "run_id" if "run_id" in watchlists.columns else "list_id"
    list_sizes = watchlists.groupBy(join_key).agg(
        count_distinct("symbol").alias("n_listed")
    )
    return (
        skew_join(runs, list_sizes, [join_key], spread_by=["run_id"], how="left")
        .join(run_stats, "run_id", "left")
        .select(
            "run_id",
            "list_id",
            "started_at",
            *[
                zeroifnull(name).alias(name)
                for name in ("n_listed", "n_asked", *outcome_cols)
            ],
            seconds_between(col("started_at"), col("ended_at")).alias("seconds"),
        )
    )


def quota_usage(
    responses: DataFrame, runs: DataFrame, daily_quota: int = DAILY_REQUEST_QUOTA
) -> DataFrame:
    """Return request and retry counts, peak requests per minute and the quota breach time per watchlist and day.

    Each request emits a +1 event when made and a -1 event 60 seconds later. The sliding-window peak is the maximum
    running sum of these events, which avoids a self-join.
    """
    requests = responses.select("response_id", "run_id", "attempt", "fetched_at")
    joined = skew_join(
        requests,
        runs.select("run_id", "list_id"),
        ["run_id"],
        spread_by=["response_id"],
    ).distinct()
    fetched_at = col("fetched_at")
    events = array(
        struct(fetched_at.alias("at"), lit(1).alias("step")),
        struct(
            (fetched_at + expr("INTERVAL 60 SECONDS")).alias("at"),
            lit(-1).alias("step"),
        ),
    )
    is_request = col("step") > 0
    event_totals = materialize(
        joined.select(
            "list_id", fetched_at.cast("date").alias("day"), "attempt", inline(events)
        )
        .groupBy("list_id", "day", "at")
        .agg(
            F.sum("step").alias("step"),
            count_if(is_request).alias("requests"),
            count_if(is_request & (col("attempt") > 1)).alias("retries"),
        )
    )
    return (
        running_sum(
            event_totals,
            ["list_id", "day"],
            ["at"],
            {"in_last_minute": "step", "so_far": "requests"},
        )
        .groupBy("list_id", "day")
        .agg(
            F.sum("requests").alias("n_requests"),
            F.sum("retries").alias("n_retries"),
            F.max("in_last_minute").alias("peak_per_minute"),
            F.min(when(col("so_far") > daily_quota, col("at"))).alias("over_quota_at"),
        )
    )


def fetch_outcome() -> Column:
    """Classify a request's outcome using the columns from `read_envelopes`."""
    problem = col("problem")
    return (
        when(is_usable(), "ok")
        .when(problem == "not_json_object", "malformed")
        .when(problem != "no_series", problem)
        .when(coalesce("note", "information").isNotNull(), "throttled")
        .when(col("error_message").isNotNull(), "unknown_ticker")
        .otherwise("no_series")
    )


def _summarize_ticker_attempts(responses: DataFrame) -> DataFrame:
    projected = responses.select(
        "response_id", "run_id", "symbol", "fetched_at", "http_status", "body"
    )
    attempts = read_envelopes(projected).select(
        "run_id",
        "symbol",
        struct("fetched_at", "response_id").alias("turn"),
        is_usable().alias("usable"),
        "reason",
    )
    sort_key, usable = col("turn"), col("usable")
    first = F.min(sort_key)
    first_usable = F.min(when(usable, sort_key))
    outcome = (
        when(first_usable.isNull(), "failed")
        .when(first_usable == first, "first_try")
        .otherwise("recovered")
    )
    return (
        attempts.distinct()
        .groupBy("run_id", "symbol")
        .agg(
            count("*").alias("n_attempts"),
            count_if(~usable).alias("n_failed"),
            outcome.alias("outcome"),
            seconds_between(first["fetched_at"], first_usable["fetched_at"]).alias(
                "wait_seconds"
            ),
            max_by("reason", when(~usable, sort_key)).alias("last_reason"),
            F.max("turn.fetched_at").alias("ended_at"),
        )
    )
