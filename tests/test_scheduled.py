"""Tests for the scheduled job, using a table of synthetic service responses."""

from datetime import datetime

from barkeep.analytics.fetch_log import retry_outcomes
from barkeep.ingest.scheduled import (
    entry_results,
    land_scheduled_responses,
    run_schedule,
)
from barkeep.schemas import LIST_SCHEDULES, SERVICE_REPLIES, WATCHLISTS
from barkeep.sources.recorded_replies import RecordedReplies
from barkeep.sources.tables import InputTables
from tests.support import (
    collect_closes,
    list_data_files,
    day,
    document,
    collect_sorted_tuples,
    table,
)

REPLIES = [
    ("A", day(4), 1, 31, 200, document({day(4): "99"})),
    ("A", day(4), 2, 30, 200, document({day(3): "1", day(4): "2"})),
    ("A", day(4), 3, 0, 200, document({day(4): "99"})),
    ("A", day(5), 1, 0, 200, document({day(5): "99"})),
    ("A", day(7), 4, 0, 200, document({day(4): "3"})),
    ("B", day(4), 1, 0, 200, document({day(3): "1", day(4): "N/A"})),
    ("B", day(4), 2, 0, 200, document({day(4): "99"})),
    ("B", day(7), 2, 0, 200, '{"Note": "slow down"}'),
    ("B", day(7), 5, 0, 200, document({day(7): "99"})),
]


def test_scheduled_runs_execute_once_and_persist_watchlists_and_tasks(spark, warehouse):
    def run_until(end_date):
        schedules_df = table(
            spark, LIST_SCHEDULES, (1, day(4), None), (1, day(7), day(7))
        )
        watchlists_df = table(spark, WATCHLISTS, (1, 1, "B"), (1, 2, "A"))
        service = RecordedReplies(table(spark, SERVICE_REPLIES, *REPLIES))
        totals_df = run_schedule(
            warehouse, schedules_df, watchlists_df, service, end_date
        )
        return collect_sorted_tuples(totals_df, "day", "n_tickers", "rows_written")

    assert run_until(day(6)) == [(day(4), 2, 2)]
    assert run_until(day(7)) == [(day(7), 2, 1)]
    files_before = list_data_files(warehouse.prices.path)
    assert (
        run_until(day(7)) == []
        and list_data_files(warehouse.prices.path) == files_before
    )

    assert collect_closes(warehouse.bars()) == [("A", day(3), 1), ("A", day(4), 3)]
    assert collect_sorted_tuples(warehouse.runs.read(), "started_at") == [
        (datetime(2026, 1, day_of_month, 18),) for day_of_month in (9, 12)
    ]
    assert collect_sorted_tuples(entry_results(warehouse)) == [
        (1, day(4), 1, "B", "transform", 0, None),
        (1, day(4), 2, "A", None, 2, 4),
        (1, day(7), 1, "B", "extract", 0, None),
        (1, day(7), 2, "A", None, 1, 4),
    ]
    assert collect_sorted_tuples(
        warehouse.run_tasks.read().where("slot = 1"),
        "stage",
        "state",
        "problem",
        "reason",
    ) == [
        ("extract", "completed", None, None),
        ("extract", "failed", "no_series", "slow down"),
        *[("load", "skipped", None, None)] * 2,
        ("transform", "failed", "bad_bar", "bad_number in open of 2026-01-09"),
        ("transform", "skipped", None, None),
    ]


def test_retries_wait_twenty_seconds_after_response_or_timeout(spark, warehouse):
    schedules_df = table(spark, LIST_SCHEDULES, (1, day(4)))
    watchlists_df = table(spark, WATCHLISTS, (1, 1, "B"), (1, 2, "A"))
    service = RecordedReplies(table(spark, SERVICE_REPLIES, *REPLIES))
    land_scheduled_responses(warehouse, schedules_df, watchlists_df, service, day(7))
    responses_df = InputTables(spark, warehouse.root).responses
    fetch_times = [
        str(fetched_at)
        for (fetched_at,) in collect_sorted_tuples(
            responses_df.where("symbol = 'B'"), "fetched_at"
        )
    ]
    assert fetch_times == [
        "2026-01-09 18:00:00",
        *[f"2026-01-12 18:{mm_ss}" for mm_ss in ("00:30", "00:50", "01:40", "02:30")],
    ]
    assert collect_sorted_tuples(
        retry_outcomes(responses_df), "run_id", "symbol", "n_attempts", "outcome"
    ) == [
        (20260109, "A", 2, "recovered"),
        (20260109, "B", 1, "first_try"),
        (20260112, "A", 4, "recovered"),
        (20260112, "B", 4, "failed"),
    ]
