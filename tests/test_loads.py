"""Tests for warehouse state after loads, beyond the rows the named queries return. All response bodies are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from barkeep.analytics.leaderboards import recent_weekly_ranks
from barkeep.analytics.trends import with_indicators
from barkeep.ingest.files import land_latest_bodies, load_files
from barkeep.ingest.indicator_table import build_indicators, refresh_indicators
from barkeep.ingest.legacy import migrate
from barkeep.ingest.prices import import_prices
from barkeep.ingest.responses import InvalidResponseError, OnError, load_responses
from barkeep.ingest.strict_runs import load_runs_strictly
from barkeep.ingest.untyped import load_responses_as_text
from barkeep.ingest.writes import (
    append_strictly,
    load_incrementally,
    load_with_audit,
    load_writes,
)
from barkeep.operators.dedupe import DuplicateKeyError
from barkeep.schemas import (
    BAR_WRITES,
    FLOW_RUNS,
    PRICE_KEY,
    LEGACY_STOCKS,
    RESPONSES,
    STOCKS,
    OHLC_COLUMNS,
    WATCHLISTS,
)
from barkeep.sources.tables import InputTables
from barkeep.sources.writes import get_latest_writes
from barkeep.storage.warehouse import Warehouse
from tests.support import (
    NOON,
    assert_same_rows,
    bar,
    collect_closes,
    list_data_files,
    day,
    document,
    make_df,
    make_price_history,
    response,
    collect_sorted_tuples,
    collect_tuples,
    write,
)

THROTTLED_BODY = '{"Note": "slow down"}'


@pytest.fixture
def stocked(spark, warehouse) -> Warehouse:
    import_prices(warehouse, make_df(spark, STOCKS, make_price_history("A", [1, 1])))
    return warehouse


@pytest.fixture
def responses(spark):
    newer = response(1, "A", document({day(1): "3"}), minute=5)
    older = response(2, "A", document({day(1): "2", day(2): "2"}))
    malformed = response(3, "B", document({day(0): "4", day(1): "N/A"}))
    return make_df(
        spark,
        RESPONSES,
        [newer, older, older, malformed, malformed, response(4, "C", THROTTLED_BODY)],
    )


def test_import_rejects_duplicate_or_null_keys(spark, stocked):
    files_before = list_data_files(stocked.root)
    with pytest.raises(DuplicateKeyError, match="2 times"):
        import_prices(
            stocked, make_df(spark, STOCKS, [bar("B", day(0), 1), bar("B", day(0), 2)])
        )
    with pytest.raises(DuplicateKeyError, match="2 times"):
        migrate(
            stocked,
            make_df(spark, LEGACY_STOCKS, [{"symbol": "B", "date": "2026-01-05"}] * 2),
        )
    with pytest.raises(Exception, match="date must not be null"):
        import_prices(
            stocked, make_df(spark, STOCKS, [bar("B", day(0), 1), bar("B", None, 2)])
        )
    assert list_data_files(stocked.root) == files_before


def test_load_responses_reports_rejects_and_is_idempotent(stocked, responses):
    for _ in range(2):
        report_df = load_responses(stocked, responses)
        assert collect_sorted_tuples(report_df) == [(None, 3), ("A", 3)]
        assert collect_closes(stocked.bars()) == [
            ("A", day(0), 1),
            ("A", day(1), 3),
            ("A", day(2), 2),
        ]
        assert collect_sorted_tuples(
            stocked.rejected_responses.read(), "response_id", "problem", "reason"
        ) == [
            (3, "bad_bar", "bad_number in open of 2026-01-06"),
            (4, "no_series", "slow down"),
        ]
    assert (
        stocked.report_history("rows_written").select("edition").distinct().count() == 2
    )


def test_reject_bar_mode_quarantines_only_invalid_bar(warehouse, responses):
    for _ in range(2):
        load_responses(warehouse, responses, OnError.REJECT_BAR)
        assert collect_closes(warehouse.bars().where("symbol = 'B'")) == [
            ("B", day(0), 4)
        ]
        assert collect_tuples(warehouse.rejected_responses.read(), "response_id") == [
            (4,)
        ]
        ((date_text, bar_text, problem),) = collect_tuples(
            warehouse.rejected_bars.read(), "date_text", "bar_text", "problem"
        )
        assert (date_text, problem) == ("2026-01-06", "bad_number")
        assert (
            bar_text
            == '{"1. open": "N/A", "2. high": "N/A", "3. low": "N/A", "4. close": "N/A"}'
        )


def test_fail_mode_raises_without_writing(stocked, responses):
    files_before = list_data_files(stocked.root)
    with pytest.raises(InvalidResponseError, match="C: no_series: slow down"):
        load_responses(stocked, responses.where("symbol != 'B'"), OnError.FAIL)
    assert list_data_files(stocked.root) == files_before


def test_strict_run_loads_only_entries_before_first_failure(spark, stocked):
    watchlists = {1: ["B", "B", "C", "D"], 2: ["E", "F"], 3: ["G"]}
    entries = [
        {"list_id": list_id, "slot": 10 * slot, "symbol": symbol}
        for list_id, symbols in watchlists.items()
        for slot, symbol in enumerate(symbols)
    ]
    valid_body = document({day(0): "7"})
    response_rows = [
        response(1, "B", THROTTLED_BODY),
        response(2, "B", valid_body, minute=1, attempt=2),
        response(3, "C", THROTTLED_BODY),
        response(4, "C", valid_body, minute=9, attempt=5),
        response(5, "D", valid_body),
        response(6, "F", valid_body, run_id=2),
        response(7, "G", valid_body, run_id=3),
    ]
    load_runs_strictly(
        stocked,
        make_df(spark, FLOW_RUNS, [{"run_id": n, "list_id": n} for n in (1, 2, 3, 4)]),
        make_df(spark, WATCHLISTS, entries),
        make_df(spark, RESPONSES, response_rows),
    )
    assert collect_closes(stocked.bars()) == [
        ("A", day(0), 1),
        ("A", day(1), 1),
        ("B", day(0), 7),
        ("G", day(0), 7),
    ]
    assert collect_sorted_tuples(
        stocked.report_history("run_outcomes").drop("edition", "recorded_at")
    ) == [
        (1, "failed", 2, 2, "C", 20, "no_series", "slow down"),
        (2, "failed", 0, 0, "E", 0, "no_response", None),
        (3, "completed", 1, 1, None, None, None, None),
        (4, "completed", 0, 0, None, None, None, None),
    ]


def test_untyped_load_skips_throttled_responses_and_is_atomic_per_run(spark, warehouse):
    response_rows = [
        response(
            1,
            "A",
            document({"someday": " x ", day(0): None, day(1): "?"}).replace(
                '"?"', "12345678.50"
            ),
        ),
        response(2, "B", THROTTLED_BODY),
        response(3, "B", document({day(0): "1"}), attempt=2),
        response(4, "C", document({day(0): "1"}), run_id=2),
        response(5, "D", "<html>", run_id=2),
    ]
    for _ in range(2):
        report_df = load_responses_as_text(
            warehouse, make_df(spark, RESPONSES, response_rows)
        )
        assert collect_sorted_tuples(report_df) == [(None, 3), ("A", 3)]
        expected = [
            ("A", "2026-01-05", None),
            ("A", "2026-01-06", "12345678.50"),
            ("A", "someday", " x "),
        ]
        assert collect_closes(warehouse.legacy_prices.read()) == expected
        rejected_rows = collect_sorted_tuples(
            warehouse.skipped_responses.read(), "symbol", "problem"
        )
        assert rejected_rows == [("B", "skipped"), ("D", "voids_run")]


def test_landed_files_preserve_symbols_and_invalid_files_are_rejected(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "länding + 100%"
    symbols = ["ABC", "abc", "A/B ", "..", "100%", "é" * 120]
    response_rows = [
        response(response_id, symbol, document({day(0): "1"}))
        for response_id, symbol in enumerate(symbols)
    ]
    response_rows += [
        response(10, "EMPTY", ""),
        response(11, "NOTE", THROTTLED_BODY),
        response(12, "ABC", None, minute=1),
    ]
    assert (
        land_latest_bodies(make_df(spark, RESPONSES, response_rows), str(landing_dir))
        == len(symbols) + 2
    )
    Path(landing_dir, "daily-by hand 5%.json").write_text(document({day(0): "1"}))
    Path(landing_dir, "daily-TOP.json").touch()
    Path(landing_dir, "notes.txt").write_text("not a document")

    rejected_df = load_files(warehouse, str(landing_dir))
    assert collect_sorted_tuples(warehouse.bars(), "symbol") == [
        (symbol,) for symbol in sorted([*symbols, "by hand 5%"])
    ]
    empty_file_error = ("not_json_object", "")
    assert collect_sorted_tuples(rejected_df) == [
        ("EMPTY", *empty_file_error),
        ("NOTE", "no_series", "slow down"),
        ("TOP", *empty_file_error),
    ]
    assert collect_sorted_tuples(
        warehouse.report_history("rows_written"), "symbol", "rows_written"
    )[0] == (None, 7)
    assert len({file.parent for file in landing_dir.glob("*/daily-*.json")}) > 3


def test_load_writes_ignores_stale_writes_and_quarantines_null_dates(spark, stocked):
    undated_write = write(3, "A", None, 9)
    load_writes(
        stocked,
        make_df(
            spark,
            BAR_WRITES,
            [write(1, "A", day(0), 5, minute=9), undated_write, undated_write],
        ),
    )
    load_writes(
        stocked,
        make_df(
            spark,
            BAR_WRITES,
            [write(2, "A", day(0), 4), write(4, "A", day(1), None), undated_write],
        ),
    )
    assert collect_closes(stocked.bars()) == [("A", day(0), 5), ("A", day(1), None)]
    assert collect_tuples(stocked.rejected_writes.read(), "write_id") == [(3,)]


def test_load_writes_reports_row_counts(spark, stocked):
    rows = [
        write(1, "A", day(0), 5),
        write(2, "A", day(0), 6),
        write(3, "B", day(0), 7),
        write(4, "B", None, 8),
    ]
    assert collect_sorted_tuples(
        load_writes(stocked, make_df(spark, BAR_WRITES, rows * 2))
    ) == [(None, 3), ("A", 2), ("B", 1)]


def test_audit_accounts_for_every_write_across_loads(spark, stocked):
    rows = [
        write(1, "A", day(0), 1),
        write(2, "A", day(5), 2, minute=9),
        write(3, "A", None, 3),
        write(4, "A", day(5), 4, delay=30, batch_id=2),
        write(5, "A", day(5), 5, minute=40, batch_id=2),
    ]
    audit = load_with_audit(stocked, make_df(spark, BAR_WRITES, rows * 2))
    assert collect_sorted_tuples(audit.per_ticker) == [
        (1, "A", 2, 1, 1, 0, 1),
        (2, "A", 1, 0, 1, 1, 0),
    ]
    assert audit.rows_written == 3 and collect_closes(stocked.bars())[2:] == [
        ("A", day(5), 5)
    ]
    late_audit = load_with_audit(
        stocked,
        make_df(spark, BAR_WRITES, [write(6, "A", day(5), 6, minute=39, batch_id=3)]),
    )
    assert (collect_tuples(late_audit.per_ticker), late_audit.rows_written) == (
        [(3, "A", 0, 0, 0, 1, 0)],
        0,
    )


def test_rows_written_scale_with_batch_size_not_table_size(spark, warehouse):
    dates = [day(-100 * n) for n in range(20)]
    import_prices(
        warehouse,
        make_df(
            spark,
            STOCKS,
            [bar(f"S{n}", bar_date, 1) for n in range(50) for bar_date in dates],
        ),
    )
    full_history = response(1, "S7", document(dict.fromkeys(dates, "2")))
    single_day = response(2, "S8", document({dates[5]: "3"}))
    for response_row, rows_written in (
        (full_history, 20),
        (full_history, 0),
        (single_day, 1),
    ):
        files_before = list_data_files(warehouse.prices.path)
        load_responses(warehouse, make_df(spark, RESPONSES, [response_row]))
        new_files = list_data_files(warehouse.prices.path) - files_before
        assert all(map(Path.exists, files_before)) and bool(new_files) == bool(
            rows_written
        )
        assert (
            sum(pq.read_metadata(file).num_rows for file in new_files) == rows_written
        )
    stocks_df = InputTables(spark, warehouse.root).stocks
    assert collect_sorted_tuples(stocks_df.groupBy("price").count()) == [
        (1, 979),
        (2, 20),
        (3, 1),
    ]


@pytest.mark.parametrize(("weeks", "years"), [(2, {"2026"}), (4, {"2025", "2026"})])
def test_ranking_recent_weeks_prunes_older_year_partitions(
    spark, warehouse, weeks, years
):
    import_prices(
        warehouse,
        make_df(
            spark, STOCKS, make_price_history("A", list(range(1, 800)), first_day=-795)
        ),
    )
    load_writes(warehouse, make_df(spark, BAR_WRITES, [write(1, "A", day(1), 5)]))
    recent_df = warehouse.recent_bars(weeks)
    assert {Path(file).parent.name[-4:] for file in recent_df.inputFiles()} == years
    assert collect_tuples(recent_weekly_ranks(recent_df, weeks)) == collect_tuples(
        recent_weekly_ranks(warehouse.bars(), weeks)
    )


def test_small_load_rewrites_only_affected_symbol_bucket(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), symbol_buckets=8)
    import_prices(
        warehouse,
        make_df(
            spark,
            STOCKS,
            [row for n in range(60) for row in make_price_history(f"S{n}", [1])],
        ),
    )
    files_before = list_data_files(warehouse.prices.path)
    load_writes(warehouse, make_df(spark, BAR_WRITES, [write(1, "S7", day(0), 2)]))
    warehouse.compact()
    assert (
        len(files_before) == 8
        and len(files_before - list_data_files(warehouse.prices.path)) == 1
    )
    assert warehouse.bars().count() == 60 and collect_tuples(
        warehouse.bars().where("price = 2"), "symbol"
    ) == [("S7",)]


@pytest.mark.parametrize("stop_in", [1, 2, 3])
def test_interrupted_load_resumes_from_first_uncommitted_increment(
    spark, warehouse, stop_in
):
    rows = [
        write(1, "A", day(0), 1, minute=5),
        write(2, "A", day(1), 2, minute=10),
        write(3, "A", day(0), 3, delay=30),
    ]
    writes_df = make_df(spark, BAR_WRITES, rows)
    cutoffs = [NOON + timedelta(minutes=10), NOON + timedelta(minutes=20)]

    def interrupt_load(increment: int) -> None:
        if increment == stop_in:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load_incrementally(warehouse, writes_df, cutoffs, after_writing=interrupt_load)
    restarted = Warehouse(spark, warehouse.root)
    assert load_incrementally(restarted, writes_df, cutoffs) == list(range(stop_in, 4))
    assert load_incrementally(restarted, writes_df, cutoffs) == []
    assert collect_sorted_tuples(
        restarted.prices.read(), "date", "price", "increment"
    ) == [(day(0), 1, 1), (day(1), 2, 2)]


def test_strict_append_writes_no_rows_from_rejected_batches(spark, stocked):
    accepted_rows = [write(1, "B", day(0), 2), write(2, "B", day(1), 2)]
    rejected_rows = [
        write(3, "A", day(0), 9, batch_id=2),
        write(4, "A", day(2), 9, batch_id=2),
        write(5, "A", day(2), 9, batch_id=3),
        write(6, "C", None, 9, batch_id=4),
        write(7, "C", day(0), 9, batch_id=4),
    ]
    files_before = list_data_files(stocked.prices.path)
    report_df = append_strictly(
        stocked, make_df(spark, BAR_WRITES, accepted_rows * 2 + rejected_rows)
    )
    assert collect_tuples(report_df.where("accepted"), "batch_id") == [(1,)]
    assert collect_closes(stocked.bars()) == [
        ("A", day(0), 1),
        ("A", day(1), 1),
        ("B", day(0), 2),
        ("B", day(1), 2),
    ]
    assert list_data_files(stocked.prices.path) > files_before


def test_migration_preserves_existing_rows_and_quarantines_unparseable_rows(
    spark, stocked
):
    raw_prices = {
        str(day(1)): "9",
        str(day(2)): " 2e0",
        str(day(3)): None,
        str(day(4)): "1,5",
        "06/01/2026": "1",
    }
    legacy_rows = [
        {"symbol": "A", "date": raw_date, **dict.fromkeys(OHLC_COLUMNS, raw_price)}
        for raw_date, raw_price in raw_prices.items()
    ]
    for _ in range(2):
        migrate(stocked, make_df(spark, LEGACY_STOCKS, legacy_rows))
        assert collect_closes(stocked.bars()) == [
            ("A", day(0), 1),
            ("A", day(1), 1),
            ("A", day(2), 2),
            ("A", day(3), None),
        ]
        rejected_rows = collect_sorted_tuples(
            stocked.rejected_legacy_rows.read(), "date", "field", "problem"
        )
        assert rejected_rows == [
            ("06/01/2026", "date", "bad_date"),
            ("2026-01-09", "open", "bad_number"),
        ]


def test_incremental_indicator_refresh_matches_full_rebuild(
    spark, warehouse, awkward_dir
):
    tables = InputTables(spark, awkward_dir)
    import_prices(warehouse, tables.stocks)
    build_indicators(warehouse, warehouse.bars())
    load_writes(warehouse, tables.bar_writes)
    columns = warehouse.indicators.layout.columns
    expected = collect_tuples(
        with_indicators(warehouse.bars().select(*PRICE_KEY, "price")), *columns
    )

    assert (
        0
        < refresh_indicators(warehouse, get_latest_writes(tables.bar_writes)).count()
        < len(expected) / 2
    )
    assert_same_rows(collect_tuples(warehouse.indicators.read()), expected)
    assert refresh_indicators(warehouse, get_latest_writes(tables.bar_writes)).isEmpty()
    build_indicators(warehouse, warehouse.bars())
    assert_same_rows(collect_tuples(warehouse.indicators.read()), expected)


def test_rebuild_overwrites_entire_indicator_table(spark, warehouse):
    build_indicators(
        warehouse, make_df(spark, STOCKS, [bar("A", day(-500), 1), bar("A", day(0), 2)])
    )
    refresh_indicators(warehouse, make_df(spark, STOCKS, [bar("A", day(1), 4)]))
    build_indicators(warehouse, make_df(spark, STOCKS, [bar("A", day(0), 3)]))
    assert collect_tuples(warehouse.indicators.read()) == [
        ("A", day(0), 3, "2026-01", 3, 3, None, 0)
    ]
