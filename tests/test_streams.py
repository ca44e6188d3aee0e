"""Test the streaming jobs with incremental input, restarts and redelivery. All response bodies are synthetic."""

from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from barkeep.schemas import BAR_WRITES, RESPONSES, STOCKS
from barkeep.storage.warehouse import Warehouse
from barkeep.streaming import boards, counters, landing, loads
from barkeep.streaming.boards import QuoteBoard, WeeklyLeaderboard
from barkeep.streaming.counters import (
    fetch_health,
    load_counts,
    start_fetch_health,
    start_load_counts,
)
from barkeep.streaming.loads import start_response_load, start_write_load
from tests.support import (
    NOON,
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


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "landing")


@pytest.fixture
def deliver(spark, folder, monkeypatch):
    """Append rows to the landing folder, crash the job between its write and checkpoint commit, then restart it."""

    def start_failing_query(stream, checkpoint, apply_batch, *options):
        def apply_batch_then_fail(batch_df) -> None:
            apply_batch(batch_df)
            raise OSError("made-up crash")

        return landing.start(stream, checkpoint, apply_batch_then_fail, *options)

    def deliver(columns: dict[str, str], rows: list[dict], start_job) -> None:
        make_df(spark, columns, rows).write.mode("append").parquet(folder)
        with monkeypatch.context() as patched, pytest.raises(
            StreamingQueryException, match="made-up crash"
        ):
            for module in (boards, counters, loads):
                patched.setattr(module, "start", start_failing_query)
            start_job().awaitTermination()
        start_job().awaitTermination()

    return deliver


def test_response_load_resumes_and_records_each_failure_once(
    warehouse, folder, deliver
):
    def start_job():
        return start_response_load(warehouse, folder)

    failed_response = response(9, "B", '{"Note": "slow down"}')
    deliver(
        RESPONSES,
        [response(1, "A", document({day(0): "2"}), minute=5), failed_response],
        start_job,
    )
    assert collect_closes(warehouse.bars()) == [("A", day(0), 2)]
    deliver(
        RESPONSES,
        [response(2, "A", document({day(0): "1", day(1): "1"})), failed_response],
        start_job,
    )
    assert collect_closes(warehouse.bars()) == [("A", day(0), 2), ("A", day(1), 1)]
    assert collect_tuples(
        warehouse.rejected_responses.read(), "response_id", "reason"
    ) == [(9, "slow down")]

    files_before = list_data_files(warehouse.root)
    start_job().awaitTermination()
    assert list_data_files(warehouse.root) == files_before


def test_running_write_load_ingests_new_files_and_compacts(
    spark, warehouse, folder, monkeypatch
):
    monkeypatch.setattr(landing, "REVISIONS_PER_COMPACTION", 2)
    query = start_write_load(warehouse, folder, every="100 milliseconds")
    try:
        for price, minute, expected in ((1, 5, 1), (2, 0, 1), (3, 9, 3), (4, 10, 4)):
            make_df(
                spark, BAR_WRITES, [write(price, "A", day(0), price, minute)]
            ).write.mode("append").parquet(folder)
            query.processAllAvailable()
            assert collect_closes(warehouse.bars()) == [("A", day(0), expected)]
    finally:
        query.stop()
    assert collect_closes(spark.read.parquet(warehouse.prices.path)) == [
        ("A", day(0), 4)
    ]


def test_fetch_health_counts_late_responses_and_ignores_duplicates(
    warehouse, folder, deliver
):
    def start_job():
        return start_fetch_health(warehouse, folder)

    first_response = response(1, "A", document({}))
    next_year_response = response(2, "A", None, minute=525_600, http_status=None)
    deliver(RESPONSES, [first_response, next_year_response], start_job)
    no_answer_row = (NOON + timedelta(days=365), "no_answer", 1, 0)
    assert collect_sorted_tuples(fetch_health(warehouse).read()) == [
        (NOON, "ok", 1, 0),
        no_answer_row,
    ]
    deliver(
        RESPONSES,
        [first_response, response(3, "A", document({}), minute=59, attempt=2)],
        start_job,
    )
    assert collect_sorted_tuples(fetch_health(warehouse).read()) == [
        (NOON, "ok", 2, 1),
        no_answer_row,
    ]
    assert (
        "RocksDBStateStoreProvider"
        in Path(warehouse.stream_checkpoint("fetch_health"), "offsets", "0").read_text()
    )
    assert all(
        warehouse.spark.conf.get(name, None) is None for name in landing.STATE_SETTINGS
    )


def test_load_counts_deduplicates_redelivered_writes(warehouse, folder, deliver):
    def start_job():
        return start_load_counts(warehouse, folder)

    first_write = write(1, "A", day(1), 1, delay=60)
    deliver(BAR_WRITES, [first_write, first_write, write(2, "A", None, 1)], start_job)
    assert collect_tuples(load_counts(warehouse).read()) == [
        (NOON.date(), "A", 1, 0, day(1))
    ]
    deliver(BAR_WRITES, [first_write, write(3, "A", day(0), 1, delay=61)], start_job)
    assert collect_tuples(load_counts(warehouse).read()) == [
        (NOON.date(), "A", 2, 1, day(1))
    ]
    files_before = list_data_files(load_counts(warehouse).path)
    deliver(BAR_WRITES, [write(4, "B", day(0), 1)], start_job)
    (added_file,) = list_data_files(load_counts(warehouse).path) ^ files_before
    assert collect_tuples(
        pq.read_table(added_file, columns=["symbol", "rows_written"])
    ) == [("B", 1)]


def test_quote_board_applies_new_bars_and_corrections(
    spark, warehouse, folder, deliver
):
    board = QuoteBoard(warehouse)
    board.seed(
        make_df(spark, STOCKS, make_price_history("A", [99, 10, 10, 10, 10, 20]))
    )
    assert collect_tuples(board.read()) == [("A", day(5), 20, 12, 100)]
    deliver(
        BAR_WRITES, [write(1, "A", day(6), 30, minute=5)], lambda: board.follow(folder)
    )
    assert collect_tuples(board.read()) == [("A", day(6), 30, 16, 50)]
    late_writes = [
        write(2, "A", day(6), 77),
        write(3, "A", day(5), 15),
        write(4, "A", day(0), 77),
    ]
    deliver(BAR_WRITES, late_writes, lambda: board.follow(folder))
    assert collect_tuples(board.read()) == [("A", day(6), 30, 15, 100)]


def test_bucketed_quote_board_rewrites_only_affected_buckets(
    spark, tmp_path, folder, deliver
):
    board = QuoteBoard(Warehouse(spark, str(tmp_path / "bucketed"), symbol_buckets=4))
    board.seed(
        make_df(
            spark,
            STOCKS,
            [row for i in range(40) for row in make_price_history(f"S{i}", [1])],
        )
    )
    files_before = list_data_files(board.warehouse.root)
    deliver(BAR_WRITES, [write(1, "S7", day(1), 2)], lambda: board.follow(folder))
    assert (
        len(
            {
                file.parent
                for file in files_before - list_data_files(board.warehouse.root)
            }
        )
        == 1
    )
    assert board.read().count() == 40 and collect_tuples(
        board.read().where("price = 2")
    ) == [("S7", day(1), 2, 1.5, 100)]


def test_leaderboard_applies_corrections_and_drops_old_weeks(
    spark, warehouse, folder, deliver
):
    board = WeeklyLeaderboard(warehouse, weeks=2, k=1)
    board.seed(
        make_df(
            spark,
            STOCKS,
            [
                *make_price_history("A", [1], -7),
                *make_price_history("A", [10, 11]),
                *make_price_history("B", [10, 12]),
            ],
        )
    )
    assert collect_sorted_tuples(board.read()) == [
        ("2025-52", "A", 0, 1),
        ("2026-01", "B", 20, 1),
    ]
    deliver(
        BAR_WRITES,
        [write(1, "B", day(1), 9), write(2, "C", day(7), 5)],
        lambda: board.follow(folder),
    )
    assert collect_sorted_tuples(board.read()) == [
        ("2026-01", "A", 10, 1),
        ("2026-02", "C", 0, 1),
    ]


def test_leaderboard_seed_pushes_down_date_filter(
    spark, warehouse, tmp_path, monkeypatch, capsys
):
    make_df(
        spark, STOCKS, make_price_history("A", [1] * 400, first_day=-398)
    ).write.parquet(str(tmp_path / "stocks"))
    monkeypatch.setattr(
        WeeklyLeaderboard, "_add", lambda _, closes_df: closes_df.explain("formatted")
    )
    WeeklyLeaderboard(warehouse).seed(spark.read.parquet(str(tmp_path / "stocks")))
    # The year boundary splits one week in two, so the latest four weeks start only two Mondays earlier.
    assert "GreaterThanOrEqual(date,2025-12-22)" in capsys.readouterr().out


def test_replay_runs_one_micro_batch_per_increment(spark, warehouse, folder):
    writes_df = make_df(
        spark, BAR_WRITES, [write(i, "A", day(0), 1, minute=i) for i in range(30)]
    )
    batch_sizes = []

    def start_job():
        stream = landing.read_landed(spark, folder, BAR_WRITES)
        return landing.start(
            stream,
            warehouse.stream_checkpoint("sizes"),
            lambda batch_df: batch_sizes.append(batch_df.count()),
        )

    landing.replay(writes_df, folder, start_job, increments=3)
    assert sum(batch_sizes) == 30 and len(batch_sizes) == 3 and min(batch_sizes) >= 8
    assert Path(warehouse.stream_checkpoint("sizes"), "commits", "2").exists()
