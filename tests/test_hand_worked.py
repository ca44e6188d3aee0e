"""Edge cases with hand-calculated expected rows. Day 0 is Monday, 5 January 2026; all response bodies are synthetic."""

import json
from datetime import date, datetime, time, timedelta

from barkeep.analytics import (
    fetch_log,
    gaps,
    leaderboards,
    payloads,
    portfolios,
    schedule,
    write_log,
)
from barkeep.schemas import (
    BAR_WRITES,
    FLOW_RUNS,
    LIST_SCHEDULES,
    RESPONSES,
    STOCKS,
    WATCHLISTS,
)
from barkeep.sources.documents import METADATA_KEY, SERIES_KEY, SYMBOL_KEY
from tests.support import (
    NOON,
    assert_same_rows,
    bar,
    day,
    document,
    make_df,
    make_price_history,
    response,
    collect_sorted_tuples,
    table,
    write,
)


def prices(spark, first_day: int = 0, **closes: list):
    rows = [
        row
        for symbol, series in closes.items()
        for row in make_price_history(symbol, series, first_day)
    ]
    return make_df(spark, STOCKS, rows)


def make_flow_runs(spark, *runs: tuple[int, int, str]):
    rows = [
        (run_id, list_id, datetime.combine(day(day_offset), time(18)), trigger)
        for run_id, (list_id, day_offset, trigger) in enumerate(runs)
    ]
    return table(spark, FLOW_RUNS, *rows)


def test_missed_runs_detect_stopped_scheduler(spark):
    runs = make_flow_runs(
        spark,
        (1, 7, "schedule"),
        (1, 8, "schedule"),
        (1, 10, "manual"),
        (1, 11, "manual"),
    )
    expected = [(1, day(9), False), (1, day(10), True), (1, day(11), True)]
    assert collect_sorted_tuples(schedule.missed_runs(runs)) == expected
    assert collect_sorted_tuples(schedule.missed_runs(runs, as_of=day(14))) == [
        *expected,
        (1, day(14), False),
    ]


def test_missed_runs_respect_schedule_periods_and_include_lists_without_runs(spark):
    runs = make_flow_runs(spark, (1, 0, "schedule"), (3, 7, "manual"))
    periods = [
        (1, day(0), day(1)),
        (1, day(1), day(1)),
        (1, day(3), day(2)),
        (2, day(4), None),
    ]
    missed_df = schedule.missed_runs(runs, table(spark, LIST_SCHEDULES, *periods))
    assert collect_sorted_tuples(missed_df) == [
        (1, day(1), False),
        (2, day(4), False),
        (2, day(7), False),
    ]


def test_symbol_mismatches_deduplicate_responses_and_exclude_http_errors(spark):
    def make_body(symbol: str) -> str:
        return json.dumps({METADATA_KEY: {SYMBOL_KEY: symbol}, SERIES_KEY: {}})

    responses = [
        *[response(1, "abc ", make_body("ABC"))] * 2,
        response(2, "abc ", make_body("ABC"), minute=1),
        response(3, "A", make_body("B")),
        response(4, "A", make_body("A")),
        response(5, "A", make_body("C"), http_status=400),
    ]
    assert collect_sorted_tuples(
        payloads.symbol_mismatches(make_df(spark, RESPONSES, responses))
    ) == [
        ("A", "B", 1, NOON, NOON, False),
        ("abc ", "ABC", 2, NOON, NOON + timedelta(minutes=1), True),
    ]


def test_run_summaries_include_runs_without_responses(spark):
    runs = table(spark, FLOW_RUNS, (1, 5, NOON), (2, 6, NOON))
    watchlists = table(
        spark, WATCHLISTS, *[(5, slot, symbol) for slot, symbol in enumerate("ABCDA")]
    )
    valid_body = document({})
    responses = [
        response(1, "A", valid_body),
        response(2, "B", ""),
        response(3, "B", valid_body, minute=2),
        response(4, "C", ""),
    ]
    summaries = fetch_log.run_summaries(
        runs, watchlists, make_df(spark, RESPONSES, responses * 2)
    )
    assert collect_sorted_tuples(summaries) == [
        (1, 5, NOON, 4, 3, 1, 1, 1, 120),
        (2, 6, NOON, 0, 0, 0, 0, 0, None),
    ]


def test_calendar_week_spans_year_boundary(spark):
    closes = prices(spark, -5, A=[10, 99, 11], B=[20, 1, 22], C=[0, 1, 2], D=[4, 4, 3])
    ranks = [("A", 10, 1), ("B", 10, 1), ("C", None, 4), ("D", -25, 3)]
    assert collect_sorted_tuples(leaderboards.calendar_week_ranks(closes)) == [
        (date(2025, 12, 29), *row) for row in ranks
    ]


def test_prices_as_of_include_only_writes_landed_by_run_start(spark):
    runs = table(
        spark,
        FLOW_RUNS,
        *[(minute, 1, NOON + timedelta(minutes=minute)) for minute in (4, 5, 30)]
    )
    writes = [write(1, "A", day(0), 2, minute=5), write(2, "A", day(0), 3, delay=10)]
    writes = make_df(
        spark, BAR_WRITES, [*writes, write(3, "B", day(1), None, delay=30)]
    )
    watchlists = table(spark, WATCHLISTS, (1, 1, "A"), (1, 2, "B"))
    assert collect_sorted_tuples(
        write_log.prices_as_of(runs, watchlists, writes, prices(spark, A=[1]))
    ) == [
        (4, "A", day(0), 1),
        (4, "B", None, None),
        (5, "A", day(0), 2),
        (5, "B", None, None),
        (30, "A", day(0), 2),
        (30, "B", day(1), None),
    ]


def test_restated_weeks_report_changed_gains_ranked_against_new_symbols(spark):
    published_df = prices(spark, A=[10, 10, 12], B=[10, 10, 11])
    corrections = [
        bar("A", day(2), 9),
        bar("B", day(1), 99),
        *make_price_history("NEW", [10, 10]),
    ]
    restated_df = leaderboards.restated_weeks(
        published_df, make_df(spark, STOCKS, corrections)
    )
    assert collect_sorted_tuples(restated_df) == [("2026-01", "A", 20, -10, 1, 3)]


def test_rank_movement_compares_with_previous_trading_week(spark):
    closes = prices(spark, 0, A=[1, 3], B=[1, 2]).union(prices(spark, 14, B=[None]))
    closes = closes.union(prices(spark, 21, A=[1, 2], B=[1]))
    assert collect_sorted_tuples(leaderboards.rank_movement(closes)) == [
        ("2026-01", "A", 1, None, None, 1),
        ("2026-01", "B", 2, None, None, 0),
        ("2026-03", "B", 1, 2, 1, 0),
        ("2026-04", "A", 1, None, None, 2),
        ("2026-04", "B", 2, 1, -1, 0),
    ]


def test_period_leaders_keep_ties_and_use_first_and_last_close_of_each_period(spark):
    january = date(2026, 1, 1)
    february = date(2026, 2, 1)
    closes = prices(spark, 25, A=[10, 20, 5, 5], B=[10, 10, 30, 30], C=[0, 9, 9, None])
    assert collect_sorted_tuples(leaderboards.period_leaders(closes, k=1)) == [
        ("month", january, "A", 100, 1),
        ("month", february, "A", 0, 1),
        ("month", february, "B", 0, 1),
        ("quarter", january, "B", 200, 1),
        ("year", january, "B", 200, 1),
    ]


def test_top_movers_are_ranked_by_rounded_change(spark):
    latest_closes = {"A": 110, "B": "110.004", "C": 105, "D": "99.996", "E": "99.995"}
    closes = prices(
        spark,
        **{symbol: [100, close] for symbol, close in latest_closes.items()},
        F=[0, 1]
    )
    movers = collect_sorted_tuples(
        leaderboards.top_movers(closes, k=2),
        "symbol",
        "side",
        "pct_change",
        "rank_in_day",
    )
    assert movers == [
        ("A", "gainer", 10, 1),
        ("B", "gainer", 10, 1),
        ("E", "loser", -0.01, 1),
    ]


def test_forward_fill_uses_weekend_close_without_lookahead(spark):
    symbol_bars = [bar("A", day(3), None), bar("A", day(5), 7), bar("A", day(9), 8)]
    market_bars = [bar("B", day(day_offset), 1) for day_offset in (2, 4, 7, 10)]
    filled_df = gaps.forward_fill_prices(
        make_df(spark, STOCKS, symbol_bars + market_bars)
    )
    assert collect_sorted_tuples(filled_df.where("symbol = 'A'").drop("symbol")) == [
        (day(3), None, None, False),
        (day(4), None, None, False),
        (day(7), 7, day(5), True),
        (day(9), 8, day(9), False),
    ]


def test_backtest_starts_trading_at_seventh_positive_close(spark):
    closes = prices(
        spark,
        FLAT=[5] * 8,
        SHORT=[1, 2, 3, 4, 5, 6, 0, None, 7],
        TWICE=[10, 10, 10, 10, 10, 10, 12, 6, 20, 25, 30],
    )
    backtest = collect_sorted_tuples(portfolios.crossover_backtest(closes))
    assert_same_rows(
        backtest, [("FLAT", 0, 0, 0, 100.0, 100.0), ("TWICE", 3, 2, 1, 75.0, 250.0)]
    )


def test_portfolio_equally_weights_symbols_traded_each_day(spark):
    watchlists = table(
        spark,
        WATCHLISTS,
        (1, 1, "A"),
        (1, 2, "B"),
        (1, 3, "A"),
        (1, 4, "UNKNOWN"),
        (2, 1, "B"),
    )
    performance = portfolios.list_performance(
        watchlists, prices(spark, A=[10, 20, 10], B=[4, 0, 8])
    )
    assert collect_sorted_tuples(performance) == [
        (1, day(1), 1, 2, 200),
        (1, day(2), 2, 1.25, 250),
        (2, day(2), 1, 2, 200),
    ]
