"""Test that splitting a large watchlist into tiles does not change co-movement results."""

import pytest

from barkeep.analytics.comovement import co_moving_groups, correlations
from barkeep.plans.definitions import get_sql_definitions
from barkeep.schemas import STOCKS, WATCHLISTS
from barkeep.sources.tables import InputTables
from tests.support import (
    assert_same_rows,
    make_df,
    make_price_history,
    run_sql,
    collect_sorted_tuples,
    collect_tuples,
)


@pytest.mark.parametrize(
    ("compare", "name"),
    [(correlations, "watchlist_correlations"), (co_moving_groups, "co_moving_groups")],
)
def test_results_match_sql_definition_with_small_shards(
    spark, awkward_dir, compare, name
):
    tables = InputTables(spark, awkward_dir)
    actual_df = compare(tables.watchlists, tables.stocks, shard_size=3)
    assert_same_rows(
        collect_tuples(actual_df),
        collect_tuples(run_sql(get_sql_definitions()[name], awkward_dir)),
    )


def test_correlation_is_null_for_constant_returns_and_negative_for_inverse_series(
    spark,
):
    series = {
        "steady": [100, 110, 121, "133.1", "146.41"],
        "zag": [2, 1, 2, 1, 2],
        "zig": [1, 2, 1, 2, 1],
    }
    prices_df = make_df(
        spark,
        STOCKS,
        [
            row
            for symbol, closes in series.items()
            for row in make_price_history(symbol, closes)
        ],
    )
    entries = [
        {"list_id": 1, "slot": slot, "symbol": symbol}
        for slot, symbol in enumerate(series)
    ]
    assert collect_sorted_tuples(
        correlations(make_df(spark, WATCHLISTS, entries), prices_df, min_days=4)
    ) == [
        ("steady", "zag", 4, None),
        ("steady", "zig", 4, None),
        ("zag", "zig", 4, pytest.approx(-1)),
    ]
