"""Tests for merge-on-read and row counting after loads that are large relative to the session's limits."""

from pyspark.sql.functions import lit

from barkeep.ingest.prices import count_rows, import_prices
from barkeep.ingest.writes import load_writes
from barkeep.schemas import BAR_WRITES, STOCKS
from barkeep.storage import keyed_table
from barkeep.storage.warehouse import Warehouse
from tests.support import (
    collect_closes,
    day,
    make_df,
    make_price_history,
    max_stage_tasks,
    collect_sorted_tuples,
    write,
)


def test_large_change_set_is_merged_on_read_in_one_shuffle(
    crowded_spark, tmp_path, monkeypatch, capsys
):
    warehouse = Warehouse(crowded_spark, str(tmp_path))
    stocks_df = make_df(
        crowded_spark,
        STOCKS,
        [
            *make_price_history("A", [1, 2]),
            *make_price_history("B", [3]) * 2,
            *make_price_history("C", [4], -30),
        ],
    )
    import_prices(warehouse, stocks_df, check_key=False)
    for rows in (
        [write(1, "A", day(1), 5), write(2, "A", day(2), 6)],
        [write(3, "A", day(1), None, minute=1)],
    ):
        load_writes(warehouse, make_df(crowded_spark, BAR_WRITES, rows))
    joined_df = warehouse.prices.read()
    monkeypatch.setattr(keyed_table, "MAX_BROADCAST_KEYS", 2)
    merged_df = warehouse.prices.read()

    merged_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert merged_df.schema == joined_df.schema and collect_sorted_tuples(
        merged_df
    ) == collect_sorted_tuples(joined_df)
    assert collect_closes(merged_df.where("symbol = 'A'")) == [
        ("A", day(0), 1),
        ("A", day(1), None),
        ("A", day(2), 6),
    ]


def test_count_rows_limits_rows_per_task(narrow_spark):
    writes_df = make_df(
        narrow_spark,
        BAR_WRITES,
        [write(n % 3_900, "A", day(0), 1) for n in range(4_000)],
    ).coalesce(1)
    assert (
        max_stage_tasks(narrow_spark, lambda: count_rows(writes_df, lit(1), "write_id"))
        >= 4_000 / 200
    )
    assert collect_sorted_tuples(count_rows(writes_df, lit(1), "write_id")) == [
        (None, 3_900),
        ("A", 3_900),
    ]
