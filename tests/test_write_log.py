"""Test load counts on a write log that is too large for the session's shuffle partition count."""

from barkeep.analytics.write_log import load_counts
from barkeep.schemas import BAR_WRITES
from tests.support import day, make_df, max_stage_tasks, collect_sorted_tuples, write


def test_load_counts_bounds_task_size_for_skewed_symbol(narrow_spark):
    rows = [
        write(n, "A", day(n % 50) if n % 10 else None, 1, batch_id=n // 100)
        for n in range(4_000)
    ]
    writes_df = make_df(
        narrow_spark, BAR_WRITES, [*rows, *rows[:100], write(-1, "B", None, 1)]
    ).coalesce(1)
    assert (
        max_stage_tasks(narrow_spark, lambda: load_counts(writes_df).collect())
        >= 4_000 / 200
    )
    assert collect_sorted_tuples(load_counts(writes_df)) == [
        ("symbol", "A", 1, 40, 3_600, 400, 45),
        ("symbol", "B", 1, 1, 0, 1, 0),
        ("total", "", 2, 40, 3_600, 401, 45),
    ]
