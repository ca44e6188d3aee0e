"""Expand watchlist schedules into due dates and detect missed runs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    date_add,
    date_diff,
    explode,
    least,
    lit,
    sequence,
    when,
)

from barkeep.functions.dates import is_weekday


def due_days(schedules: DataFrame, end_date: Column) -> DataFrame:
    """Return (`list_id`, `day`) for every scheduled weekday through `end_date`, deduplicating overlapping periods."""
    last_day = when(end_date.isNotNull(), least("ends_on", end_date))
    periods = schedules.withColumn(
        "n_days", date_diff(last_day, "starts_on") + 1
    ).where(col("n_days") > 0)
    return (
        periods.withColumn("days_later", explode(sequence(lit(0), col("n_days") - 1)))
        .select("list_id", date_add("starts_on", "days_later").alias("day"))
        .where(is_weekday(col("day")))
        .distinct()
    )


def missed_runs(
    runs: DataFrame, schedules: DataFrame | None = None, as_of: date | None = None
) -> DataFrame:
    """Return weekdays on which a watchlist's scheduled run did not start. `made_up` flags a same-day manual run.

    A watchlist is due during its periods in `schedules`, or from its first scheduled run if it has none. Days are
    checked through `as_of` (default: the date of the latest run of any kind). Pass today to detect a full outage.
    """
    run_days = runs.groupBy("list_id", col("started_at").cast("date").alias("day")).agg(
        bool_or(col("kind") == "schedule").alias("on_schedule")
    )
    periods = (
        run_days.where("on_schedule")
        .groupBy("list_id")
        .agg(F.min("day").alias("starts_on"))
    )
    periods = periods.withColumn("ends_on", lit(None).cast("date"))
    if schedules is not None:
        periods = periods.join(schedules, "list_id", "left_anti").unionByName(
            schedules.select(*periods.columns)
        )
    end_date = (
        lit(as_of)
        if as_of
        else runs.agg(F.max(col("started_at").cast("date"))).scalar()
    )
    return (
        due_days(periods, end_date)
        .join(run_days, ["list_id", "day"], "left")
        .where(~col("on_schedule").eqNullSafe(True))
        .select(
            "list_id",
            col("day").alias("due_day"),
            col("on_schedule").isNotNull().alias("made_up"),
        )
    )
