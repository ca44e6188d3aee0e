"""Date and time helpers. Timestamps are timezone-naive, and nothing here depends on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, date_sub, expr, floor, lpad, weekday, year


def week_number_sql(column: str) -> str:
    """Build SQL for the non-ISO week number, 0 to 53. Weeks start on Monday; days before the first Monday are week 0."""
    return f"CAST((dayofyear(`{column}`) + 6 - weekday(`{column}`)) DIV 7 AS int)"


def week_number(column: str = "date") -> Column:
    return expr(week_number_sql(column))


def week_key(column: str = "date") -> Column:
    """Encode year and week as the integer yyyyWW, cheaper to shuffle than a label. Weeks split at year boundaries."""
    return year(column) * 100 + week_number(column)


def week_label(key: Column) -> Column:
    """Format a `week_key` as yyyy-WW."""
    return concat_ws("-", zero_pad(floor(key / 100), 4), zero_pad(key % 100, 2))


def zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")


def monday_of(date: Column) -> Column:
    return date_sub(date, weekday(date))


def is_weekday(date: Column) -> Column:
    return weekday(date) < 5


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole seconds from `start` to `end`."""
    return (end - start).cast("bigint")
