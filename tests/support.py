"""Test helpers for building small tables and comparing results."""

import json
import math
import uuid
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from barkeep import schemas
from barkeep.sources.documents import BAR_KEYS, SERIES_KEY

ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "timestamp_ntz": pa.timestamp("us"),
    schemas.PRICE_TYPE: pa.decimal128(18, 4),
}
NOON = datetime(2026, 1, 15, 12)


def make_arrow_table(schema: dict[str, str], rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(
        rows, pa.schema([(name, ARROW_TYPES[dtype]) for name, dtype in schema.items()])
    )


def make_df(spark: SparkSession, schema: dict[str, str], rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def table(spark: SparkSession, schema: dict[str, str], *rows: tuple) -> DataFrame:
    """Build a DataFrame from tuples in `schema` column order, filling omitted trailing values with null."""
    return make_df(spark, schema, [dict(zip(schema, row)) for row in rows])


def day(offset: int) -> date:
    """Return the date `offset` days after Monday, 5 January 2026."""
    return date(2026, 1, 5) + timedelta(days=offset)


def money(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def bar(symbol: str, trade_date: date | None, price) -> dict:
    return {
        "symbol": symbol,
        "date": trade_date,
        **dict.fromkeys(schemas.OHLC_COLUMNS, money(price)),
    }


def make_price_history(symbol: str, prices: list, first_day: int = 0) -> list[dict]:
    return [
        bar(symbol, day(first_day + offset), price)
        for offset, price in enumerate(prices)
    ]


def write(
    write_id: int,
    symbol: str,
    trade_date: date | None,
    price,
    minute: int = 0,
    delay: int = 0,
    **overrides,
) -> dict:
    fetched_at = NOON + timedelta(minutes=minute)
    timestamps = {
        "fetched_at": fetched_at,
        "landed_at": fetched_at + timedelta(minutes=delay),
    }
    return {
        "write_id": write_id,
        "batch_id": 1,
        **bar(symbol, trade_date, price),
        **timestamps,
        **overrides,
    }


def response(
    response_id: int, symbol: str, body: str | None, minute: int = 0, **overrides
) -> dict:
    fetched_at = NOON + timedelta(minutes=minute)
    defaults = {
        "run_id": 1,
        "attempt": 1,
        "http_status": 200,
        "fetched_at": fetched_at,
        "landed_at": fetched_at,
    }
    return {
        "response_id": response_id,
        "symbol": symbol,
        "body": body,
        **defaults,
        **overrides,
    }


def document(closes: dict[date | str, object]) -> str:
    """Build a mock quote service response body in which each day's four OHLC values are equal."""
    return json.dumps(
        {
            SERIES_KEY: {
                str(trade_date): dict.fromkeys(BAR_KEYS.values(), close)
                for trade_date, close in closes.items()
            }
        }
    )


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    arrow_table = (
        data
        if isinstance(data, pa.Table)
        else (data.select(*columns) if columns else data).toArrow()
    )
    return list(zip(*[column.to_pylist() for column in arrow_table.columns]))


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted ascending with nulls first."""
    return sorted(
        collect_tuples(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def collect_closes(prices_df: DataFrame) -> list[tuple]:
    return collect_sorted_tuples(prices_df, "symbol", "date", "price")


def list_data_files(directory: str | Path) -> set[Path]:
    return set(Path(directory).rglob("part-*"))


def max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run `action` and return the maximum task count across its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return max(info.numTasks for info in map(tracker.getStageInfo, stage_ids) if info)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in schemas.TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def read_price_histories(
    data_dir: str, condition: str = "true"
) -> dict[str, list[tuple[date, Decimal | None]]]:
    """Return the stored (date, price) pairs for each symbol, sorted by date."""
    histories = {}
    for symbol, *close in collect_tuples(
        run_sql(f"SELECT symbol, date, price FROM stocks WHERE {condition}", data_dir)
    ):
        histories.setdefault(symbol, []).append(tuple(close))
    return {symbol: sorted(history) for symbol, history in histories.items()}


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, comparing floats with a tolerance of 1e-9."""

    def sort_key(row: tuple) -> list[str]:
        non_float_values = [value for value in row if not isinstance(value, float)]
        return [
            str(value.normalize() if isinstance(value, Decimal) else value)
            for value in non_float_values
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
        return left == right

    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
