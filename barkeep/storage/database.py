"""The price table in an external database that supports `INSERT ... ON CONFLICT`, such as PostgreSQL or SQLite.

Spark's JDBC writer can append and overwrite but not upsert, so the executors use a Python DB-API module instead.
Values are transferred as strings, which every database converts to and from its own types without losing precision.
"""

import re
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barkeep.schemas import BAR_COLUMNS, PRICE_KEY, LEGACY_STOCKS, OHLC_COLUMNS, to_ddl
from barkeep.scratch import materialize

# Batch rows to amortize the round trip or call per statement. This size fits even older databases' parameter limits.
ROWS_PER_STATEMENT = 100


@dataclass(frozen=True)
class DatabaseTable:
    """A price table keyed by symbol and date.

    `connect` is a connection factory called on the executors, e.g. `lambda: psycopg.connect(dsn)`. `placeholder`
    is the DB-API module's parameter marker, and `connections` is the maximum number of concurrent connections.
    """

    connect: Callable[[], Any]
    name: str = "stocks"
    placeholder: str = "%s"
    connections: int = 8

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)?", self.name):
            raise ValueError(f"{self.name!r} is not a plain table name.")

    def create(self, price_type: str = "NUMERIC", options: str = "") -> None:
        """Create the table if it does not exist, appending database-specific `options` after the column list.

        For SQLite pass 'TEXT', as it stores NUMERIC as a double, and 'WITHOUT ROWID', which stores each key only once.
        """
        column_defs = ", ".join(
            [
                "symbol TEXT",
                "date DATE",
                *[f"{name} {price_type}" for name in OHLC_COLUMNS],
            ]
        )
        statement = f"CREATE TABLE IF NOT EXISTS {self.name} ({column_defs}, PRIMARY KEY ({', '.join(PRICE_KEY)})) {options}"
        with closing(self.connect()) as connection:
            connection.cursor().execute(statement)
            connection.commit()

    def upsert(self, bars: DataFrame) -> DataFrame:
        """Upsert `bars` (one row per key) with one commit per symbol, and return `rows_written` for each symbol.

        Each symbol is written by a single task, so connections never contend for row locks, and transaction size is
        bounded by the number of dates. Upserts are idempotent, so task retries are safe.
        """
        connect = self.connect
        statements = {
            n: self._upsert_statement(n) for n in range(1, ROWS_PER_STATEMENT + 1)
        }

        def upsert_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            batch_columns = (
                [column.to_numpy(zero_copy_only=False) for column in batch.columns]
                for batch in batches
            )
            rows = chain.from_iterable(zip(*columns) for columns in batch_columns)
            with closing(connect()) as connection:
                cursor = connection.cursor()
                for symbol, group in groupby(rows, key=itemgetter(0)):
                    symbol_rows = list(group)
                    # PostgreSQL rejects a statement with duplicate keys, so fall back to one row per statement.
                    page_size = (
                        ROWS_PER_STATEMENT
                        if len(set(map(itemgetter(1), symbol_rows))) == len(symbol_rows)
                        else 1
                    )
                    pages = [
                        list(chain(*symbol_rows[start : start + page_size]))
                        for start in range(0, len(symbol_rows), page_size)
                    ]
                    for values in pages:
                        cursor.execute(
                            statements[len(values) // len(BAR_COLUMNS)], values
                        )
                    connection.commit()
                    yield pa.record_batch(
                        {"symbol": [symbol], "rows_written": [len(symbol_rows)]}
                    )

        sorted_bars = (
            bars.select(*BAR_COLUMNS)
            .repartition(self.connections, "symbol")
            .sortWithinPartitions(*PRICE_KEY)
        )
        string_bars = sorted_bars.select(
            *[col(name).cast("string") for name in BAR_COLUMNS]
        )
        return materialize(
            string_bars.mapInArrow(
                upsert_partition, "symbol string, rows_written bigint"
            )
        )

    def read(self, symbols: DataFrame) -> DataFrame:
        """Look up the rows for each `symbol` on the executors and return them as the untyped table `migrate` expects."""
        connect = self.connect
        select_list = ", ".join(f"CAST({name} AS TEXT)" for name in BAR_COLUMNS)
        statement = (
            f"SELECT {select_list} FROM {self.name} WHERE symbol = {self.placeholder}"
        )

        def fetch_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(connect()) as connection:
                cursor = connection.cursor()
                for symbol in (
                    symbol
                    for batch in batches
                    for symbol in batch["symbol"].to_pylist()
                ):
                    cursor.execute(statement, (symbol,))
                    if rows := cursor.fetchall():
                        yield pa.record_batch(
                            [pa.array(column, pa.string()) for column in zip(*rows)],
                            names=BAR_COLUMNS,
                        )

        partitioned_symbols = (
            symbols.select("symbol").distinct().repartition(self.connections)
        )
        return materialize(
            partitioned_symbols.mapInArrow(fetch_partition, to_ddl(LEGACY_STOCKS))
        )

    def _upsert_statement(self, n_rows: int) -> str:
        row_placeholders = f"({', '.join([self.placeholder] * len(BAR_COLUMNS))})"
        return (
            f"INSERT INTO {self.name} ({', '.join(BAR_COLUMNS)}) VALUES {', '.join([row_placeholders] * n_rows)} "
            f"ON CONFLICT ({', '.join(PRICE_KEY)}) DO UPDATE SET {', '.join(f'{name} = excluded.{name}' for name in OHLC_COLUMNS)}"
        )
