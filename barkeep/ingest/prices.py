"""Shared helpers for loading the price table."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit, max_by

from barkeep.operators.dedupe import require_unique
from barkeep.operators.skew import estimate_task_count
from barkeep.schemas import BAR_COLUMNS, PRICE_KEY
from barkeep.scratch import materialize
from barkeep.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


def set_up(warehouse: Warehouse) -> None:
    """Create the price table if it does not exist. Existing rows are preserved."""
    warehouse.prices.create()


def import_prices(
    warehouse: Warehouse, stocks: DataFrame, check_key: bool = True
) -> None:
    """Import an existing price table without overwriting stored rows.

    Raises on duplicate (symbol, date) keys. Disable `check_key` only if the source already enforces uniqueness.
    """
    if check_key:
        require_unique(stocks, PRICE_KEY)
    warehouse.prices.insert_absent(with_lineage(stocks, "import"), unique=True)


def with_lineage(
    bars: DataFrame,
    origin: str,
    id_col: str | None = None,
    increment: int | None = None,
) -> DataFrame:
    """Select the bar columns and add lineage columns. If `id_col` is given, `bars` must also have `fetched_at`."""
    null = lit(None)
    return bars.select(
        *BAR_COLUMNS,
        lit(origin).alias("origin"),
        (col("fetched_at") if id_col else null).alias("fetched_at"),
        (col(id_col) if id_col else null).alias("source_id"),
        lit(increment).alias("increment"),
    )


def count_rows(
    sources: DataFrame, n_rows: Column, id_col: str = "response_id"
) -> DataFrame:
    """Eagerly count the rows a load writes per `symbol`, plus a grand total row with a null `symbol`.

    Each source record (a document or write) contributes `n_rows`. Duplicates share an `id_col` value and count once.
    """
    n_tasks = estimate_task_count(sources.sparkSession, sources.count())
    # IDs are mostly unique, so map-side deduplication would hold an entire input split in memory.
    repartitioned = sources.select(
        id_col, "symbol", n_rows.alias("n_rows")
    ).repartition(n_tasks, id_col, "symbol")
    per_source = repartitioned.distinct()
    return materialize(
        per_source.rollup("symbol").agg(F.sum("n_rows").alias("rows_written"))
    )


def report_rows_written(warehouse: Warehouse, counts: DataFrame) -> DataFrame:
    """Record and return the `count_rows` result for a successful load."""
    report = warehouse.record_report("rows_written", counts)
    if log.isEnabledFor(logging.INFO):
        total = report.where(col("symbol").isNull()).first()
        log.info(
            "Wrote %d rows to %s", total.rows_written if total else 0, warehouse.root
        )
    return report


def compute_control_totals(prices: DataFrame) -> DataFrame:
    """Return a single row with the row count, distinct symbol count and price sum."""
    return prices.agg(
        count("*").alias("n_rows"),
        count_distinct("symbol").alias("n_symbols"),
        _exact_sum("price").alias("price_sum"),
    )


def summarize_coverage(prices: DataFrame) -> DataFrame:
    """Return the day count, date range, last price and price sum for each symbol."""
    return prices.groupBy("symbol").agg(
        count("*").alias("n_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        max_by("price", "date").alias("last_price"),
        _exact_sum("price").alias("price_sum"),
    )


def _exact_sum(column: str) -> Column:
    return F.sum(col(column).cast("decimal(38,4)"))
