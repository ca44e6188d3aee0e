"""Migrate the legacy untyped price table to the typed price table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from barkeep.concurrency import run_concurrently
from barkeep.functions.parsing import is_invalid_price, parse_date, parse_price
from barkeep.ingest.prices import with_lineage
from barkeep.operators.dedupe import require_unique
from barkeep.schemas import PRICE_KEY, OHLC_COLUMNS
from barkeep.storage.warehouse import Warehouse


def migrate(warehouse: Warehouse, legacy: DataFrame, check_key: bool = True) -> None:
    """Insert valid rows whose key is not yet in the price table. Unparseable rows go to `rejected_legacy_rows`.

    See `import_prices` for `check_key`.
    """
    if check_key:
        require_unique(legacy, PRICE_KEY)
    errors = [
        when(parse_date("date").isNull(), "date"),
        *[when(is_invalid_price(name), name) for name in OHLC_COLUMNS],
    ]
    validated = legacy.withColumn("field", coalesce(*errors))
    valid_rows = validated.where(col("field").isNull()).select(
        "symbol",
        parse_date("date").alias("date"),
        *[parse_price(name).alias(name) for name in OHLC_COLUMNS]
    )
    invalid_rows = validated.where(col("field").isNotNull()).withColumn(
        "problem", when(col("field") == "date", "bad_date").otherwise("bad_number")
    )
    # Only one date format is accepted, so distinct string keys remain distinct after parsing.
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.prices.insert_absent(
            with_lineage(valid_rows, "legacy"), unique=True
        ),
        lambda: warehouse.rejected_legacy_rows.insert_absent(invalid_rows),
    )
