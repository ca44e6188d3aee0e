"""Standalone load step: write flattened rows to the price table by bulk upsert, incremental load or strict append."""

import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, every, lit, when, zeroifnull

from barkeep.analytics.write_log import receipts
from barkeep.concurrency import run_concurrently
from barkeep.ingest.prices import count_rows, report_rows_written, with_lineage
from barkeep.operators.dedupe import earliest_per_key
from barkeep.operators.skew import skew_join
from barkeep.schemas import PRICE_KEY
from barkeep.scratch import materialize
from barkeep.sources.writes import (
    WRITE_ORDER,
    filter_dated,
    landing_interval_filters,
    filter_undated,
)
from barkeep.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


class LoadAudit(NamedTuple):
    """Audit results for a load: one row per batch and ticker, and the total number of rows written."""

    per_ticker: DataFrame
    rows_written: int


def load_writes(
    warehouse: Warehouse, writes: DataFrame, increment: int | None = None
) -> DataFrame:
    """Upsert `writes`, keeping the latest fetch regardless of arrival order. Undated rows go to `rejected_writes`.

    Records and returns row counts per symbol and in total.
    """
    counts, _ = run_concurrently(
        warehouse.spark,
        lambda: count_rows(filter_dated(writes), lit(1), "write_id"),
        lambda: _store(warehouse, writes, increment),
    )
    return report_rows_written(warehouse, counts)


def load_with_audit(warehouse: Warehouse, writes: DataFrame) -> LoadAudit:
    """Upsert like `load_writes`, then record and return an audit of all writes by batch and ticker."""
    prices = warehouse.prices
    prices.open_for_writing()
    # Upserts do not modify existing files, so this DataFrame remains a snapshot of the table before the load.
    snapshot = prices.read(
        prices.partitions_of(filter_dated(writes))
    ).withColumnRenamed("source_id", "write_id")
    _, counts = run_concurrently(
        warehouse.spark,
        lambda: _store(warehouse, writes),
        lambda: receipts(writes, snapshot),
    )
    per_ticker = warehouse.record_report("load_receipts", counts)
    return LoadAudit(
        per_ticker, per_ticker.agg(zeroifnull(F.sum("rows_written"))).first()[0]
    )


def load_incrementally(
    warehouse: Warehouse,
    writes: DataFrame,
    cutoffs: Sequence[datetime],
    job: str = "writes",
    after_writing: Callable[[int], None] = lambda increment: None,
) -> list[int]:
    """Load the increments between `cutoffs` that `job` has not finished yet, and return their numbers.

    Each increment is checkpointed only after it is written, and writes are idempotent, so the job can be restarted
    at any point. `after_writing` runs between the write and the checkpoint; if it raises, the job stops there.
    """
    progress = warehouse.progress(job)
    finished, loaded = progress.finished(), []
    for increment, interval_filter in enumerate(
        landing_interval_filters(cutoffs), start=1
    ):
        if increment in finished:
            log.info("Increment %d of %s is already loaded", increment, job)
            continue
        load_writes(warehouse, writes.where(interval_filter), increment)
        after_writing(increment)
        progress.record(increment)
        loaded.append(increment)
    return loaded


def append_strictly(warehouse: Warehouse, writes: DataFrame) -> DataFrame:
    """Append only the batches in which every write has a new key, and return counts for each batch.

    A batch is rejected if any write has no date, an already stored key, or the key of an earlier write in any batch.
    """
    prices = warehouse.prices
    prices.open_for_writing()
    stored = prices.read(prices.partitions_of(filter_dated(writes))).select(
        *PRICE_KEY, lit(True).alias("is_stored")
    )
    first_writes = materialize(
        earliest_per_key(filter_dated(writes), PRICE_KEY, WRITE_ORDER).join(
            stored, list(PRICE_KEY), "left"
        )
    )
    batches = materialize(_batch_counts(writes, first_writes))
    new_writes = first_writes.where(col("is_stored").isNull())
    accepted = skew_join(
        new_writes,
        batches.where("accepted"),
        ["batch_id"],
        spread_by=["write_id"],
        how="left_semi",
    )
    prices.append(with_lineage(accepted, "write", "write_id"))
    return warehouse.record_report("appended_batches", batches)


def _store(
    warehouse: Warehouse, writes: DataFrame, increment: int | None = None
) -> None:
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.prices.upsert(
            with_lineage(filter_dated(writes), "write", "write_id", increment)
        ),
        lambda: warehouse.rejected_writes.insert_absent(filter_undated(writes)),
    )


def _batch_counts(writes: DataFrame, first_writes: DataFrame) -> DataFrame:
    """Count distinct writes by batch and kind, given each key's first write and its `is_stored` flag."""
    id_cols = ["batch_id", "write_id"]
    keys = first_writes.select(
        *PRICE_KEY, "is_stored", col("write_id").alias("first_id")
    )
    is_first = col("write_id") == col("first_id")
    kind = when(col("is_stored"), "stored").when(is_first, "new").otherwise("repeated")
    counts = [
        count_if(col("kind") == name).alias(f"n_{name}")
        for name in ("no_date", "stored", "repeated", "new")
    ]
    return (
        skew_join(
            filter_dated(writes).select(*id_cols, *PRICE_KEY),
            keys,
            PRICE_KEY,
            spread_by=["write_id"],
        )
        .select(*id_cols, kind.alias("kind"))
        .unionByName(
            filter_undated(writes).select(*id_cols, lit("no_date").alias("kind"))
        )
        .distinct()
        .groupBy("batch_id")
        .agg(*counts, every(col("kind") == "new").alias("accepted"))
    )
