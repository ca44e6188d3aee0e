"""Streaming counts that deduplicate redelivered rows, no matter how late a duplicate arrives."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    expr,
    window,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from barkeep.analytics.fetch_log import fetch_outcome
from barkeep.schemas import BAR_WRITES, RESPONSES
from barkeep.scratch import materialize
from barkeep.sources.documents import read_envelopes
from barkeep.sources.writes import filter_dated
from barkeep.storage.keyed_table import MAX_BROADCAST_KEYS, KeyedTable, TableLayout
from barkeep.storage.warehouse import Warehouse
from barkeep.streaming.landing import with_compaction, read_landed, start

_BY_FETCH_DAY = "date_format(fetch_day, 'yyyyMMdd')"

FETCH_HEALTH = TableLayout(
    {
        "hour_start": "timestamp_ntz",
        "outcome": "string",
        "n_responses": "bigint",
        "n_retries": "bigint",
    },
    ("hour_start", "outcome"),
    "year(hour_start)",
)
COUNTED_WRITES = TableLayout(
    {
        "write_id": "bigint",
        "fetch_day": "date",
        "symbol": "string",
        "date": "date",
        "is_late": "boolean",
    },
    ("write_id",),
    _BY_FETCH_DAY,
)
LOAD_COUNTS = TableLayout(
    {
        "fetch_day": "date",
        "symbol": "string",
        "rows_written": "bigint",
        "rows_late": "bigint",
        "newest_date": "date",
    },
    ("fetch_day", "symbol"),
    _BY_FETCH_DAY,
)


def fetch_health(warehouse: Warehouse) -> KeyedTable:
    return warehouse.table("fetch_health", FETCH_HEALTH)


def load_counts(warehouse: Warehouse) -> KeyedTable:
    return warehouse.table("load_counts", LOAD_COUNTS)


def start_fetch_health(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Stream from `folder` and upsert response and retry counts per hour and outcome into `fetch_health`.

    Seen ids and counts are kept in the state store. There is no watermark, because late responses must be counted
    too. Bodies are classified and dropped first, so the state holds only an 8-byte id per response.
    """
    table = fetch_health(warehouse)
    table.create()
    counts = (
        read_envelopes(read_landed(warehouse.spark, folder, RESPONSES))
        .select(
            "response_id", "fetched_at", "attempt", fetch_outcome().alias("outcome")
        )
        .dropDuplicates(["response_id"])
        .groupBy(window("fetched_at", "1 hour"), "outcome")
        .agg(
            count("*").alias("n_responses"),
            count_if(col("attempt") > 1).alias("n_retries"),
        )
        .withColumn("hour_start", col("window.start"))
    )
    process_batch = with_compaction(
        table, lambda batch: table.upsert(materialize(batch))
    )
    return start(
        counts,
        warehouse.stream_checkpoint("fetch_health"),
        process_batch,
        every,
        "update",
    )


def start_load_counts(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Stream from `folder` and upsert the number of rows written per fetch day and symbol into `load_counts`."""
    load_counts(warehouse).create()
    writes = filter_dated(read_landed(warehouse.spark, folder, BAR_WRITES)).select(
        "write_id",
        col("fetched_at").cast("date").alias("fetch_day"),
        "symbol",
        "date",
        (col("landed_at") > col("fetched_at") + expr("INTERVAL 1 HOUR")).alias(
            "is_late"
        ),
    )
    process_batch = with_compaction(
        load_counts(warehouse), lambda batch: _update_load_counts(warehouse, batch)
    )
    return start(
        writes, warehouse.stream_checkpoint("load_counts"), process_batch, every
    )


def _update_load_counts(warehouse: Warehouse, writes: DataFrame) -> None:
    """Append new writes to `counted_writes` and recompute the counts for the affected fetch days and symbols.

    Writes outnumber responses 100 to 1, too many for the state store. A duplicate has the same fetch day and id as
    its original, so the lookup is pruned to the batch's fetch days and id range. Counts are recomputed rather than
    incremented to keep the update idempotent.
    """
    counted_writes = warehouse.table("counted_writes", COUNTED_WRITES)
    counted_writes.open_for_writing()
    affected_keys = writes.select("fetch_day", "symbol").distinct()
    partitions, n_keys, *bounds = writes.agg(
        collect_set(counted_writes.partition_column()),
        approx_count_distinct(xxhash64(*affected_keys.columns)),
        *[agg_fn(name) for name in ("write_id", "symbol") for agg_fn in (F.min, F.max)],
    ).first()
    if not partitions:
        return
    existing_writes = counted_writes.read(partitions).where(
        col("write_id").between(*bounds[:2])
    )
    counted_writes.append(
        writes.dropDuplicates(["write_id"]).join(
            existing_writes, "write_id", "left_anti"
        )
    )
    counts = (
        counted_writes.read(partitions)
        .where(col("symbol").between(*bounds[2:]))
        .join(
            broadcast(affected_keys) if n_keys <= MAX_BROADCAST_KEYS else affected_keys,
            affected_keys.columns,
            "left_semi",
        )
        .groupBy("fetch_day", "symbol")
        .agg(
            count("*").alias("rows_written"),
            count_if("is_late").alias("rows_late"),
            F.max("date").alias("newest_date"),
        )
    )
    load_counts(warehouse).upsert(materialize(counts))
