"""Streaming ingestion jobs.

These queries are stateless and need no watermark: the price table tracks which fetch each row came from, so late,
duplicate and out-of-order rows are safe. Each micro-batch adds an edition to the `rows_written` report.
"""

from pyspark.sql.streaming import StreamingQuery

from barkeep.ingest.prices import set_up
from barkeep.ingest.responses import load_responses
from barkeep.ingest.writes import load_writes
from barkeep.schemas import BAR_WRITES, RESPONSES
from barkeep.storage.warehouse import Warehouse
from barkeep.streaming.landing import with_compaction, read_landed, start


def start_response_load(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the responses that land in `folder`, and record each failed response once."""
    set_up(warehouse)
    return start(
        read_landed(warehouse.spark, folder, RESPONSES),
        warehouse.stream_checkpoint("response_load"),
        with_compaction(
            warehouse.prices, lambda batch: load_responses(warehouse, batch)
        ),
        every,
    )


def start_write_load(
    warehouse: Warehouse, folder: str, every: str | None = None
) -> StreamingQuery:
    """Upsert the flattened rows that land in `folder`."""
    set_up(warehouse)
    return start(
        read_landed(warehouse.spark, folder, BAR_WRITES),
        warehouse.stream_checkpoint("write_load"),
        with_compaction(warehouse.prices, lambda batch: load_writes(warehouse, batch)),
        every,
    )
