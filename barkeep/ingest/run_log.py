"""Record the watchlists processed by each run."""

from pyspark.sql import DataFrame

from barkeep.concurrency import run_concurrently
from barkeep.storage.warehouse import Warehouse


def record_watchlists(warehouse: Warehouse, entries: DataFrame) -> None:
    """Upsert already materialized run `entries` into `run_lists` and overwrite the matching lists in `watchlists`."""

    def replace_watchlists() -> None:
        table = warehouse.watchlists
        new_lists = entries.select("list_id", "slot", "symbol").distinct()
        table.open_for_writing()
        replaced_ids = new_lists.select("list_id").distinct()
        unchanged_lists = table.read(table.partitions_of(entries)).join(
            replaced_ids, "list_id", "left_anti"
        )
        table.replace_partitions(new_lists.unionByName(unchanged_lists))

    run_concurrently(
        warehouse.spark, replace_watchlists, lambda: warehouse.run_lists.upsert(entries)
    )
