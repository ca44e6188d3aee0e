"""Load a folder of landed JSON files, one per ticker."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size

from barkeep.concurrency import run_concurrently
from barkeep.ingest.prices import count_rows, report_rows_written, set_up, with_lineage
from barkeep.operators.dedupe import latest_per_key
from barkeep.scratch import written
from barkeep.sources.documents import (
    flatten,
    is_fully_valid,
    read_documents,
    with_failure_reason,
)
from barkeep.sources.landed_files import land_files, read_files
from barkeep.storage.warehouse import Warehouse


def land_latest_bodies(responses: DataFrame, folder: str) -> int:
    """Write each symbol's latest non-null response body to its landing file, regardless of HTTP status."""
    with_body = responses.where(col("body").isNotNull()).select(
        "symbol", "body", "fetched_at", "response_id"
    )
    return land_files(
        latest_per_key(with_body, ["symbol"], ["fetched_at", "response_id"]), folder
    )


def load_files(warehouse: Warehouse, folder: str) -> DataFrame:
    """Upsert every file whose bars are all valid; record and return the rejected files with their failure reasons.

    The symbol comes from the file name, and the file's modification time is used as its fetch time.
    The written row counts are also recorded as a report.
    """
    set_up(warehouse)
    files = read_files(warehouse.spark, folder).withColumnRenamed(
        "modified_at", "fetched_at"
    )
    responses = files.withColumns({"http_status": lit(200), "file_id": lit(0)})
    with written(read_documents(responses), "documents") as documents:
        valid_documents = documents.where(is_fully_valid())
        invalid_documents = with_failure_reason(documents.where(~is_fully_valid()))
        counts, _, rejected = run_concurrently(
            warehouse.spark,
            lambda: count_rows(valid_documents, size("bars.date"), "file_id"),
            lambda: warehouse.prices.upsert(
                with_lineage(flatten(valid_documents), "file", "file_id")
            ),
            lambda: warehouse.record_report(
                "rejected_files",
                invalid_documents.select("symbol", "problem", "reason"),
            ),
        )
    report_rows_written(warehouse, counts)
    return rejected
