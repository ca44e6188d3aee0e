"""Main ingestion path: load quote service responses into the price table."""

from enum import Enum

from pyspark.sql import DataFrame
from pyspark.sql.functions import size

from barkeep.concurrency import run_concurrently
from barkeep.ingest.prices import count_rows, report_rows_written, set_up, with_lineage
from barkeep.scratch import written
from barkeep.sources.documents import (
    bad_bars,
    flatten,
    is_fully_valid,
    is_usable,
    read_documents,
    with_failure_reason,
)
from barkeep.storage.warehouse import Warehouse


class OnError(Enum):
    """Error handling policy for responses with a missing series or an invalid bar.

    REJECT_DOCUMENT quarantines the entire response in `rejected_responses` and loads the others. REJECT_BAR does the
    same for responses without a series, but otherwise loads the valid bars and quarantines the invalid ones in
    `rejected_bars`. FAIL raises `InvalidResponseError` before anything is written.
    """

    REJECT_DOCUMENT = "reject-document"
    REJECT_BAR = "reject-bar"
    FAIL = "fail"


class InvalidResponseError(Exception):
    """Raised when a response cannot be loaded and the error policy is `OnError.FAIL`."""


def load_responses(
    warehouse: Warehouse,
    responses: DataFrame,
    on_error: OnError = OnError.REJECT_DOCUMENT,
) -> DataFrame:
    """Validate, flatten and upsert `responses`; record and return row counts per symbol and in total.

    The latest fetch is kept for each symbol and date, both within and across loads. Responses may therefore arrive
    out of order, and reloading them is idempotent for both the price table and the reject tables.
    """
    set_up(warehouse)
    with written(read_documents(responses), "documents") as documents:
        is_loadable = (
            is_usable() if on_error is OnError.REJECT_BAR else is_fully_valid()
        )
        accepted = documents.where(is_loadable)
        rejected = with_failure_reason(documents.where(~is_loadable))
        if on_error is OnError.FAIL and (
            failure := rejected.select("symbol", "problem", "reason").first()
        ):
            raise InvalidResponseError(
                f"{failure.symbol}: {failure.problem}: {failure.reason}"
            )

        actions = [
            lambda: warehouse.prices.upsert(
                with_lineage(flatten(accepted), "response", "response_id")
            ),
            lambda: warehouse.rejected_responses.insert_absent(rejected),
        ]
        if on_error is OnError.REJECT_BAR:
            actions.append(
                lambda: warehouse.rejected_bars.insert_absent(bad_bars(documents))
            )
        counts, *_ = run_concurrently(
            warehouse.spark, lambda: count_rows(accepted, size("bars.date")), *actions
        )
    return report_rows_written(warehouse, counts)
