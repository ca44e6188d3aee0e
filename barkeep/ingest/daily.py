"""End-to-end daily job: fetch the tickers, store every response, and load the valid ones."""

import logging
import time
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, convert_timezone, lit, localtimestamp

from barkeep.analytics.fetch_log import retry_outcomes
from barkeep.ingest.responses import load_responses
from barkeep.ingest.run_log import record_watchlists
from barkeep.operators.running import running_count
from barkeep.scratch import materialize
from barkeep.sources.quote_service import Client, FetchPolicy, fetch_and_land
from barkeep.storage.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A single run over a watchlist. `kind` is 'schedule' or 'manual', and `output_size` is 'compact' or 'full'."""

    run_id: int = field(default_factory=lambda: int(time.time()))
    list_id: int = 0
    kind: str = "manual"
    output_size: str = "compact"


def fetch_and_load(
    warehouse: Warehouse,
    symbols: DataFrame,
    client: Client,
    run: Run,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch and load each `symbol`, then record and return the outcomes. A failed ticker does not block the others.

    The run, its watchlist and its responses are also stored, with UTC timestamps, so the run, retry, quota and
    schedule reports can query the warehouse. The stored watchlist is deduplicated and sorted by symbol.
    """
    _record_run(warehouse, run, symbols)
    requests = symbols.select("symbol", lit(run.output_size).alias("output_size"))
    responses = fetch_and_land(
        requests, client, warehouse.responses_folder, run.run_id, policy
    )
    load_responses(warehouse, responses)
    return warehouse.record_report("fetch_outcomes", retry_outcomes(responses))


def _record_run(warehouse: Warehouse, run: Run, symbols: DataFrame) -> None:
    """Record the run and its watchlist, rejecting a run ID that already exists.

    Response IDs are derived from the run ID, so reusing it would make new responses look like duplicates.
    """
    runs = warehouse.runs
    runs.open_for_writing()
    if not runs.read().where(col("run_id") == run.run_id).isEmpty():
        raise ValueError(f"Run {run.run_id} is already recorded in {warehouse.root}.")
    log.info("Starting %s", run)
    columns = {name: lit(value) for name, value in asdict(run).items()}
    now = convert_timezone(None, lit("UTC"), localtimestamp())
    single_row_df = warehouse.spark.range(1, numPartitions=1)
    columns["started_at"] = lit(
        single_row_df.select(now.cast("string")).first()[0]
    ).cast("timestamp_ntz")
    runs.append(single_row_df.withColumns(columns))
    watchlist = symbols.select("symbol").distinct().withColumns(columns)
    record_watchlists(
        warehouse,
        materialize(running_count(watchlist, ["list_id"], ["symbol"], "slot")),
    )
