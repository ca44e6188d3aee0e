"""Fetch daily series from the quote service on the executors."""

import logging
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from functools import partial, reduce
from http.client import HTTPException
from itertools import islice
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barkeep.schemas import RESPONSES, to_ddl
from barkeep.scratch import materialize
from barkeep.sources.documents import is_usable, read_envelopes

log = logging.getLogger(__name__)

TIMEOUT_SECONDS = 30

# Response ID bit layout, from high to low: run ID, attempt, request sequence number within the attempt.
_RUN_BITS, _ATTEMPT_BITS, _PLACE_BITS = 32, 3, 28
_RESPONSES_PER_BATCH = 50


class Request(NamedTuple):
    """A quote request. `output_size` is 'compact' (latest 100 days) or 'full' (all history); `attempt` is 1-based."""

    symbol: str
    output_size: str
    attempt: int


class Response(NamedTuple):
    """An HTTP response. Both fields are None if no response was received."""

    http_status: int | None
    body: str | None


Client = Callable[[Request], Response]


@dataclass(frozen=True)
class FetchPolicy:
    """Retry and rate limit settings. `requests_per_minute` is shared by all `connections`; None means no limit."""

    retries: int = 3
    retry_delay_seconds: float = 20
    connections: int = 8
    requests_per_minute: float | None = None


def http_client(
    url: str, api_key: str, timeout_seconds: float = TIMEOUT_SECONDS
) -> Client:
    """Create a client for the service's query endpoint at `url`."""
    if not api_key.strip():
        raise ValueError("The quote service needs an API key.")

    def send_request(request: Request) -> Response:
        # These query parameter names are defined by the service's API.
        parameters = {
            "function": "TIME_SERIES_DAILY",
            "symbol": request.symbol,
            "outputsize": request.output_size,
            "apikey": api_key.strip(),
        }
        try:
            return _get(f"{url}?{urlencode(parameters)}", timeout_seconds)
        except (OSError, HTTPException):
            return Response(None, None)

    return send_request


def fetch_and_land(
    requests: DataFrame,
    client: Client,
    folder: str,
    run_id: int,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Fetch each `symbol` at its `output_size`, retry failures, and land every response in `folder`.

    Requests are deduplicated by symbol, using 'full' if any request specifies it. Retries are batched: all failures
    from one attempt share a single delay instead of each blocking its task. Returns the landed responses.
    """
    if not (0 <= run_id < 2**_RUN_BITS and 0 <= policy.retries < 2**_ATTEMPT_BITS):
        raise ValueError(
            f"Run {run_id} with {policy.retries} retries does not fit a response id."
        )
    output_size = when(bool_or(col("output_size") == "full"), "full").otherwise(
        "compact"
    )
    pending = requests.groupBy("symbol").agg(output_size.alias("output_size"))
    attempt_results = [
        _fetch_and_land_attempt(pending, client, folder, run_id, 1, policy)
    ]
    for attempt in range(2, policy.retries + 2):
        pending = materialize(
            read_envelopes(attempt_results[-1])
            .where(~is_usable())
            .select("symbol", "output_size")
        )
        if pending.isEmpty():
            break
        log.info(
            "Run %d has failed tickers; attempt %d follows in %g s",
            run_id,
            attempt,
            policy.retry_delay_seconds,
        )
        time.sleep(policy.retry_delay_seconds)
        attempt_results.append(
            _fetch_and_land_attempt(pending, client, folder, run_id, attempt, policy)
        )
    return reduce(DataFrame.union, attempt_results).select(*RESPONSES)


def _get(url: str, timeout_seconds: float) -> Response:
    try:
        response = urlopen(url, timeout=timeout_seconds)
    except HTTPError as error:
        response = error
    with response:
        return Response(response.status, response.read().decode(errors="replace"))


def _fetch_and_land_attempt(
    pending: DataFrame,
    client: Client,
    folder: str,
    run_id: int,
    attempt: int,
    policy: FetchPolicy,
) -> DataFrame:
    """Fetch each pending symbol once, using one task per connection, and land the responses."""
    schema = StructType.fromDDL(to_ddl({**RESPONSES, "output_size": "string"}))
    arrow_schema = to_arrow_schema(schema)
    fetch = partial(_fetch_rate_limited, client=client, run_id=run_id, policy=policy)

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        responses = fetch(
            Request(**row, attempt=attempt)
            for batch in batches
            for row in batch.to_pylist()
        )
        while chunk := list(islice(responses, _RESPONSES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    partitioned_requests = pending.repartition(
        policy.connections, "symbol"
    ).sortWithinPartitions("symbol")
    # Materialize the responses, because recomputing them would call the service again.
    fetched = materialize(partitioned_requests.mapInArrow(fetch_partition, schema))
    fetched.select(*RESPONSES).write.mode("append").parquet(folder)
    return fetched


def _fetch_rate_limited(
    requests: Iterator[Request], client: Client, run_id: int, policy: FetchPolicy
) -> Iterator[dict]:
    """Send one connection's requests, throttled so that all connections combined stay within the rate limit."""
    partition_id = TaskContext.get().partitionId()
    num_connections = policy.connections
    interval_seconds = (
        60 / policy.requests_per_minute if policy.requests_per_minute else 0
    )
    for index, request in enumerate(requests):
        sequence_number = index * num_connections + partition_id
        if sequence_number >= 2**_PLACE_BITS:
            raise OverflowError(
                "Too many symbols for the ids of one run; fetch them in several."
            )
        time.sleep(interval_seconds * (num_connections if index else partition_id))
        response = client(request)
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        yield {
            "response_id": (run_id << _ATTEMPT_BITS | request.attempt - 1)
            << _PLACE_BITS
            | sequence_number,
            "run_id": run_id,
            "fetched_at": now,
            "landed_at": now,
            **request._asdict(),
            **response._asdict(),
        }
