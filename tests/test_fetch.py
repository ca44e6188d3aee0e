"""Tests for fetching with retries. The clients, responses and API key are fake; no network calls are made."""

import io
import time
from datetime import timedelta
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlparse
from urllib.response import addinfourl

import pytest

from barkeep.analytics.fetch_log import retry_outcomes
from barkeep.ingest.daily import Run, fetch_and_load
from barkeep.plans.indicators import fetch_worklist
from barkeep.plans.load_reports import request_quota_usage, run_summaries
from barkeep.sources import quote_service
from barkeep.sources.quote_service import (
    Response,
    FetchPolicy,
    Request,
    fetch_and_land,
    http_client,
)
from barkeep.sources.tables import read_table
from tests.support import (
    collect_closes,
    day,
    document,
    make_df,
    collect_sorted_tuples,
    collect_tuples,
)

VALID_BODY = document({day(0): "1"})


def make_requests_df(spark, *requests: tuple[str, str]):
    rows = [{"symbol": symbol, "output_size": size} for symbol, size in requests]
    return make_df(spark, {"symbol": "string", "output_size": "string"}, rows)


def test_failures_are_retried_after_delay_and_all_responses_are_landed(spark, tmp_path):
    def client(request: Request) -> Response:
        if request.symbol == "DOWN":
            return Response(None, None)
        if request.symbol == "SLOW" and request.attempt < 3:
            return (
                Response(200, '{"Note": "slow down"}')
                if request.attempt == 2
                else Response(503, VALID_BODY)
            )
        return Response(200, VALID_BODY)

    requests = make_requests_df(
        spark, *[(symbol, "compact") for symbol in ("FINE", "FINE", "SLOW", "DOWN")]
    )
    returned_df = fetch_and_land(
        requests,
        client,
        str(tmp_path),
        7,
        FetchPolicy(retry_delay_seconds=2, connections=2),
    )
    landed_df = read_table(spark, "responses", str(tmp_path))
    assert collect_sorted_tuples(returned_df) == collect_sorted_tuples(landed_df)
    assert landed_df.count() == landed_df.select("response_id").distinct().count() == 8
    outcomes = retry_outcomes(landed_df)
    assert collect_sorted_tuples(outcomes.drop("wait_seconds")) == [
        (7, "DOWN", 4, 4, "failed", None),
        (7, "FINE", 1, 0, "first_try", None),
        (7, "SLOW", 3, 2, "recovered", "slow down"),
    ]
    assert outcomes.where("symbol = 'SLOW'").first().wait_seconds >= 4


def test_daily_runs_upsert_bars_and_record_run_metadata(spark, warehouse):
    def make_stub_client(closes: dict):
        response = Response(200, document(closes))
        return lambda _: response

    symbols = make_requests_df(spark, ("A", "compact"))
    fetch_and_load(
        warehouse,
        symbols,
        make_stub_client({day(0): "1", day(1): "2"}),
        Run(1, list_id=5),
    )
    outcomes = fetch_and_load(
        warehouse,
        symbols,
        make_stub_client({day(1): "3", day(2): "4"}),
        Run(2, 5, "schedule"),
    )
    with pytest.raises(ValueError, match="already recorded"):
        fetch_and_load(warehouse, symbols, make_stub_client({}), Run(2))

    assert collect_tuples(outcomes, "run_id", "symbol", "outcome") == [
        (2, "A", "first_try")
    ]
    assert collect_closes(warehouse.bars()) == [
        ("A", day(0), 1),
        ("A", day(1), 3),
        ("A", day(2), 4),
    ]
    assert collect_tuples(
        request_quota_usage(spark, warehouse.root).groupBy("list_id").sum("n_requests")
    ) == [(5, 2)]
    run_responses = warehouse.runs.read().join(
        read_table(spark, "responses", warehouse.responses_folder), "run_id"
    )
    for started_at, fetched_at in collect_tuples(
        run_responses, "started_at", "fetched_at"
    ):
        assert timedelta(0) < fetched_at - started_at < timedelta(minutes=10)


def test_run_summaries_use_watchlist_as_of_each_run(spark, warehouse):
    def client(request: Request) -> Response:
        return Response(200 if request.symbol == "A" else 503, VALID_BODY)

    for run, symbols in (
        (Run(1, list_id=5), "ABC"),
        (Run(2, list_id=6), "AD"),
        (Run(3, list_id=5), "AA"),
    ):
        requests = make_requests_df(spark, *[(symbol, "compact") for symbol in symbols])
        fetch_and_load(
            warehouse, requests, client, run, FetchPolicy(retries=0, connections=1)
        )
    summaries = collect_sorted_tuples(
        run_summaries(spark, warehouse.root),
        "run_id",
        "n_listed",
        "n_first_try",
        "n_failed",
    )
    assert summaries == [(1, 3, 1, 2), (2, 2, 1, 1), (3, 1, 1, 0)]
    worklist = collect_sorted_tuples(
        fetch_worklist(spark, warehouse.root), "symbol", "n_lists", "action"
    )
    assert worklist == [("A", 2, "none"), ("D", 1, "backfill")]


def test_requests_are_deduplicated_by_symbol_preferring_full_output(spark, tmp_path):
    def client(request: Request) -> Response:
        return Response(404, request.output_size)

    requests = make_requests_df(
        spark, ("A", "compact"), ("A", "full"), ("B", "compact")
    )
    responses = fetch_and_land(
        requests, client, str(tmp_path), 1, FetchPolicy(retries=0)
    )
    assert collect_sorted_tuples(responses, "symbol", "body") == [
        ("A", "full"),
        ("B", "compact"),
    ]


def test_rate_limit_applies_across_all_connections(spark, tmp_path):
    def client(_: Request) -> Response:
        return Response(404, str(time.time()))

    requests = make_requests_df(spark, *[(f"S{i}", "compact") for i in range(9)])
    policy = FetchPolicy(retries=0, connections=3, requests_per_minute=240)
    timestamps = [
        float(body)
        for (body,) in collect_tuples(
            fetch_and_land(requests, client, str(tmp_path), 1, policy), "body"
        )
    ]
    assert len(timestamps) == 9 and max(timestamps) - min(timestamps) >= 1.5


def test_out_of_range_run_id_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="does not fit"):
        fetch_and_land(
            make_requests_df(spark),
            lambda _: Response(None, None),
            str(tmp_path),
            2**32,
        )


def test_http_client_handles_success_http_errors_and_network_failures(monkeypatch):
    calls = []

    def fake_urlopen(url: str, timeout: float):
        calls.append((parse_qs(urlparse(url).query), timeout))
        if len(calls) == 2:
            raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b"later"))
        if len(calls) > 2:
            raise URLError("unreachable") if len(calls) == 3 else TimeoutError()
        return addinfourl(io.BytesIO("{}é".encode()), {}, url, 200)

    monkeypatch.setattr(quote_service, "urlopen", fake_urlopen)
    client = http_client("https://quotes.example/query", " made-up-key ")
    responses = [client(Request("A&B/W", "full", 1)) for _ in range(4)]
    assert responses == [(200, "{}é"), (429, "later"), (None, None), (None, None)]
    query, timeout = calls[0]
    assert (query["symbol"], query["outputsize"], query["apikey"]) == (
        ["A&B/W"],
        ["full"],
        ["made-up-key"],
    )
    assert timeout == 30


def test_http_client_requires_api_key():
    with pytest.raises(ValueError, match="API key"):
        http_client("https://quotes.example/query", " ")
