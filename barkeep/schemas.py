"""Explicit schemas for the input tables. The library never uses schema inference."""

PRICE_TYPE = "decimal(18,4)"

PRICE_KEY = ("symbol", "date")
OHLC_COLUMNS = ("open", "high", "low", "price")
BAR_COLUMNS = (*PRICE_KEY, *OHLC_COLUMNS)

_OHLC_TYPES = dict.fromkeys(OHLC_COLUMNS, PRICE_TYPE)
_ARRIVAL_COLUMNS = {"fetched_at": "timestamp_ntz", "landed_at": "timestamp_ntz"}

# One row per symbol and day; `price` is the close.
STOCKS = {"symbol": "string", "date": "date", **_OHLC_TYPES}

# The legacy price table, which stores every value as a raw string.
LEGACY_STOCKS = dict.fromkeys(BAR_COLUMNS, "string")

# The price table with closing prices only.
CLOSES = {"symbol": "string", "date": "string", "close_price": "double"}

# One quote service response per attempt. Rows with the same response_id are duplicates.
RESPONSES = {
    "response_id": "bigint",
    "run_id": "bigint",
    "symbol": "string",
    "attempt": "int",
    **_ARRIVAL_COLUMNS,
    "http_status": "int",
    "body": "string",
}

# Flattened bars staged for loading. Rows with the same write_id are duplicates.
BAR_WRITES = {"write_id": "bigint", "batch_id": "bigint", **STOCKS, **_ARRIVAL_COLUMNS}

WATCHLISTS = {"list_id": "bigint", "slot": "int", "symbol": "string"}

FLOW_RUNS = {
    "run_id": "bigint",
    "list_id": "bigint",
    "started_at": "timestamp_ntz",
    "kind": "string",
    "output_size": "string",
}

# Inclusive date ranges in which a watchlist's weekday schedule is active. A null `ends_on` means open-ended.
LIST_SCHEDULES = {"list_id": "bigint", "starts_on": "date", "ends_on": "date"}

# Recorded quote service responses per ticker, day and attempt. A missing row means no response.
SERVICE_REPLIES = {
    "symbol": "string",
    "day": "date",
    "attempt": "int",
    "reply_seconds": "int",
    "http_status": "int",
    "body": "string",
}

# The watchlist entries processed by each run.
RUN_LISTS = {"run_id": "bigint", "started_at": "timestamp_ntz", **WATCHLISTS}

# Final state of each entry's 'extract', 'transform' and 'load': 'completed', 'failed' or, after a failure, 'skipped'.
RUN_TASKS = {
    "run_id": "bigint",
    "started_at": "timestamp_ntz",
    "slot": "int",
    **dict.fromkeys(("stage", "state", "problem", "reason"), "string"),
    "n_rows": "bigint",
}

TABLES = {
    "stocks": STOCKS,
    "legacy_stocks": LEGACY_STOCKS,
    "closes": CLOSES,
    "responses": RESPONSES,
    "bar_writes": BAR_WRITES,
    "watchlists": WATCHLISTS,
    "flow_runs": FLOW_RUNS,
    "list_schedules": LIST_SCHEDULES,
    "service_replies": SERVICE_REPLIES,
}

# Tables that exist only in a warehouse.
RUN_TABLES = {"run_lists": RUN_LISTS, "run_tasks": RUN_TASKS}


def to_ddl(columns: dict[str, str]) -> str:
    """Format the columns as a DDL schema string for Spark's readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())
