"""Generate a small, seeded edge-case dataset covering all nine tables.

All data is synthetic, including the corrupted documents. It covers cases that are rare in a real feed: ties, zeros,
nulls, huge and negative prices, year boundaries, unusual symbols, duplicate rows and malformed JSON.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from barkeep import schemas
from barkeep.sources.documents import BAR_KEYS, SERIES_KEY
from tests.support import make_arrow_table

SYMBOLS = [
    *(
        "ZYVRO",
        "abc",
        "ABC",
        "ABC ",
        " X/Y",
        'Å,"Q"',
        "_.a+b%20",
        "😀",
        "￮",
        "",
        "#1",
        "line\nbreak",
    ),
    *("FLAT", "TWIN", "långt" * 30),
]
FIRST_DAY = date(2024, 11, 20)
LAST_DAY = date(2026, 1, 9)
START = datetime(2026, 1, 19, 23, 58)

VALID_NUMBER_STRINGS = [
    " 1.5 ",
    "1e2",
    "-0.00005",
    "+.5",
    "7.",
    "0.12345",
    "99999999999999.9999",
    "1E-9",
    "0",
]
INVALID_NUMBER_STRINGS = [
    "",
    "NaN",
    "Infinity",
    "1,5",
    "N/A",
    "99999999999999.99995",
    "9e40",
    "1 2",
    "0x10",
    "1e",
    "1d",
    "-",
]
INVALID_DATE_STRINGS = [
    "2025-02-30",
    "2025-1-5",
    "05/01/2025",
    "2025-01-05 ",
    "2025-01-05T00:00",
    "",
    "0000-01-01",
]
FAILED_BODIES = [
    None,
    "",
    "<html>made up</html>",
    "[]",
    "null",
    "{}",
    '[{"Note": "in a list"}]',
    '{"Note": "slow down"}',
    '{"Note": "", "Information": " padded \\u00e9\\n"}',
    '{"Note": 5, "Information": null, "Error Message": "unknown ticker"}',
    '{"Note": "first", "Note": "last"}',
    '{"note": "wrong case"}',
    '{"Note": "then rubbish"} x',
    "{'Note': 'single quotes'}",
    '{"Note": "cut',
    f'{{"{SERIES_KEY}": null, "Information": "no data"}}',
    f'{{"{SERIES_KEY}": [], "Note": "a list"}}',
    f'{{"{SERIES_KEY}": "{{}}"}}',
    f'{{"{SERIES_KEY}": {{}}, "{SERIES_KEY}": 3}}',
    f'{{"{SERIES_KEY}": {{"2026-01-05": {{"1. open": "1"',
]


def write_tables(output_dir: Path, seed: int = 1, empty: bool = False) -> str:
    rng = random.Random(seed)
    stocks = _generate_stocks(rng)
    tables = {
        "stocks": stocks,
        "legacy_stocks": _generate_legacy_stocks(rng, stocks),
        "closes": _generate_closes(rng, stocks),
        "responses": _generate_responses(rng),
        "bar_writes": _generate_bar_writes(rng, stocks),
        "watchlists": _generate_watchlists(rng),
        "flow_runs": _generate_flow_runs(rng),
        "list_schedules": _generate_list_schedules(),
        "service_replies": _generate_service_replies(random.Random(seed)),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
        pq.write_table(
            make_arrow_table(schemas.TABLES[name], [] if empty else rows),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def _random_price(rng: random.Random, base_price: int) -> Decimal | None:
    edge_cases = [
        None,
        Decimal(0),
        Decimal(-base_price),
        Decimal(base_price * 100),
        Decimal("0.0001"),
        Decimal("12345678.9012"),
    ]
    return rng.choice(edge_cases) if rng.random() < 0.08 else Decimal(base_price)


def _random_ohlc(rng: random.Random, base_price: int) -> dict:
    return {
        name: _random_price(rng, base_price + offset)
        for name, offset in zip(schemas.OHLC_COLUMNS, (0, 2, -1, 0))
    }


def _generate_stocks(rng: random.Random) -> list[dict]:
    days = [
        FIRST_DAY + timedelta(days=n) for n in range((LAST_DAY - FIRST_DAY).days + 1)
    ]
    market_moves = {day: rng.choice((-1, 0, 1)) for day in days}
    rows = []
    for i, symbol in enumerate(SYMBOLS):
        start = 0 if i % 3 == 0 or symbol == "TWIN" else rng.randrange(len(days))
        end = len(days) if i % 4 != 3 else rng.randrange(start, len(days)) + 1
        base_price = rng.choice((8, 16, 40))
        row_probability = rng.choice((0.5, 0.95, 1))
        for day in days[start:end]:
            base_price = max(
                2,
                base_price
                + (market_moves[day] if i % 2 or i == 0 else rng.choice((-1, 0, 1))),
            )
            if rng.random() < (row_probability if day.weekday() < 5 else 0.03):
                ohlc = (
                    dict.fromkeys(schemas.OHLC_COLUMNS, Decimal(5))
                    if symbol == "FLAT"
                    else _random_ohlc(rng, base_price)
                )
                rows.append({"symbol": symbol, "date": day, **ohlc})
    return [
        *rows,
        {
            "symbol": "ONCE",
            "date": date(2024, 12, 1),
            **dict.fromkeys(schemas.OHLC_COLUMNS),
        },
    ]


def _generate_legacy_stocks(rng: random.Random, stocks: list[dict]) -> list[dict]:
    def to_noisy_string(value) -> str | None:
        value_str = None if value is None else str(value)
        return (
            rng.choice([None, *VALID_NUMBER_STRINGS, *INVALID_NUMBER_STRINGS])
            if rng.random() < 0.15
            else value_str
        )

    rows_by_key = {}
    for row in rng.sample(stocks, 300):
        symbol = rng.choice([row["symbol"], row["symbol"], "OLD"])
        jittered_date = row["date"] - timedelta(days=rng.choice((0, 0, 1)))
        date_str = (
            rng.choice(INVALID_DATE_STRINGS)
            if rng.random() < 0.1
            else str(jittered_date)
        )
        rows_by_key[symbol, date_str] = {
            "symbol": symbol,
            "date": date_str,
            **{name: to_noisy_string(row[name]) for name in schemas.OHLC_COLUMNS},
        }
    return list(rows_by_key.values())


def _generate_closes(rng: random.Random, stocks: list[dict]) -> list[dict]:
    edge_cases = [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0]

    def to_noisy_float(price: Decimal | None) -> float | None:
        return (
            rng.choice(edge_cases)
            if price is None or rng.random() < 0.05
            else float(price)
        )

    rows = [
        {
            "symbol": row["symbol"],
            "date": str(row["date"]),
            "close_price": to_noisy_float(row["price"]),
        }
        for row in stocks
    ]
    return rows + [
        {"symbol": "ABC", "date": date_str, "close_price": 1.0}
        for date_str in INVALID_DATE_STRINGS
    ]


def _random_arrival_times(rng: random.Random) -> dict:
    offset = rng.choice(
        (0, 30, 59.999999, 60, 61, 119, 120, 150, 3600, 90_000, 200_000)
    )
    fetched_at = START + timedelta(seconds=offset + rng.choice((0, 0, 0.5, 20)))
    delay = timedelta(seconds=rng.choice((0, 3600, 3601, 400_000)))
    return {"fetched_at": fetched_at, "landed_at": fetched_at + delay}


def _random_bar_json(rng: random.Random, is_malformed: bool) -> str:
    if is_malformed and rng.random() < 0.3:
        return rng.choice(["null", "5", '"text"', "[]", "{}"])
    valid_values = [json.dumps(text) for text in VALID_NUMBER_STRINGS[:6]] + [
        '"10"',
        '"11"',
        "12",
        "12.75",
    ]
    fields = [(key, rng.choice(valid_values)) for key in BAR_KEYS.values()]
    if is_malformed:
        key, _ = fields.pop(rng.randrange(4))
        fields += rng.choice(
            [
                [],
                [(key, "null")],
                [(key, "true")],
                [(key, json.dumps(rng.choice(INVALID_NUMBER_STRINGS)))],
            ]
        )
    rng.shuffle(fields)
    return (
        "{"
        + ", ".join(
            f'"{key}": {value}' for key, value in [("5. volume", '"1"'), *fields]
        )
        + "}"
    )


def _random_document(rng: random.Random, is_clean: bool) -> str:
    entries = []
    for _ in range(rng.randrange(7)):
        date_str = str(LAST_DAY + timedelta(days=rng.randrange(-4, 12)))
        fault_draw = 1 if is_clean else rng.random()
        key = rng.choice(INVALID_DATE_STRINGS) if fault_draw < 0.05 else date_str
        entries.append(f'"{key}": {_random_bar_json(rng, 0.05 <= fault_draw < 0.25)}')
    note = rng.choice(["", '"Note": "beside a series",\n'])
    return f' {{"Meta Data": {{"2. Symbol": "ABC"}}, {note}"{SERIES_KEY}": {{{", ".join(entries)}}}}}\n'


def _generate_responses(rng: random.Random) -> list[dict]:
    rows = []
    for response_id in rng.sample(range(-50, 10_000), 400):
        run_id = rng.choice((1, 1, 1, 2, 2, *range(3, 14)))
        is_clean = run_id % 2 == 0
        failed_body = rng.choice(FAILED_BODIES[7:12] if is_clean else FAILED_BODIES)
        rows.append(
            {
                "response_id": response_id,
                "run_id": run_id,
                "symbol": rng.choice(SYMBOLS[:6] if is_clean else SYMBOLS),
                "attempt": rng.choice((1, 1, 1, 2, 4, 5)),
                "http_status": rng.choice((200,) * 12 + (None, 399, 400, 503)),
                "body": (
                    failed_body
                    if rng.random() < 0.3
                    else _random_document(rng, is_clean)
                ),
                **_random_arrival_times(rng),
            }
        )
    return rows + rng.choices(rows, k=40) + [rows[0]] * 60


def _generate_bar_writes(rng: random.Random, stocks: list[dict]) -> list[dict]:
    rows = []
    for write_id in rng.sample(range(-50, 100_000), 700):
        if rng.random() < 0.25:
            row = dict(rng.choice(stocks))
        else:
            symbol = rng.choice(["ZYVRO"] * 8 + ["NEW", *SYMBOLS])
            day = (
                None
                if rng.random() < 0.05
                else LAST_DAY + timedelta(days=rng.randrange(-10, 14))
            )
            row = {
                "symbol": symbol,
                "date": day,
                **_random_ohlc(rng, rng.choice((10, 10, 10, 11))),
            }
        batch_id = rng.choice((1, rng.randrange(2, 400)))
        rows.append(
            {
                "write_id": write_id,
                "batch_id": batch_id,
                **row,
                **_random_arrival_times(rng),
            }
        )
    return rows + rng.choices(rows, k=40) + [rows[0]] * 200


def _generate_watchlists(rng: random.Random) -> list[dict]:
    watchlists = {
        1: [*SYMBOLS, "UNKNOWN", "abc"],
        2: ["ZYVRO", "abc", "ZYVRO"],
        3: ["NEW", "ONCE"],
        4: ["ABC"],
        9: ["TWIN", "ABC "],
    }
    return [
        {"list_id": list_id, "slot": slot * 2 + rng.randrange(2), "symbol": symbol}
        for list_id, symbols in watchlists.items()
        for slot, symbol in enumerate(symbols)
    ]


def _generate_flow_runs(rng: random.Random) -> list[dict]:
    return [
        {
            "run_id": run_id,
            "list_id": 1 if run_id == 1 else rng.choice((1, 2, 2, 3, 4, 5)),
            "started_at": _random_arrival_times(rng)["landed_at"]
            - timedelta(days=rng.choice((0, 0, 3, 9))),
            "kind": rng.choice(("schedule", "schedule", "manual")),
            "output_size": rng.choice(("compact", "full")),
        }
        for run_id in (*range(1, 13), 20, 21)
    ]


def _generate_list_schedules() -> list[dict]:
    """Generate January 2026 periods that are open-ended, overlapping, inverted, weekend-only or too late to apply."""
    periods = [(1, 27, None), (2, 9, 14), (2, 13, 20), (3, 20, 12)]
    periods += [(4, 17, 18), (4, 31, None), (7, 19, 19), (9, 29, 31)]
    return [
        {
            "list_id": list_id,
            "starts_on": date(2026, 1, start_day),
            "ends_on": end_day and date(2026, 1, end_day),
        }
        for list_id, start_day, end_day in periods
    ]


def _generate_service_replies(rng: random.Random) -> list[dict]:
    return [
        {
            "symbol": symbol,
            "day": date(2026, 1, day),
            "attempt": attempt,
            "reply_seconds": rng.choice((0, 1, 2, 30, 31)),
            "http_status": rng.choice((200,) * 6 + (None, 399, 400)),
            "body": (
                rng.choice(FAILED_BODIES)
                if rng.random() < 0.4
                else _random_document(rng, rng.random() < 0.5)
            ),
        }
        for symbol in SYMBOLS
        for day in (9, 10, 13, 14, 20, 27, 28, 29, 30, 31)
        for attempt in rng.sample(range(1, 6), 3)
    ]
