"""Fuzz tests comparing the document reader with Python's JSON parser on randomly corrupted synthetic documents."""

import json
import random
import re
from contextlib import suppress
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest

from barkeep.schemas import RESPONSES
from barkeep.sources.documents import (
    BAR_KEYS,
    NOTE_KEYS,
    SERIES_KEY,
    read_as_text,
    read_documents,
    read_envelopes,
)
from tests.support import make_df, response, collect_sorted_tuples

BAR_JSON = json.dumps(dict.fromkeys(BAR_KEYS.values(), "1.5"))
EDGE_CASE_VALUES = [
    "null",
    "true",
    "7",
    "-2.5e1",
    '""',
    '"text"',
    '"{}"',
    "[]",
    "{}",
    '{"a": 1, "a": [2]}',
    f"[{BAR_JSON}]",
]
EDGE_CASE_VALUES += [json.dumps(BAR_JSON), "1e999", '"\\u00e9"']


def generate_malformed_document(rng: random.Random) -> str:
    def generate_object(keys: list[str], value_factory) -> str:
        values = [
            rng.choice(EDGE_CASE_VALUES) if rng.random() < 0.12 else value_factory(key)
            for key in keys
        ]
        return (
            "{"
            + ", ".join(f'"{key}": {value}' for key, value in zip(keys, values))
            + "}"
        )

    def generate_bar(_: str) -> str:
        keys = [*BAR_KEYS.values(), rng.choice(["5. volume", *BAR_KEYS.values()])]
        return generate_object(
            rng.sample(keys, rng.choice((4, 5, 5, 5))),
            lambda _: f'"{rng.random():.6f}"',
        )

    def generate_field(key: str) -> str:
        dates = rng.choices(
            ["2026-01-05", "2026-01-06", "2026-01-07", "2026-13-01"], k=rng.randrange(4)
        )
        return (
            generate_object(dates, generate_bar)
            if key == SERIES_KEY
            else f'"{key} {rng.randrange(9)}"'
        )

    text = generate_object(
        rng.choices(
            [*[SERIES_KEY] * 4, *NOTE_KEYS.values(), "Other"], k=rng.randint(1, 3)
        ),
        generate_field,
    )
    for _ in range(rng.choice((0, 0, 1, 2))):
        offset = rng.randrange(len(text) + 1)
        text = (
            text[:offset]
            + rng.choice(["", *'{}[]",:\\ \n0e'])
            + text[offset + rng.choice((0, 1, 1, 9_999)) :]
        )
    return text


def parse_bar(date_text: str, bar) -> tuple | None:
    def parse_price(value) -> Decimal:
        number = Decimal(value).quantize(Decimal("0.0001"), ROUND_HALF_UP)
        if isinstance(value, bool) or not abs(number) < 10**14:
            raise ValueError(value)
        return number

    with suppress(ValueError, TypeError, KeyError, ArithmeticError):
        if re.fullmatch(r"\d{4}-\d\d-\d\d", date_text):
            return date.fromisoformat(date_text), *[
                parse_price(bar[key]) for key in BAR_KEYS.values()
            ]
    return None


def expected_parse_result(body: str) -> tuple:
    """Return the expected (problem, reason, valid bars, invalid bar dates) for a response body."""
    try:
        fields = json.loads(body, parse_float=Decimal)
    except ValueError:
        fields = None
    if not isinstance(fields, dict):
        return "not_json_object", body, [], []
    if not isinstance(fields.get(SERIES_KEY), dict):
        notes = [fields.get(key) for key in NOTE_KEYS.values()]
        return (
            "no_series",
            next((note for note in notes if isinstance(note, str) and note), body),
            [],
            [],
        )
    bars = {
        date_text: parse_bar(date_text, bar)
        for date_text, bar in fields[SERIES_KEY].items()
    }
    return (
        None,
        None,
        sorted(filter(None, bars.values())),
        sorted(date_text for date_text, bar in bars.items() if not bar),
    )


@pytest.fixture(scope="module")
def bodies() -> list[str]:
    rng = random.Random(1)
    return [generate_malformed_document(rng) for _ in range(20_000)]


@pytest.fixture(scope="module")
def responses(spark, bodies):
    return make_df(
        spark,
        RESPONSES,
        [response(response_id, "A", body) for response_id, body in enumerate(bodies)],
    )


def test_readers_match_python_json_parser(bodies, responses):
    documents = collect_sorted_tuples(
        read_documents(responses),
        "response_id",
        "problem",
        "reason",
        "bars",
        "bad_bars",
    )

    for body, (_, problem, reason, bars, bad_bars) in zip(
        bodies, documents, strict=True
    ):
        valid_bars = [tuple(bar.values()) for bar in bars or []]
        bad_bar_dates = [bar["date_text"] for bar in bad_bars or []]
        assert (
            problem,
            reason,
            sorted(valid_bars),
            sorted(bad_bar_dates),
        ) == expected_parse_result(body), body
    envelopes = collect_sorted_tuples(
        read_envelopes(responses), "response_id", "problem", "reason"
    )
    assert envelopes == [document[:3] for document in documents]


def test_read_as_text_preserves_raw_values(bodies, responses):
    documents = collect_sorted_tuples(
        read_as_text(responses), "response_id", "problem", "has_series_key", "series"
    )
    for body, (_, problem, has_series_key, series) in zip(
        bodies, documents, strict=True
    ):
        assert problem == expected_parse_result(body)[0], body
        if problem == "not_json_object":
            continue
        fields = json.loads(body, parse_float=str, parse_int=str)
        assert has_series_key == (SERIES_KEY in fields), body
        for entry in series or []:
            expected, actual = fields[SERIES_KEY][entry["key"]], dict(
                entry["value"] or []
            )
            assert set(actual) == set(
                expected if isinstance(expected, dict) else []
            ), body
            scalar_keys = [
                key
                for key in BAR_KEYS.values()
                if key in actual and isinstance(expected[key], str | None)
            ]
            assert [actual[key] for key in scalar_keys] == [
                expected[key] for key in scalar_keys
            ], body


def read(spark, *bodies: str):
    return read_documents(
        make_df(
            spark,
            RESPONSES,
            [
                response(response_id, "A", body)
                for response_id, body in enumerate(bodies)
            ],
        )
    )


def make_document_with_bars(*bars: str) -> str:
    entries = ",\n".join(f'"2026-01-{10 + i}" : {bar} ' for i, bar in enumerate(bars))
    superseded_series = f'"{SERIES_KEY}": {{"2026-01-10": "of an earlier series"}}'
    return f'{{{superseded_series}, "{SERIES_KEY}": {{"2026-01-10": 1, {entries}}}}}'


def test_invalid_bars_preserve_raw_text(spark):
    raw_bars = [
        '"halted \\" }, \\u00e9"',
        "[1,2, 3.50,4]",
        "null",
        "1e999",
        '{"open":"1","close":"2"}',
        '{\n  "1. open": 1.50, "2. high": null, "3. low": "1", "4. close": "1", "5. volume": "84000"\n}',
    ]
    ((bad_bars,),) = collect_sorted_tuples(
        read(spark, make_document_with_bars(*raw_bars[:3], BAR_JSON, *raw_bars[3:])),
        "bad_bars",
    )
    assert [
        bar["bar_text"] for bar in sorted(bad_bars, key=lambda bar: bar["date_text"])
    ] == raw_bars


def test_invalid_bar_text_matches_python_json_parser(bodies, responses):
    for response_id, bad_bars in collect_sorted_tuples(
        read_documents(responses), "response_id", "bad_bars"
    ):
        for bar in bad_bars or []:
            assert bar["bar_text"] in bodies[response_id]
            assert (
                json.loads(bar["bar_text"])
                == json.loads(bodies[response_id])[SERIES_KEY][bar["date_text"]]
            )


def test_deeply_nested_bar_is_rejected(spark):
    ((bars, bad_bars),) = collect_sorted_tuples(
        read(spark, make_document_with_bars("[" * 60 + "]" * 60, BAR_JSON)),
        "bars",
        "bad_bars",
    )
    assert (len(bars), [bar["date_text"] for bar in bad_bars]) == (1, ["2026-01-10"])


def test_quoted_and_unquoted_numbers_parse_with_same_precision(spark):
    rounding_cases = {
        "12345678901234.5678": None,
        "1.00004999999999999999": "1.0000",
        "99999999999999.9999": None,
    }
    bodies = [
        make_document_with_bars(BAR_JSON.replace('"1.5"', literal))
        for number in rounding_cases
        for literal in (number, f'"{number}"')
    ]
    prices = [
        bars[0]["price"]
        for _, bars in collect_sorted_tuples(
            read(spark, *bodies), "response_id", "bars"
        )
    ]
    assert prices == [
        Decimal(rounded or number)
        for number, rounded in rounding_cases.items()
        for _ in range(2)
    ]


def test_json_injection_is_rejected_and_reason_is_raw_body(spark):
    valid_body = make_document_with_bars(BAR_JSON.replace('"1.5"', "1.5"))
    bodies = [
        valid_body + ', {"_end": "x"}]} rubbish',
        '{}], "items": [' + valid_body,
        '{"1. open": 1.50}',
    ]
    problems = ["not_json_object", "not_json_object", "no_series"]
    expected = list(zip(range(3), problems, bodies))
    assert (
        collect_sorted_tuples(read(spark, *bodies), "response_id", "problem", "reason")
        == expected
    )
