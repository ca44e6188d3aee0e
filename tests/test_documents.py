"""Tests for parsing quote service responses. All bodies, including the malformed ones, are synthetic."""

import json
from datetime import timedelta

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from barkeep.schemas import RESPONSES
from barkeep.sources.documents import (
    SERIES_KEY,
    bad_bars,
    flatten,
    is_fully_valid,
    read_as_text,
    read_documents,
    read_envelopes,
)
from tests.support import (
    day,
    document,
    make_df,
    money,
    response,
    collect_sorted_tuples,
    collect_tuples,
)

WHOLE_BODY = object()

# Each case is (body, expected problem, expected reason).
ENVELOPE_CASES = [
    (document({day(0): "1"}), None, None),
    (document({}), None, None),
    (json.dumps({"Note": "beside a series", SERIES_KEY: {}}, indent=4), None, None),
    (f'{{"{SERIES_KEY}": 3, "{SERIES_KEY}": {{}}}}', None, None),
    (f'{{"{SERIES_KEY}": {{"2026-01-05": 7}}}}', None, None),
    (f'{{"{SERIES_KEY}": {{}}, "{SERIES_KEY}": 3}}', "no_series", WHOLE_BODY),
    (f'{{"{SERIES_KEY}": {{}}, "{SERIES_KEY}": null}}', "no_series", WHOLE_BODY),
    (f'{{"{SERIES_KEY}": "{{}}"}}', "no_series", WHOLE_BODY),
    (f'{{"{SERIES_KEY}": [], "Note": "a list"}}', "no_series", "a list"),
    (
        '{"Error Message": "third", "Information": "second", "Note": "first"}',
        "no_series",
        "first",
    ),
    ('{"Note": "", "Information": " caf\\u00e9\\n"}', "no_series", " café\n"),
    (
        '{"Note": 5, "Information": {"a": "b"}, "Error Message": "text"}',
        "no_series",
        "text",
    ),
    ('{"Note": "first", "Note": "last"}', "no_series", "last"),
    ('{"note": "wrong case"}', "no_series", WHOLE_BODY),
    ("{}", "no_series", WHOLE_BODY),
    ('{"Note": "then rubbish"} x', "not_json_object", WHOLE_BODY),
    ('{"Note": "one"}, {"Note": "two"}', "not_json_object", WHOLE_BODY),
    ('{"Note": "one"}\n{"Note": "two"}', "not_json_object", WHOLE_BODY),
    ('[{"Note": "in a list"}]', "not_json_object", WHOLE_BODY),
    ("{'Note': 'single quotes'}", "not_json_object", WHOLE_BODY),
    ('{"Note": NaN}', "not_json_object", WHOLE_BODY),
    (document({day(0): "1"})[:-1], "not_json_object", WHOLE_BODY),
    ("null", "not_json_object", WHOLE_BODY),
    ("", "not_json_object", WHOLE_BODY),
    (None, "not_json_object", None),
]


def make_responses_df(spark, *bodies: str | None):
    return make_df(
        spark,
        RESPONSES,
        [
            response(response_id, "ASKED", body)
            for response_id, body in enumerate(bodies)
        ],
    )


def series(entries: str) -> str:
    return f'{{"Meta Data": {{"2. Symbol": "OTHER"}}, "{SERIES_KEY}": {{{entries}}}}}'


def bar_text(open_='"1"', high='"2"', low='"3"', close='"4"') -> str:
    return f'{{"4. close": {close}, "5. volume": "9", "1. open": {open_}, "2. high": {high}, "3. low": {low}}}'


def test_all_readers_return_same_problem_and_reason(spark):
    responses = make_responses_df(spark, *[body for body, _, _ in ENVELOPE_CASES])
    expected = [
        (response_id, problem, body if reason is WHOLE_BODY else reason)
        for response_id, (body, problem, reason) in enumerate(ENVELOPE_CASES)
    ]
    for reader in (read_envelopes, read_documents, read_as_text):
        assert (
            collect_sorted_tuples(reader(responses), "response_id", "problem", "reason")
            == expected
        )


def test_missing_or_error_http_status_fails_despite_valid_body(spark):
    rows = [
        response(response_id, "A", document({}), http_status=status)
        for response_id, status in enumerate((None, 399, 400))
    ]
    envelopes = read_envelopes(make_df(spark, RESPONSES, rows))
    assert collect_sorted_tuples(envelopes, "response_id", "problem") == [
        (0, "no_answer"),
        (1, None),
        (2, "http_error"),
    ]


def test_bars_are_typed_and_use_requested_symbol(spark):
    body = series('"2026-01-05": ' + bar_text('" 1.5 "', "2.25", '"3e0"', '"-4.00005"'))
    bars = flatten(read_documents(make_responses_df(spark, body)))
    expected = ("ASKED", day(0), *map(money, ("1.5", "2.25", "3", "-4.0001")))
    assert collect_tuples(bars, "symbol", "date", "open", "high", "low", "price") == [
        expected
    ]


def test_duplicate_dates_and_fields_keep_last_value(spark):
    duplicate_field_bar = bar_text(close='"bad", "4. close": "6"')
    body = series(
        f'"2026-01-05": null, "2026-01-06": {duplicate_field_bar}, "2026-01-05": {bar_text(close="5")}'
    )
    documents = read_documents(make_responses_df(spark, body))
    assert collect_sorted_tuples(
        flatten(documents.where(is_fully_valid())), "date", "price"
    ) == [(day(0), 5), (day(1), 6)]


def test_invalid_bars_report_first_error_and_valid_bars_are_kept(spark):
    entries = {
        "2026-01-05": bar_text(),
        "2026-01-06": "17",
        "2026-01-07": bar_text(high="null", low='"N/A"'),
        "2026-01-08": bar_text(close='""'),
        "2026-01-09": '{"1. open": "1", "2. high": "1"}',
        "2026-02-30": bar_text(open_='"N/A"'),
    }
    documents = read_documents(
        make_responses_df(
            spark,
            series(
                ", ".join(f'"{date_text}": {bar}' for date_text, bar in entries.items())
            ),
        )
    )
    assert collect_tuples(flatten(documents), "date") == [(day(0),)]
    assert collect_sorted_tuples(
        bad_bars(documents), "date_text", "field", "problem"
    ) == [
        ("2026-01-06", "open", "missing_value"),
        ("2026-01-07", "high", "missing_value"),
        ("2026-01-08", "close", "bad_number"),
        ("2026-01-09", "low", "missing_value"),
        ("2026-02-30", "date", "bad_date"),
    ]


def test_full_history_is_parsed_without_truncation(spark):
    closes = {
        day(0) - timedelta(days=days_ago): str(days_ago) for days_ago in range(8_000)
    }
    bars = flatten(read_documents(make_responses_df(spark, document(closes))))
    assert collect_tuples(bars.agg(count_distinct("date"), F.sum("price"))) == [
        (8_000, sum(range(8_000)))
    ]


def test_downstream_filters_do_not_reparse_json(spark):
    def count_json_parses(df) -> int:
        return df._jdf.queryExecution().optimizedPlan().toJSON().count("JsonToStructs")

    documents = read_documents(make_responses_df(spark, document({})))
    assert (
        count_json_parses(flatten(documents.where(is_fully_valid())))
        == count_json_parses(documents)
        > 0
    )
