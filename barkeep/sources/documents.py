"""Parse the quote service's JSON documents with an explicit schema.

A valid document has one key whose value maps dates to bars. A response may instead contain an API error message,
a different series, truncated JSON or HTML. Invalid input never raises; errors are reported in columns.

A valid document is parsed once, in the JVM, on the executor that reads it. Its bars stay nested in their row, so
validating all of them requires no shuffle. All functions also support streaming DataFrames.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    expr,
    format_string,
    get,
    inline,
    json_object_keys,
    regexp_replace,
    size,
    when,
)

from barkeep.functions.json_text import (
    mark_strings_sql,
    extract_raw_values_sql,
    extract_members_sql,
    extract_string_sql,
    unmark_strings_sql,
    parse_strict_object_sql,
)
from barkeep.functions.parsing import date_sql, price_sql
from barkeep.operators.barrier import with_optimizer_barrier
from barkeep.operators.skew import use_all_cores
from barkeep.schemas import to_ddl

# The service's JSON keys: the daily series, the bar fields by price column, the error message keys in order of
# precedence, and the path to the symbol in the metadata.
SERIES_KEY = "Time Series (Daily)"
BAR_KEYS = {"open": "1. open", "high": "2. high", "low": "3. low", "price": "4. close"}
NOTE_KEYS = {
    "note": "Note",
    "information": "Information",
    "error_message": "Error Message",
}
METADATA_KEY = "Meta Data"
SYMBOL_KEY = "2. Symbol"

_SERIES_FIELD = f"`{SERIES_KEY}`"
_BAR_TYPE = f"struct<{to_ddl(dict.fromkeys(BAR_KEYS.values(), 'string'))}>"
_BAR_KEY_PATTERN = "|".join(re.escape(key) for key in BAR_KEYS.values())
_UNQUOTED_VALUE_PATTERN = rf'("(?:{_BAR_KEY_PATTERN})"\s*+:\s*+)(-?+(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+)'


def read_envelopes(responses: DataFrame) -> DataFrame:
    """Classify each response by its `http_status` and `body` without validating the bars.

    Adds `problem` (null for a usable response, else 'no_answer', 'http_error', 'not_json_object' or 'no_series'),
    `reason` (on failure, the service's error message or else the full body) and the `NOTE_KEYS` columns; drops `body`.
    """
    parsed = _parse_envelope(
        use_all_cores(responses), "body", series_type="struct<ignored: string>"
    )
    return _replace_body_with_parsed(responses, parsed, *NOTE_KEYS)


def read_documents(responses: DataFrame) -> DataFrame:
    """Parse usable responses into typed `bars` and `bad_bars`, adding `problem` and `reason` as in `read_envelopes`.

    For duplicate dates, the last bar is kept. Numbers are parsed without precision loss, quoted or not. Invalid bars
    keep their raw JSON, which is extracted from the body only for documents that contain an invalid bar.
    """
    price_fields = ", ".join(
        f"{price_sql(f'entry.value.`{key}`')} AS {name}"
        for name, key in BAR_KEYS.items()
    )
    is_valid = " AND ".join(f"bar.{name} IS NOT NULL" for name in ("date", *BAR_KEYS))
    bad_bar = f"struct(entry.key AS date_text, to_json(entry.value) AS parsed, {_first_error_sql()} AS fault)"
    typed = _with_series(use_all_cores(responses), _BAR_TYPE).selectExpr(
        "*",
        f"transform(series, entry -> struct({date_sql('entry.key')} AS date, {price_fields})) AS _typed",
    )
    with_bars = typed.selectExpr("*", f"filter(_typed, bar -> {is_valid}) AS bars")
    raw_bars = f"coalesce({_raw_bars_sql()}, array())"
    with_raw_bars = with_bars.selectExpr(
        "*", f"if(size(bars) < size(series), {raw_bars}, NULL) AS _sent"
    )
    errors = (
        f"zip_with(series, _typed, (entry, bar) -> if({is_valid}, NULL, {bad_bar}))"
    )
    text = "coalesce(get(_sent, coalesce(get(_last_places, i), i)), it.parsed)"
    rejects = f"transform({errors}, (it, i) -> if(it IS NULL, NULL, struct(it.date_text, {text} AS bar_text, it.fault)))"
    validated = with_raw_bars.selectExpr(
        "*", f"if(_sent IS NULL, array(), array_compact({rejects})) AS bad_bars"
    )
    return _replace_body_with_parsed(responses, validated, "bars", "bad_bars")


def read_as_text(responses: DataFrame) -> DataFrame:
    """Parse usable responses into an untyped `series`, adding `has_series_key`, `problem` and `reason`.

    Each entry has the date as its `key` and the bar, a map of strings, as its `value`. Numbers keep their original
    digits. See `read_envelopes` for `problem` and `reason`.
    """
    has_series_key = is_usable() | array_contains(json_object_keys("body"), SERIES_KEY)
    parsed = _with_series(use_all_cores(responses), "map<string, string>").withColumn(
        "has_series_key", has_series_key
    )
    return _replace_body_with_parsed(responses, parsed, "has_series_key", "series")


def is_usable() -> Column:
    return col("problem").isNull()


def is_fully_valid() -> Column:
    """Check that a document is usable and all its bars are valid, as strict loads require."""
    return is_usable() & (size("bad_bars") == 0)


def stated_symbol() -> Column:
    """Extract the symbol from the metadata in `body`, or null if absent."""
    metadata = parse_strict_object_sql(
        "body", f"`{METADATA_KEY}`: struct<`{SYMBOL_KEY}`: string>"
    )
    return expr(metadata)[METADATA_KEY][SYMBOL_KEY]


def flatten(documents: DataFrame) -> DataFrame:
    """Explode documents into one row per valid bar, keeping the other columns. `symbol` is the requested symbol."""
    return documents.select("*", inline("bars")).drop("bars", "bad_bars")


def bad_bars(documents: DataFrame) -> DataFrame:
    """Return one row per invalid bar, with its raw text, the first invalid `field` and the `problem`."""
    exploded = documents.drop("problem").select("*", inline("bad_bars"))
    return exploded.select("*", "fault.*").drop("bars", "bad_bars", "fault")


def with_failure_reason(documents: DataFrame) -> DataFrame:
    """Populate `problem` and `reason` for otherwise usable documents that contain an invalid bar."""
    bar = get("bad_bars", 0)
    reason = format_string(
        "%s in %s of %s",
        bar["fault"]["problem"],
        bar["fault"]["field"],
        bar["date_text"],
    )
    return documents.withColumns(
        {
            "problem": when(bar.isNotNull(), "bad_bar").otherwise(col("problem")),
            "reason": when(bar.isNotNull(), reason).otherwise(col("reason")),
        }
    )


def _parse_envelope(responses: DataFrame, json_col: str, series_type: str) -> DataFrame:
    """Add `problem`, `reason`, the `NOTE_KEYS` columns, and a usable response's series as `_regular` or `_bar_texts`.

    Parses the column `json_col`. Spark nulls the entire series if any bar is not a JSON object, so input that does
    not parse as `series_type` falls back to a lenient parse, with strings marked and every value left as text: first
    the error messages and the series, then each bar.
    """
    typed = parse_strict_object_sql(json_col, f"{_SERIES_FIELD}: {series_type}")
    lenient = parse_strict_object_sql(
        mark_strings_sql(json_col),
        to_ddl(dict.fromkeys([SERIES_KEY, *NOTE_KEYS.values()], "string")),
    )
    return (
        responses.selectExpr(
            "*", f"if(http_status < 400, {typed}.{_SERIES_FIELD}, NULL) AS _regular"
        )
        .selectExpr("*", f"if(_regular IS NULL, {lenient}, NULL) AS _loose")
        .selectExpr(
            "*",
            f"{extract_members_sql(f'_loose.{_SERIES_FIELD}')} AS _bar_texts",
            *[
                f"nullif({extract_string_sql(f'_loose.`{key}`')}, '') AS {name}"
                for name, key in NOTE_KEYS.items()
            ],
        )
        .selectExpr(
            "*",
            """CASE
                WHEN http_status IS NULL THEN 'no_answer'
                WHEN http_status >= 400 THEN 'http_error'
                WHEN _regular IS NULL AND _loose IS NULL THEN 'not_json_object'
                WHEN _regular IS NULL AND _bar_texts IS NULL THEN 'no_series'
            END AS problem""",
        )
        .selectExpr(
            "*",
            f"if(problem IS NULL, NULL, coalesce({', '.join(NOTE_KEYS)}, body)) AS reason",
        )
    )


def _with_series(responses: DataFrame, bar_type: str) -> DataFrame:
    """Add `series`, deduplicated by date.

    `from_json` retains duplicate keys, so entries are sorted by key and position to keep the last occurrence.
    Unquoted prices are quoted first; otherwise the parser would convert them to doubles and lose precision.
    """
    fallback = f"transform_values(_bar_texts, (day, bar) -> from_json({unmark_strings_sql('bar')}, '{bar_type}'))"
    positions = "sort_array(transform(_entries, (entry, place) -> struct(entry.key AS key, place AS place)))"
    last_positions = (
        "filter(_places, (it, i) -> it.key IS DISTINCT FROM get(_places, i + 1).key)"
    )
    quoted = responses.withColumn(
        "_quoted", regexp_replace("body", _UNQUOTED_VALUE_PATTERN, '$1"$2"')
    )
    return (
        _parse_envelope(quoted, "_quoted", series_type=f"map<string, {bar_type}>")
        .selectExpr(
            "*",
            f"if(problem IS NULL, map_entries(coalesce(_regular, {fallback})), NULL) AS _entries",
        )
        .selectExpr(
            "*",
            f"if(size(array_distinct(_entries.key)) < size(_entries), {positions}, NULL) AS _places",
        )
        .selectExpr("*", f"{last_positions}.place AS _last_places")
        .selectExpr(
            "*",
            "coalesce(transform(_last_places, place -> _entries[place]), _entries) AS series",
        )
    )


def _raw_bars_sql() -> str:
    """Build SQL that extracts the raw JSON of every bar in a usable `body`, including duplicate dates."""
    position_from_end = (
        f"array_position(reverse(json_object_keys(body)), '{SERIES_KEY}')"
    )
    series_index = f"CAST(size(json_object_keys(body)) - {position_from_end} AS int)"
    return extract_raw_values_sql(
        f"get({extract_raw_values_sql('body')}, {series_index})"
    )


def _first_error_sql() -> str:
    """Build SQL for the first error in an `entry` and its typed `bar`, using source field names such as 'close'."""
    cases = [
        "WHEN bar.date IS NULL THEN struct('date' AS field, 'bad_date' AS problem)"
    ]
    for name, key in BAR_KEYS.items():
        problem = f"if(entry.value.`{key}` IS NULL, 'missing_value', 'bad_number')"
        cases.append(
            f"WHEN bar.{name} IS NULL THEN struct('{key.split()[-1]}' AS field, {problem} AS problem)"
        )
    return f"CASE {' '.join(cases)} END"


def _replace_body_with_parsed(
    responses: DataFrame, parsed: DataFrame, *parsed_columns: str
) -> DataFrame:
    passthrough_columns = [name for name in responses.columns if name != "body"]
    return with_optimizer_barrier(
        parsed.select(*passthrough_columns, "problem", "reason", *parsed_columns)
    )
