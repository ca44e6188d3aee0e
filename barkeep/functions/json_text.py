"""SQL builders for stricter JSON parsing than `from_json` alone provides.

`from_json` ignores trailing content after the first value, and it parses the string "{}" and the object {} to the
same string. Each function takes and returns a SQL expression.
"""

import secrets

_STRICT_JSON_OPTIONS = """map(
    'allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '_mismatch'
)"""

# Matches a string after its opening quote. The patterns consume every string, so a match never starts inside one.
_STRING_TAIL_PATTERN = r'((?:[^"\\]++|\\.)*+")'
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_MAX_DEPTH = 32
_RANDOM_WRAPPER_KEY = f"items_{secrets.token_hex(12)}"


def parse_strict_object_sql(text: str, fields: str) -> str:
    """Parse `text` into a struct of `fields`; null unless the entire input is one JSON object matching that schema.

    The input is wrapped in an array and followed by a sentinel element that the parser must reach. The wrapper key
    and the sentinel value are random, so the input cannot close the array early and forge them.
    """
    wrapped = f"""concat('{{"{_RANDOM_WRAPPER_KEY}": [', {text}, ', {{"_end": "{_RANDOM_WRAPPER_KEY}"}}]}}')"""
    parsed = f"from_json({wrapped}, '{_RANDOM_WRAPPER_KEY} array<struct<{fields}, _end: string>>, _mismatch string', {_STRICT_JSON_OPTIONS})"
    is_fully_parsed = f"it._mismatch IS NULL AND size(it.{_RANDOM_WRAPPER_KEY}) = 2 AND get(it.{_RANDOM_WRAPPER_KEY}, 1)._end = '{_RANDOM_WRAPPER_KEY}'"
    return f"get(filter(array({parsed}), it -> {is_fully_parsed}), 0).{_RANDOM_WRAPPER_KEY}[0]"


def mark_strings_sql(text: str) -> str:
    """Prefix each member's string value in JSON `text` with a colon marker. No other value starts with a colon."""
    return (
        f"""regexp_replace({text}, r'((:)\\s*+)?"{_STRING_TAIL_PATTERN}', '$1"$2$3')"""
    )


def unmark_strings_sql(text: str) -> str:
    """Remove the markers added by `mark_strings_sql`, restoring the original JSON."""
    return f"""regexp_replace({text}, r'(?:(:\\s*+"):|(")){_STRING_TAIL_PATTERN}', '$1$2$3')"""


def extract_string_sql(value: str) -> str:
    """Strip the marker from a `value` read as text from marked JSON; null if it is not a JSON string."""
    return f"if(startswith({value}, ':'), substring({value}, 2), NULL)"


def extract_members_sql(value: str) -> str:
    """Parse a `value` read as text from marked JSON into a map of marked values; null if it is not a JSON object."""
    return f"if(startswith({value}, '{{'), from_json({value}, 'map<string, string>'), NULL)"


def extract_raw_values_sql(text: str) -> str:
    """Extract each member's value from the well-formed JSON object `text`, verbatim and in order.

    Extraction stops before the first value nested more than _MAX_DEPTH levels deep.
    """
    content_pattern = rf'[^"\[\]{{}}]++|{_STRING_PATTERN}'
    nested_pattern = rf"[\[{{](?:{content_pattern})*+[\]}}]"
    for _ in range(_MAX_DEPTH - 1):
        nested_pattern = rf"[\[{{](?:{content_pattern}|{nested_pattern})*+[\]}}]"
    member_pattern = rf'\G\s*+[{{,]\s*+{_STRING_PATTERN}\s*+:\s*+({_STRING_PATTERN}|{nested_pattern}|[^"\[{{,}}\s]++)'
    return f"regexp_extract_all({text}, r'{member_pattern}', 1)"
