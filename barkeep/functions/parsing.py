"""Parse price feed strings into typed values, returning null for invalid input.

Each rule is a SQL expression, so it can be used in a lambda over a document's bars as well as on a column.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from barkeep.schemas import PRICE_TYPE

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_NUMBER_WITH_EXPONENT = (
    r"^\s*+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)[eE][+-]?+[0-9]++\s*+\z"
)


def date_sql(text: str) -> str:
    """Build SQL that parses the expression `text` as a yyyy-MM-dd date; null if it is not a valid date."""
    return f"CASE WHEN {text} RLIKE r'{_ISO_DATE}' THEN try_cast({text} AS date) END"


def price_sql(text: str) -> str:
    """Build SQL that parses the expression `text` as a price, rounded half up to four decimal places.

    Non-numeric or out-of-range input yields null. Surrounding whitespace and exponents are accepted; commas, NaN
    and empty strings are not. An extreme exponent would make the decimal cast expand millions of digits, so the
    magnitude of a number with an exponent is checked as a double first.
    """
    decimal_value = f"try_cast({text} AS {PRICE_TYPE})"
    magnitude = f"abs(try_cast({text} AS double))"
    return f"""CASE
        WHEN NOT (contains({text}, 'e') OR contains({text}, 'E')) THEN {decimal_value}
        WHEN {text} NOT RLIKE r'{_NUMBER_WITH_EXPONENT}' THEN NULL
        WHEN {magnitude} < 1e-5 THEN 0
        WHEN {magnitude} < 1e15 THEN {decimal_value}
    END"""


def parse_date(column: str) -> Column:
    return expr(date_sql(f"`{column}`"))


def parse_price(column: str) -> Column:
    return expr(price_sql(f"`{column}`"))


def is_invalid_price(column: str) -> Column:
    """Check whether the value fails to parse as a price. Null input is not considered invalid."""
    return col(column).isNotNull() & parse_price(column).isNull()


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity, so one comparison covers both."""
    return when(F.abs(column) < float("inf"), col(column))
