"""Price arithmetic. Values that are rounded, compared or ranked use exact arithmetic instead of floating point."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nullif, struct, try_divide, when

TICKS_PER_UNIT = 10_000


def ticks(price: Column) -> Column:
    """Convert a decimal(18,4) price to an integer number of ticks (ten-thousandths)."""
    return (price * TICKS_PER_UNIT).cast("bigint")


def percent_change(now: Column, before: Column) -> Column:
    """Return (now - before) / before * 100 as a double, or null if either is null or `before` is 0."""
    return try_divide((now - before).cast("double"), before.cast("double")) * 100


def rounded_percent_change(now: Column, before: Column) -> Column:
    """Return the percent change between two decimal prices, rounded half away from zero to two places.

    Spark's decimal division already rounds, and double rounding can push a value across the midpoint. Truncating
    the quotient to five decimal places avoids this.
    """
    base_ticks = nullif(ticks(before), lit(0))
    change_ticks = ticks(now) - base_ticks
    fractional_digits = _long_division_step(change_ticks % base_ticks, base_ticks, 5)
    return (
        _div(change_ticks, base_ticks) * 1e4 + F.round(fractional_digits, -1) / 10
    ) / 100


def exact_ratio(dividend: Column, divisor: Column) -> Column:
    """Build a sort key for the ratio of two decimal prices; null if either is null or the divisor is 0.

    The key is the quotient to 36 decimal places. Distinct ratios of 18-digit numbers differ within that precision,
    so keys are equal if and only if the ratios are.
    """
    numerator = ticks(dividend)
    denominator = nullif(ticks(divisor), lit(0))
    remainder = numerator % denominator
    next_remainder = (_scale_by_power_of_ten(remainder, 18) % denominator).cast(
        "bigint"
    )
    sort_key = struct(
        _div(numerator, denominator).alias("whole"),
        _long_division_step(remainder, denominator, 18).alias("upper_digits"),
        _long_division_step(next_remainder, denominator, 18).alias("lower_digits"),
    )
    return when(remainder.isNotNull(), sort_key)


def direction(now: Column, before: Column) -> Column:
    """Return 'up' or 'down', or null if the values are equal or either is null."""
    return when(now > before, "up").when(now < before, "down")


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _scale_by_power_of_ten(value: Column, exponent: int) -> Column:
    return value.cast("decimal(18,0)") * lit(10**exponent).cast("decimal(19,0)")


def _long_division_step(remainder: Column, divisor: Column, places: int) -> Column:
    """Return the next `places` digits of remainder / divisor. Decimals are slow, so use bigint unless it may overflow."""
    fits_bigint = F.abs(remainder) < 10 ** (18 - places)
    return when(fits_bigint, _div(remainder * 10**places, divisor)).otherwise(
        _div(_scale_by_power_of_ten(remainder, places), divisor)
    )
