"""Numeric parsing and arithmetic that return null instead of raising, regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
_SMALL_INTEGER_PATTERN = r"\A\d{1,9}(?:\.0)?\z"
_ZERO_PATTERN = r"\A[+-]?[0.]++(?:[eE]|\z)"

# A double represents every integer below this magnitude exactly.
_DOUBLE_EXACT_INT_LIMIT = 2.0**53


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark orders above infinity."""
    return F.abs(value) < math.inf


def is_non_negative(value: Column) -> Column:
    """Return true for zero and for finite positive numbers."""
    return (value >= 0) & (value < math.inf)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal with optional sign and exponent (``.8``, ``1.25E1``), or return null."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an integral value (``1.0``, ``2e1``) that fits ``data_type``, or return null.

    Uncommon formats are parsed as exact decimals, because a double loses precision on large IDs.
    """
    integer_part = F.substring_index(text, ".", 1)
    as_double = parse_decimal(text)
    as_decimal = text.try_cast("decimal(38,19)")
    return (
        F.when(text.rlike(_SMALL_INTEGER_PATTERN), integer_part.try_cast(data_type))
        .when((as_double == 0) & text.rlike(_ZERO_PATTERN), F.lit(0).cast(data_type))
        .when(
            (F.abs(as_double) >= 1) & (as_decimal % 1 == 0),
            as_decimal.try_cast(data_type),
        )
    )


def to_integer(value: Column, data_type: str) -> Column:
    """Cast to ``data_type``, accepting strings like ``1.0``. Fractions like 1.5 become null."""
    as_double = value.try_cast("double")
    return F.when(
        F.abs(as_double) >= _DOUBLE_EXACT_INT_LIMIT, value.try_cast(data_type)
    ).when(as_double == F.rint(as_double), as_double.try_cast(data_type))


def percent(part: Column, total: Column) -> Column:
    return F.try_divide(part, total) * 100


def percent_label(value: Column) -> Column:
    """Format a percentage as a chart label, like ``7%``, rounding half to even."""
    return F.concat(F.rint(value).cast("bigint").cast("string"), F.lit("%"))


def round_down(value: Column, step: float) -> Column:
    """Round ``value`` down to a multiple of ``step``, even where ``floor`` would overflow."""
    quotient = value / step
    return (
        F.when(F.abs(quotient) < _DOUBLE_EXACT_INT_LIMIT, F.floor(quotient)).otherwise(
            quotient
        )
        * step
    )


def log_bucket(value: Column, unit: float, per_doubling: int) -> Column:
    """Return a log-scale bucket index: 0 around zero, negative for negative values."""
    log_magnitude = F.log2(F.abs(value) + unit) - math.log2(unit)
    return (F.signum(value) * log_magnitude * per_doubling).try_cast("int")


def is_outside(value: Column, lower: Column, upper: Column) -> Column:
    """Return whether ``value`` is strictly outside the bounds. The result is never null."""
    return F.coalesce((value < lower) | (value > upper), F.lit(False))
