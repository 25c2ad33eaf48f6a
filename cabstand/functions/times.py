"""Helpers for wall-clock timestamps.

Meters record local time without a time zone, so timestamps are stored as ``timestamp_ntz`` and
nothing here depends on the session time zone. Timestamps in a DST gap are left unchanged.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def parse_wall_clock(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``. Return null for other formats or invalid timestamps.

    This runs on every row of every job, and Spark's cast is its fastest parser. The cast is
    lenient, though, so the text is first padded to the longest format it accepts: a six-digit
    year and fractional seconds. That rules out a sign, whitespace, a time zone or another fraction,
    so the input can be 19 bytes long only if every field has its full width.
    """
    is_well_formed = (
        (F.octet_length(text) == 19) & text.contains(" ") & (text >= "0001")
    )
    return F.when(
        is_well_formed,
        F.concat(F.lit("00"), text, F.lit(".0")).try_cast("timestamp_ntz"),
    )


def to_seconds(wall_clock: Column) -> Column:
    """Convert to epoch seconds, ignoring DST so that all days have the same length."""
    return F.unix_timestamp(wall_clock)


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to ``timestamp_ntz``. Inverse of :func:`to_seconds`."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + seconds.cast(
        "interval second"
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the wall-clock difference in whole seconds; negative if ``end`` precedes ``start``."""
    return to_seconds(end) - to_seconds(start)


def truncate_seconds(seconds: Column, length: int) -> Column:
    """Truncate ``seconds`` to the start of its ``length``-second interval, e.g. an hour or day."""
    return seconds - F.pmod(seconds, F.lit(length))


def date_literal(day: date) -> Column:
    """Build a date literal. Plain ``lit`` fails on very early dates from faulty meters."""
    return F.lit(day.isoformat()).cast("date")


def days_in_month(day: Column) -> Column:
    return F.dayofmonth(F.last_day(day))


def month_name(month_number: Column) -> Column:
    """Return the full English name for a month number from 1 to 12."""
    return F.date_format(F.make_date(F.lit(2000), month_number, F.lit(15)), "MMMM")
