"""Derived columns and predicates for cleaned trips. Columns are aliased to their standard names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabstand.defaults import (
    HIGH_FARE_THRESHOLD,
    MAX_TRIP_HOURS,
    MAX_TRIP_MILES,
    SHORT_TRIP_MILES,
)
from cabstand.functions.times import SECONDS_PER_HOUR, seconds_between


def pickup_date() -> Column:
    return F.to_date("pickup_ts").alias("pickup_date")


def pickup_day() -> Column:
    """Return the day of the month, 1 to 31."""
    return F.dayofmonth("pickup_ts").alias("pickup_day")


def pickup_month() -> Column:
    """Return the first day of the pickup's calendar month."""
    return F.trunc(F.to_date("pickup_ts"), "month").alias("pickup_month")


def pickup_month_number() -> Column:
    """Return the month number, 1 to 12."""
    return F.month("pickup_ts").alias("pickup_month")


def pickup_hour() -> Column:
    return F.hour("pickup_ts").alias("pickup_hour")


def pickup_weekday() -> Column:
    """Return the ISO weekday, 1 (Monday) to 7 (Sunday)."""
    return (F.weekday("pickup_ts") + 1).alias("pickup_weekday")


def is_weekend() -> Column:
    """Return whether the pickup falls on a Saturday or Sunday."""
    return (F.weekday("pickup_ts") >= 5).alias("weekend")


def duration_secs() -> Column:
    """Return the seconds from pickup to dropoff, ignoring DST. May be zero or negative."""
    return seconds_between(F.col("pickup_ts"), F.col("dropoff_ts")).alias(
        "trip_duration_secs"
    )


def duration_hours() -> Column:
    return (duration_secs() / SECONDS_PER_HOUR).alias("trip_duration_hours")


def fare_per_mile() -> Column:
    """Return the fare per mile, or null if the distance is zero."""
    return F.try_divide("fare_amount", "trip_distance").alias("fare_per_mile")


def has_route() -> Column:
    return F.col("pulocationid").isNotNull() & F.col("dolocationid").isNotNull()


def is_high_fare_short(
    fare_threshold: float = HIGH_FARE_THRESHOLD,
    miles_threshold: float = SHORT_TRIP_MILES,
) -> Column:
    """Flag short trips with a high fare. Both thresholds are exclusive; zero distance qualifies."""
    return (F.col("fare_amount") > fare_threshold) & (
        F.col("trip_distance") < miles_threshold
    )


def is_plausible() -> Column:
    """Return whether distance and duration are both positive and below the city trip limits."""
    miles = F.col("trip_distance")
    hours = duration_hours()
    return (
        (miles > 0) & (miles < MAX_TRIP_MILES) & (hours > 0) & (hours < MAX_TRIP_HOURS)
    )
