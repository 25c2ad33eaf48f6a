"""Ride-sharing potential of single-passenger trips.

Two trips on the same route can be paired if their pickups are within the maximum wait time. Trips
are sessionized into *chains*: a new chain starts at a pickup with no earlier match. Consecutive
trips in a chain can always be paired, so a chain of n trips saves n // 2 rides, and only a chain of
one is not shareable. All metrics are derived from counts, so pairs are never materialized, and a
high-volume route is sorted one day at a time.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions import times, trip
from cabstand.functions.times import SECONDS_PER_DAY
from cabstand.operators.counting import count_by, running_total, sum_columns
from cabstand.schema import ROUTE_KEY, TRIP_KEY

_ROUTE_DAY_KEYS = (*ROUTE_KEY, "day")


def _floor_half(count: Column) -> Column:
    return F.coalesce(F.shiftright(count, 1), F.lit(0))


def _max_over_preceding(
    column: str, partition_keys: tuple[str, ...], order_col: str
) -> Column:
    window = (
        Window.partitionBy(*partition_keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.max(column).over(window)


def _summarize_route_days(pickup_counts: DataFrame, max_wait_secs: int) -> DataFrame:
    """Aggregate pair counts, intra-day chain totals and first and last breaks per route and day.

    A chain break is stored as an offset: the number of that day's trips before it. The last pickups
    of the previous day are replicated into each day's window, for matching only.
    """
    second = F.col("second")
    trip_count = F.col("trip_count")
    pickup_day = times.truncate_seconds(second, SECONDS_PER_DAY)
    wait_end_day = times.truncate_seconds(second + max_wait_secs, SECONDS_PER_DAY)
    wait_window = (
        Window.partitionBy(*_ROUTE_DAY_KEYS)
        .orderBy(second)
        .rangeBetween(-max_wait_secs, -1)
    )
    trips_before = running_total("trip_count", _ROUTE_DAY_KEYS, "second") - trip_count
    return (
        pickup_counts.withColumn(
            "day", F.explode(F.array_distinct(F.array(pickup_day, wait_end_day)))
        )
        .withColumn(
            "earlier", F.coalesce(F.sum(trip_count).over(wait_window), F.lit(0))
        )
        .filter(F.col("day") == pickup_day)
        .withColumn("break_at", F.when(F.col("earlier") == 0, trips_before))
        .withColumn(
            "chain",
            F.col("break_at")
            - _max_over_preceding("break_at", _ROUTE_DAY_KEYS, "second"),
        )
        .groupBy(*_ROUTE_DAY_KEYS)
        .agg(
            *sum_columns("trip_count"),
            F.sum(
                _floor_half(trip_count * (trip_count - 1))
                + trip_count * F.col("earlier")
            ).alias("partner_pairs"),
            F.sum(_floor_half(F.col("chain"))).alias("saved"),
            F.count_if(F.col("chain") == 1).alias("alone"),
            F.min("break_at").alias("first_break"),
            F.max("break_at").alias("last_break"),
        )
    )


def shareable_solo_trips(trips: DataFrame, max_wait_secs: int = 600) -> DataFrame:
    """Count distinct solo trips, shareable trips, candidate pairs and rides saved per route."""
    if not 0 < max_wait_secs <= SECONDS_PER_DAY:
        raise ValueError(
            f"riders may wait from a second to a day, not {max_wait_secs} seconds"
        )
    solo_trips = trips.filter(trip.has_route() & (F.col("passenger_count") == 1))
    second = times.to_seconds(F.col("pickup_ts")).alias("second")
    pickup_counts = count_by(
        solo_trips.select(*TRIP_KEY).distinct(), *ROUTE_KEY, second
    )

    trips_before = running_total("trip_count", ROUTE_KEY, "day") - F.col("trip_count")
    total_trips = F.sum("trip_count")
    last_chain_size = total_trips - F.max("last_break")
    rides_saved = F.sum(F.col("saved") + _floor_half(F.col("chain"))) + _floor_half(
        last_chain_size
    )
    unmatched_count = (
        F.sum("alone")
        + F.count_if(F.col("chain") == 1)
        + (last_chain_size == 1).cast("int")
    )
    return (
        _summarize_route_days(pickup_counts, max_wait_secs)
        .withColumns(
            {name: trips_before + F.col(name) for name in ("first_break", "last_break")}
        )
        .withColumn(
            "chain",
            F.col("first_break") - _max_over_preceding("last_break", ROUTE_KEY, "day"),
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            total_trips.alias("solo_trips"),
            (total_trips - unmatched_count).alias("shareable_trips"),
            *sum_columns("partner_pairs"),
            rides_saved.alias("rides_saved"),
        )
    )
