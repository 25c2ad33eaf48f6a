"""Passenger count distributions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions.numbers import percent, percent_label
from cabstand.operators.counting import (
    order_by_count_desc,
    count_by,
    percent_of_partition,
    sum_columns,
    trip_count,
)
from cabstand.operators.zones import enrich_with_zones
from cabstand.schema import ROUTE_KEY


def with_shares(counts: DataFrame) -> DataFrame:
    """Add each passenger count's percentage of the service's total trips."""
    return counts.withColumn(
        "percent_pass_count", percent_of_partition("service_color")
    )


def _compute_passenger_shares(trips: DataFrame) -> DataFrame:
    return with_shares(count_by(trips, "service_color", "passenger_count"))


def passenger_share(trips: DataFrame) -> DataFrame:
    """Return the percentage of each service's trips by passenger count, most frequent first.

    Trips with a null passenger count form their own group and are included in the total.
    """
    return _compute_passenger_shares(trips).orderBy(
        "service_color", *order_by_count_desc("passenger_count")
    )


def missing_passenger_share(trips: DataFrame) -> DataFrame:
    """Return :func:`passenger_share` rows with a null passenger count, which charts cannot show."""
    return (
        _compute_passenger_shares(trips)
        .filter("passenger_count IS NULL")
        .drop("passenger_count")
    )


def passenger_share_labels(trips: DataFrame) -> DataFrame:
    """Return :func:`passenger_share` for non-null passenger counts, with whole-percent labels."""
    non_null_shares = _compute_passenger_shares(trips).filter(
        "passenger_count IS NOT NULL"
    )
    return non_null_shares.select(
        "service_color",
        "passenger_count",
        "percent_pass_count",
        percent_label(F.col("percent_pass_count")).alias("percent_label"),
    )


def solo_trip_share(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the percentage of single-passenger trips between service zones.

    The percentage is reported over all trips and over trips with a non-null passenger count.
    """
    by_route = trips.groupBy("service_color", *ROUTE_KEY).agg(
        trip_count(),
        F.count("passenger_count").alias("known_trips"),
        F.count_if(F.col("passenger_count") == 1).alias("solo_trips"),
    )
    solo_count = F.col("solo_trips")
    return (
        enrich_with_zones(by_route, zones)
        .groupBy("service_color", "pickup_service_zone", "dropoff_service_zone")
        .agg(*sum_columns("trip_count", "known_trips", "solo_trips"))
        .withColumns(
            {
                "percent_solo": percent(solo_count, F.col("trip_count")),
                "percent_solo_known": percent(solo_count, F.col("known_trips")),
            }
        )
    )
