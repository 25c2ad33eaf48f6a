"""Demand by borough.

Trips are aggregated by location ID before joining the zone lookup, so busy zones and boroughs do
not cause skew. Null and unmatched IDs are grouped under a null borough, which is treated like any
other group. Borough names are compared without normalization.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.defaults import SAMPLE_SEED
from cabstand.functions import trip
from cabstand.functions.numbers import percent
from cabstand.operators.counting import (
    order_by_count_desc,
    count_by,
    fill_gaps,
    percent_of_partition,
    service_counts,
    sum_columns,
    top_k,
    partition_total,
    trip_count,
)
from cabstand.operators.sampling import sample_per_stratum
from cabstand.operators.zones import attach_zone, enrich_with_zones, explode_trip_ends
from cabstand.schema import GREEN, MEASURES, ROUTE_KEY, YELLOW

_SERVICE_TRIP_END_KEYS = ("service_color", "trip_end")
_SERVICE_BOROUGH_KEYS = ("service_color", "pickup_borough")


def count_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count pickups and dropoffs per service and borough in a single pass over the trips."""
    by_zone = count_by(
        explode_trip_ends(trips, "service_color"), *_SERVICE_TRIP_END_KEYS, "locationid"
    )
    return (
        by_zone.join(zones, "locationid", "left")
        .groupBy(*_SERVICE_TRIP_END_KEYS, "borough")
        .agg(*sum_columns("trip_count"))
    )


def trips_by_borough(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return :func:`count_by_borough` sorted by service, trip end and descending trip count."""
    return count_by_borough(trips, zones).orderBy(
        *_SERVICE_TRIP_END_KEYS, *order_by_count_desc("borough")
    )


def top_boroughs(borough_counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` rows of :func:`count_by_borough` by count, per service and trip end."""
    ranked = top_k(
        borough_counts, k, order_by_count_desc("borough"), within=_SERVICE_TRIP_END_KEYS
    )
    return ranked.orderBy(*_SERVICE_TRIP_END_KEYS, "rank").drop("rank")


def top_service_boroughs(borough_counts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` pickup counts of :func:`count_by_borough` with a zero-based position."""
    pickups = borough_counts.filter(F.col("trip_end") == "pickup")
    return top_k(pickups, k, order_by_count_desc("borough", "service_color")).select(
        (F.col("rank") - 1).alias("position"),
        F.col("borough").alias("pickup_borough"),
        "trip_count",
        "service_color",
    )


def monthly_borough_leader(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Find the service with the most pickups per borough and calendar month."""
    by_zone = trips.groupBy(trip.pickup_month(), "pulocationid").agg(*service_counts())
    yellow = F.col("count_yellow")
    green = F.col("count_green")
    leader = F.when(yellow > green, YELLOW).when(green > yellow, GREEN).otherwise("tie")
    return (
        attach_zone(by_zone, zones, "pickup")
        .groupBy("pickup_month", "pickup_borough")
        .agg(*sum_columns("count_yellow", "count_green"))
        .withColumns(
            {"leader": leader, "percent_green": percent(green, yellow + green)}
        )
    )


def borough_flow_matrix(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per service and borough pair, along with the count in the reverse direction."""
    origin = F.col("pickup_borough")
    destination = F.col("dropoff_borough")
    undirected_key = F.sort_array(F.array(origin, destination))
    reverse_count = partition_total(
        "trip_count", "service_color", undirected_key
    ) - F.col("trip_count")
    return_count = F.when(
        origin.eqNullSafe(destination), F.col("trip_count")
    ).otherwise(reverse_count)
    return (
        enrich_with_zones(count_by(trips, "service_color", *ROUTE_KEY), zones)
        .groupBy(*_SERVICE_BOROUGH_KEYS, "dropoff_borough")
        .agg(*sum_columns("trip_count"))
        .withColumns(
            {
                "percent_of_origin": percent_of_partition(*_SERVICE_BOROUGH_KEYS),
                "return_count": return_count,
            }
        )
    )


def top_zones_per_borough(trips: DataFrame, zones: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` known zones by trip count per service, trip end and borough."""
    by_zone = count_by(
        explode_trip_ends(trips, "service_color"), *_SERVICE_TRIP_END_KEYS, "locationid"
    )
    keys = [*_SERVICE_TRIP_END_KEYS, "borough"]
    ranked = top_k(
        by_zone.join(zones, "locationid"),
        k,
        order_by_count_desc("locationid"),
        within=keys,
    )
    return ranked.select(
        *keys, F.col("rank").alias("zone_rank"), "locationid", "zone_name", "trip_count"
    )


def demand_rollup(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Roll up trips, fares and miles by service, pickup borough and zone, with a grand total.

    ``grain`` distinguishes subtotal nulls from null boroughs and location IDs in the data.
    """
    by_zone = trips.groupBy("service_color", "pulocationid").agg(
        trip_count(),
        F.sum("fare_amount").alias("fare_sum"),
        F.sum("trip_distance").alias("distance_sum"),
    )
    levels = [*_SERVICE_BOROUGH_KEYS, "pulocationid"]
    totals = ["trip_count", "fare_sum", "distance_sum"]
    grain = (
        F.when(F.grouping("service_color") == 1, "all")
        .when(F.grouping("pickup_borough") == 1, "service")
        .when(F.grouping("pulocationid") == 1, "borough")
        .otherwise("zone")
    )
    return (
        attach_zone(by_zone, zones, "pickup")
        .rollup(*levels)
        .agg(grain.alias("grain"), *sum_columns(*totals))
        .select("grain", *levels, *totals)
    )


def hour_of_week_demand(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the pickup distribution over all 168 hours of the week per service and borough."""
    week_hour = (trip.pickup_weekday() - 1) * 24 + trip.pickup_hour()
    by_zone = count_by(
        trips, "service_color", "pulocationid", week_hour.alias("week_hour")
    )
    counts = (
        attach_zone(by_zone, zones, "pickup")
        .groupBy(*_SERVICE_BOROUGH_KEYS, "week_hour")
        .agg(*sum_columns("trip_count"))
    )
    all_week_hours = F.sequence(F.lit(0), F.lit(7 * 24 - 1))
    return fill_gaps(counts, _SERVICE_BOROUGH_KEYS, "week_hour", all_week_hours).select(
        *_SERVICE_BOROUGH_KEYS,
        (F.floor(F.col("week_hour") / 24) + 1).cast("int").alias("pickup_weekday"),
        (F.col("week_hour") % 24).alias("pickup_hour"),
        "trip_count",
        percent_of_partition(*_SERVICE_BOROUGH_KEYS).alias("percent_of_week"),
    )


def borough_stratified_sample(
    trips: DataFrame, zones: DataFrame, size: int = 1000, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Sample up to ``size`` trips per service and pickup borough, with sampling weights."""
    value_cols = ["pickup_ts", "dropoff_ts", *MEASURES]
    enriched_trips = attach_zone(trips, zones, "pickup").select(
        *_SERVICE_BOROUGH_KEYS, *value_cols
    )
    return sample_per_stratum(enriched_trips, _SERVICE_BOROUGH_KEYS, size, seed).select(
        *_SERVICE_BOROUGH_KEYS,
        F.col("stratum_size").alias("stratum_trips"),
        "weight",
        *value_cols,
    )
