"""Query plans for trip distances, durations and routes."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.analyses import durations, estimates, routes, sharing
from cabstand.defaults import DURATION_PERIOD
from cabstand.schema import YELLOW
from cabstand.sources.tables import read_trips, read_zones


def duration_distance(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distance and duration in hours for each yellow trip in January 2023."""
    return durations.duration_distance(
        read_trips(spark, folder, [YELLOW], DURATION_PERIOD)
    )


def duration_distance_trimmed(spark: SparkSession, folder: str) -> DataFrame:
    """Return January distances and durations for trips under both 100 miles and 10 hours."""
    return durations.trim_outliers(duration_distance(spark, folder))


def duration_distance_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the duration-distance correlation for January, with and without outliers."""
    return durations.correlation(duration_distance(spark, folder))


def duration_distance_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Count January yellow trips in bins of 15 minutes by one mile."""
    return durations.density_grid(duration_distance(spark, folder))


def duration_distance_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a linear regression of duration on distance for each service and month."""
    return durations.duration_distance_regression(read_trips(spark, folder))


def traffic_speed_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Compute travel speed by pickup borough and hour for weekdays and weekends."""
    return durations.traffic_speed_by_hour(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def top_routes_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten routes by trip count for each service and month."""
    return routes.top_routes_by_month(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def route_travel_times(spark: SparkSession, folder: str) -> DataFrame:
    """Compute typical and upper-tail travel times for each route."""
    return routes.route_travel_times(read_trips(spark, folder))


def shareable_solo_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Count single-passenger trips that could have been pooled, and the rides saved, per route."""
    return sharing.shareable_solo_trips(read_trips(spark, folder))


def zone_flow_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Score zones with a PageRank-style random walk over the trip graph."""
    return routes.zone_flow_rank(read_trips(spark, folder), read_zones(spark, folder))


def zone_catchment_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into regions connected by their dominant passenger flows."""
    return routes.zone_catchment_regions(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def zone_fastest_paths(spark: SparkSession, folder: str) -> DataFrame:
    """Compute shortest-path travel times between zones, including pairs with no direct trips."""
    return routes.zone_fastest_paths(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def approx_trip_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate percentiles of distance, duration and fare per mile for each service."""
    return estimates.approx_trip_quantiles(read_trips(spark, folder))


def approx_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each service's distinct route count per day, month and year."""
    return estimates.approx_distinct_routes(read_trips(spark, folder))


def approx_frequent_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Return routes with at least 0.2% of a service's trips, along with approximate counts."""
    return estimates.approx_frequent_routes(read_trips(spark, folder))
