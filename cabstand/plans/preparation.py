"""Query plans for each step of cleaning raw trips and enriching them with zones."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.analyses.quality import table_shapes
from cabstand.defaults import REPORT_YEAR
from cabstand.functions import trip
from cabstand.operators import cleaning
from cabstand.operators.frames import stringify, union_all
from cabstand.operators.zones import attach_zone, enrich_with_zones
from cabstand.schema import (
    MEASURES,
    ROUTE_KEY,
    SERVICES,
    TRIP_COLUMNS,
    TRIP_KEY,
    YELLOW,
)
from cabstand.sources.tables import read_raw, read_rows, read_trips, read_zones

_UNVALIDATED_TRIP_COLUMNS = (
    "service_color",
    "pickup_text",
    "dropoff_text",
    *ROUTE_KEY,
    *MEASURES,
)


def trips_as_text(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw yellow rows with all columns cast to string to reconcile types across files."""
    return stringify(read_raw(spark, folder, YELLOW))


def normalize_service(spark: SparkSession, folder: str) -> DataFrame:
    """Return all raw rows from both services in a common schema, before validation."""
    return read_rows(spark, folder)


def filter_valid_timestamps(spark: SparkSession, folder: str) -> DataFrame:
    """Keep rows with valid pickup and dropoff timestamps, regardless of distance and fare."""
    return cleaning.keep_valid_timestamps(
        read_rows(spark, folder).select(*_UNVALIDATED_TRIP_COLUMNS)
    )


def filter_non_negative(spark: SparkSession, folder: str) -> DataFrame:
    """Keep rows with a finite, non-negative distance and fare, regardless of timestamps."""
    return cleaning.keep_non_negative(
        read_rows(spark, folder).select(*_UNVALIDATED_TRIP_COLUMNS)
    )


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Keep cleaned trips picked up in the report year, dropping out-of-range dates."""
    return read_trips(spark, folder, period=REPORT_YEAR).select(*TRIP_KEY)


def clean_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return cleaned, typed trips from both services with their pickup date, day and month."""
    return read_trips(spark, folder).select(
        "service_color",
        "pickup_ts",
        "dropoff_ts",
        trip.pickup_date(),
        trip.pickup_day(),
        trip.pickup_month_number(),
        "passenger_count",
        *MEASURES,
        *ROUTE_KEY,
        "taxi_type",
    )


def trip_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cleaned trip's wall-clock duration in seconds and hours."""
    return read_trips(spark, folder).select(
        "service_color",
        "pickup_ts",
        "dropoff_ts",
        trip.duration_secs(),
        trip.duration_hours(),
    )


def join_pickup_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pickup timestamp and zone for each cleaned trip."""
    pickups = read_trips(spark, folder).select(
        "service_color", "pickup_ts", "pulocationid"
    )
    return attach_zone(pickups, read_zones(spark, folder), "pickup")


def join_dropoff_zone(spark: SparkSession, folder: str) -> DataFrame:
    """Return the dropoff timestamp and zone for each cleaned trip."""
    dropoffs = read_trips(spark, folder).select(
        "service_color", "dropoff_ts", "dolocationid"
    )
    return attach_zone(dropoffs, read_zones(spark, folder), "dropoff")


def enriched_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return all cleaned trip columns plus pickup and dropoff borough, zone and service zone."""
    return enrich_with_zones(
        read_trips(spark, folder).select(*TRIP_COLUMNS), read_zones(spark, folder)
    )


def enriched_trips_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Return each service's columns, row count and column count after cleaning and enrichment."""
    zones = read_zones(spark, folder)
    by_service = {service: read_trips(spark, folder, [service]) for service in SERVICES}
    enriched = {
        service: enrich_with_zones(trips, zones)
        for service, trips in by_service.items()
    }
    return table_shapes(enriched, union_all(by_service.values()))
