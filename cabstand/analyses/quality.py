"""Data quality checks and profiling for raw and cleaned trips."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.defaults import MAX_TRIP_HOURS, MAX_TRIP_MILES, REPORT_YEAR
from cabstand.functions import trip
from cabstand.functions.numbers import is_finite, percent
from cabstand.operators.cleaning import (
    failed_checks,
    keep_non_negative,
    keep_valid_timestamps,
    with_timestamps,
)
from cabstand.operators.counting import count_by, sum_where, sum_columns, trip_count
from cabstand.operators.frames import (
    create_local_df,
    explode_records,
    table_schema,
    union_all,
    union_tagged,
)
from cabstand.operators.zones import flag_known_zones, explode_trip_ends
from cabstand.periods import Period
from cabstand.schema import MEASURES, ROUTE_KEY, SERVICES, TRIP_KEY

PROFILED_COLUMNS = ("passenger_count", *MEASURES, *ROUTE_KEY)


def table_shapes(tables: Mapping[str, DataFrame], trips: DataFrame) -> DataFrame:
    """Return one row per service and table column, with the table's row and column counts.

    Only the schemas of ``tables`` are used. Row counts come from ``trips``, which may be a
    projection of their union.
    """
    return shapes_from_counts(tables, count_by(trips, "service_color"))


def shapes_from_counts(tables: Mapping[str, DataFrame], counts: DataFrame) -> DataFrame:
    """Build :func:`table_shapes` from a precomputed ``trip_count`` per service."""
    schemas = {}
    for service, table in tables.items():
        untagged = table.drop("service_color")
        schemas[service] = table_schema(untagged).withColumn(
            "column_count", F.lit(len(untagged.columns))
        )
    return (
        union_tagged(schemas, "service_color")
        .join(counts, "service_color", "left")
        .select(
            "service_color",
            "position",
            "column_name",
            "data_type",
            F.coalesce("trip_count", F.lit(0)).alias("row_count"),
            "column_count",
        )
    )


def column_profile(
    df: DataFrame, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile numeric columns per service.

    Reports null, non-finite, negative, zero and exact distinct counts, plus the value range.
    """
    dtypes = dict(df.dtypes)

    def build_record(name: str) -> dict[str, Column]:
        # Large bigints lose precision as doubles, so keep the low bits to distinguish them.
        low_bits = (
            (F.col(name) % 4096).cast("int") if dtypes[name] == "bigint" else F.lit(0)
        )
        return {
            "column_name": F.lit(name),
            "value": F.col(name).cast("double"),
            "bits": low_bits,
        }

    keys = ["service_color", "column_name"]
    unpivoted = df.select("service_color", explode_records(*map(build_record, columns)))
    zero_counts = create_local_df(
        df.sparkSession,
        [(service, name, 0) for service in SERVICES for name in columns],
        {"service_color": "string", "column_name": "string", "trip_count": "bigint"},
    )
    value = F.col("value")
    finite_value = F.when(is_finite(value), value)
    return (
        union_all([count_by(unpivoted, *keys, "value", "bits"), zero_counts])
        .groupBy(*keys)
        .agg(
            F.sum("trip_count").alias("row_count"),
            sum_where(value.isNull()).alias("null_count"),
            sum_where(~is_finite(value)).alias("non_finite_count"),
            sum_where(finite_value < 0).alias("negative_count"),
            sum_where(finite_value == 0).alias("zero_count"),
            F.count(finite_value).alias("distinct_count"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
        )
    )


def rejected_row_summary(raw_trips: DataFrame) -> DataFrame:
    """Count rows rejected by each cleaning check per service, file month and vendor.

    A row may fail several checks. A spike in a vendor's rejection rate indicates a fault worth
    reporting.
    """
    checks = failed_checks()
    rejected_count = F.count_if(reduce(or_, checks.values()))
    return (
        with_timestamps(raw_trips)
        .groupBy("service_color", "file_month", "vendorid")
        .agg(
            F.count("*").alias("delivered_rows"),
            *(F.count_if(failed).alias(name) for name, failed in checks.items()),
            rejected_count.alias("rejected_rows"),
            percent(rejected_count, F.count("*")).alias("percent_rejected"),
        )
    )


def plausibility_audit(
    trips: DataFrame, zones: DataFrame, year: Period = REPORT_YEAR
) -> DataFrame:
    """Count cleaned trips that fail each plausibility check, per service and file month."""
    hours = F.col("trip_duration_hours")
    miles = F.col("trip_distance")
    checks = {
        "stray_year": ~year.covers(trip.pickup_date()),
        "negative_duration": hours < 0,
        "zero_duration": hours == 0,
        "long_duration": hours >= MAX_TRIP_HOURS,
        "zero_distance": miles == 0,
        "long_distance": miles >= MAX_TRIP_MILES,
        "zero_fare": F.col("fare_amount") == 0,
        "missing_passengers": F.col("passenger_count").isNull(),
        "unlocated": ~(F.col("pickup_listed") & F.col("dropoff_listed")),
    }
    return (
        flag_known_zones(trips, zones)
        .select("*", trip.duration_hours())
        .groupBy("service_color", "file_month")
        .agg(
            trip_count(),
            *(F.count_if(failed).alias(name) for name, failed in checks.items()),
            F.count_if(reduce(or_, checks.values())).alias("doubtful_trips"),
        )
    )


def unmatched_locations(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trip location IDs, including null, that have no match in the zone lookup."""
    location_stats = (
        explode_trip_ends(trips, "service_color", "pickup_ts")
        .groupBy("service_color", "trip_end", "locationid")
        .agg(
            trip_count(),
            F.min("pickup_ts").alias("first_pickup_ts"),
            F.max("pickup_ts").alias("last_pickup_ts"),
        )
    )
    return location_stats.join(zones, "locationid", "left_anti").select(
        *location_stats.columns
    )


def find_duplicate_trips(trips: DataFrame) -> DataFrame:
    """Return duplicate trips with their number of occurrences and distinct source files."""
    return (
        trips.groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("copies"),
            F.count_distinct("source_file").alias("file_count"),
            F.min("file_month").alias("first_file_month"),
            F.max("file_month").alias("last_file_month"),
        )
        .filter("copies > 1")
    )


def fare_reversals(raw_trips: DataFrame) -> DataFrame:
    """Count charges cancelled by a matching negative fare, per service and pickup month.

    Requires raw trips, because cleaning drops the reversals and keeps the charges. The number of
    matches per trip is the minimum of its charge and reversal counts, so no self-join is needed.
    """
    fare = F.col("fare_amount")
    billed_trips = keep_non_negative(raw_trips, ["trip_distance"]).filter(
        is_finite(fare) & (fare != 0)
    )
    match_keys = [name for name in TRIP_KEY if name != "fare_amount"]
    cancelled_count = F.least("charges", "reversals")
    return (
        keep_valid_timestamps(billed_trips)
        .groupBy(*match_keys, F.abs(fare).alias("amount"))
        .agg(
            F.count_if(fare > 0).alias("charges"),
            F.count_if(fare < 0).alias("reversals"),
        )
        .groupBy("service_color", trip.pickup_month())
        .agg(
            *sum_columns("charges", "reversals"),
            F.sum(cancelled_count).alias("cancelled_trips"),
            F.sum(cancelled_count * F.col("amount")).alias("cancelled_fare"),
            F.sum(F.col("reversals") - cancelled_count).alias("unmatched_reversals"),
        )
    )
