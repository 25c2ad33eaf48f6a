"""Single-pass approximate aggregations with bounded memory use and shuffle size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.functions import trip
from cabstand.operators.counting import (
    count_by,
    sum_columns,
    partition_total,
    trip_count,
)
from cabstand.operators.frames import explode_records
from cabstand.schema import ROUTE_KEY

# At this size a KLL sketch has a rank error below 0.04 percent with 99 percent confidence.
_QUANTILE_SKETCH_SIZE = 8192

# Partial sketches are first merged into this many buckets, so no single task receives them all.
_MERGE_BUCKETS = 512

# Distinct route counts are exact up to 2**14, with a standard error of 0.8 percent above that.
_DISTINCT_SKETCH_BITS = 14


def approx_trip_quantiles(
    trips: DataFrame, percentiles: Sequence[int] = (1, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate distance, duration and fare-per-mile percentiles per service.

    Useful for choosing outlier thresholds.
    """
    measures = {
        "trip_distance": F.col("trip_distance"),
        "trip_duration_hours": trip.duration_hours(),
        "fare_per_mile": trip.fare_per_mile(),
    }
    sketches = [
        F.kll_sketch_agg_double(value, _QUANTILE_SKETCH_SIZE).alias(name)
        for name, value in measures.items()
    ]
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    estimates = F.map_from_arrays(
        F.lit(list(percentiles)),
        F.kll_sketch_get_quantile_double("sketch", probabilities),
    )
    return (
        trips.withColumn("lane", F.spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("service_color", "lane")
        .agg(*sketches)
        .unpivot("service_color", list(measures), "measure", "sketch")
        .groupBy("service_color", "measure")
        .agg(F.kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("value_count", F.kll_sketch_get_n_double("sketch"))
        .filter("value_count > 0")
        .select("*", F.explode(estimates).alias("percentile", "estimate"))
        .select("service_color", "measure", "percentile", "value_count", "estimate")
    )


def approx_distinct_routes(trips: DataFrame) -> DataFrame:
    """Estimate each service's distinct route count per day, month and year.

    Daily sketches are built from the trips, then merged into months and years. A theta sketch
    depends only on the set of routes, so duplicates and row order do not affect it.
    """

    def build_period_columns(grain: str) -> dict[str, Column]:
        start = (
            F.col("pickup_date") if grain == "day" else F.trunc("pickup_date", grain)
        )
        return {"grain": F.lit(grain), "period_start": start}

    sketch = F.theta_sketch_agg(F.xxhash64(*ROUTE_KEY), _DISTINCT_SKETCH_BITS)
    merged = F.theta_union_agg("routes", _DISTINCT_SKETCH_BITS)
    return (
        trips.filter(trip.has_route())
        .groupBy("service_color", trip.pickup_date())
        .agg(trip_count(), sketch.alias("routes"))
        .select(
            "*",
            explode_records(
                build_period_columns("day"),
                build_period_columns("month"),
                build_period_columns("year"),
            ),
        )
        .groupBy("service_color", "grain", "period_start")
        .agg(
            *sum_columns("trip_count"),
            F.theta_sketch_estimate(merged).alias("route_estimate")
        )
    )


def approx_frequent_routes(trips: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return counts for routes whose share of a service's trips is at least ``min_support``.

    Counts are allowed to be approximate but are currently exact. Route cardinality is bounded by
    the number of zones, so exact counting is cheaper than a frequent-items sketch and merges in
    parallel rather than in a single task.
    """
    return (
        count_by(trips.filter(trip.has_route()), "service_color", *ROUTE_KEY)
        .withColumn("service_trips", partition_total("trip_count", "service_color"))
        .filter(F.col("trip_count") / F.col("service_trips") >= min_support)
        .selectExpr(
            "service_color", *ROUTE_KEY, "service_trips", "trip_count AS trip_estimate"
        )
    )
