"""Fare statistics and outlier detection."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.defaults import (
    EXTREME_FARE_PER_MILE,
    FARE_PER_MILE_PERIOD,
    HIGH_FARE_THRESHOLD,
    HIGH_FARE_PERIOD,
    SAMPLE_SEED,
    SHORT_TRIP_MILES,
)
from cabstand.functions import trip
from cabstand.operators.asof import asof_join
from cabstand.operators.cleaning import filter_by_period, filter_by_service
from cabstand.operators.counting import (
    count_by,
    sum_columns,
    partition_total,
    trip_count,
)
from cabstand.operators.materialize import broadcast_if_small
from cabstand.operators.ordering import partition_by_range, with_row_index
from cabstand.operators.quantiles import (
    lower_median_rank,
    ranged_order_statistics,
    upper_middle,
)
from cabstand.operators.sampling import mark_sample
from cabstand.operators.zones import attach_zone
from cabstand.periods import Period
from cabstand.schema import GREEN, ROUTE_KEY, YELLOW

_FARE_COLUMNS = ("pickup_ts", "fare_amount", "trip_distance")


def high_fare_short_trips(
    trips: DataFrame,
    fare_over: float = HIGH_FARE_THRESHOLD,
    miles_under: float = SHORT_TRIP_MILES,
) -> DataFrame:
    """Return trips with a fare above ``fare_over`` and a distance below ``miles_under``."""
    return trips.filter(trip.is_high_fare_short(fare_over, miles_under))


def high_fare_short_by_day(
    trips: DataFrame,
    period: Period = HIGH_FARE_PERIOD,
    fare_over: float = HIGH_FARE_THRESHOLD,
    miles_under: float = SHORT_TRIP_MILES,
) -> DataFrame:
    """Count high-fare short trips per pickup date in ``period``, sorted by date."""
    flagged_trips = high_fare_short_trips(
        filter_by_period(trips, period), fare_over, miles_under
    )
    return count_by(flagged_trips, trip.pickup_date(), trip.pickup_day()).orderBy(
        "pickup_date"
    )


def high_fare_short_hotspots(
    trips: DataFrame,
    zones: DataFrame,
    fare_over: float = HIGH_FARE_THRESHOLD,
    miles_under: float = SHORT_TRIP_MILES,
) -> DataFrame:
    """Return the pickup zones with high-fare short trips.

    ``lift`` is the zone's rate of such trips divided by the service's overall rate.
    """
    is_flagged = trip.is_high_fare_short(fare_over, miles_under)
    by_zone = trips.groupBy("service_color", "pulocationid").agg(
        trip_count(),
        F.count_if(is_flagged).alias("flagged_trips"),
        F.sum(F.when(is_flagged, F.col("fare_amount"))).alias("flagged_fare"),
    )
    zone_share = F.col("flagged_trips") / F.col("trip_count")
    service_flagged = partition_total("flagged_trips", "service_color")
    service_share = service_flagged / partition_total("trip_count", "service_color")
    zone_stats = by_zone.withColumn("lift", F.try_divide(zone_share, service_share))
    return attach_zone(zone_stats.filter("flagged_trips > 0"), zones, "pickup").select(
        "service_color",
        "pulocationid",
        "pickup_zone",
        "trip_count",
        "flagged_trips",
        "flagged_fare",
        "lift",
    )


def mean_fare_per_mile(
    trips: DataFrame, period: Period = FARE_PER_MILE_PERIOD
) -> DataFrame:
    """Return one row with ``mean_fpm``: the mean per-trip ratio, not total fare over total miles."""
    return filter_by_period(trips, period).agg(
        F.avg(trip.fare_per_mile()).alias("mean_fpm")
    )


def _with_mean_fare_per_mile(
    trips: DataFrame, mean_df: DataFrame, *leading_cols: str
) -> DataFrame:
    rate_cols = [trip.fare_per_mile(), mean_df.scalar().alias("mean_fpm")]
    return trips.select(*leading_cols, *rate_cols, "fare_amount", "trip_distance")


def fare_per_mile(trips: DataFrame, period: Period = FARE_PER_MILE_PERIOD) -> DataFrame:
    """Return fare per mile (null at zero distance) for each trip in ``period``, with the mean."""
    return _with_mean_fare_per_mile(
        filter_by_period(trips, period), mean_fare_per_mile(trips, period)
    )


def fare_per_mile_outliers(
    rates: DataFrame, threshold: float = EXTREME_FARE_PER_MILE
) -> DataFrame:
    """Return the rows of :func:`fare_per_mile` whose ratio is strictly above ``threshold``."""
    return rates.filter(F.col("fare_per_mile") > threshold)


def fare_per_mile_sample(
    trips: DataFrame,
    period: Period = FARE_PER_MILE_PERIOD,
    fraction: float = 0.5,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Return a reproducible random sample of :func:`fare_per_mile`.

    The mean is computed over all trips in ``period``, not just the sampled ``fraction``.
    """
    marked = mark_sample(
        filter_by_period(trips, period).select(*_FARE_COLUMNS), fraction, seed
    )
    return _with_mean_fare_per_mile(
        marked.filter("drawn"), mean_fare_per_mile(marked, period), "pickup_ts"
    )


def fare_per_mile_indexed(
    trips: DataFrame, period: Period = FARE_PER_MILE_PERIOD
) -> DataFrame:
    """Return :func:`fare_per_mile` with a consecutive ``row_index``.

    The index is ordered by pickup time, fare and distance.
    """
    indexed = with_row_index(
        filter_by_period(trips, period).select(*_FARE_COLUMNS), _FARE_COLUMNS
    )
    return _with_mean_fare_per_mile(
        indexed, mean_fare_per_mile(indexed, period), "row_index", "pickup_ts"
    )


def fare_per_mile_by_month(trips: DataFrame) -> DataFrame:
    """Compute the mean, exact median and pooled fare per mile per service and calendar month."""
    keys = ["service_color", "pickup_month"]
    histogram = trips.groupBy(
        "service_color", trip.pickup_month(), trip.fare_per_mile()
    ).agg(trip_count(), *sum_columns("fare_amount", "trip_distance"))
    partitioned = partition_by_range(histogram, [*keys, "fare_per_mile"])
    rate = F.col("fare_per_mile")
    frequency = F.col("trip_count")
    has_rate = rate.isNotNull()
    pooled_fare_sum = F.sum(F.when(has_rate, F.col("fare_amount")))
    totals = partitioned.groupBy(*keys).agg(
        *sum_columns("trip_count"),
        F.sum(F.when(has_rate, 0).otherwise(frequency)).alias("zero_distance_trips"),
        (F.sum(rate * frequency) / F.sum(F.when(has_rate, frequency))).alias(
            "mean_fpm"
        ),
        F.try_divide(pooled_fare_sum, F.sum("trip_distance")).alias("pooled_fpm"),
    )
    median_ranks = {"lower": lower_median_rank, "upper": upper_middle}
    medians = ranged_order_statistics(
        partitioned.filter(has_rate), keys, "fare_per_mile", median_ranks
    ).select(*keys, (F.col("lower") / 2 + F.col("upper") / 2).alias("median_fpm"))
    return totals.join(medians, keys, "left").select(
        *keys,
        "trip_count",
        "zero_distance_trips",
        "mean_fpm",
        "median_fpm",
        "pooled_fpm",
    )


def route_fare_outliers(
    trips: DataFrame, factor: float = 5, min_trips: int = 5
) -> DataFrame:
    """Return trips whose fare per mile exceeds ``factor`` times the exact median for their route.

    Routes with fewer than ``min_trips`` trips are excluded because their median is unreliable.
    """
    rates = trips.filter(trip.has_route() & (F.col("trip_distance") > 0)).select(
        "service_color",
        "pickup_ts",
        *ROUTE_KEY,
        "fare_amount",
        "trip_distance",
        trip.fare_per_mile(),
    )
    partitioned = partition_by_range(
        count_by(rates, *ROUTE_KEY, "fare_per_mile"), [*ROUTE_KEY, "fare_per_mile"]
    )
    route_medians = (
        ranged_order_statistics(
            partitioned,
            ROUTE_KEY,
            "fare_per_mile",
            {"route_median_fpm": lower_median_rank},
        )
        .filter(F.col("trip_count") >= min_trips)
        .withColumnRenamed("trip_count", "route_trips")
    )
    return (
        rates.join(broadcast_if_small(route_medians), list(ROUTE_KEY))
        .filter(F.col("fare_per_mile") > factor * F.col("route_median_fpm"))
        .select(*rates.columns, "route_trips", "route_median_fpm")
    )


def green_yellow_fare_comparison(trips: DataFrame) -> DataFrame:
    """As-of join each green fare to the latest yellow fare on the same route.

    Ties on pickup time resolve to the lowest yellow fare.
    """
    columns = ["pickup_ts", *ROUTE_KEY, "fare_amount"]
    green, yellow = (
        filter_by_service(trips, service).select(*columns)
        for service in (GREEN, YELLOW)
    )
    return asof_join(green, yellow, ROUTE_KEY, "pickup_ts", "fare_amount").select(
        *columns,
        F.col("matched_time").alias("yellow_pickup_ts"),
        F.col("matched_value").alias("yellow_fare"),
        (F.col("fare_amount") - F.col("matched_value")).alias("fare_difference"),
    )
