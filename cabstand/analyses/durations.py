"""Trip duration and its relationship to distance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.defaults import DURATION_PERIOD, MAX_TRIP_HOURS, MAX_TRIP_MILES
from cabstand.functions import statistics, trip
from cabstand.functions.numbers import round_down
from cabstand.functions.times import SECONDS_PER_HOUR
from cabstand.operators.cleaning import filter_by_period
from cabstand.operators.counting import (
    count_by,
    sum_columns,
    partition_total,
    trip_count,
)
from cabstand.operators.frames import alias_columns
from cabstand.operators.zones import attach_zone
from cabstand.periods import Period


def duration_distance(trips: DataFrame, period: Period = DURATION_PERIOD) -> DataFrame:
    """Return distance and hours for each trip in ``period``. Hours may be zero or negative."""
    return filter_by_period(trips, period).select(
        "trip_distance", trip.duration_hours()
    )


def _is_within_limits(
    miles_under: float = MAX_TRIP_MILES, hours_under: float = MAX_TRIP_HOURS
) -> Column:
    return (F.col("trip_distance") < miles_under) & (
        F.col("trip_duration_hours") < hours_under
    )


def trim_outliers(
    points: DataFrame,
    miles_under: float = MAX_TRIP_MILES,
    hours_under: float = MAX_TRIP_HOURS,
    exempt: Column | bool = False,
) -> DataFrame:
    """Keep the rows of :func:`duration_distance` strictly below both upper bounds.

    No lower bound is applied. Rows matching ``exempt`` are always kept.
    """
    return points.filter(_is_within_limits(miles_under, hours_under) | exempt)


def correlation(points: DataFrame) -> DataFrame:
    """Compute Pearson's r for ``all`` and for the ``trimmed`` rows of :func:`duration_distance`."""

    def build_scope_stats(scope: str, in_scope: Column) -> Column:
        miles = F.when(in_scope, F.col("trip_distance"))
        hours = F.when(in_scope, F.col("trip_duration_hours"))
        result = {
            "scope": F.lit(scope),
            "trip_count": F.count_if(in_scope),
            "pearson_r": statistics.pearson(miles, hours),
        }
        return F.struct(*alias_columns(result))

    scopes = F.array(
        build_scope_stats("all", F.lit(True)),
        build_scope_stats("trimmed", _is_within_limits()),
    )
    return points.agg(scopes.alias("scopes")).select(F.inline("scopes"))


def density_grid(
    points: DataFrame, bin_hours: float = 0.25, bin_miles: float = 1.0
) -> DataFrame:
    """Bin the rows of :func:`duration_distance` into a 2D histogram small enough to plot."""
    return count_by(
        points,
        round_down(F.col("trip_duration_hours"), bin_hours).alias("hours_from"),
        round_down(F.col("trip_distance"), bin_miles).alias("miles_from"),
    )


def duration_distance_regression(trips: DataFrame) -> DataFrame:
    """Fit a least-squares regression of hours on miles per service and month, excluding outliers."""
    miles = F.col("trip_distance")
    hours = F.col("trip_duration_hours")
    return (
        trim_outliers(
            trips.select(
                "service_color", trip.pickup_month(), miles, trip.duration_hours()
            )
        )
        .groupBy("service_color", "pickup_month")
        .agg(
            trip_count(),
            statistics.slope(miles, hours).alias("hours_per_mile"),
            statistics.intercept(miles, hours).alias("base_hours"),
            statistics.pearson(miles, hours).alias("pearson_r"),
        )
    )


def traffic_speed_by_hour(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute the speed of plausible trips by pickup borough, weekend flag and hour.

    Speed is total miles divided by total hours. ``relative_speed`` is the ratio of that speed to
    the borough's overall speed.
    """
    by_zone = (
        trips.filter(trip.is_plausible())
        .groupBy("pulocationid", trip.is_weekend(), trip.pickup_hour())
        .agg(
            trip_count(),
            F.sum("trip_distance").alias("miles"),
            (F.sum(trip.duration_secs()) / SECONDS_PER_HOUR).alias("hours"),
        )
    )
    speed = F.col("miles") / F.col("hours")
    borough_speed = partition_total("miles", "pickup_borough") / partition_total(
        "hours", "pickup_borough"
    )
    return (
        attach_zone(by_zone, zones, "pickup")
        .groupBy("pickup_borough", "weekend", "pickup_hour")
        .agg(*sum_columns("trip_count", "miles", "hours"))
        .withColumns(
            {"speed_mph": speed, "relative_speed": F.try_divide(speed, borough_speed)}
        )
        .drop("miles", "hours")
    )
