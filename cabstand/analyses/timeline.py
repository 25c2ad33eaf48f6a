"""Demand time series: monthly, daily and hourly counts, and daily anomaly detection.

All windows run over aggregated counts, so their size is bounded by the date range, not trip volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.defaults import (
    ANOMALY_PERIOD,
    HIGH_DAY_FACTOR,
    MAX_TRIP_HOURS,
    LOW_DAY_FACTOR,
    REPORT_YEAR,
)
from cabstand.functions import times, trip
from cabstand.functions.numbers import is_outside
from cabstand.functions.times import SECONDS_PER_DAY, SECONDS_PER_HOUR
from cabstand.operators.cleaning import filter_by_period
from cabstand.operators.counting import (
    order_by_count_desc,
    count_by,
    fill_gaps,
    running_total,
    service_counts,
    sum_columns,
    partition_total,
    trip_count,
)
from cabstand.operators.frames import create_local_df, explode_records, union_all
from cabstand.periods import Period
from cabstand.schema import SERVICES


@dataclass(frozen=True)
class AnomalyBand:
    """The normal range of a daily ``trip_count``, as multiples of ``mean_trips``."""

    low: float = LOW_DAY_FACTOR
    high: float = HIGH_DAY_FACTOR

    def lower(self) -> Column:
        return F.col("mean_trips") * self.low

    def upper(self) -> Column:
        return F.col("mean_trips") * self.high

    def is_anomaly(self) -> Column:
        return is_outside(F.col("trip_count"), self.lower(), self.upper())


DEFAULT_ANOMALY_BAND = AnomalyBand()


def _count_by_month(trips: DataFrame, by_year: bool) -> DataFrame:
    year_cols = [F.year("pickup_ts").alias("pickup_year")] if by_year else []
    return trips.groupBy(*year_cols, trip.pickup_month_number()).agg(*service_counts())


def _filter_months_with_both_services(monthly_counts: DataFrame) -> DataFrame:
    total = F.col("count_yellow") + F.col("count_green")
    return monthly_counts.filter("count_yellow > 0 AND count_green > 0").withColumn(
        "total_trips", total
    )


def monthly_service_counts(trips: DataFrame, by_year: bool = False) -> DataFrame:
    """Count yellow and green trips for each month number in which both services have trips.

    Months are aggregated across years, unless ``by_year`` adds ``pickup_year`` as a grouping key.
    """
    return _filter_months_with_both_services(_count_by_month(trips, by_year))


def busiest_month(trips: DataFrame, by_year: bool = False) -> DataFrame:
    """Return the :func:`monthly_service_counts` row with the most trips, plus its month name.

    Ties are broken by the earliest month.
    """
    return busiest_month_from_counts(_count_by_month(trips, by_year))


def busiest_month_from_counts(monthly_counts: DataFrame) -> DataFrame:
    """Compute :func:`busiest_month` from pre-aggregated monthly counts per service."""
    year_cols = ["pickup_year"] if "pickup_year" in monthly_counts.columns else []
    month = F.col("pickup_month")
    return (
        _filter_months_with_both_services(monthly_counts)
        .orderBy(*order_by_count_desc(*year_cols, "pickup_month", count="total_trips"))
        .limit(1)
        .select(
            *year_cols,
            month.alias("pickup_month_yellow"),
            "count_yellow",
            month.alias("pickup_month_green"),
            "count_green",
            "total_trips",
            times.month_name(month).alias("month_name"),
        )
    )


def daily_counts(trips: DataFrame) -> DataFrame:
    """Count trips per service and pickup date. Days without trips are omitted."""
    return count_by(trips, "service_color", trip.pickup_date())


def mean_daily_trips(trips: DataFrame, period: Period = ANOMALY_PERIOD) -> DataFrame:
    """Return one row with the period's trip count and daily mean, including days without trips."""
    mean = (F.count("*") / period.days).alias("mean_trips")
    return filter_by_period(trips, period).agg(trip_count(), mean)


def daily_anomalies(
    trips: DataFrame,
    period: Period = ANOMALY_PERIOD,
    band: AnomalyBand = DEFAULT_ANOMALY_BAND,
) -> DataFrame:
    """Count trips per day in ``period`` and flag the days strictly outside the band.

    Days without trips lower the mean but are omitted. :func:`zone_daily_anomalies` includes them.
    """
    return (
        count_by(filter_by_period(trips, period), trip.pickup_date())
        .withColumn("mean_trips", partition_total("trip_count") / period.days)
        .select(
            "pickup_date",
            "trip_count",
            F.dayofmonth("pickup_date").alias("pickup_day"),
            "mean_trips",
            band.upper().alias("anom_upper"),
            band.lower().alias("anom_lower"),
            band.is_anomaly().alias("anomaly"),
        )
        .orderBy("pickup_date")
    )


def service_outages(
    trips: DataFrame,
    period: Period = REPORT_YEAR,
    min_hours: int = 6,
    services: Sequence[str] = SERVICES,
) -> DataFrame:
    """Find gaps of at least ``min_hours`` in ``period`` during which a service had no pickups.

    A gap suggests a missing file or an outage, which daily counts reveal only if it spans a full
    day. The period boundaries also delimit gaps, so any of ``services`` with no trips has one gap
    covering the whole period. A gap cannot fit within a clock hour, so only the first and last
    pickup of each hour are sorted.
    """
    if min_hours < 1:
        raise ValueError(f"silences are found from one hour up, not from {min_hours}")
    hourly_bounds = (
        filter_by_period(trips, period)
        .groupBy("service_color", trip.pickup_date(), trip.pickup_hour())
        .agg(
            F.min("pickup_ts").alias("silent_until"),
            F.max("pickup_ts").alias("last_pickup_ts"),
        )
    )
    first_day = times.date_literal(period.first)
    period_bounds = (
        F.date_add(first_day, days).cast("timestamp_ntz") for days in (0, period.days)
    )
    services_df = create_local_df(
        trips.sparkSession, [*zip(services)], {"service_color": "string"}
    )
    boundary_rows = explode_records(
        *({"silent_until": ts, "last_pickup_ts": ts} for ts in period_bounds)
    )
    service_window = Window.partitionBy("service_color").orderBy(
        "silent_until", "last_pickup_ts"
    )
    gap_hours = (
        times.seconds_between(F.col("silent_from"), F.col("silent_until"))
        / SECONDS_PER_HOUR
    )
    return (
        union_all([hourly_bounds, services_df.select("*", boundary_rows)])
        .withColumn("silent_from", F.lag("last_pickup_ts").over(service_window))
        .select(
            "service_color",
            "silent_from",
            "silent_until",
            gap_hours.alias("silent_hours"),
        )
        .filter(F.col("silent_hours") >= min_hours)
    )


def flag_daily_anomalies(
    counts: DataFrame, keys: Sequence[str], band: AnomalyBand = DEFAULT_ANOMALY_BAND
) -> DataFrame:
    """Add the calendar month's ``mean_trips`` and an ``anomaly`` flag to daily counts."""
    monthly_total = partition_total(
        "trip_count", *keys, F.trunc("pickup_date", "month")
    )
    mean = monthly_total / times.days_in_month(F.col("pickup_date"))
    return counts.withColumn("mean_trips", mean).withColumn(
        "anomaly", band.is_anomaly()
    )


def zone_daily_anomalies(
    trips: DataFrame,
    period: Period = REPORT_YEAR,
    band: AnomalyBand = DEFAULT_ANOMALY_BAND,
) -> DataFrame:
    """Return anomalous days per service, pickup zone and month, including days without trips.

    The mean is computed over the full calendar month, so ``period`` should cover whole months.
    """
    zone_keys = ["service_color", "pulocationid"]
    trips_with_zone = filter_by_period(trips, period).filter("pulocationid IS NOT NULL")
    counts = count_by(trips_with_zone, *zone_keys, trip.pickup_date())
    counts = counts.withColumn("month", F.trunc("pickup_date", "month"))
    month_dates = F.sequence("month", F.last_day("month"))
    filled_counts = fill_gaps(counts, [*zone_keys, "month"], "pickup_date", month_dates)
    direction = F.when(F.col("trip_count") > band.upper(), "high").otherwise("low")
    return (
        flag_daily_anomalies(filled_counts, [*zone_keys, "month"], band)
        .filter("anomaly")
        .select(
            *zone_keys,
            "pickup_date",
            "trip_count",
            "mean_trips",
            direction.alias("direction"),
        )
    )


def zone_daily_pickups(trips: DataFrame, zones: DataFrame, period: Period) -> DataFrame:
    """Return ``trip_count`` for every lookup zone and date in ``period``, filling gaps with 0."""
    zone_id = F.col("pulocationid").alias("locationid")
    counts = count_by(filter_by_period(trips, period), zone_id, trip.pickup_date())
    zone_counts = zones.select("locationid").join(counts, "locationid", "left")
    return fill_gaps(zone_counts, ["locationid"], "pickup_date", period.dates())


def zone_demand_trend(
    trips: DataFrame, zones: DataFrame, period: Period = REPORT_YEAR
) -> DataFrame:
    """Return gap-filled daily zone pickups with a 7-day mean, 7-day change and running total."""
    zone_window = Window.partitionBy("locationid").orderBy("pickup_date")
    return zone_daily_pickups(trips, zones, period).withColumns(
        {
            "week_mean": F.avg("trip_count").over(zone_window.rowsBetween(-6, 0)),
            "week_change": F.col("trip_count")
            - F.lag("trip_count", 7).over(zone_window),
            "year_to_date": running_total("trip_count", ["locationid"], "pickup_date"),
        }
    )


def zone_hourly_net_flow(trips: DataFrame) -> DataFrame:
    """Compute arrivals minus departures per zone and hour, with a running total since midnight."""

    def build_event(zone_col: str, ts_col: str, is_arrival: bool) -> dict[str, Column]:
        hour = times.truncate_seconds(times.to_seconds(F.col(ts_col)), SECONDS_PER_HOUR)
        return {
            "locationid": F.col(zone_col),
            "hour": hour,
            "arrives": F.lit(is_arrival),
        }

    events = explode_records(
        build_event("pulocationid", "pickup_ts", False),
        build_event("dolocationid", "dropoff_ts", True),
    )
    day = times.truncate_seconds(F.col("hour"), SECONDS_PER_DAY)
    return (
        trips.select(events)
        .filter("locationid IS NOT NULL")
        .groupBy("locationid", "hour")
        .agg(
            F.count_if(~F.col("arrives")).alias("departures"),
            F.count_if("arrives").alias("arrivals"),
        )
        .withColumn("net_flow", F.col("arrivals") - F.col("departures"))
        .select(
            "locationid",
            times.from_seconds(F.col("hour")).alias("hour_start"),
            "departures",
            "arrivals",
            "net_flow",
            running_total("net_flow", ["locationid", day], "hour").alias("day_balance"),
        )
    )


def _compute_active_trip_deltas(trips: DataFrame) -> DataFrame:
    """Compute the net change in active trips per service and ``second``.

    A trip that crosses midnight emits an extra start event at midnight, so each day can be summed
    independently.
    """
    start = times.to_seconds(F.col("pickup_ts"))
    end = times.to_seconds(F.col("dropoff_ts"))
    midnight = times.truncate_seconds(end, SECONDS_PER_DAY)
    deltas = explode_records(
        {"second": start, "change": F.lit(1)},
        {"second": F.when(start < midnight, midnight), "change": F.lit(1)},
        {"second": end, "change": F.lit(-1)},
    )
    return (
        trips.filter((end > start) & (end - start < MAX_TRIP_HOURS * SECONDS_PER_HOUR))
        .select("service_color", deltas)
        .filter("second IS NOT NULL")
        .groupBy("service_color", "second")
        .agg(*sum_columns("change"))
    )


def peak_trips_in_progress(trips: DataFrame) -> DataFrame:
    """Return peak concurrent trips per service and day, and when the peak was first reached.

    Trips with a non-positive or implausibly long duration are excluded.
    """
    day_keys = ["service_color", "day"]
    highest_then_earliest = F.col("under_way") * SECONDS_PER_DAY - F.col("second")
    peak_ts = times.from_seconds(F.max_by("second", highest_then_earliest))
    return (
        _compute_active_trip_deltas(trips)
        .withColumn("day", times.truncate_seconds(F.col("second"), SECONDS_PER_DAY))
        .withColumn("under_way", running_total("change", day_keys, "second"))
        .filter("under_way > 0")
        .groupBy(*day_keys)
        .agg(F.max("under_way").alias("peak_trips"), peak_ts.alias("peak_ts"))
        .select(
            "service_color",
            F.to_date("peak_ts").alias("trip_date"),
            "peak_trips",
            "peak_ts",
        )
    )
