"""Forecast daily pickups per zone as a level multiplied by weekly seasonality.

The level averages the zone's long-run and recent means, since demand tends to revert to the mean.
Low-volume zones have too few trips to estimate seasonality, so it shrinks towards the citywide pattern.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabstand.analyses.timeline import zone_daily_pickups
from cabstand.defaults import FORECAST_DAYS, FORECAST_HISTORY
from cabstand.operators.counting import partition_total
from cabstand.operators.materialize import checkpoint
from cabstand.periods import Period

_RECENT_DAYS = 28

# Trip count at which zone and citywide seasonality have equal weight.
_SEASONALITY_PRIOR_TRIPS = 500


class OutlierCap(NamedTuple):
    """Cap on historical daily counts: ``factor`` times the zone's ``quantile`` count, plus ``margin``.

    Without it, a one-off event or a repeatedly ingested file would inflate that weekday for months.
    """

    quantile: float = 0.95
    factor: float = 2
    margin: float = 3

    def toned_down(self) -> Column:
        zone_quantile = F.percentile("trip_count", self.quantile).over(
            Window.partitionBy("locationid")
        )
        return F.least("trip_count", self.factor * zone_quantile + self.margin)


def _weekday_means(
    history_counts: DataFrame, history: Period, outlier_cap: OutlierCap | None
) -> DataFrame:
    """Compute the total, long-run mean, recent mean and latest count per zone and weekday."""
    age_days = F.datediff(F.lit(history.last), "pickup_date")
    return (
        history_counts.withColumn(
            "toned", outlier_cap.toned_down() if outlier_cap else F.col("trip_count")
        )
        .groupBy("locationid", "weekday")
        .agg(
            F.sum("toned").alias("seen"),
            F.avg("toned").alias("usual"),
            F.avg(F.when(age_days < _RECENT_DAYS, F.col("toned"))).alias("recent"),
            F.max_by("trip_count", "pickup_date").alias("naive_trips"),
        )
    )


def _weekday_forecasts(means: DataFrame) -> DataFrame:
    zone_totals = {
        f"zone_{name}": partition_total(name, "locationid")
        for name in ("seen", "usual", "recent")
    }
    weekly_level = (F.col("zone_usual") + F.col("zone_recent")) / 2
    zone_share = F.try_divide("usual", "zone_usual")
    city_day_total = partition_total("usual", "weekday")
    city_week_total = partition_total("zone_usual", "weekday")
    city_share = F.try_divide(city_day_total, city_week_total)
    zone_weight = F.col("zone_seen") / (F.col("zone_seen") + _SEASONALITY_PRIOR_TRIPS)
    forecast = F.coalesce(
        weekly_level * (zone_weight * zone_share + (1 - zone_weight) * city_share),
        F.lit(0.0),
    )
    return means.withColumns(zone_totals).select(
        "locationid", "weekday", "naive_trips", forecast.alias("forecast_trips")
    )


def zone_demand_forecast(
    trips: DataFrame,
    zones: DataFrame,
    history: Period = FORECAST_HISTORY,
    days: int = FORECAST_DAYS,
    outlier_cap: OutlierCap | None = OutlierCap(),
) -> DataFrame:
    """Return each zone's ``forecast_trips`` and actual counts for the ``days`` after ``history``.

    ``naive_trips`` is the seasonal naive baseline: the same weekday's count in the history's last week.
    If ``outlier_cap`` is None, historical counts are not capped.
    """
    if history.days < 7:
        raise ValueError("a forecast needs at least a week of history")
    horizon = history.following(days)
    daily_counts = zone_daily_pickups(trips, zones, Period(history.first, horizon.last))
    series = checkpoint(daily_counts.withColumn("weekday", F.weekday("pickup_date")))
    pickup_date = F.col("pickup_date")
    history_counts = series.filter(history.covers(pickup_date))
    forecasts = _weekday_forecasts(_weekday_means(history_counts, history, outlier_cap))
    return (
        series.filter(horizon.covers(pickup_date))
        .join(forecasts, ["locationid", "weekday"])
        .drop("weekday")
    )
