"""Trip models. Predictive models train on data through October 2023 and score later data."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.defaults import (
    FORECAST_DAYS,
    FORECAST_HISTORY,
    SCORING_PERIOD,
    TRAINING_PERIOD,
)
from cabstand.functions import trip
from cabstand.models import anomaly, clusters, duration, fare, forecast, robust, solo
from cabstand.operators.cleaning import clean, pickup_text_in_period
from cabstand.periods import Period
from cabstand.schema import ROUTE_KEY, TRIP_KEY
from cabstand.sources.tables import read_rows, read_trips, read_zones


def _holdout_trips(spark: SparkSession, folder: str) -> DataFrame:
    holdout = read_trips(spark, folder, period=SCORING_PERIOD)
    return holdout.filter(trip.is_plausible()).select(*TRIP_KEY)


def fare_per_mile_clipped_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each service's mean fare per mile after iteratively removing all outliers."""
    return robust.fare_per_mile_clipped_mean(read_trips(spark, folder))


def robust_duration_line(spark: SparkSession, folder: str) -> DataFrame:
    """Fit a regression of duration on distance per service that is robust to timestamp errors."""
    return robust.robust_duration_line(read_trips(spark, folder))


def trip_duration_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return actual and predicted durations for plausible holdout trips."""
    zones = read_zones(spark, folder)
    model = duration.fit_duration_model(
        read_trips(spark, folder, period=TRAINING_PERIOD), zones
    )
    predictions = duration.predict_duration(model, _holdout_trips(spark, folder), zones)
    return predictions.select(
        "service_color",
        "pickup_ts",
        *ROUTE_KEY,
        "trip_distance",
        trip.duration_secs(),
        "predicted_secs",
    )


def fare_model(spark: SparkSession, folder: str) -> DataFrame:
    """Return predicted fares and residuals for plausible holdout trips."""
    zones = read_zones(spark, folder)
    model = fare.fit_fare_model(
        read_trips(spark, folder, period=TRAINING_PERIOD), zones
    )
    return fare.predict_fare(model, _holdout_trips(spark, folder), zones)


def solo_trip_model(spark: SparkSession, folder: str) -> DataFrame:
    """Predict single-passenger probability for holdout trips and any with no passenger count."""
    zones = read_zones(spark, folder)
    model = solo.fit_solo_model(
        read_trips(spark, folder, period=TRAINING_PERIOD), zones
    )
    should_score = (
        pickup_text_in_period(SCORING_PERIOD) | F.col("passenger_count").isNull()
    )
    scoring_trips = clean(read_rows(spark, folder).filter(should_score))
    columns = "service_color", "pickup_ts", *ROUTE_KEY, "passenger_count"
    return solo.predict_solo(model, scoring_trips.select(*columns), zones)


def zone_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Return forecast and actual pickups per zone for 1 to 14 December 2023."""
    period = Period(
        FORECAST_HISTORY.first, FORECAST_HISTORY.following(FORECAST_DAYS).last
    )
    trips = read_trips(spark, folder, period=period)
    return forecast.zone_demand_forecast(trips, read_zones(spark, folder))


def zone_demand_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group zones into four clusters by their time-of-day pickup profile."""
    return clusters.zone_demand_clusters(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def trip_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cleaned trip with its anomaly score and most anomalous feature."""
    trips = read_trips(spark, folder).select(*TRIP_KEY)
    return anomaly.score_trips(trips, read_zones(spark, folder))
