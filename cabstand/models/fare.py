"""Expected fare model: the journey's flat fare if it has one, otherwise the service's metered tariff.

The model is meant to detect overcharges, so the fit must be robust to them. The tariff is fitted
with Huber loss, and a flat fare must account for over two thirds of its journey's trips.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions import trip
from cabstand.functions.numbers import is_finite, round_down
from cabstand.models.huber import fit_huber, linear_predictor
from cabstand.operators.counting import (
    count_by,
    sum_columns,
    partition_total,
    trip_count,
)
from cabstand.operators.frames import lookup_array
from cabstand.operators.materialize import broadcast_if_small, checkpoint, staged
from cabstand.operators.zones import enrich_with_zones
from cabstand.schema import MEASURES, ROUTE_KEY, SERVICES
from cabstand.sources import filesystem

_METER_FEATURES = ("trip_distance", "trip_duration_secs")

# A fare within this many dollars of the tariff counts as metered.
_METER_TOLERANCE = 1.0

# Flat fares apply between a single zone, such as an airport, and an entire service zone.
_JOURNEY_KEYS = {
    "outward": ["pulocationid", "dropoff_service_zone"],
    "inward": ["pickup_service_zone", "dolocationid"],
}
_FLAT_FARE_MIN_TRIPS = 5


@dataclass(frozen=True)
class FareModel:
    """Tariffs by service (dollars per trip, mile and second) and flat fares by journey direction."""

    tariffs: dict[str, list[float]]
    flat_fares: dict[str, DataFrame]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the flat fares as Parquet and the tariffs as JSON. Fails if they exist."""
        for direction, fares in self.flat_fares.items():
            fares.write.parquet(f"{folder}/{direction}")
        filesystem.create_file(
            spark, f"{folder}/tariffs.json", json.dumps(self.tariffs)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "FareModel":
        tariffs = json.loads(filesystem.read_file(spark, f"{folder}/tariffs.json"))
        return cls(
            tariffs,
            {
                direction: spark.read.parquet(f"{folder}/{direction}")
                for direction in _JOURNEY_KEYS
            },
        )


def _fit_tariffs(training_trips: DataFrame) -> dict[str, list[float]]:
    # Averaging trips within narrow bins keeps a linear tariff exact and bounds the number of points.
    bin_widths = {"trip_distance": 0.25, "trip_duration_secs": 60, "fare_amount": 0.5}
    bins = [
        round_down(F.col(name), width).alias(f"{name}_from")
        for name, width in bin_widths.items()
    ]
    means = [F.avg(name).alias(name) for name in bin_widths]
    points = checkpoint(
        training_trips.groupBy("service_color", *bins).agg(trip_count(), *means)
    )
    tariffs = fit_huber(
        points,
        "service_color",
        SERVICES,
        _METER_FEATURES,
        "fare_amount",
        _METER_TOLERANCE,
    )
    fallback_tariff = next(iter(tariffs.values()), [0.0, 0.0, 0.0])
    return {service: tariffs.get(service, fallback_tariff) for service in SERVICES}


def _metered_fare(tariffs: dict[str, list[float]]) -> Column:
    fare = linear_predictor(
        lookup_array("service_color", tariffs), list(map(F.col, _METER_FEATURES))
    )
    return F.greatest(fare, F.lit(0.0))


def _find_flat_fares(fare_counts: DataFrame, journey_keys: list[str]) -> DataFrame:
    counts = (
        fare_counts.dropna(subset=journey_keys)
        .groupBy(*journey_keys, "flat_fare")
        .agg(*sum_columns("trip_count"))
    )
    return (
        counts.withColumn("journey_trips", partition_total("trip_count", *journey_keys))
        .filter("flat_fare IS NOT NULL AND 3 * trip_count > 2 * journey_trips")
        .filter(F.col("trip_count") >= _FLAT_FARE_MIN_TRIPS)
        .select(*journey_keys, "flat_fare")
    )


def fit_fare_model(trips: DataFrame, zones: DataFrame) -> FareModel:
    """Fit tariffs and flat fares on the plausible rows of ``trips``."""
    columns = "service_color", *ROUTE_KEY, *MEASURES, trip.duration_secs()
    cents = F.rint(F.col("fare_amount") * 100)
    fare = F.when(is_finite(cents), cents / 100).otherwise(F.col("fare_amount"))
    with staged(trips.filter(trip.is_plausible()).select(*columns)) as training_trips:
        tariffs = _fit_tariffs(training_trips)
        unmetered_fare = F.when(
            F.abs(fare - _metered_fare(tariffs)) > _METER_TOLERANCE, fare
        )
        counts = count_by(training_trips, *ROUTE_KEY, unmetered_fare.alias("flat_fare"))
        fare_counts = checkpoint(enrich_with_zones(counts, zones))
    flat_fares = {
        direction: _find_flat_fares(fare_counts, keys)
        for direction, keys in _JOURNEY_KEYS.items()
    }
    return FareModel(tariffs, flat_fares)


def predict_fare(model: FareModel, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``expected_fare``, predicted without the actual fare, and ``excess_fare`` (actual minus expected)."""
    with_duration = trips.withColumn("trip_duration_secs", trip.duration_secs())
    predictions = enrich_with_zones(with_duration, zones).withColumn(
        "expected_fare", _metered_fare(model.tariffs)
    )
    for direction, fares in model.flat_fares.items():
        predictions = (
            predictions.join(
                broadcast_if_small(fares), _JOURNEY_KEYS[direction], "left"
            )
            .withColumn("expected_fare", F.coalesce("flat_fare", "expected_fare"))
            .drop("flat_fare")
        )
    excess_fare = (F.col("fare_amount") - F.col("expected_fare")).alias("excess_fare")
    return predictions.select(*trips.columns, "expected_fare", excess_fare)
