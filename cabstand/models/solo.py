"""Logistic regression for the probability that a trip had exactly one passenger."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.models import factors
from cabstand.models.factors import Factor, FactorModel


def _build_factors(zone_ids: list[int]) -> dict[str, Factor]:
    return {
        "service": factors.service_factor(),
        "hour": factors.hour_factor(),
        "pickup": factors.zone_factor("pickup", zone_ids),
    }


def fit_solo_model(trips: DataFrame, zones: DataFrame) -> FactorModel:
    """Fit the solo model on trips with a non-null passenger count."""
    zone_ids = factors.collect_zone_ids(zones)
    training_trips = factors.with_zone_levels(
        trips.filter("passenger_count IS NOT NULL"), zones, zone_ids
    )
    label = (F.col("passenger_count") == 1).cast("double")
    return factors.fit_factors(
        training_trips, _build_factors(zone_ids), label, "binomial", zone_ids
    )


def predict_solo(model: FactorModel, trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``solo_probability``, using only the trip's service, pickup time and pickup zone."""
    probability = 1 / (1 + F.exp(-model.total(_build_factors(model.zone_ids))))
    indexed_trips = factors.with_zone_levels(trips, zones, model.zone_ids)
    return indexed_trips.select(*trips.columns, probability.alias("solo_probability"))
