"""Trip duration prediction.

The model is fitted to the log of the pace, in seconds per mile. This makes the effects of rush hours
and slow zones multiplicative and limits the influence of outliers, such as a meter left running.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstand.defaults import MAX_TRIP_MILES
from cabstand.functions import trip
from cabstand.functions.numbers import log_bucket
from cabstand.models import factors
from cabstand.models.factors import Factor, FactorModel

# The baseline that the model adjusts: a fixed pace over the distance plus a boarding overhead.
_BASELINE_SECS_PER_MILE = 240
_OVERHEAD_MILES = 0.5

# Base width of the log-scale distance bands, and the number of bands per doubling.
_BAND_MILES, _BANDS_PER_DOUBLING = 0.1, 4


def _build_factors(zone_ids: list[int]) -> dict[str, Factor]:
    # Longer trips are excluded from training, so they are scored at the pace of the last band.
    capped_miles = F.least("trip_distance", F.lit(MAX_TRIP_MILES))
    n_bands = int(_BANDS_PER_DOUBLING * math.log2(1 + MAX_TRIP_MILES / _BAND_MILES)) + 1
    return {
        "service": factors.service_factor(),
        "hour": factors.hour_factor(),
        "distance": Factor(
            log_bucket(capped_miles, _BAND_MILES, _BANDS_PER_DOUBLING), n_bands
        ),
        "pickup": factors.zone_factor("pickup", zone_ids),
        "dropoff": factors.zone_factor("dropoff", zone_ids),
    }


def _baseline_duration() -> Column:
    return (F.col("trip_distance") + _OVERHEAD_MILES) * _BASELINE_SECS_PER_MILE


def fit_duration_model(trips: DataFrame, zones: DataFrame) -> FactorModel:
    """Fit the duration model on the plausible rows of ``trips``."""
    zone_ids = factors.collect_zone_ids(zones)
    training_trips = factors.with_zone_levels(
        trips.filter(trip.is_plausible()), zones, zone_ids
    )
    log_ratio = F.log(trip.duration_secs() / _baseline_duration())
    return factors.fit_factors(
        training_trips, _build_factors(zone_ids), log_ratio, "gaussian", zone_ids
    )


def predict_duration(
    model: FactorModel, trips: DataFrame, zones: DataFrame
) -> DataFrame:
    """Add ``predicted_secs``, using only the trip's service, pickup time, distance and zones."""
    predicted_secs = _baseline_duration() * F.exp(
        model.total(_build_factors(model.zone_ids))
    )
    indexed_trips = factors.with_zone_levels(trips, zones, model.zone_ids)
    return indexed_trips.select(*trips.columns, predicted_secs.alias("predicted_secs"))
