"""Generalised linear models over categorical factors, such as the hour or the pickup zone.

Trips with identical factor levels are aggregated into one weighted cell, which bounds the size of
the training set regardless of trip count. Predictions are array lookups in a column expression.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.ml import Pipeline
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.functions import trip
from cabstand.operators.counting import trip_count
from cabstand.operators.frames import create_local_df
from cabstand.operators.materialize import checkpoint
from cabstand.operators.zones import filter_known_zones
from cabstand.schema import LOCATION_COLUMNS, YELLOW
from cabstand.sources import filesystem

# L2 regularisation strength, expressed as a number of additional trips with zero effect.
_PRIOR_TRIPS = 5

# Feature limit of Spark's exact solver. Larger models are rejected; levels are never merged to fit.
_MAX_LEVELS = 4096


@dataclass(frozen=True)
class Factor:
    """A categorical trip feature with ``levels`` possible values and zero-based index ``level``."""

    level: Column
    levels: int


def service_factor() -> Factor:
    return Factor((F.col("service_color") == YELLOW).cast("int"), 2)


def hour_factor() -> Factor:
    """Return the pickup hour factor, with separate levels for weekdays and weekends."""
    return Factor(trip.is_weekend().cast("int") * 24 + trip.pickup_hour(), 48)


def collect_zone_ids(zones: DataFrame) -> list[int]:
    """Collect the sorted ids from the zone lookup table. Each id gets its own level."""
    ids = sorted(
        row.locationid for row in zones.select("locationid").take(_MAX_LEVELS + 1)
    )
    if len(ids) > _MAX_LEVELS:
        raise ValueError(
            f"a model takes at most {_MAX_LEVELS} levels, and the zones are more"
        )
    return ids


def with_zone_levels(
    trips: DataFrame, zones: DataFrame, zone_ids: Sequence[int]
) -> DataFrame:
    """Add ``pickup_level`` and ``dropoff_level``: a known zone's one-based index in ``zone_ids``."""
    rows = [(zone_id, level) for level, zone_id in enumerate(zone_ids, 1)]
    levels = create_local_df(
        trips.sparkSession, rows, {"zone": "bigint", "level": "int"}
    )
    levels = filter_known_zones(levels, zones, "zone")
    for endpoint, join_key in LOCATION_COLUMNS.items():
        trips = trips.join(
            F.broadcast(levels.toDF(join_key, f"{endpoint}_level")), join_key, "left"
        )
    return trips


def zone_factor(endpoint: str, zone_ids: Sequence[int]) -> Factor:
    """Return an endpoint's zone factor. Requires :func:`with_zone_levels`; null and unknown ids get level 0."""
    return Factor(F.coalesce(f"{endpoint}_level", F.lit(0)), len(zone_ids) + 1)


@dataclass(frozen=True)
class FactorModel:
    """A fitted intercept, a coefficient per factor level, and the zone ids that define the zone levels.

    Levels not seen in training have no effect.
    """

    intercept: float
    effects: dict[str, list[float]]
    zone_ids: list[int]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a JSON file. Fails if ``path`` exists."""
        filesystem.create_file(spark, path, json.dumps(asdict(self)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FactorModel":
        return cls(**json.loads(filesystem.read_file(spark, path)))

    def total(self, factors: Mapping[str, Factor]) -> Column:
        """Return the linear predictor: the intercept plus the effects of a trip's factor levels."""
        total = F.lit(self.intercept)
        for name, effects in self.effects.items():
            total += F.lit(np.array(effects))[factors[name].level]
        return total


def _pad_factor_levels(cells: DataFrame, factors: Mapping[str, Factor]) -> DataFrame:
    """Declare all levels in metadata and add a near-zero-weight cell for each, as the exact solver requires."""
    levels = [(F.col("id") % factor.levels).cast("int") for factor in factors.values()]
    padding = cells.sparkSession.range(
        0, max(factor.levels for factor in factors.values()), 1, 1
    )
    cells = cells.union(padding.select(*levels, F.lit(1e-6), F.lit(0.5)))
    for name, factor in factors.items():
        ml_attr = {"type": "nominal", "num_vals": factor.levels}
        cells = cells.withMetadata(name, {"ml_attr": ml_attr})
    return cells


def fit_factors(
    trips: DataFrame,
    factors: Mapping[str, Factor],
    label: Column,
    family: str,
    zone_ids: list[int],
) -> FactorModel:
    """Fit a ``"gaussian"`` or ``"binomial"`` GLM of ``label``. Empty input gives a linear predictor of 0."""
    if (n_levels := sum(factor.levels for factor in factors.values())) > _MAX_LEVELS:
        raise ValueError(f"a model takes at most {_MAX_LEVELS} levels, not {n_levels}")
    levels = [factor.level.alias(name) for name, factor in factors.items()]
    cells = checkpoint(
        trips.groupBy(*levels).agg(trip_count(), F.avg(label).alias("label"))
    )
    total_trips = cells.agg(F.sum("trip_count")).first()[0]
    if not total_trips:
        return FactorModel(0.0, {}, zone_ids)

    vector_columns = [f"{name}_vector" for name in factors]
    stages = [
        OneHotEncoder(
            inputCols=list(factors), outputCols=vector_columns, dropLast=False
        ),
        VectorAssembler(inputCols=vector_columns, outputCol="features"),
        GeneralizedLinearRegression(
            family=family,
            weightCol="trip_count",
            regParam=_PRIOR_TRIPS / total_trips,
            tol=1e-3,
        ),
    ]
    glm = Pipeline(stages=stages).fit(_pad_factor_levels(cells, factors)).stages[-1]
    coefficients = glm.coefficients.toArray().tolist()
    effects = {}
    for name, factor in factors.items():
        effects[name], coefficients = (
            coefficients[: factor.levels],
            coefficients[factor.levels :],
        )
    return FactorModel(glm.intercept, effects, zone_ids)
