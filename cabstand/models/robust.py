"""Per-service statistics that are robust to outliers.

Both estimators aggregate the trips into a histogram in one pass, then iterate over the histogram.
"""

import math
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cabstand.defaults import MAX_TRIP_MILES
from cabstand.functions import statistics, trip
from cabstand.models.huber import fit_huber
from cabstand.operators.counting import count_by, sum_columns
from cabstand.operators.frames import create_local_df, lookup_array
from cabstand.operators.materialize import checkpoint
from cabstand.schema import SERVICES

_LINE_COLUMNS = {
    "service_color": "string",
    "trip_count": "bigint",
    "base_secs": "double",
    "secs_per_mile": "double",
}
_CLIPPED_COLUMNS = {
    "service_color": "string",
    "trip_count": "bigint",
    "raw_mean_fpm": "double",
    "kept_trips": "bigint",
    "clipped_mean_fpm": "double",
    "clipped_stddev": "double",
    "rounds": "int",
}


def robust_duration_line(
    trips: DataFrame, distance_limit: float = MAX_TRIP_MILES, threshold: float = 300
) -> DataFrame:
    """Regress seconds on miles per service. Coefficients are null with fewer than two distinct distances.

    The Huber loss is quadratic up to ``threshold`` seconds and linear beyond, which limits the
    influence of meters left running and clock errors.
    """
    points = checkpoint(
        count_by(
            trips.filter(F.col("trip_distance") < distance_limit),
            "service_color",
            "trip_distance",
            trip.duration_secs(),
        )
    )
    has_variance = statistics.has_variance(F.col("trip_distance")).alias("has_line")
    service_stats = (
        points.groupBy("service_color")
        .agg(*sum_columns("trip_count"), has_variance)
        .collect()
    )
    services_to_fit = [row.service_color for row in service_stats if row.has_line]
    coefficients = fit_huber(
        points,
        "service_color",
        services_to_fit,
        ["trip_distance"],
        "trip_duration_secs",
        threshold,
    )
    rows = [
        (service, count, *coefficients.get(service, (None, None)))
        for service, count, _ in service_stats
    ]
    return create_local_df(trips.sparkSession, rows, _LINE_COLUMNS)


class _SummaryStats(NamedTuple):
    trips: int
    mean: float
    stddev: float


@dataclass
class _ClippingState:
    """One service's current sigma-clipping bounds and its summary statistics for each round."""

    sigmas: float
    lower: float = -math.inf
    upper: float = math.inf
    centre: float = 0.0
    unit: float = 1.0
    history: list[_SummaryStats] = field(default_factory=list)

    def advance(self, moments: Row) -> bool:
        """Update from moments about ``centre``, scaled by ``unit``. Return whether another pass is needed."""
        if moments.least == moments.greatest:
            self.history.append(_SummaryStats(moments.trip_count, moments.least, 0.0))
            return False
        unit = statistics.HUGE_UNIT if moments.greatest > statistics.HUGE else 1.0
        if unit != self.unit:
            self.centre, self.unit = 0.0, unit
            return True
        mean = self.centre + moments.offset * unit
        offset_squared = moments.offset * moments.offset
        variance = max(moments.square - offset_squared, 0.0)
        # A centre far from the mean makes the variance unreliable due to catastrophic cancellation.
        needs_recentring = offset_squared > 1000 * variance and mean != self.centre
        self.centre = mean
        if needs_recentring:
            return True
        self.history.append(
            _SummaryStats(moments.trip_count, mean, math.sqrt(variance) * unit)
        )
        # The tolerance stops round-off error from dropping a ratio that lies exactly on a bound.
        max_deviation = self.sigmas * self.history[-1].stddev * (1 + 1e-12)
        self.lower, self.upper = max(self.lower, mean - max_deviation), min(
            self.upper, mean + max_deviation
        )
        return moments.least < self.lower or moments.greatest > self.upper


def fare_per_mile_clipped_mean(trips: DataFrame, sigmas: float = 3) -> DataFrame:
    """Return each service's mean fare per mile before and after sigma clipping.

    Ratios more than ``sigmas`` standard deviations from the mean are removed iteratively until
    no outliers remain. ``rounds`` counts the iterations that removed at least one trip.
    """
    if sigmas < 1:
        raise ValueError(
            f"clipping at {sigmas} standard deviations could remove every trip"
        )
    valid_trips = trips.filter(F.col("trip_distance") > 0)
    histogram = checkpoint(count_by(valid_trips, "service_color", trip.fare_per_mile()))
    ratio = F.col("fare_per_mile")
    count = F.col("trip_count")
    interval = F.col("interval")
    in_bounds = ratio.between(interval[0], interval[1])
    offset = (ratio - interval[2]) / interval[3]
    moments = [
        *sum_columns("trip_count"),
        (F.sum(count * offset) / F.sum(count)).alias("offset"),
        (F.sum(count * offset * offset) / F.sum(count)).alias("square"),
        F.min(ratio).alias("least"),
        F.max(ratio).alias("greatest"),
    ]

    states = {service: _ClippingState(sigmas) for service in SERVICES}
    unconverged = states
    while unconverged:
        intervals = {
            service: [state.lower, state.upper, state.centre, state.unit]
            for service, state in unconverged.items()
        }
        with_intervals = histogram.withColumn(
            "interval", lookup_array("service_color", intervals)
        )
        service_moments = (
            with_intervals.filter(in_bounds)
            .groupBy("service_color")
            .agg(*moments)
            .collect()
        )
        unconverged = {
            row.service_color: states[row.service_color]
            for row in service_moments
            if states[row.service_color].advance(row)
        }
    rows = [
        (service, history[0].trips, history[0].mean, *history[-1], len(history) - 1)
        for service, state in states.items()
        if (history := state.history)
    ]
    return create_local_df(trips.sparkSession, rows, _CLIPPED_COLUMNS)
