"""Unsupervised anomaly scoring based on histograms of all trips.

Each aspect of a trip is scored within a context, such as fare given distance band or hour given
pickup zone. Its surprisal is the log ratio of the mode's frequency to the observed value's, as in
the histogram-based outlier score (Goldstein and Dengel, 2012). Frequency alone cannot distinguish
rare values from extreme ones, so numeric aspects also add their distance in bands from the mode.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.functions import trip
from cabstand.functions.numbers import log_bucket
from cabstand.operators.counting import order_by_count_desc, trip_count
from cabstand.operators.frames import join_null_safe
from cabstand.operators.materialize import broadcast_if_small, checkpoint
from cabstand.operators.zones import enrich_with_zones

# Maps each aspect to its context columns, followed by the column being scored.
ASPECTS = {
    "fare": ("distance_band", "fare_band"),
    "duration": ("distance_band", "duration_band"),
    "distance": ("pickup_borough", "dropoff_borough", "distance_band"),
    "time": ("pulocationid", "pickup_hour"),
    "route": ("pulocationid", "dolocationid"),
}
_CELL_COLUMNS = tuple(
    dict.fromkeys(name for columns in ASPECTS.values() for name in columns)
)


def _with_cell_columns(trips: DataFrame, zones: DataFrame) -> DataFrame:
    return enrich_with_zones(trips, zones).withColumns(
        {
            "distance_band": log_bucket(
                F.col("trip_distance"), unit=0.25, per_doubling=2
            ),
            "duration_band": log_bucket(trip.duration_secs(), unit=60, per_doubling=2),
            "fare_band": log_bucket(F.col("fare_amount"), unit=1, per_doubling=3),
            "pickup_hour": trip.pickup_hour(),
        }
    )


def _grouping_id(columns: tuple[str, ...]) -> int:
    return int("".join("0" if name in columns else "1" for name in _CELL_COLUMNS), 2)


def _compute_surprisal(counts: DataFrame, aspect: str) -> DataFrame:
    columns = ASPECTS[aspect]
    value = F.col(columns[-1])
    context_window = Window.partitionBy(*columns[:-1])
    frequency_window = context_window.orderBy(*order_by_count_desc(columns[-1]))
    surprisal = F.log(
        F.first("trip_count").over(frequency_window) / F.col("trip_count")
    )
    if columns[-1].endswith("_band"):
        surprisal += F.abs(value - F.first(value).over(frequency_window))
    aspect_counts = counts.filter(F.col("grouping") == _grouping_id(columns))
    return aspect_counts.select(*columns, surprisal.alias(f"{aspect}_surprise"))


def score_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add an ``<aspect>_surprise`` column per aspect, ``anomaly_score`` and ``main_reason``.

    The score is the L2 norm of the surprisals, so one extreme aspect outweighs several moderately
    rare ones. The first pass builds all histograms and the second scores the trips.
    """
    scored = _with_cell_columns(trips, zones)
    counts = checkpoint(
        scored.groupingSets(list(ASPECTS.values()), *_CELL_COLUMNS).agg(
            F.grouping_id().alias("grouping"), trip_count()
        )
    )
    for aspect, columns in ASPECTS.items():
        scored = join_null_safe(
            scored, broadcast_if_small(_compute_surprisal(counts, aspect)), columns
        )

    surprisals = {aspect: F.col(f"{aspect}_surprise") for aspect in ASPECTS}
    max_surprisal = F.greatest(*surprisals.values())
    reasons = (
        F.when(surprisal == max_surprisal, aspect)
        for aspect, surprisal in surprisals.items()
    )
    return scored.select(
        *trips.columns,
        *surprisals.values(),
        F.sqrt(sum(surprisal * surprisal for surprisal in surprisals.values())).alias(
            "anomaly_score"
        ),
        F.when(max_surprisal > 0, F.coalesce(*reasons)).alias("main_reason"),
    )
