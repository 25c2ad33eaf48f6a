"""The report's nine named analyses, and a job that runs a selection of them on raw CSV."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand import defaults
from cabstand.analyses import boroughs, durations, fares, passengers, timeline
from cabstand.functions import trip
from cabstand.operators.cleaning import filter_by_service
from cabstand.operators.counting import sum_where, sum_columns, trip_count
from cabstand.operators.materialize import checkpoint
from cabstand.periods import Period
from cabstand.schema import LOCATION_COLUMNS, ROUTE_KEY, SERVICES, YELLOW
from cabstand.sources.csv_files import read_zone_csv
from cabstand.sources.csv_folders import CsvFolder
from cabstand.sources.csv_trips import filter_by_pickup_period, staged_trips

logger = logging.getLogger(__name__)

ANALYSIS_NAMES = (
    "trips_by_borough",
    "high_fare_short_by_day",
    "top_boroughs",
    "daily_anomalies",
    "fare_per_mile",
    "passenger_share",
    "duration_distance",
    "top_service_boroughs",
    "busiest_month",
)

_COUNT_DIMENSIONS = LOCATION_COLUMNS | {
    "passengers": "passenger_count",
    "month": "pickup_month",
}


@dataclass(frozen=True)
class ReportPeriods:
    """Pickup date ranges for the four date-filtered analyses."""

    high_fare: Period = defaults.HIGH_FARE_PERIOD
    anomalies: Period = defaults.ANOMALY_PERIOD
    fare_per_mile: Period = defaults.FARE_PER_MILE_PERIOD
    durations: Period = defaults.DURATION_PERIOD

    def all(self) -> list[Period]:
        return list(vars(self).values())

    def in_year(self, year: int) -> "ReportPeriods":
        return ReportPeriods(
            **{name: period.in_year(year) for name, period in vars(self).items()}
        )


def count_undated(trips: DataFrame, *keys: str) -> DataFrame:
    """Count trips by service, ``keys`` and each ``kind`` in ``_COUNT_DIMENSIONS`` in one pass."""
    group_keys = ["service_color", *keys]
    dimensions = _COUNT_DIMENSIONS.values()
    kinds = (
        F.when(F.grouping(name) == 0, kind) for kind, name in _COUNT_DIMENSIONS.items()
    )
    return (
        trips.withColumn("pickup_month", trip.pickup_month_number())
        .groupingSets(
            [[*group_keys, name] for name in dimensions], *group_keys, *dimensions
        )
        .agg(F.coalesce(*kinds).alias("kind"), trip_count())
    )


@dataclass(frozen=True)
class Analyses:
    """One method per entry in ``ANALYSIS_NAMES``. Those without a date filter share one scan.

    Pass ``undated_counts`` to reuse a precomputed result of :func:`count_undated`.
    """

    trips: DataFrame
    zones: DataFrame
    periods: ReportPeriods = ReportPeriods()
    undated_counts: DataFrame | None = None

    @cached_property
    def _counts(self) -> DataFrame:
        """Trip counts by service and each of ``_COUNT_DIMENSIONS``, rolling zones up to boroughs.

        The result is small, so it is coalesced to one partition to rank and write without a shuffle.
        """
        counts = (
            count_undated(self.trips)
            if self.undated_counts is None
            else self.undated_counts
        )
        return checkpoint(
            counts.join(
                self.zones, F.coalesce(*ROUTE_KEY) == F.col("locationid"), "left"
            )
            .groupBy(
                "service_color", "kind", "borough", "passenger_count", "pickup_month"
            )
            .agg(*sum_columns("trip_count"))
        ).coalesce(1)

    def _counted(self, *kinds: str) -> DataFrame:
        return self._counts.filter(F.col("kind").isin(*kinds))

    def _borough_counts(self) -> DataFrame:
        columns = (
            "service_color",
            F.col("kind").alias("trip_end"),
            "borough",
            "trip_count",
        )
        return self._counted(*LOCATION_COLUMNS).select(*columns)

    def _yellow(self, period: Period) -> tuple[DataFrame, Period]:
        return (
            filter_by_pickup_period(filter_by_service(self.trips, YELLOW), period),
            period,
        )

    def trips_by_service(self) -> DataFrame:
        return (
            self._counted("month")
            .groupBy("service_color")
            .agg(*sum_columns("trip_count"))
        )

    def trips_by_borough(self) -> DataFrame:
        return self._borough_counts()

    def top_boroughs(self) -> DataFrame:
        return boroughs.top_boroughs(self._borough_counts())

    def top_service_boroughs(self) -> DataFrame:
        return boroughs.top_service_boroughs(self._borough_counts())

    def passenger_share(self) -> DataFrame:
        columns = "service_color", "passenger_count", "trip_count"
        return passengers.with_shares(self._counted("passengers").select(*columns))

    def busiest_month(self) -> DataFrame:
        counts = (
            sum_where(F.col("service_color") == s).alias(f"count_{s}") for s in SERVICES
        )
        return timeline.busiest_month_from_counts(
            self._counted("month").groupBy("pickup_month").agg(*counts)
        )

    def high_fare_short_by_day(self) -> DataFrame:
        daily_df = fares.high_fare_short_by_day(*self._yellow(self.periods.high_fare))
        return daily_df.drop("pickup_date")

    def daily_anomalies(self) -> DataFrame:
        return timeline.daily_anomalies(*self._yellow(self.periods.anomalies))

    def fare_per_mile(self) -> DataFrame:
        return fares.fare_per_mile(*self._yellow(self.periods.fare_per_mile))

    def duration_distance(self) -> DataFrame:
        return durations.duration_distance(*self._yellow(self.periods.durations))


@dataclass(frozen=True)
class AnalysisRun:
    """The saved ``results`` by analysis name, and the number of rejected input lines."""

    results: dict[str, DataFrame]
    lines_set_aside: int


def run_analyses(
    spark: SparkSession,
    names: Sequence[str],
    trip_folders: Sequence[str],
    zone_file: str,
    output: str,
    periods: ReportPeriods = ReportPeriods(),
    multiline: bool = True,
) -> AnalysisRun:
    """Run only the named analyses on CSV trips, and save each as Parquet in ``output/<name>``.

    The service is inferred from each file's header, so folders may contain one or both services.
    """
    if unknown := [name for name in names if name not in ANALYSIS_NAMES]:
        raise ValueError(
            f"no analysis is called {unknown}; choose from {ANALYSIS_NAMES}"
        )
    zones = read_zone_csv(spark, zone_file)
    folders = [CsvFolder.open(spark, folder) for folder in trip_folders]
    results = {}
    with staged_trips(folders, periods.all(), multiline) as staged:
        analyses = Analyses(staged.trips, zones, periods)
        for name in names:
            result = getattr(analyses, name)()
            result.write.parquet(f"{output}/{name}")
            results[name] = spark.read.schema(result.schema).parquet(f"{output}/{name}")
    logger.info(
        "saved %s in %s; %d lines set aside", names, output, staged.lines_set_aside
    )
    return AnalysisRun(results, staged.lines_set_aside)
