"""Build the trip report: read two CSV folders and the zone lookup, and publish 16 CSV datasets.

Parsing CSV is by far the most expensive step, so it happens once. The columns the analyses need
are staged as Parquet for the duration of the run. All counts without a date filter share one scan,
and each date-filtered analysis reads only its own month. Runs with overlapping input files can
share the parsing and aggregation; see :func:`read_inputs`.
"""

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstand.analyses.quality import shapes_from_counts
from cabstand.jobs.named_analyses import Analyses, ReportPeriods, count_undated
from cabstand.jobs.runs import ReportRun
from cabstand.operators.cleaning import clean, normalize_trips, filter_by_service
from cabstand.operators.materialize import checkpoint
from cabstand.operators.zones import enrich_with_zones
from cabstand.schema import GREEN, SERVICES, YELLOW
from cabstand.session import meanwhile, run_concurrently
from cabstand.sources.csv_files import read_zone_csv
from cabstand.sources.csv_folders import CsvFolder, open_folder_parts
from cabstand.sources.csv_trips import FOLDER_NO, staged_trips
from cabstand.sources.object_store import ObjectStore

logger = logging.getLogger(__name__)

_TRIP_END_PREFIXES = {"pickup": "pu", "dropoff": "do"}


@dataclass(frozen=True)
class ReportInputs:
    """A run's analyses, each service's enriched trip schema, and the rejected line count."""

    analyses: Analyses
    located: dict[str, DataFrame]
    lines_set_aside: int


@dataclass(frozen=True)
class ReportSettings:
    """Input and output settings for the report. ``stamp`` defaults to the run's start time.

    If ``multiline`` is false, records with a line break in a quoted field are rejected as malformed.
    If ``already_read`` has an entry for these exact settings, the run reuses those inputs.
    """

    yellow_folder: str
    green_folder: str
    zone_file: str
    output_root: str
    stamp: str | None = None
    multiline: bool = True
    periods: ReportPeriods = ReportPeriods()
    already_read: Mapping["ReportSettings", ReportInputs] = field(
        default_factory=dict, compare=False, repr=False
    )


@dataclass(frozen=True)
class Report:
    """A published run, each service's enriched trip schema and size, and the rejected line count."""

    run: ReportRun
    shapes: DataFrame
    lines_set_aside: int


def build_datasets(analyses: Analyses) -> dict[str, DataFrame]:
    """Return each dataset's DataFrame keyed by path, with the slowest to write first."""
    with meanwhile(
        analyses.trips.sparkSession, analyses.trips_by_borough
    ) as counts_future:
        datasets = {
            "task3/yellow": analyses.high_fare_short_by_day(),
            "task5/yellow": analyses.daily_anomalies(),
            "task6/yellow": analyses.fare_per_mile(),
            "task8/yellow": analyses.duration_distance(),
        }
    by_borough = {"task2": counts_future.result(), "task4": analyses.top_boroughs()}
    datasets["task9/union"] = analyses.top_service_boroughs().drop("position")
    datasets["task10/join"] = analyses.busiest_month().drop("month_name")
    shares = analyses.passenger_share()
    for service in SERVICES:
        datasets[f"task7/{service}"] = filter_by_service(shares, service).drop(
            "service_color"
        )
        for task, counts in by_borough.items():
            for trip_end, prefix in _TRIP_END_PREFIXES.items():
                filtered = filter_by_service(counts, service).filter(
                    F.col("trip_end") == trip_end
                )
                datasets[f"{task}/{prefix}_{service}"] = filtered.select(
                    "borough", "trip_count"
                )
    return datasets


def _open_service_folders(
    spark: SparkSession, folders: Sequence[str], service: str
) -> dict[str, list[CsvFolder]]:
    folder_parts = open_folder_parts(spark, folders)
    for folder, parts in folder_parts.items():
        layouts = (layout for part in parts for layout in part.layouts)
        found = sorted({layout.service_color for layout in layouts} - {None})
        if found != [service]:
            raise ValueError(
                f"{folder} should hold {service} trips but holds {found or 'none'}"
            )
    return folder_parts


def _build_empty_enriched_tables(
    folders: dict[str, list[CsvFolder]], zones: DataFrame
) -> dict[str, DataFrame]:
    """Return an empty DataFrame with the full enriched trip schema for each folder."""
    return {
        folder: enrich_with_zones(
            clean(normalize_trips(first.without_rows(*others))), zones
        )
        for folder, (first, *others) in folders.items()
    }


@contextmanager
def read_inputs(
    spark: SparkSession, runs: Sequence[ReportSettings]
) -> Iterator[dict[ReportSettings, ReportInputs]]:
    """Yield the inputs for each of ``runs``, for use as ``already_read`` within the context.

    Trip folders may be Hadoop globs. A path matched by several runs is parsed and counted once.
    """
    if len({(run.zone_file, run.multiline) for run in runs}) != 1:
        raise ValueError(
            "runs that are read together need the same zone_file and multiline"
        )
    zones, yellow_parts, green_parts = run_concurrently(
        spark,
        [
            partial(read_zone_csv, spark, runs[0].zone_file),
            partial(
                _open_service_folders,
                spark,
                [run.yellow_folder for run in runs],
                YELLOW,
            ),
            partial(
                _open_service_folders, spark, [run.green_folder for run in runs], GREEN
            ),
        ],
    )
    folder_parts = yellow_parts | green_parts
    parts = list(dict.fromkeys(chain(*folder_parts.values())))
    periods = list(
        dict.fromkeys(period for run in runs for period in run.periods.all())
    )
    with (
        meanwhile(
            spark, partial(_build_empty_enriched_tables, folder_parts, zones)
        ) as enriched_future,
        staged_trips(parts, periods, runs[0].multiline) as staged,
    ):
        counts, inputs = count_undated(staged.trips, FOLDER_NO), {}
        if len(runs) > 1:
            counts = checkpoint(counts)
        for run in runs:
            folders = {YELLOW: run.yellow_folder, GREEN: run.green_folder}
            part_ids = [
                parts.index(part)
                for folder in folders.values()
                for part in folder_parts[folder]
            ]
            in_run = F.col(FOLDER_NO).isin(part_ids)
            inputs[run] = ReportInputs(
                Analyses(
                    staged.trips.filter(in_run),
                    zones,
                    run.periods,
                    counts.filter(in_run),
                ),
                {
                    service: enriched_future.result()[folder]
                    for service, folder in folders.items()
                },
                sum(staged.set_aside_by_folder[part_id] for part_id in part_ids),
            )
        yield inputs


def publish_report(run: ReportRun, settings: ReportSettings) -> Report:
    """Read the inputs, run every analysis and publish the results as ``run``."""
    run.require_unused()
    cached = settings.already_read
    inputs_ctx = (
        nullcontext(cached)
        if settings in cached
        else read_inputs(run.spark, [settings])
    )
    with inputs_ctx as inputs_by_settings:
        inputs = inputs_by_settings[settings]
        run.publish(build_datasets(inputs.analyses))
    logger.info("published %s; %d lines set aside", run.folder, inputs.lines_set_aside)
    shapes = shapes_from_counts(inputs.located, inputs.analyses.trips_by_service())
    return Report(run, shapes, inputs.lines_set_aside)


def run_report(spark: SparkSession, settings: ReportSettings) -> Report:
    """Publish a new run. Rerunning after an interruption leaves the partial run untouched."""
    if settings.stamp:
        return publish_report(
            ReportRun(spark, settings.output_root, settings.stamp), settings
        )
    return publish_report(ReportRun.starting_now(spark, settings.output_root), settings)


def run_report_in_store(
    spark: SparkSession, store: ObjectStore, settings: ReportSettings
) -> Report:
    """Call :func:`run_report`, treating paths in ``settings`` as keys in the store's buckets."""
    store.configure(spark)
    resolved_settings = replace(
        settings,
        yellow_folder=store.input_path(settings.yellow_folder),
        green_folder=store.input_path(settings.green_folder),
        zone_file=store.input_path(settings.zone_file),
        output_root=store.output_path(settings.output_root),
    )
    return run_report(spark, resolved_settings)
