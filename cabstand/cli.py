"""Clean, report on, load and follow cab trips with Apache Spark."""

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from cabstand.defaults import REPORT_YEAR
from cabstand.jobs import (
    daily_counts,
    figures,
    ingest,
    monthly_load,
    named_analyses,
    reissues,
    report,
    run_checks,
    runs,
)
from cabstand.operators.cleaning import normalize_trips
from cabstand.plans.catalog import all_plans
from cabstand.schema import GREEN, YELLOW
from cabstand.session import build_session
from cabstand.sources import csv_files, tables
from cabstand.sources.object_store import ObjectStore
from cabstand.sources.stored_table import StoredTable
from cabstand.streaming import counts, spells, trips
from cabstand.streaming.job import StreamJob

_MAX_DISPLAY_ROWS = 100

_STREAMS = {
    "daily-anomalies": counts.start_daily_anomalies,
    "distinct-trips": trips.start_distinct_trips,
    "busy-spells": spells.start_busy_spells,
}
_STREAMS_WITH_ZONES = {
    "enriched-trips": trips.start_enriched_trips,
    "fare-alerts": trips.start_fare_alerts,
    "borough-counts": counts.start_borough_counts,
    "sliding-demand": counts.start_sliding_demand,
}


def _cmd_report(spark: SparkSession, given: Namespace) -> None:
    """Publish the report's 16 CSV datasets as a new run."""
    periods = report.ReportPeriods().in_year(given.year)
    settings = report.ReportSettings(
        given.yellow,
        given.green,
        given.zones,
        given.output,
        given.stamp,
        given.multiline,
        periods,
    )
    if given.object_store:
        result = report.run_report_in_store(
            spark, ObjectStore.from_environment(), settings
        )
    else:
        result = report.run_report(spark, settings)
    result.shapes.orderBy("service_color", "position").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    print(f"published {result.run.folder}; {result.lines_set_aside} lines set aside")


def _cmd_analyse(spark: SparkSession, given: Namespace) -> None:
    """Run just one of the report's analyses on CSV folders."""
    periods = report.ReportPeriods().in_year(given.year)
    analysis_run = named_analyses.run_analyses(
        spark,
        [given.name],
        given.csv,
        given.zones,
        given.output,
        periods,
        given.multiline,
    )
    analysis_run.results[given.name].show(_MAX_DISPLAY_ROWS, truncate=False)
    print(
        f"saved {given.output}/{given.name}; {analysis_run.lines_set_aside} lines set aside"
    )


def _resolve_path(spark: SparkSession, given: Namespace, path: str) -> str:
    """``path`` itself or, with ``--object-store``, that key of the output bucket."""
    if not given.object_store:
        return path
    store = ObjectStore.from_environment()
    store.configure(spark)
    return store.output_path(path)


def _get_report_run(
    spark: SparkSession, given: Namespace, stamp: str
) -> runs.ReportRun:
    return runs.ReportRun(spark, _resolve_path(spark, given, given.root), stamp)


def _cmd_runs(spark: SparkSession, given: Namespace) -> None:
    """List the report's runs and how far each one got."""
    for run in runs.list_runs(spark, _resolve_path(spark, given, given.root)):
        print(f"{run.stamp}: {len(run.finished_datasets())} datasets finished")


def _cmd_figures(spark: SparkSession, given: Namespace) -> None:
    """Save the points behind a run's figures."""
    run = _get_report_run(spark, given, given.stamp)
    output = _resolve_path(spark, given, given.output)
    points = figures.write_figure_points(run, output)
    figures.describe_series(points).orderBy("series").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _cmd_check(spark: SparkSession, given: Namespace) -> None:
    """Show a run's extreme fares and missing passenger counts, and save half of its fares."""
    run = _get_report_run(spark, given, given.stamp)
    output = _resolve_path(spark, given, given.output)
    findings = run_checks.check_run(run, output)
    findings.orderBy("finding", "fare_per_mile", ascending=False).show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _cmd_compare(spark: SparkSession, given: Namespace) -> None:
    """Show the summary rows that differ between two runs."""
    old_run, new_run = (
        _get_report_run(spark, given, stamp) for stamp in (given.old, given.new)
    )
    run_checks.compare_runs(old_run, new_run).orderBy("dataset", "label").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )


def _cmd_ingest(spark: SparkSession, given: Namespace) -> None:
    """Sort raw CSV files into typed trips and quarantined lines."""
    with csv_files.numbered_lines(spark, given.csv) as lines:
        result = ingest.ingest_csv_lines(lines, given.output)
    result.quarantine.groupBy("reason").count().show(truncate=False)


def _cmd_load(spark: SparkSession, given: Namespace) -> None:
    """Load new deliveries into the table of enriched trips."""
    trips_df = tables.read_rows(spark, given.data)
    zones = tables.read_zones(spark, given.data)
    months = monthly_load.load_deliveries(
        StoredTable(spark, given.table), trips_df, zones
    )
    print(f"loaded deliveries of {len(months)} months")


def _cmd_merge_counts(spark: SparkSession, given: Namespace) -> None:
    """Merge one delivery into the table of daily pickups per zone."""
    table = StoredTable(spark, given.table)
    trips_df = tables.read_trips(spark, given.data)
    merged = daily_counts.merge_delivery(table, trips_df, given.delivery)
    print(f"{given.delivery}: {'merged' if merged else 'already merged'}")


def _cmd_reissue(spark: SparkSession, given: Namespace) -> None:
    """Store trip files, replacing those of which a newer revision has come."""
    table = StoredTable(spark, given.table)
    trips_df = normalize_trips(spark.read.parquet(given.trips))
    if "revision" in trips_df.columns:
        reissues.apply_revisions(table, trips_df)
    else:
        reissues.store_originals(table, trips_df)


def _cmd_compact(spark: SparkSession, given: Namespace) -> None:
    """Rewrite a table of reissued trips without replaced rows, and list the folders left unused."""
    table = StoredTable(spark, given.table)
    reissues.compact_trips(table)
    print(*table.unused_folders(), sep="\n")


def _cmd_stream(spark: SparkSession, given: Namespace) -> None:
    """Run a streaming job over the folders in which trip files arrive."""
    input_dirs = {YELLOW: given.yellow, GREEN: given.green}
    job = StreamJob(
        spark, input_dirs, given.output, given.interval, given.files_per_batch
    )
    if given.name in _STREAMS:
        query = _STREAMS[given.name](job)
    elif given.zones:
        query = _STREAMS_WITH_ZONES[given.name](
            job, csv_files.read_zone_csv(spark, given.zones)
        )
    else:
        raise SystemExit(f"the stream {given.name} needs --zones")
    query.awaitTermination()


def _cmd_query(spark: SparkSession, given: Namespace) -> None:
    """Run a ready-made query on a data folder."""
    plan = all_plans()[given.name]
    if given.output and "output" in inspect.signature(plan).parameters:
        plan(spark, given.data, output=given.output)
    elif given.output:
        plan(spark, given.data).write.parquet(given.output)
    else:
        plan(spark, given.data).show(_MAX_DISPLAY_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabstand", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, **required_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler, object_store=False)
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    data_help = "folder with yellow_trips, green_trips and zone_lookup, each as .parquet or .csv"
    root_help = "folder that holds the runs"
    table_help = "folder of the stored table"
    output_help = "a new folder"
    service_options = {
        YELLOW: "folder of yellow trip files",
        GREEN: "folder of green trip files",
    }

    report_parser = add_command(
        "report",
        _cmd_report,
        **service_options,
        zones="zone lookup CSV file",
        output=root_help,
    )
    report_parser.add_argument(
        "--stamp", help="names the run; the default is the current time"
    )
    analyse_parser = add_command(
        "analyse", _cmd_analyse, zones="zone lookup CSV file", output="results folder"
    )
    analyse_parser.add_argument("name", choices=named_analyses.ANALYSIS_NAMES)
    analyse_parser.add_argument(
        "--csv", action="append", required=True, help="trip folder; may repeat"
    )
    for command_parser in (report_parser, analyse_parser):
        command_parser.add_argument(
            "--year",
            type=int,
            default=REPORT_YEAR.first.year,
            help="year of the dated analyses",
        )
        command_parser.add_argument(
            "--multiline",
            action=argparse.BooleanOptionalAction,
            default=True,
            help="whether quoted fields may hold line breaks",
        )
    for run_parser in (
        report_parser,
        add_command("runs", _cmd_runs, root=root_help),
        add_command(
            "figures",
            _cmd_figures,
            root=root_help,
            stamp="the run's stamp",
            output=output_help,
        ),
        add_command(
            "check",
            _cmd_check,
            root=root_help,
            stamp="the run's stamp",
            output=output_help,
        ),
        add_command(
            "compare",
            _cmd_compare,
            root=root_help,
            old="one run's stamp",
            new="the other's stamp",
        ),
    ):
        run_parser.add_argument(
            "--object-store",
            action="store_true",
            help="take paths as keys in the buckets",
        )
    add_command(
        "ingest", _cmd_ingest, csv="folder of raw CSV files", output=output_help
    )
    add_command("load", _cmd_load, data=data_help, table=table_help)
    add_command(
        "merge-counts",
        _cmd_merge_counts,
        data=data_help,
        table=table_help,
        delivery="the delivery's name",
    )
    add_command(
        "reissue",
        _cmd_reissue,
        trips="Parquet trips, with or without a revision",
        table=table_help,
    )
    add_command("compact", _cmd_compact, table=table_help)

    stream_parser = add_command(
        "stream",
        _cmd_stream,
        **service_options,
        output="folder for table and checkpoint",
    )
    stream_parser.add_argument("name", choices=[*_STREAMS, *_STREAMS_WITH_ZONES])
    stream_parser.add_argument("--zones", help="zone lookup CSV file")
    stream_parser.add_argument(
        "--interval", help='keep running, with a batch every "1 minute", say'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most files per service and batch"
    )

    plans = all_plans()
    query_parser = add_command("query", _cmd_query, data=data_help)
    query_parser.add_argument(
        "name", choices=plans, metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result; the default is to show it"
    )
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {plan.__doc__}" for name, plan in plans.items()
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = (
        ObjectStore.from_environment().startup_settings() if args.object_store else {}
    )
    args.run(spark or build_session(settings), args)
