"""End-to-end tests for the CSV report job and the consumers of its published runs."""

import csv
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from cabstand.jobs import figures
from cabstand.jobs.datasets import DATASETS
from cabstand.jobs.named_analyses import Analyses, ReportPeriods
from cabstand.jobs.report import ReportSettings, build_datasets, run_report
from cabstand.jobs.runs import ReportRun, list_runs, build_manifest, read_summaries
from cabstand.operators.cleaning import filter_by_service
from cabstand.plans import demand, fares, preparation, travel
from cabstand.schema import SERVICES
from cabstand.session import overriding
from tests.building import make_clean_df, trip
from tests.comparing import assert_rows, rows

HEADERS = {
    "task2/pu_green": "Pickup_Borough,count",
    "task2/do_yellow": "Dropoff_Borough,count",
    "task3/yellow": "pickup_day,count",
    "task4/pu_yellow": "Pickup_Borough,count",
    "task4/do_green": "Dropoff_Borough,count",
    "task5/yellow": "pickup_date,count,pickup_day,mean_trips,anom_upper,anom_lower,anomaly",
    "task6/yellow": "fare_per_mile,mean_fpm,fare_amount,trip_distance",
    "task7/green": "passenger_count,count,percent_pass_count",
    "task8/yellow": "trip_distance,trip_duration_hours",
    "task9/union": "Pickup_Borough,count,service_color",
    "task10/join": "pickup_month_yellow,count_yellow,pickup_month_green,count_green,total_trips",
}


@pytest.fixture(scope="module")
def settings(awkward_csv, tmp_path_factory) -> ReportSettings:
    input_paths = (f"{awkward_csv}/{name}" for name in ("yellow", "green", "zones.csv"))
    return ReportSettings(*input_paths, str(tmp_path_factory.mktemp("published")))


@pytest.fixture(scope="module")
def report(spark, settings):
    """Run the report with each file split across tasks, including files with multiline notes."""
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "30000"}):
        return run_report(spark, settings)


@pytest.fixture(scope="module")
def expected(spark, awkward_tables) -> dict[str, list[tuple]]:
    """Return each dataset's expected rows in order, using plans that are validated against SQL."""
    plan_args = spark, awkward_tables
    dfs = {
        "task3/yellow": fares.high_fare_short_by_day(*plan_args),
        "task5/yellow": demand.daily_anomalies(*plan_args),
        "task6/yellow": fares.fare_per_mile(*plan_args),
        "task8/yellow": travel.duration_distance(*plan_args),
        "task9/union": demand.top_service_boroughs(*plan_args).drop("position"),
        "task10/join": demand.busiest_month(*plan_args).drop("month_name"),
    }
    for service in SERVICES:
        shares_df = filter_by_service(demand.passenger_share(*plan_args), service)
        dfs[f"task7/{service}"] = shares_df.drop("service_color")
    datasets = {name: rows(df) for name, df in dfs.items()}
    for task, plan in (
        ("task2", demand.trips_by_borough),
        ("task4", demand.top_boroughs),
    ):
        for service, trip_end, borough, count in rows(plan(*plan_args)):
            name = f"{task}/{'pu' if trip_end == 'pickup' else 'do'}_{service}"
            datasets.setdefault(name, []).append((borough, count))
    return datasets


def read_files_recursively(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_run_folder_name_contains_start_timestamp(report):
    started_at = datetime.strptime(
        Path(report.run.folder).name, "cw_out_%d-%m-%Y_%H-%M-%S"
    )
    assert 0 <= (datetime.now() - started_at).total_seconds() < 3600


@pytest.mark.parametrize("dataset", DATASETS)
def test_published_dataset_matches_expected_rows(report, expected, dataset):
    actual = rows(report.run.read(dataset))
    assert actual
    if DATASETS[dataset].is_summary:
        assert actual == expected[dataset]
        assert len(list(Path(report.run.folder, dataset).glob("*.csv"))) == 1
    else:
        assert_rows(actual, expected[dataset])


@pytest.mark.parametrize("dataset", HEADERS)
def test_published_files_are_valid_csv_with_expected_headers(report, dataset):
    for part_path in Path(report.run.folder, dataset).glob("*.csv"):
        with part_path.open(newline="", encoding="utf-8") as csv_file:
            header, *data_rows = csv.reader(csv_file, strict=True)
        assert ",".join(header) == HEADERS[dataset]
        assert all(len(row) == len(header) for row in data_rows)


def test_shapes_remain_available_after_staging_cleanup(spark, report, awkward_tables):
    assert_rows(
        report.shapes, rows(preparation.enriched_trips_shape(spark, awkward_tables))
    )


def test_read_summaries_includes_row_positions(report, expected):
    expected_rows = [
        (
            name,
            position,
            None if row[0] is None else str(row[0]),
            row[4 if name == "task10/join" else 1],
        )
        for name, layout in DATASETS.items()
        if layout.is_summary
        for position, row in enumerate(expected[name])
    ]
    assert_rows(read_summaries(report.run), expected_rows)


def test_publish_does_not_overwrite_existing_dataset(report):
    files_before = read_files_recursively(report.run.folder)
    with pytest.raises(AnalysisException, match="already exists"):
        report.run.publish({"task3/yellow": report.run.read("task3/yellow").limit(0)})
    assert read_files_recursively(report.run.folder) == files_before


def test_restart_does_not_modify_interrupted_run(
    spark, settings, expected, tmp_path, monkeypatch
):
    settings = replace(settings, output_root=str(tmp_path), stamp="stopped")
    original_publish = ReportRun.publish
    written_datasets = list(DATASETS)[:9]

    def interrupted_publish(run, frames):
        original_publish(
            run, {dataset: frames[dataset] for dataset in written_datasets}
        )
        Path(run.folder, "task5/yellow/_temporary").mkdir(parents=True)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(ReportRun, "publish", interrupted_publish)
        run_report(spark, settings)
    interrupted_run = ReportRun(spark, str(tmp_path), "stopped")
    files_before = read_files_recursively(interrupted_run.folder)
    with pytest.raises(FileExistsError):
        run_report(spark, settings)
    with pytest.raises(FileNotFoundError, match="task5/yellow"):
        figures.figure_points(interrupted_run)
    run_report(spark, replace(settings, stamp="restart"))

    assert read_files_recursively(interrupted_run.folder) == files_before
    assert_rows(
        build_manifest(spark, list_runs(spark, str(tmp_path))),
        [
            ("cw_out_stopped", name, len(expected[name]), False)
            for name in written_datasets
        ]
        + [("cw_out_restart", name, len(expected[name]), True) for name in DATASETS],
    )


def test_report_year_only_affects_date_filtered_analyses(spark, zones):
    trips_df = make_clean_df(
        spark, [trip("2023-01-05 10:00:00"), trip("2024-01-05 10:00:00", secs=1800)]
    )
    dfs = build_datasets(Analyses(trips_df, zones, ReportPeriods().in_year(2024)))
    assert rows(dfs["task8/yellow"]) == [(2.0, 0.5)]
    assert rows(dfs["task2/pu_yellow"]) == [("Alder", 2)]


def test_rejects_swapped_service_folders(spark, settings, tmp_path):
    swapped_settings = replace(
        settings, yellow_folder=settings.green_folder, output_root=str(tmp_path)
    )
    with pytest.raises(ValueError, match="should hold yellow trips"):
        run_report(spark, swapped_settings)


def test_figure_points_match_source_datasets(report, expected, tmp_path):
    points_df = figures.write_figure_points(report.run, str(tmp_path / "points"))

    def collect_series(name: str, *columns: str) -> list[tuple]:
        return rows(points_df.filter(points_df.series == name).select("x", *columns))

    ranked = enumerate(expected["task9/union"])
    bars = [
        (float(position), name, float(count), color)
        for position, (name, count, color) in ranked
    ]
    assert_rows(collect_series("task9/union", "label", "y", "service_color"), bars)
    daily_points = [
        (float(row[2]), float(row[1]), *row[3:6]) for row in expected["task5/yellow"]
    ]
    assert_rows(
        collect_series("task5/yellow", "y", "mean", "upper", "lower"), daily_points
    )
    non_null_rows = [row for row in expected["task7/green"] if row[0] is not None]
    shares = [
        (float(passengers), share, f"{share:.0f}%")
        for passengers, _, share in non_null_rows
    ]
    assert_rows(collect_series("task7/green", "y", "label"), shares)
    _, yellow_count, _, green_count, _ = expected["task10/join"][0]
    month_bars = sorted(collect_series("task10/join", "y", "label"))
    assert month_bars == [(0, yellow_count, "March"), (1, green_count, "March")]
    january_trips = expected["task8/yellow"]
    trimmed_points = [
        (hours, miles) for miles, hours in january_trips if miles < 100 and hours < 10
    ]
    assert_rows(collect_series("task8/yellow_trimmed", "y"), trimmed_points)

    rates = [row[0] for row in expected["task6/yellow"] if row[0] is not None]
    assert len(set(collect_series("task6/yellow"))) == len(rates)
    stats_by_series = {
        row[0]: row[1:] for row in rows(figures.describe_series(points_df))
    }
    assert stats_by_series.keys() == set(figures.SERIES)
    expected_stats = (len(rates), min(rates), max(rates), sum(rates))
    assert stats_by_series["task6/yellow"] == pytest.approx(expected_stats)


def test_empty_input_publishes_all_datasets(spark, settings, tmp_path):
    for service, prefix in (("yellow", "tpep"), ("green", "lpep")):
        (tmp_path / service).mkdir()
        header = f"{prefix}_pickup_datetime,{prefix}_dropoff_datetime,trip_distance,fare_amount"
        (tmp_path / service / "trips.csv").write_text(header + "\n")
    folders = (str(tmp_path / service) for service in SERVICES)
    run = run_report(
        spark, ReportSettings(*folders, settings.zone_file, str(tmp_path))
    ).run
    assert_rows(
        build_manifest(spark, [run]), [(run.name, name, 0, True) for name in DATASETS]
    )
    stats_df = figures.describe_series(figures.figure_points(run))
    assert_rows(stats_df, [(name, 0, None, None, None) for name in figures.SERIES])
