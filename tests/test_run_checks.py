"""Tests for validating and comparing published runs, using handwritten datasets."""

from pathlib import Path

import pytest

from cabstand.jobs.datasets import DATASETS
from cabstand.jobs.figures import figure_points
from cabstand.jobs.run_checks import check_run, compare_runs
from cabstand.jobs.runs import ReportRun, build_manifest
from tests.comparing import assert_rows, counting_work, rows


def make_stored_run(
    spark, root: Path, stamp: str, lines_by_dataset: dict[str, list[str]]
) -> ReportRun:
    run = ReportRun(spark, str(root), stamp)
    for dataset, layout in DATASETS.items():
        folder = Path(run.folder, dataset)
        folder.mkdir(parents=True)
        header = ",".join(layout.columns)
        (folder / "part.csv").write_text(
            "\n".join([header, *lines_by_dataset.get(dataset, [])])
        )
        (folder / "_SUCCESS").touch()
    return run


def test_compare_runs_matches_on_label_and_service_ignoring_order(spark, tmp_path):
    old_lines = {
        "task2/pu_green": ["Alder,5", ",2", "Birch,1"],
        "task7/yellow": ["1,3,75.0", ",1,25.0"],
        "task9/union": ["Alder,5,green", "Alder,4,yellow"],
        "task10/join": ["3,4,3,8,12"],
    }
    new_lines = {
        "task2/pu_green": [",2", "Alder,5", "BIRCH,1"],
        "task7/yellow": ["1,3,75.00000000000001", ",2,40.0"],
        "task9/union": ["Alder,5,yellow", "Alder,5,green"],
        "task10/join": ["3,5,3,8,13"],
    }
    runs = make_stored_run(spark, tmp_path, "old", old_lines), make_stored_run(
        spark, tmp_path, "new", new_lines
    )
    assert_rows(
        compare_runs(*runs),
        [
            ("task2/pu_green", "Birch", None, "removed", 1, None, None),
            ("task2/pu_green", "BIRCH", None, "added", None, 1, None),
            ("task7/yellow", "1", None, "changed", 3, 3, "percent_pass_count"),
            ("task7/yellow", None, None, "changed", 1, 2, "count,percent_pass_count"),
            ("task9/union", "Alder", "yellow", "changed", 4, 5, "count"),
            ("task10/join", "3", None, "changed", 12, 13, "count_yellow,total_trips"),
        ],
    )


def test_check_run_reports_outliers_and_nulls_and_writes_half_of_fares(spark, tmp_path):
    rates = (
        ["20000.0,9.5,20.0,0.001"] * 2
        + ["10000.0,9.5,10.0,0.001"]
        + [",9.5,3.0,0.0"] * 2
    )
    shares = {"task7/yellow": ["0,3,75.0", ",1,25.0"], "task7/green": ["0,1,100.0"]}
    run = make_stored_run(spark, tmp_path, "only", {"task6/yellow": rates} | shares)
    outlier_row = ("extreme_fare", "task6/yellow", 1, None, 20000.0, 9.5, 20.0, 0.001)
    missing_passengers_row = (
        "missing_passengers",
        "task7/yellow",
        1,
        25.0,
        *[None] * 4,
    )
    sample_row = ("half_sample", "task6/yellow", 2, *[None] * 5)
    assert_rows(
        check_run(run, f"{tmp_path}/half"),
        [outlier_row, outlier_row, missing_passengers_row, sample_row],
    )


def test_manifest_counts_all_datasets_in_single_query(spark, tmp_path):
    lines = {
        "task2/pu_green": ["Alder,5", ",2", '"Two\nLines",1'],
        "task6/yellow": [",9.5,3.0,0.0"] * 4,
        "task8/yellow": [",", "2.0,0.5"],
    }
    runs = [
        make_stored_run(spark, tmp_path, "only", lines),
        ReportRun(spark, str(tmp_path), "absent"),
    ]
    with counting_work(spark) as metrics:
        manifest_df = build_manifest(spark, runs)
    assert_rows(
        manifest_df,
        [(runs[0].name, name, len(lines.get(name, [])), True) for name in DATASETS],
    )
    assert (metrics.stages, metrics.rows_read) == (2, 9)


def test_both_duration_series_share_single_scan(spark, tmp_path):
    in_range_lines = ["2.0,0.5", "2.0,0.5", "0.0,-1.0"]
    outlier_or_null_lines = ["100.0,0.5", "2.0,10.0", "3.0,", ",0.5", ","]
    run = make_stored_run(
        spark,
        tmp_path,
        "only",
        {"task8/yellow": in_range_lines + outlier_or_null_lines},
    )
    with counting_work(spark) as metrics:
        points = rows(figure_points(run).select("series", "x", "y"))
    trimmed_points = [(0.5, 2.0), (0.5, 2.0), (-1.0, 0.0)]
    assert_rows(
        points,
        [
            ("task8/yellow", *point)
            for point in [*trimmed_points, (0.5, 100.0), (10.0, 2.0), (None, 3.0)]
        ]
        + [("task8/yellow_trimmed", *point) for point in trimmed_points],
    )
    assert 0 < metrics.rows_read <= len(in_range_lines + outlier_or_null_lines)


def test_rejects_incomplete_run(spark, tmp_path):
    missing_run = ReportRun(spark, str(tmp_path), "absent")
    with pytest.raises(FileNotFoundError, match="task2"):
        compare_runs(missing_run, missing_run)
    with pytest.raises(FileNotFoundError, match="task6"):
        check_run(missing_run, f"{tmp_path}/half")
