"""Tests for report runs that share input reads. All files and malformed lines are synthetic."""

from dataclasses import replace

import pytest

from cabstand.jobs.named_analyses import ANALYSIS_NAMES, ReportPeriods
from cabstand.jobs.report import ReportInputs, ReportSettings, read_inputs, run_report
from cabstand.sources.csv_folders import open_folder_parts
from tests.comparing import assert_rows, counting_work, rows

COLUMNS = (
    "tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance,fare_amount,PULocationID"
)


def make_csv_line(day: str, values: str = "0.5,60,1") -> str:
    return f"{day} 10:00:00,{day} 10:10:00,{values}"


FILES = {
    "kept/a.csv": [
        f"{COLUMNS},note",
        *[make_csv_line("2023-02-01", "2,10,,")] * 1000,
        make_csv_line("2023-01-02", '0.5,60,3,"up\ndown"'),
        make_csv_line("2023-03-02", "0,7,999,"),
        make_csv_line("2024-03-02", "4,7,3,"),
        "cut short",
    ],
    "first/b.csv": [
        COLUMNS,
        make_csv_line("2023-01-02"),
        make_csv_line("2023-03-05"),
        make_csv_line("2023-06-05"),
        ",,,,",
    ],
    "second/b.csv": [
        f"extra,{COLUMNS}",
        '"a\nb",' + make_csv_line("2024-01-03"),
        "one",
        "two",
        "three",
    ],
    "second/c.csv": [
        COLUMNS,
        make_csv_line("2024-03-05"),
        make_csv_line("2024-06-05"),
        make_csv_line("2024-06-05"),
    ],
    "green/a.csv": [COLUMNS.replace("tpep", "lpep"), make_csv_line("2023-02-01")],
    "blank/a.csv": [],
}


@pytest.fixture
def planned(awkward_csv, tmp_path) -> list[ReportSettings]:
    for name, lines in FILES.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("\n".join(lines))
    shared_paths = f"{tmp_path}/green", f"{awkward_csv}/zones.csv", f"{tmp_path}/out"
    first_settings, second_settings, blank_settings = (
        ReportSettings(f"{tmp_path}/{{kept,{run_name}}}", *shared_paths, run_name)
        for run_name in ("first", "second", "blank")
    )
    return [
        first_settings,
        replace(second_settings, periods=ReportPeriods().in_year(2024)),
        blank_settings,
    ]


def results(inputs: ReportInputs) -> dict[str, list[tuple]]:
    rows_by_analysis = {
        name: rows(getattr(inputs.analyses, name)()) for name in ANALYSIS_NAMES
    }
    return rows_by_analysis | {
        service: [tuple(df.dtypes)] for service, df in inputs.located.items()
    }


def test_shared_read_matches_standalone_read(spark, planned):
    with read_inputs(spark, planned) as shared_inputs:
        assert [shared_inputs[settings].lines_set_aside for settings in planned] == [
            2,
            4,
            1,
        ]
        for settings in planned[:2]:
            with read_inputs(spark, [settings]) as standalone_inputs:
                expected = results(standalone_inputs[settings])
            for name, actual in results(shared_inputs[settings]).items():
                assert actual
                assert_rows(actual, expected[name])


def test_shared_files_are_parsed_and_counted_once(spark, planned):
    with counting_work(spark) as metrics, read_inputs(spark, planned) as shared_inputs:
        counts = [
            dict(rows(inputs.analyses.trips_by_service()))
            for inputs in shared_inputs.values()
        ]
    assert counts == [
        {"yellow": trip_count, "green": 1} for trip_count in (1006, 1007, 1003)
    ]
    assert metrics.rows_read // 1000 == 2


def test_changed_settings_do_not_reuse_preloaded_inputs(spark, planned):
    settings = planned[0]
    with read_inputs(spark, [settings]) as inputs, pytest.raises(
        ValueError, match="should hold yellow"
    ):
        run_report(
            spark,
            replace(settings, yellow_folder=settings.green_folder, already_read=inputs),
        )


@pytest.mark.parametrize("change", [{"multiline": False}, {"zone_file": "other.csv"}])
def test_shared_read_rejects_incompatible_settings(spark, planned, change):
    with pytest.raises(ValueError, match="need the same"):
        with read_inputs(spark, [planned[0], replace(planned[1], **change)]):
            pass


def test_folder_parts_include_each_file_once_regardless_of_name(spark, tmp_path):
    for name in ("all/inner/1.csv", "odd [1] {a,b}*%20/2.csv"):
        (tmp_path / name).parent.mkdir(parents=True)
        (tmp_path / name).write_text("a,b\n")
    nested_glob = f"{tmp_path}/{{all,all/inner}}"
    wildcard_glob = f"{tmp_path}/*"
    parts_by_glob = open_folder_parts(spark, [nested_glob, wildcard_glob])
    assert parts_by_glob[nested_glob] == parts_by_glob[wildcard_glob][:1]
    assert [part.lines.count() for part in parts_by_glob[wildcard_glob]] == [1, 1]
    with pytest.raises(FileNotFoundError, match="absent"):
        open_folder_parts(spark, [wildcard_glob, f"{tmp_path}/absent"])
