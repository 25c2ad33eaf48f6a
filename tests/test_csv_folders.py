"""Test parallel reads of CSV folders. All files, including their malformed lines, are synthetic."""

import csv
import re
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cabstand.jobs.named_analyses import Analyses, ReportPeriods, run_analyses
from cabstand.schema import SERVICES
from cabstand.session import overriding
from cabstand.sources import csv_folders
from cabstand.sources.csv_folders import CsvFolder, read_csv_folder
from cabstand.sources.csv_trips import staged_trips
from cabstand.sources.tables import read_table
from tests.comparing import (
    assert_rows,
    counting_work,
    query_rows,
    physical_plan,
    rows,
    count_scanned_rows,
)

HEADER = (
    "note,tpep_pickup_datetime,tpep_dropoff_datetime,trip_distance,fare_amount,extra"
)
TIMES = "2023-01-02 10:00:00,2023-01-02 10:10:00"


def override_max_partition_bytes(spark, size: int):
    return overriding(spark, {"spark.sql.files.maxPartitionBytes": str(size)})


def test_splits_file_across_tasks_without_losing_multiline_records(spark, tmp_path):
    notes = [
        "plain",
        'a "b", c',
        "two\nlines",
        "\n",
        "gap\n\nand\r\nmore",
        "tall\n" * 400,
        '"\n"',
    ]
    records = [(str(i), notes[i % len(notes)], "end") for i in range(70)]
    with (tmp_path / "big.csv").open("w", newline="") as csv_file:
        csv.writer(csv_file).writerows([("a", "b", "c"), *records])
    with override_max_partition_bytes(spark, 3000):
        actual = rows(
            read_csv_folder(spark, str(tmp_path)).select("*", F.spark_partition_id())
        )
    assert_rows([row[:3] for row in actual], records)
    assert len({row[3] for row in actual if row[1] == "plain"}) > 5


def test_multiline_only_file_avoids_single_task_sort(spark, tmp_path):
    records = [(str(i), "up\ndown") for i in range(600)]
    with (tmp_path / "tall.csv").open("w", newline="") as csv_file:
        csv.writer(csv_file).writerows([("a", "b"), *records])
    with override_max_partition_bytes(spark, 1001):
        result_df = read_csv_folder(spark, str(tmp_path))
        assert_rows(result_df, records)
    window_specs = re.findall(
        r"windowspecdefinition\(([^)]*serial)", physical_plan(result_df)
    )
    assert window_specs and all(
        re.match(r"file_uri#\d+, block#\d+L, serial", keys) for keys in window_specs
    )


def test_orphan_lines_are_excluded_from_collect_list(spark, tmp_path, monkeypatch):
    orphan_lines = ["stray"] * 50
    lines = [
        "a,b",
        '1,"up',
        'down"',
        '2,"cut',
        *orphan_lines,
        "3,whole",
        '4,"never closed',
        *orphan_lines,
    ]
    (tmp_path / "broken.csv").write_text("\n".join(lines))
    original_collect_list = F.collect_list

    def collect_list_or_fail(column):
        error = F.raise_error("a stray line was gathered")
        return original_collect_list(
            F.when(F.col("raw") == "stray", error).otherwise(column)
        )

    monkeypatch.setattr(F, "collect_list", collect_list_or_fail)
    assert_rows(
        read_csv_folder(spark, str(tmp_path)), [("1", "up\ndown"), ("3", "whole")]
    )


def test_detects_headers_without_local_limit(spark, tmp_path, monkeypatch):
    for i in range(12):
        header = "b,a" if i % 2 else "a,b"
        (tmp_path / f"{i}.csv").write_text("\n" * i + f"{header}\r\n1,2\r\nz,z\r\n")
    checkpoint_spy = Mock(wraps=csv_folders.checkpoint)
    monkeypatch.setattr(csv_folders, "checkpoint", checkpoint_spy)
    with overriding(spark, {"spark.sql.files.maxPartitionNum": "1"}):
        layouts = CsvFolder.open(spark, str(tmp_path)).layouts
    assert [(layout.header_text, layout.files) for layout in layouts] == [
        ("a,b", 6),
        ("b,a", 6),
    ]
    assert "LocalLimit" not in physical_plan(checkpoint_spy.call_args.args[0])


def test_open_reads_only_first_line_per_file_when_headers_match(spark, tmp_path):
    for i, line_ending in enumerate(["\n", "\r\n", "\n"]):
        (tmp_path / f"{i}.csv").write_text(line_ending.join(["a,b", *["1,2"] * 500]))
    partition_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.files.maxPartitionNum": "1",
    }
    with overriding(spark, partition_conf), counting_work(spark) as metrics:
        layouts = CsvFolder.open(spark, str(tmp_path)).layouts
        assert partition_conf.items() <= spark.conf.getAll.items()
    assert [(layout.header_text, layout.files) for layout in layouts] == [("a,b", 3)]
    assert metrics.rows_read == 3


@pytest.mark.parametrize(
    ("content", "headers", "records"),
    [
        (b"", [("a,b", 9)], []),
        (b" \n\r\n", [("a,b", 9)], []),
        (b"a,b", [("a,b", 10)], []),
        (b"\n \na,b\na,b\n,\n,", [("a,b", 10)], [(None, None)] * 2),
        (b"\xef\xbb\xbfa,b\n3,4", [("a,b", 10)], [("3", "4")]),
        (b"b,a\na,b", [("a,b", 9), ("b,a", 1)], [("b", "a")]),
    ],
)
def test_edge_case_file_is_parsed_with_its_own_header(
    spark, tmp_path, content, headers, records
):
    for i in range(9):
        (tmp_path / f"{i}.csv").write_text("a,b\n1,2\n")
    (tmp_path / "odd.csv").write_bytes(content)
    layouts = CsvFolder.open(spark, str(tmp_path)).layouts
    assert [(layout.header_text, layout.files) for layout in layouts] == headers
    assert_rows(read_csv_folder(spark, str(tmp_path)), [("1", "2")] * 9 + records)


@pytest.mark.parametrize("contents", [[], [""], ["\n \n"]])
def test_rejects_folder_without_any_header(spark, tmp_path, contents):
    for content in contents:
        (tmp_path / "blank.csv").write_text(content)
    with pytest.raises(FileNotFoundError, match="no CSV file with a header"):
        CsvFolder.open(spark, str(tmp_path))


def test_lowercases_unicode_header_names(spark, tmp_path):
    (tmp_path / "names.csv").write_text(
        'PULocationID,"GEBÜHR",ЗОНА\n1,2,3\n', encoding="utf-8"
    )
    assert read_csv_folder(spark, str(tmp_path)).columns == [
        "pulocationid",
        "gebühr",
        "зона",
    ]


def test_counts_malformed_lines_without_losing_valid_records(spark, tmp_path):
    valid = [
        f",{TIMES},1,125.5,0",
        f'"a\n\nb",{TIMES},1,1.25E1,0',
        f'"c\nd",{TIMES},1,3,0',
    ]
    malformed = [
        f",{TIMES},1,12",
        f",{TIMES},1,5f,0",
        f",{TIMES},1,5,0,0",
        '"cut sho',
        HEADER,
    ]
    (tmp_path / "trips.csv").write_text(
        "\n".join([HEADER, *malformed, "", *valid, '"cut too'])
    )
    folder = CsvFolder.open(spark, str(tmp_path))
    with staged_trips([folder]) as staged:
        assert_rows(staged.trips.select("fare_amount"), [(125.5,), (12.5,), (3.0,)])
    with staged_trips([folder], multiline=False) as staged_single_line:
        assert rows(staged_single_line.trips.select("fare_amount")) == [(125.5,)]
    assert (staged.lines_set_aside, staged_single_line.lines_set_aside) == (6, 10)


def test_period_analyses_scan_only_their_month_and_others_do_not_rescan_trips(
    spark, awkward_tables, awkward_csv, zones
):
    folders = [
        CsvFolder.open(spark, f"{awkward_csv}/{service}") for service in SERVICES
    ]
    query = "SELECT pickup_month::VARCHAR, count(*) FROM trips WHERE service_color = 'yellow'"
    counts_by_month = dict(query_rows(f"{query} GROUP BY 1", awkward_tables))
    with staged_trips(folders, ReportPeriods().all()) as staged:
        analyses = Analyses(staged.trips, zones)
        assert (
            count_scanned_rows(analyses.daily_anomalies())
            == counts_by_month["2023-06-01"]
        )
        assert (
            count_scanned_rows(analyses.duration_distance())
            == counts_by_month["2023-01-01"]
        )
        assert (
            count_scanned_rows(analyses.fare_per_mile())
            == counts_by_month["2023-03-01"]
        )
        analyses.trips_by_borough()
    assert rows(analyses.busiest_month()) and rows(analyses.passenger_share())


def test_rejects_unknown_analysis_before_reading_input(spark):
    with pytest.raises(ValueError, match="busiest_month"):
        run_analyses(spark, ["quietest_month"], ["nowhere"], "nowhere", "nowhere")
