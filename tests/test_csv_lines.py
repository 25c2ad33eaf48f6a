"""Check CSV ingestion, audit and schema inference against a pure-Python reference."""

import math
import re
from collections import Counter, defaultdict

import pytest

from cabstand.analyses.deliveries import csv_file_audit, csv_schema_inference
from cabstand.schema import DATETIME_COLUMNS
from cabstand.sources.tables import read_table
from tests import by_hand
from tests.building import line_table
from tests.comparing import assert_rows, rows

TIMES = "2023-03-12 02:30:00,2023-03-12 03:00:00"
HEADER = "TPEP_pickup_datetime,tpep_dropoff_datetime,trip_distance,fare_amount,PULocationID,note"

# Synthetic files covering every kind of malformed input the reader must handle.
FILES = {
    "yellow/a.csv": [
        HEADER,
        f"{TIMES},.8,1.25E1,1.0,plain",
        f'{TIMES},"2","3",1.5,"with ""quotes"", and a comma"',
        f"{TIMES},0,-0,99999999999999999999,",
        "",
        " ",
        HEADER,
        f"{TIMES},1,2,3",
        f'{TIMES},1,2,3,"open',
        f"{TIMES},1,NaN,3,",
        f"{TIMES}, 1,2,3,",
        "2023-03-12 02:30:00,,1,2,3,",
    ],
    "yellow/header only.csv": [HEADER],
    "green/twice.csv": [
        '"fare_amount",FARE_AMOUNT,passenger_count,trip_distance,'
        "lpep_pickup_datetime,lpep_dropoff_datetime",
        f"7,two,2.0,1,{TIMES}",
        f'Infinity,8,"",1,{TIMES}',
    ],
    "green/no fare.csv": [
        "lpep_pickup_datetime,lpep_dropoff_datetime,trip_distance",
        f"{TIMES},1",
    ],
    "mixed.csv": [
        "tpep_pickup_datetime,lpep_dropoff_datetime,fare_amount",
        f"{TIMES},1",
        "1,2",
    ],
    "odd/broken header.csv": ['a,"b', "1,2", ""],
}


@pytest.fixture(params=["made up", "given"])
def lines(request, spark, medium_tables):
    if request.param == "given":
        return read_table(spark, medium_tables, "trip_csv_lines")
    return spark.createDataFrame(line_table(FILES, first_line_no=4))


def group_lines_by_file(lines_df):
    """Yield the path, header, lowercase column names and data lines of each file."""
    lines_by_path = defaultdict(list)
    for path, _, text in sorted(rows(lines_df)):
        lines_by_path[path].append(text)
    for path, (header, *body) in lines_by_path.items():
        yield path, header, [
            name.lower() for name in by_hand.parse_csv_fields(header) or []
        ], body


def detect_service(columns: list[str]) -> str | None:
    return next(
        (s for s, ts_cols in DATETIME_COLUMNS.items() if set(ts_cols) <= set(columns)),
        None,
    )


def classify_line(columns: list[str], line: str) -> tuple[str, tuple | None]:
    fields = by_hand.parse_csv_fields(line)
    service = detect_service(columns)
    if not line:
        return "empty", None
    if fields is None or len(fields) != len(columns):
        return "malformed", None
    if not service:
        return "unclean", None
    record = dict(zip(reversed(columns), reversed(fields)))
    timestamps = [
        by_hand.wall_clock(record[name]) for name in DATETIME_COLUMNS[service]
    ]
    measures = [
        by_hand.parse_decimal(record.get(name))
        for name in ("trip_distance", "fare_amount")
    ]
    if None in timestamps + measures or not all(
        0 <= value < math.inf for value in measures
    ):
        return "unclean", None
    zone_ids = [
        by_hand.whole(record.get(name), 64) for name in ("pulocationid", "dolocationid")
    ]
    passenger_count = by_hand.whole(record.get("passenger_count"), 32)
    return "accepted", (service, passenger_count, *timestamps, *zone_ids, *measures)


def test_audit_accounts_for_every_line(lines):
    expected = []
    for path, _, columns, body in group_lines_by_file(lines):
        status_counts = Counter(classify_line(columns, line)[0] for line in body)
        counts = [
            status_counts[status]
            for status in ("empty", "malformed", "accepted", "unclean")
        ]
        expected.append((path, detect_service(columns), len(body), *counts))
    assert_rows(csv_file_audit(lines), expected)


def infer_narrowest_type(values: list[str]) -> str:
    non_finite = ("NaN", "Infinity", "-Infinity")
    checks = {
        "bigint": lambda text: re.fullmatch(r"[+-]?[0-9]{1,18}", text),
        "double": lambda text: by_hand.parse_decimal(text) is not None
        or text in non_finite,
        "timestamp": by_hand.wall_clock,
    }
    return next(
        (
            dtype
            for dtype, check in checks.items()
            if values and all(map(check, values))
        ),
        "string",
    )


def test_schema_inference_uses_all_values(lines):
    file_counts, values = Counter(), defaultdict(list)
    for path, header, columns, body in group_lines_by_file(lines):
        folder = path.split("/")[0]
        file_counts.update((folder, name) for name in set(columns))
        for fields in (
            by_hand.parse_csv_fields(line) for line in body if line not in ("", header)
        ):
            if fields and len(fields) == len(columns):
                for name, text in dict(
                    zip(reversed(columns), reversed(fields))
                ).items():
                    values[folder, name] += [text] if text else []
    expected = [
        (*key, file_counts[key], len(values[key]), infer_narrowest_type(values[key]))
        for key in file_counts
    ]
    assert_rows(csv_schema_inference(lines), expected)
