"""Builders for small test tables. All trips, zones and invalid values are synthetic."""

import csv
import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.cleaning import clean, normalize_trips
from cabstand.schema import DATETIME_COLUMNS, GREEN, YELLOW, raw_column_types
from cabstand.sources.csv_files import ZONE_HEADERS

HUGE_ID = 2**40
ZONES = [
    (1, "Alder", "Alder Cross", "Core Zone"),
    (2, "Alder", 'Mill "Old Town", Lower', "Core Zone"),
    (3, "Birch", "Airfield", "Airfield"),
    (4, "N/A", "Unknown", "N/A"),
    (5, None, "Alder Cross", None),
    (6, "ALDER", None, "Outer Zone"),
    (7, "Évermoor", " Søndre Quay ", "Outer Zone"),
    (8, "Birch ", "Never Visited", "Outer Zone"),
    (-9, "Cedar", "#1 Back\\slash", "Outer Zone"),
    (HUGE_ID, "Dunes, The", "Two\nLines", "Outer Zone"),
]

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
}


def trip(pickup: str | None = "2023-01-02 10:00:00", secs: int = 600, **values) -> dict:
    """Build a raw trip with ``values`` as overrides. Its file month defaults to the pickup month."""
    row = {"pickup": pickup, "file_month": date(2023, 1, 1)}
    if "dropoff" not in values:
        start = datetime.fromisoformat(pickup)
        row["dropoff"] = str(start + timedelta(seconds=secs))
        row["file_month"] = start.date().replace(day=1)
    defaults = {"passenger_count": 1, "trip_distance": 2.0, "fare_amount": 10.0}
    row |= defaults | {"pulocationid": 1, "dolocationid": 2} | values
    return {"source_file": f"{row['file_month']}.csv"} | row


def _arrow_table(rows: Sequence[dict], columns: dict[str, str]) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(list(rows), schema)


def trip_table(service: str, rows: Sequence[dict], **extra_columns: str) -> pa.Table:
    pickup_col, dropoff_col = DATETIME_COLUMNS[service]
    raw_rows = [
        row | {pickup_col: row["pickup"], dropoff_col: row["dropoff"]} for row in rows
    ]
    return _arrow_table(raw_rows, raw_column_types(service) | extra_columns)


def zone_table(zones: Sequence[tuple] = ZONES) -> pa.Table:
    columns = {"locationid": "bigint"}
    columns |= dict.fromkeys(["borough", "zone_name", "service_zone"], "string")
    return _arrow_table([dict(zip(columns, zone)) for zone in zones], columns)


def line_table(files: dict[str, list[str]], first_line_no: int = 1) -> pa.Table:
    rows = [
        {"file_path": path, "line_no": line_no, "line_text": line}
        for path, lines in files.items()
        for line_no, line in enumerate(lines, first_line_no)
    ]
    return _arrow_table(
        rows[::-1], {"file_path": "string", "line_no": "bigint", "line_text": "string"}
    )


def make_normalized_df(
    spark: SparkSession, yellow: Sequence[dict] = (), green: Sequence[dict] = ()
) -> DataFrame:
    tables = trip_table(YELLOW, yellow), trip_table(GREEN, green)
    return normalize_trips(*map(spark.createDataFrame, tables))


def make_clean_df(
    spark: SparkSession, yellow: Sequence[dict] = (), green: Sequence[dict] = ()
) -> DataFrame:
    return clean(make_normalized_df(spark, yellow, green))


def write_tables(
    folder: Path,
    yellow: Sequence[dict] = (),
    green: Sequence[dict] = (),
    reissues: Sequence[dict] = (),
) -> str:
    tables = {
        "yellow_trips": trip_table(YELLOW, yellow),
        "green_trips": trip_table(GREEN, green),
        "yellow_reissues": trip_table(YELLOW, reissues, revision="int"),
        "trip_csv_lines": line_table({}),
        "zone_lookup": zone_table(),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


# Timestamps near reporting period boundaries, midnight, DST transitions and date range limits.
_EDGE_TIMES = [
    "2022-12-31 23:50:00",
    "2023-01-01 00:00:00",
    "2023-01-07 23:50:00",
    "2023-01-31 23:50:00",
    "2023-02-28 23:50:00",
    "2023-03-12 01:55:00",
    "2023-03-12 02:30:00",
    "2023-03-31 23:50:00",
    "2023-06-01 00:00:00",
    "2023-06-17 08:00:00",
    "2023-06-30 23:50:00",
    "2023-11-05 01:30:00",
    "2023-12-31 23:50:00",
    "2024-02-29 12:00:00",
    "1969-12-31 23:50:00",
    "1500-03-01 12:00:00",
    "0001-01-02 12:00:00",
    "9999-06-01 12:00:00",
]
_BAD_TIMES = [
    None,
    "",
    "soon",
    "2023-02-30 10:00:00",
    "2023-01-02T10:00:00",
    "2023-01-02 10:00",
]
_BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, -0.5]


def _edge_case_trip(rng: random.Random) -> dict:
    def sample(common: Sequence, rare: Sequence):
        return rng.choice(rare if rng.random() < 0.04 else common)

    offset = timedelta(
        seconds=rng.choice([0, 0, 599, 600, 1201, rng.randrange(90_000)])
    )
    start = datetime.fromisoformat(rng.choice(_EDGE_TIMES)) + offset
    location_ids = [1, 1, 1, 2, 2, 3, 4, 5, 6, 7, -9, HUGE_ID, 0, 999, None]
    row = trip(
        str(start),
        secs=rng.choice(
            [-901, 0, 1, 600, 600, 900, 35_999, 36_000, rng.randrange(5000)]
        ),
        pulocationid=rng.choice(location_ids),
        dolocationid=rng.choice(location_ids),
        passenger_count=rng.choice([None, 0, 1, 1, 2, 9]),
        trip_distance=sample(
            [0.0, -0.0, 0.001, 0.99, 1.0, 2.5, 7.25, 99.99, 100.0], _BAD_NUMBERS
        ),
        fare_amount=sample([0.0, 3.5, 10.0, -10.0, 50.0, 50.01, 700.0], _BAD_NUMBERS),
        file_month=date(2023, sample([start.month], range(1, 13)), 1),
        note=rng.choice([None, None, "", ' said "hi", left\\', "naïve\nremark"]),
        taxi_type=rng.choice([None, "yellow_taxi", "GREEN_TAXI"]),
    )
    return row | {col: sample([row[col]], _BAD_TIMES) for col in ("pickup", "dropoff")}


def edge_case_trips(count: int, seed: int) -> list[dict]:
    """Generate boundary cases with invalid values, reversals, resent rows and a third duplicates."""
    rng = random.Random(seed)
    trips = [_edge_case_trip(rng) for _ in range(count)]
    trips += [
        row | {"fare_amount": -(row["fare_amount"] or 0.0)}
        for row in trips[: count // 10]
    ]
    trips += [row | {"source_file": "again.csv"} for row in trips[: count // 20]]
    trips += [trip("2023-03-12 02:30:00")] * (len(trips) // 2)
    rng.shuffle(trips)
    return trips


def write_edge_case_tables(folder: Path) -> str:
    yellow = edge_case_trips(900, seed=1)
    march_rows = [row for row in yellow if row["source_file"] == "2023-03-01.csv"]
    reissues = [
        *(row | {"revision": 1} for row in march_rows[:50]),
        *(row | {"revision": 3} for row in march_rows[20:]),
        trip("2023-03-02 10:00:00", revision=3),
        trip("2023-06-02 10:00:00", fare_amount=-1.0, revision=1),
        trip(source_file="unknown.csv", revision=2),
    ]
    return write_tables(folder, yellow, edge_case_trips(400, seed=2), reissues)


def write_as_csv(parquet_dir: str, folder: Path) -> str:
    """Export trips as CSV under ``yellow`` and ``green``, and the zone lookup as ``zones.csv``."""
    files = {f"{service}_trips": f"{service}/trips.csv" for service in (YELLOW, GREEN)}
    for name, file in (files | {"zone_lookup": "zones.csv"}).items():
        table = pq.read_table(f"{parquet_dir}/{name}.parquet")
        header = ZONE_HEADERS if name == "zone_lookup" else table.column_names
        (folder / file).parent.mkdir(exist_ok=True)
        with (folder / file).open("w", newline="", encoding="utf-8") as csv_file:
            csv.writer(csv_file).writerows(
                [header, *(row.values() for row in table.to_pylist())]
            )
    return str(folder)
