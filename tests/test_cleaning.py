"""Test schema normalization, validation and type casting. All invalid rows are synthetic."""

import math
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from cabstand.operators import cleaning
from cabstand.operators.frames import stringify
from cabstand.periods import Period
from cabstand.plans import preparation
from cabstand.schema import GREEN, YELLOW
from cabstand.sources.tables import read_raw, read_rows, read_trips
from tests.building import make_normalized_df, trip, trip_table
from tests.comparing import assert_rows, rows


def test_service_is_inferred_from_schema_not_taxi_type(spark):
    trips_df = make_normalized_df(
        spark, [trip(taxi_type="green_taxi")], [trip(taxi_type=None)]
    )
    assert_rows(
        trips_df.select("service_color", "taxi_type"),
        [(YELLOW, "green_taxi"), (GREEN, None)],
    )


def test_ignores_column_order_and_case_and_preserves_unknown_columns(spark):
    raw_df = spark.createDataFrame(trip_table(GREEN, [trip()]))
    reordered_df = raw_df.select(
        *(F.col(name).alias(name.upper()) for name in reversed(raw_df.columns))
    )
    trips_df = cleaning.clean(
        cleaning.normalize_trips(reordered_df.withColumn("Meter.`Id`", F.lit("m1")))
    )
    row = trips_df.first()
    assert (row.service_color, row.pickup_ts) == (GREEN, datetime(2023, 1, 2, 10))
    assert row["meter.`id`"] == "m1"


@pytest.mark.parametrize("missing", ["tpep_dropoff_datetime", "fare_amount"])
def test_rejects_unknown_schema(spark, missing):
    raw_df = spark.createDataFrame(trip_table(YELLOW, [trip()])).drop(missing)
    with pytest.raises(ValueError, match="unknown trip layout"):
        cleaning.normalize_trips(raw_df)


def test_casts_input_types_to_canonical_schema(spark):
    raw_df = spark.createDataFrame(trip_table(YELLOW, [trip("2023-03-12 02:30:00")]))
    types = {"tpep_pickup_datetime": "timestamp_ntz", "passenger_count": "double"}
    types |= {"pulocationid": "int", "fare_amount": "string"}
    cast_df = raw_df.withColumns(
        {name: F.col(name).cast(dtype) for name, dtype in types.items()}
    )
    actual_df, expected_df = (
        cleaning.clean(cleaning.normalize_trips(df)) for df in (cast_df, raw_df)
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert rows(actual_df) == rows(expected_df)


def test_each_failed_check_is_flagged(spark):
    invalid_trips = [
        trip(None, dropoff="2023-01-02 10:00:00", note="pickup"),
        trip(dropoff="2023-01-02 10:00", note="dropoff"),
        trip(trip_distance=math.nan, note="distance"),
        trip(fare_amount=-0.5, note="fare"),
        trip("", dropoff=None, trip_distance=None, fare_amount=math.inf, note="all"),
    ]
    valid_edge_case = trip(
        "2003-01-01 00:00:00", secs=-5, trip_distance=0.0, fare_amount=0.0
    )
    rejected_df = cleaning.get_rejected_rows(
        make_normalized_df(spark, [*invalid_trips, valid_edge_case])
    )
    assert_rows(
        rejected_df.select("note", *cleaning.failed_checks()),
        [
            ("pickup", True, False, False, False),
            ("dropoff", False, True, False, False),
            ("distance", False, False, True, False),
            ("fare", False, False, False, True),
            ("all", True, True, True, True),
        ],
    )


def test_valid_and_rejected_counts_sum_to_input_count(spark, awkward_tables):
    input_df = read_rows(spark, awkward_tables)
    n_valid = cleaning.clean(input_df).count()
    n_rejected = cleaning.get_rejected_rows(input_df).count()
    assert n_valid and n_rejected and n_valid + n_rejected == input_df.count()


def test_period_filter_selects_same_trips_before_and_after_parsing(
    spark, awkward_tables
):
    period = Period.of("2023-01-01", "2023-01-31")
    expected_df = cleaning.filter_by_period(read_trips(spark, awkward_tables), period)
    assert_rows(read_trips(spark, awkward_tables, period=period), rows(expected_df))


def test_string_conversion_round_trips_source_values(spark, awkward_tables):
    raw_df = read_raw(spark, awkward_tables, YELLOW)
    string_df = preparation.trips_as_text(spark, awkward_tables)
    assert string_df.dtypes == [(name, "string") for name in raw_df.columns]
    assert_rows(
        cleaning.normalize_trips(string_df), rows(cleaning.normalize_trips(raw_df))
    )


def test_stringify_preserves_double_precision(spark):
    values = [0.1 + 0.2, 5e-324, 1.7976931348623157e308, 2e-3 / 3]
    string_df = stringify(
        make_normalized_df(spark, [trip(fare_amount=value) for value in values])
    )
    assert [float(fare) for (fare,) in rows(string_df.select("fare_amount"))] == values


@pytest.mark.parametrize(("service", "prefix"), [(YELLOW, "tpep"), (GREEN, "lpep")])
def test_shape_lists_source_columns_then_zone_columns(
    spark, small_tables, service, prefix
):
    renames = {f"{prefix}_{end}_datetime": f"{end}_ts" for end in ("pickup", "dropoff")}
    columns = [
        renames.get(name, name)
        for name in read_raw(spark, small_tables, service).columns
    ]
    for end in ("pickup", "dropoff"):
        columns += [f"{end}_borough", f"{end}_zone", f"{end}_service_zone"]
    n_trips = read_trips(spark, small_tables, [service]).count()
    shape_df = cleaning.filter_by_service(
        preparation.enriched_trips_shape(spark, small_tables), service
    )
    expected = [
        (service, i, name, n_trips, len(columns)) for i, name in enumerate(columns)
    ]
    assert_rows(shape_df.drop("data_type"), expected)
