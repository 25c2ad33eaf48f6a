"""Check that approximate aggregates and samples stay within their stated error bounds."""

import bisect
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cabstand.analyses import estimates
from cabstand.plans import demand, fares, travel
from tests.building import make_clean_df, trip
from tests.comparing import assert_rows, query_rows, rows


@pytest.fixture(params=["large_tables", "awkward_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


def test_percentiles_are_observed_values_within_rank_tolerance(spark, tables):
    values = defaultdict(list)
    query = "SELECT service_color, trip_distance, hours, fare_per_mile FROM trips"
    for service, *measures in query_rows(query, tables):
        for name, value in zip(
            ("trip_distance", "trip_duration_hours", "fare_per_mile"), measures
        ):
            values[service, name] += [] if value is None else [value]
    result = rows(travel.approx_trip_quantiles(spark, tables))
    assert len(result) == 2 * 3 * 6
    for service, measure, percentile, count, estimate in result:
        ordered = values[service, measure]
        ordered.sort()
        min_rank = bisect.bisect_left(ordered, estimate) + 1
        max_rank = bisect.bisect(ordered, estimate)
        tolerance = 1 + 0.001 * count
        assert count == len(ordered) and min_rank <= max_rank
        assert min_rank - tolerance <= percentile * count / 100 <= max_rank + tolerance


def test_percentiles_omit_all_null_measures(spark):
    result = estimates.approx_trip_quantiles(
        make_clean_df(spark, [trip(trip_distance=0.0)]), [50]
    )
    assert_rows(
        result.select("measure"), [("trip_distance",), ("trip_duration_hours",)]
    )


def test_distinct_route_estimates_are_within_five_percent(spark, tables):
    query = """
        SELECT service_color, grain, date_trunc(grain, pickup_ts)::DATE, count(*),
            count(DISTINCT (pulocationid, dolocationid))
        FROM (SELECT *, unnest(['day', 'month', 'year']) AS grain FROM trips)
        WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        GROUP BY ALL
    """
    expected = {row[:4]: row[4] for row in query_rows(query, tables)}
    result = {
        row[:4]: row[4] for row in rows(travel.approx_distinct_routes(spark, tables))
    }
    assert result == pytest.approx(expected, rel=0.05, abs=2)


def test_distinct_route_estimates_ignore_duplicates_and_row_order(spark):
    trips = spark.range(90_000, numPartitions=1).select(
        F.lit("yellow").alias("service_color"),
        F.expr("TIMESTAMP_NTZ '2023-01-01 10:00:00'").alias("pickup_ts"),
        (F.col("id") % 300).alias("pulocationid"),
        F.floor(F.col("id") / 300).alias("dolocationid"),
    )
    baseline, with_duplicates = (
        rows(estimates.approx_distinct_routes(df).select("grain", "route_estimate"))
        for df in (trips, trips.union(trips).repartition(7))
    )
    assert_rows(baseline, with_duplicates)
    assert baseline[0][1] == pytest.approx(90_000, rel=0.05)


def test_frequent_routes_match_exact_query(spark, tables):
    query = """
        SELECT service_color, pulocationid, dolocationid,
            sum(count(*)) OVER (PARTITION BY service_color)::BIGINT AS total, count(*)
        FROM trips
        WHERE pulocationid IS NOT NULL AND dolocationid IS NOT NULL
        GROUP BY service_color, pulocationid, dolocationid
        QUALIFY 500 * count(*) >= total
    """
    assert_rows(travel.approx_frequent_routes(spark, tables), query_rows(query, tables))


def test_saved_half_sample_covers_dates_proportionally(spark, tables, tmp_path):
    query = """
        SELECT pickup_ts, fare_per_mile, fare_amount, trip_distance, avg(fare_per_mile) OVER ()
        FROM trips
        WHERE service_color = 'yellow' AND pickup_month = '2023-03-01'
    """
    population = query_rows(query, tables)
    sample = rows(
        fares.fare_per_mile_half_sample(spark, tables, str(tmp_path / "sample"))
    )
    assert len(sample) == round(len(population) / 2)
    assert Counter(row[:2] + row[3:] for row in sample) <= Counter(
        row[:4] for row in population
    )
    assert [*{row[2] for row in sample}] == pytest.approx([population[0][4]])
    sample_counts = Counter(row[0].date() for row in sample)
    for day, size in Counter(row[0].date() for row in population).items():
        assert abs(sample_counts[day] - size / 2) <= 1 + 3 * math.sqrt(size)
    for part_file in (tmp_path / "sample").glob("*.csv"):
        assert part_file.read_text().startswith("pickup_ts,fare_per_mile,mean_fpm,")


def test_stratified_sample_is_representative_of_each_stratum(spark, tables):
    query = """
        SELECT service_color, pickup_borough, pickup_ts, dropoff_ts, trip_distance, fare_amount
        FROM located
    """
    strata = defaultdict(list)
    samples = defaultdict(list)
    for row in query_rows(query, tables):
        strata[row[:2]].append(row[2:])
    result = demand.borough_stratified_sample(spark, tables)
    for service, borough, size, weight, *values in rows(result):
        assert (size, weight) == (len(strata[service, borough]), size / min(size, 1000))
        samples[service, borough].append(tuple(values))
    for key, stratum in strata.items():
        sample = samples[key]
        assert len(sample) == min(len(stratum), 1000) and Counter(sample) <= Counter(
            stratum
        )
        sample_counts = Counter(row[0].month for row in sample)
        for month, count in Counter(row[0].month for row in stratum).items():
            assert sample_counts[month] / len(sample) == pytest.approx(
                count / len(stratum), abs=0.08
            )
