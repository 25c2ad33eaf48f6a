"""Test thresholds, tie-breaking and row order on datasets small enough to verify manually."""

from datetime import date, datetime, timedelta

from cabstand.analyses import boroughs, durations, fares, passengers, quality, timeline
from cabstand.periods import Period
from cabstand.schema import GREEN, YELLOW
from tests.building import make_clean_df, make_normalized_df, trip
from tests.comparing import assert_rows, rows


def make_pickup_trips(*zone_ids: int | None) -> list[dict]:
    return [trip(pulocationid=zone_id) for zone_id in zone_ids]


def test_boroughs_sort_by_count_desc_then_name_with_nulls_last(spark, zones):
    trips_df = make_clean_df(spark, make_pickup_trips(7, 6, 4, 999, 1, 2, 3, 3, 3))
    assert [row[1:] for row in rows(boroughs.trips_by_borough(trips_df, zones))] == [
        ("dropoff", "Alder", 9),
        ("pickup", "Birch", 3),
        ("pickup", "Alder", 2),
        ("pickup", "ALDER", 1),
        ("pickup", "N/A", 1),
        ("pickup", "Évermoor", 1),
        ("pickup", None, 1),
    ]


def test_top_k_ranking_includes_null_borough(spark, zones):
    trips_df = make_clean_df(
        spark, make_pickup_trips(None, 999, 5, 3, 1), make_pickup_trips(1)
    )
    counts_df = boroughs.count_by_borough(trips_df, zones)
    assert rows(
        boroughs.top_boroughs(counts_df, k=2).filter("trip_end = 'pickup'")
    ) == [
        (GREEN, "pickup", "Alder", 1),
        (YELLOW, "pickup", None, 3),
        (YELLOW, "pickup", "Alder", 1),
    ]
    top_df = boroughs.top_service_boroughs(counts_df, k=2)
    assert rows(top_df) == [(0, None, 3, YELLOW), (1, "Alder", 1, GREEN)]


def test_high_fare_thresholds_are_exclusive_and_days_are_sorted(spark):
    high_fare_fields = {"fare_amount": 50.01, "trip_distance": 0.99}
    trips = [
        trip("2023-01-07 23:59:59", **high_fare_fields),
        trip("2023-01-01 00:00:00", fare_amount=60.0, trip_distance=0.0),
        trip("2023-01-08 00:00:00", **high_fare_fields),
        trip("2022-01-03 10:00:00", **high_fare_fields),
        trip(fare_amount=50.0, trip_distance=0.5),
        trip(fare_amount=60.0, trip_distance=1.0),
    ]
    daily_df = fares.high_fare_short_by_day(make_clean_df(spark, trips))
    assert rows(daily_df) == [(date(2023, 1, 1), 1, 1), (date(2023, 1, 7), 7, 1)]


def test_count_at_threshold_is_not_anomalous_and_mean_includes_empty_days(spark):
    counts = {5: 29, 1: 2, 2: 1, 4: 18}
    trips = [
        trip(f"2023-06-0{day} 12:00:00") for day, n in counts.items() for _ in range(n)
    ]
    daily_df = timeline.daily_anomalies(
        make_clean_df(spark, trips), Period.of("2023-06-01", "2023-06-05")
    )
    assert [row[1:] for row in rows(daily_df)] == [
        (2, 1, 10.0, 18.0, 2.0, False),
        (1, 2, 10.0, 18.0, 2.0, True),
        (18, 4, 10.0, 18.0, 2.0, False),
        (29, 5, 10.0, 18.0, 2.0, True),
    ]


def test_mean_fare_per_mile_averages_non_null_ratios(spark):
    fare_distance_pairs = [(10.0, 2.0), (10.0, 0.0), (150.0, 0.01), (100.0, 0.01)]
    march_trips = [
        trip("2023-03-09 09:00:00", fare_amount=f, trip_distance=d)
        for f, d in fare_distance_pairs
    ]
    rates_df = fares.fare_per_mile(make_clean_df(spark, [*march_trips, trip()]))
    assert_rows(
        rates_df.select("fare_per_mile"), [(5.0,), (None,), (15000.0,), (10000.0,)]
    )
    assert_rows(
        fares.fare_per_mile_outliers(rates_df), [(15000.0, 8335.0, 150.0, 0.01)]
    )


def test_null_passenger_counts_are_included_in_total_and_sort_last_on_ties(spark):
    trips_df = make_clean_df(
        spark, green=[trip(passenger_count=count) for count in (None, 0, 1, 1)]
    )
    shares_df = passengers.passenger_share(trips_df)
    assert rows(shares_df) == [
        (GREEN, 1, 2, 50.0),
        (GREEN, 0, 1, 25.0),
        (GREEN, None, 1, 25.0),
    ]


def test_durations_use_wall_clock_time_across_dst_transition(spark):
    trips_df = make_clean_df(
        spark, [trip("2023-03-12 01:30:00", dropoff="2023-03-12 03:00:00")]
    )
    march = Period.of("2023-03-01", "2023-03-31")
    assert rows(durations.duration_distance(trips_df, march)) == [(2.0, 1.5)]


def test_busiest_month_requires_both_services_and_combines_years_by_default(spark):
    yellow = ["2022-02", "2023-02", "2023-05", "2023-05", *["2023-07"] * 9]
    green = ["2023-02", "2023-05"]
    trips_per_service = (
        [trip(f"{month}-10 10:00:00") for month in months] for months in (yellow, green)
    )
    trips_df = make_clean_df(spark, *trips_per_service)
    assert rows(timeline.busiest_month(trips_df)) == [(2, 2, 2, 1, 3, "February")]
    assert rows(timeline.busiest_month(trips_df, by_year=True)) == [
        (2023, 5, 2, 5, 1, 3, "May")
    ]


def test_in_progress_interval_spans_midnight_and_excludes_dropoff_time(spark):
    trips = [
        trip("2023-01-01 23:00:00", dropoff="2023-01-01 23:30:00"),
        trip("2023-01-01 23:30:00", dropoff="2023-01-02 00:30:00"),
        trip("2023-01-02 23:00:00", dropoff="2023-01-03 00:00:00"),
    ]
    assert_rows(
        timeline.peak_trips_in_progress(make_clean_df(spark, trips)),
        [
            (YELLOW, date(2023, 1, 1), 1, datetime(2023, 1, 1, 23)),
            (YELLOW, date(2023, 1, 2), 1, datetime(2023, 1, 2)),
        ],
    )


def test_reversal_cancels_one_charge_of_equal_amount(spark):
    amounts = [10.0, 10.0, 10.0, -10.0, -10.0, -5.0, 0.0]
    trips_df = make_normalized_df(
        spark, [trip(fare_amount=fare, pulocationid=None) for fare in amounts]
    )
    assert rows(quality.fare_reversals(trips_df)) == [
        (YELLOW, date(2023, 1, 1), 3, 3, 2, 20.0, 1)
    ]


def test_profile_distinguishes_large_ids_but_not_signed_zeros(spark):
    values = [(2**62, 0.0), (2**62 + 1, -0.0)]
    trips_df = make_normalized_df(
        spark, [trip(pulocationid=zone, fare_amount=fare) for zone, fare in values]
    )
    profile_df = quality.column_profile(trips_df).filter("row_count > 0")
    distinct_counts = dict(rows(profile_df.select("column_name", "distinct_count")))
    assert (distinct_counts["pulocationid"], distinct_counts["fare_amount"]) == (2, 1)


def test_outages_extend_to_period_boundaries(spark):
    february_times = (
        datetime(2023, 2, 1) + timedelta(hours=3 * step) for step in range(8 * 28 + 1)
    )
    outage_time = datetime(2023, 2, 10, 3)
    near_outage_time = datetime(2023, 2, 20, 3)
    pickups = [
        time for time in february_times if time not in (outage_time, near_outage_time)
    ]
    trips_df = make_clean_df(
        spark, [*map(trip, map(str, pickups)), trip("2023-02-20 00:00:01")]
    )
    assert_rows(
        timeline.service_outages(trips_df, Period.of("2023-01-01", "2023-03-31")),
        [
            ("yellow", datetime(2023, 1, 1), datetime(2023, 2, 1), 31 * 24.0),
            ("yellow", datetime(2023, 2, 10), datetime(2023, 2, 10, 6), 6.0),
            ("yellow", datetime(2023, 3, 1), datetime(2023, 4, 1), 31 * 24.0),
            ("green", datetime(2023, 1, 1), datetime(2023, 4, 1), 90 * 24.0),
        ],
    )


def test_same_day_in_different_months_is_counted_separately(spark):
    high_fare_trips = [
        trip(f"2023-0{month}-05 10:00:00", fare_amount=60.0) for month in (1, 2, 2)
    ]
    period = Period.of("2023-01-01", "2023-02-28")
    daily_df = fares.high_fare_short_by_day(
        make_clean_df(spark, high_fare_trips), period, miles_under=3
    )
    assert rows(daily_df) == [(date(2023, 1, 5), 5, 1), (date(2023, 2, 5), 5, 2)]


def test_correlation_does_not_overflow_on_extreme_distance(spark):
    trips = [trip(secs=600), trip(secs=600), trip(secs=900, trip_distance=1e200)]
    correlation_df = durations.correlation(
        durations.duration_distance(make_clean_df(spark, trips))
    )
    assert_rows(correlation_df, [("all", 3, 1.0), ("trimmed", 2, None)])
