from datetime import date
from math import inf, nan

from cabstand.analyses import revenue, sharing
from cabstand.schema import GREEN, YELLOW
from tests.building import make_clean_df, make_normalized_df, trip
from tests.comparing import assert_rows

JANUARY = date(2023, 1, 1)


def test_revenue_statement_sums_finite_amounts_and_counts_mismatched_totals(spark):
    card_payment = {"payment_type": 1, "tip_amount": 2.0, "extra": 1.0}
    yellow = [
        trip(**card_payment, tolls_amount=3.0, airport_fee=1.5, total_amount=17.504),
        trip(**card_payment, tolls_amount=nan, airport_fee=inf, total_amount=13.006),
    ]
    green = [trip(fare_amount=0.0, tip_amount=-1.0, ehail_fee=0.5, total_amount=-0.5)]
    assert_rows(
        revenue.monthly_revenue_statement(make_clean_df(spark, yellow, green)),
        [
            (YELLOW, JANUARY, 1, 2, 20.0, 4.0, 3.0, 3.5, 30.51, 20.0, 1),
            (GREEN, JANUARY, None, 1, 0.0, -1.0, 0.0, 0.5, -0.5, None, 0),
        ],
    )


def test_reversal_cancels_only_one_exactly_matching_trip(spark):
    cancelled = [
        trip(fare_amount=fare, pulocationid=None) for fare in (10.0, 10.0, -10.0, -10.0)
    ]
    unmatched = [trip(fare_amount=fare) for fare in (8.0, -4.0, 0.0, -0.0)]
    other_month_trips = [
        trip("2009-01-02 10:00:00"),
        trip("2023-02-02 10:00:00", fare_amount=-7.0),
    ]
    trips_df = make_normalized_df(
        spark, cancelled + unmatched + other_month_trips, [trip(fare_amount=-8.0)]
    )
    assert_rows(
        revenue.net_monthly_trips(trips_df),
        [(YELLOW, 1, 6, 2, 1, 3, 38.0, 10.0, 10.0, 18.0)],
    )


def test_pairs_consecutive_solo_trips_across_midnight(spark):
    pickup_times = ["01 23:45:00", "01 23:55:00", "02 00:05:00", "02 00:06:00"]
    yellow = [
        trip(f"2023-01-{time}")
        for time in (*pickup_times, pickup_times[0], "02 00:16:01", "09 12:00:00")
    ]
    green = [
        trip("2023-01-02 00:06:00"),
        trip("2023-01-09 12:00:00", passenger_count=2),
    ]
    green += [
        trip("2023-01-09 12:00:00", pulocationid=2, dolocationid=1),
        trip(pulocationid=None),
    ]
    shareable_df = sharing.shareable_solo_trips(make_clean_df(spark, yellow, green))
    assert_rows(shareable_df, [(1, 2, 7, 5, 5, 2), (2, 1, 1, 0, 0, 0)])
