"""Check that table loads are idempotent and independent of delivery order."""

from datetime import date
from pathlib import Path

import pytest

from cabstand.jobs import daily_counts, monthly_load, reissues
from cabstand.operators.cleaning import clean, normalize_trips
from cabstand.operators.zones import enrich_with_zones
from cabstand.plans.catalog import with_shared_views
from cabstand.schema import YELLOW
from cabstand.sources.tables import read_rows, read_trips
from tests.building import make_clean_df, make_normalized_df, trip, trip_table
from tests.comparing import assert_matches_sql, assert_rows, rows

FIRST_HALF_FILTER = "file_month < DATE '2023-07-01'"


def test_retried_load_matches_uninterrupted_load(
    spark, awkward_tables, zones, table, stop_at_commit
):
    source_df = read_rows(spark, awkward_tables)
    initial = monthly_load.load_deliveries(
        table, source_df.filter(FIRST_HALF_FILTER), zones, 6
    )
    with stop_at_commit(2):
        monthly_load.load_deliveries(table, source_df, zones)
    resumed = monthly_load.load_deliveries(table, source_df, zones, 6)
    assert [month.month for month in initial + resumed] == [
        1,
        2,
        3,
        4,
        5,
        6,
        8,
        9,
        10,
        11,
        12,
    ]
    assert monthly_load.load_deliveries(table, source_df, zones) == []

    expected = enrich_with_zones(clean(source_df), zones)
    assert_rows(table.read().select(*expected.columns), rows(expected))
    summary_sql = """
        SELECT service_color, pickup_month, file_month, count(*) AS trip_count,
            sum(fare_amount) AS fare_sum, count(pickup_borough || dropoff_borough) AS located_trips
        FROM located GROUP BY ALL
    """
    assert_matches_sql(
        monthly_load.load_summary(table), with_shared_views(summary_sql), awkward_tables
    )


def test_new_file_for_loaded_month_appends_late_arriving_trips(spark, zones, table):
    march = {"file_month": date(2023, 3, 1)}
    initial = [trip("2023-01-05 10:00:00"), trip("2023-03-05 10:00:00")]
    monthly_load.load_deliveries(table, make_normalized_df(spark, initial), zones)
    late = trip("2023-01-06 10:00:00", source_file="straggler.csv", **march)
    monthly_load.load_deliveries(
        table, make_normalized_df(spark, [*initial, late, late]), zones
    )
    assert table.read().count() == 4
    january_glob = "rows/*/service_color=yellow/pickup_month=2023-01-01/*.parquet"
    assert len(list(Path(table.folder).glob(january_glob))) == 2


def test_empty_input_produces_empty_table(spark, zones, table):
    monthly_load.load_deliveries(table, make_normalized_df(spark), zones)
    assert rows(monthly_load.load_summary(table)) == []


def test_null_source_file_raises_instead_of_dropping_rows(spark, zones, table):
    invalid_df = make_normalized_df(spark, [trip(), trip(source_file=None)])
    with pytest.raises(ValueError, match="source_file"):
        monthly_load.load_deliveries(table, invalid_df, zones)
    with pytest.raises(ValueError, match="source_file"):
        reissues.store_originals(table, invalid_df)
    assert not table.commits()


def test_daily_counts_merge_is_idempotent(spark, awkward_tables, table, stop_at_commit):
    trips = read_trips(spark, awkward_tables)
    second_half_df = trips.filter(f"NOT {FIRST_HALF_FILTER}")
    assert daily_counts.merge_delivery(table, trips.filter(FIRST_HALF_FILTER), "spring")
    with stop_at_commit(1):
        daily_counts.merge_delivery(table, second_half_df, "autumn")
    assert daily_counts.merge_delivery(table, second_half_df, "autumn")
    sql = with_shared_views(f"""
        SELECT service_color, pickup_date, pulocationid, count(*) AS trip_count,
            count(*) FILTER ({FIRST_HALF_FILTER}) AS initial_count, max(file_month) AS last_file_month
        FROM trips GROUP BY ALL
    """)
    assert_matches_sql(daily_counts.read_daily_counts(table), sql, awkward_tables)
    table.compact(daily_counts.KEY_COLUMNS)
    assert not daily_counts.merge_delivery(table, second_half_df, "autumn")
    assert_matches_sql(table.read(), sql, awkward_tables)


def test_merge_writes_only_affected_keys(spark, table):
    trips = [trip(pulocationid=zone) for zone in (1, 2, None)]
    daily_counts.merge_delivery(table, make_clean_df(spark, trips), "first")
    daily_counts.merge_delivery(table, make_clean_df(spark, trips[2:]), "second")
    stored_df = table.read().select("pulocationid", "trip_count")
    assert_rows(stored_df, [(1, 1), (2, 1), (None, 1), (None, 2)])


REVISIONS = {
    "original": [("a", 0, 1.0), ("a", 0, 1.0), ("A", 0, 2.0), ("emptied", 0, 3.0)],
    "older": [("a", 1, 4.0), ("emptied", 1, 5.0)],
    "newer": [("a", 2, 6.0), ("a", 2, 6.0), ("emptied", 2, -1.0), ("new", 1, 7.0)],
}


def make_revision_df(spark, name: str):
    trips = [
        trip(source_file=f, revision=r, fare_amount=fare)
        for f, r, fare in REVISIONS[name]
    ]
    return normalize_trips(
        spark.createDataFrame(trip_table(YELLOW, trips, revision="int"))
    )


def read_current_revisions(table) -> list[tuple]:
    return rows(
        reissues.read_current_trips(table).select(
            "source_file", "revision", "fare_amount"
        )
    )


@pytest.mark.parametrize(
    "order", [["original", "older", "newer", "newer"], ["newer", "older", "original"]]
)
def test_keeps_latest_revision_regardless_of_load_order(spark, table, order):
    for name in order:
        reissues.apply_revisions(table, make_revision_df(spark, name))
    expected = [("a", 2, 6.0), ("a", 2, 6.0), ("A", 0, 2.0), ("new", 1, 7.0)]
    assert_rows(read_current_revisions(table), expected)


def test_interrupted_reissue_preserves_original_rows(spark, table, stop_at_commit):
    reissues.store_originals(
        table, make_revision_df(spark, "original").drop("revision")
    )
    with stop_at_commit(1):
        reissues.apply_revisions(table, make_revision_df(spark, "newer"))
    assert_rows(read_current_revisions(table), REVISIONS["original"])


def test_reissue_compaction_preserves_current_rows(spark, table, stop_at_commit):
    for name in ("original", "newer"):
        reissues.apply_revisions(table, make_revision_df(spark, name))
    before = rows(reissues.read_current_trips(table))
    with stop_at_commit(2):
        reissues.compact_trips(table)
    assert_rows(reissues.read_current_trips(table), before)
    reissues.compact_trips(table)
    table.remove_own_unused()
    reissues.apply_revisions(table, make_revision_df(spark, "original"))

    assert_rows(reissues.read_current_trips(table), before)
    assert (
        table.read().count() == 4
        and len(list(Path(table.folder).rglob("*.parquet"))) == 2
    )
    expected = [
        ("a", 2, 2, 12.0),
        ("A", 0, 1, 2.0),
        ("new", 1, 1, 7.0),
        ("emptied", 2, 0, 0.0),
    ]
    assert_rows([row[:4] for row in rows(reissues.file_summary(table))], expected)
