"""Check that streaming results match batch results across micro-batches and restarts."""

import re
import uuid
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cabstand.analyses import boroughs, timeline
from cabstand.operators.materialize import BROADCAST_LIMIT_SETTING
from cabstand.operators.zones import attach_zone, enrich_with_zones
from cabstand.schema import GREEN, SERVICES, TRIP_KEY, YELLOW
from cabstand.session import overriding
from cabstand.streaming import counts, spells, trips
from cabstand.streaming.job import StreamJob
from tests.building import edge_case_trips, make_clean_df, trip, trip_table
from tests.comparing import assert_rows, rows

TRIPS_BY_SERVICE = {
    YELLOW: edge_case_trips(500, seed=3),
    GREEN: edge_case_trips(200, seed=4),
}


@pytest.fixture
def job(spark, tmp_path) -> StreamJob:
    for service in SERVICES:
        (tmp_path / service).mkdir()
    inboxes = {service: str(tmp_path / service) for service in SERVICES}
    return StreamJob(spark, inboxes, str(tmp_path / "job"), state_partitions=2)


@pytest.fixture(scope="module")
def all_trips(spark):
    return make_clean_df(spark, TRIPS_BY_SERVICE[YELLOW], TRIPS_BY_SERVICE[GREEN])


def write_to_inbox(job: StreamJob, service: str, records: list[dict]) -> None:
    pq.write_table(
        trip_table(service, records), f"{job.inboxes[service]}/{uuid.uuid4()}.parquet"
    )


def delete_last_checkpoint_commit(job: StreamJob) -> None:
    """Simulate a crash between writing a batch to the sink and committing it to the checkpoint."""
    commit_log = Path(job.folder, "checkpoint", "commits")
    last_batch_id = max(int(entry.name) for entry in commit_log.glob("[0-9]*"))
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commit_log / name).unlink(missing_ok=True)


def feed(job: StreamJob, start_query, in_month_order: bool = False) -> None:
    """Write three input batches, run the query after each, and force a replay of the second."""
    end_months = {YELLOW: (3, 11, 12), GREEN: (1, 2, 12)}
    for batch_index in range(3):
        for service, service_trips in TRIPS_BY_SERVICE.items():
            batch = service_trips[batch_index::3]
            if in_month_order:
                prev_end_month, end_month = (0, *end_months[service])[
                    batch_index : batch_index + 2
                ]
                batch = [
                    row
                    for row in service_trips
                    if prev_end_month < row["file_month"].month <= end_month
                ]
            write_to_inbox(job, service, batch)
        start_query().awaitTermination()
        if batch_index == 1:
            delete_last_checkpoint_commit(job)


def filter_in_month_trips(trips_df):
    return trips_df.filter(
        F.trunc(F.to_date("pickup_ts"), "month") == F.col("file_month")
    )


def test_enriched_trips_are_written_exactly_once(job, zones, all_trips):
    feed(job, lambda: trips.start_enriched_trips(job, zones))
    assert_rows(job.read_appended(), rows(enrich_with_zones(all_trips, zones)))


def test_enriched_trips_are_written_in_arrival_order_without_sorting(job, zones):
    original_conf = job.spark.conf.getAll
    write_to_inbox(
        job,
        YELLOW,
        [trip(file_month=date(2023, month, 1)) for month in (3, 1, 2, 3, 1)],
    )
    trips.start_enriched_trips(job, zones).awaitTermination()
    # The file sink's metadata log lists each task's files in the order they were opened.
    metadata_log = Path(job.folder, "table", "_spark_metadata", "0").read_text()
    assert re.findall(r"service_color=yellow/file_month=2023-(\d+)", metadata_log) == [
        "03",
        "01",
        "02",
    ]
    assert job.read_appended().count() == 5
    assert job.spark.conf.getAll == original_conf


def test_fare_alerts_are_emitted_exactly_once(job, zones, all_trips):
    feed(job, lambda: trips.start_fare_alerts(job, zones))
    expected = []
    for fare, miles in rows(all_trips.select("fare_amount", "trip_distance")):
        flags = (fare > 50 and miles < 1, miles > 0 and fare / miles > 10_000)
        expected += [(fare, miles, *flags)] if any(flags) else []
    alerts_df = job.read_appended()
    assert_rows(
        alerts_df.select("fare_amount", "trip_distance", *alerts_df.columns[-2:]),
        expected,
    )


@pytest.mark.parametrize("broadcast_limit", ["1000000", "0"])
def test_deduplicates_trips_regardless_of_lateness(job, all_trips, broadcast_limit):
    with overriding(job.spark, {BROADCAST_LIMIT_SETTING: broadcast_limit}):
        feed(job, lambda: trips.start_distinct_trips(job))
    assert_rows(trips.read_distinct_trips(job), set(rows(all_trips.select(*TRIP_KEY))))


def test_borough_counts_match_batch_results(job, zones, all_trips):
    feed(job, lambda: counts.start_borough_counts(job, zones))
    actual_df = job.table.read()
    assert_rows(
        actual_df.drop("last_pickup_ts"),
        rows(boroughs.count_by_borough(all_trips, zones)),
    )
    assert rows(actual_df.agg(F.max("last_pickup_ts"))) == rows(
        all_trips.agg(F.max("pickup_ts"))
    )


def test_daily_anomaly_flags_match_batch_results(job, all_trips):
    feed(job, lambda: counts.start_daily_anomalies(job))
    expected_df = timeline.flag_daily_anomalies(
        timeline.daily_counts(all_trips), ["service_color"]
    )
    assert_rows(job.table.read(), rows(expected_df))


def test_late_trips_update_anomaly_flags_in_running_stream(job):
    query = counts.start_daily_anomalies(replace(job, interval="100 milliseconds"))
    try:
        write_to_inbox(job, GREEN, [trip("2023-02-01 10:00:00")])
        query.processAllAvailable()
        assert rows(job.table.read()) == [(GREEN, date(2023, 2, 1), 1, 1 / 28, True)]
        write_to_inbox(job, GREEN, [trip("2023-02-02 10:00:00")] * 27)
        query.processAllAvailable()
        assert min(rows(job.table.read())) == (GREEN, date(2023, 2, 1), 1, 1.0, False)
    finally:
        query.stop()


def test_on_time_trips_are_counted_in_four_sliding_windows(job, zones, all_trips):
    feed(job, lambda: counts.start_sliding_demand(job, zones), in_month_order=True)
    pickup_counts, fare_totals = Counter(), Counter()
    enriched_df = attach_zone(filter_in_month_trips(all_trips), zones, "pickup")
    for pickup_ts, borough, fare in rows(
        enriched_df.select("pickup_ts", "pickup_borough", "fare_amount")
    ):
        quarter_hour = pickup_ts.replace(minute=pickup_ts.minute // 15 * 15, second=0)
        for window_start in (
            quarter_hour - timedelta(minutes=15 * offset) for offset in range(4)
        ):
            pickup_counts[window_start, borough] += 1
            fare_totals[window_start, borough] += fare
    expected = [(*key, count, fare_totals[key]) for key, count in pickup_counts.items()]
    assert_rows(counts.read_sliding_demand(job), expected)


def test_watermark_does_not_advance_past_idle_service(job, zones):
    service_months = [
        (GREEN, 1),
        (YELLOW, 1),
        (YELLOW, 5),
        (YELLOW, 8),
        (YELLOW, 11),
        (GREEN, 1),
    ]
    for service, month in service_months:
        write_to_inbox(job, service, [trip(f"2023-{month:02}-01 00:00:00")])
        counts.start_sliding_demand(job, zones).awaitTermination()
    earliest_window = min(rows(counts.read_sliding_demand(job)))
    assert earliest_window == (datetime(2022, 12, 31, 23, 15), "Alder", 3, 30.0)


def test_expired_windows_are_evicted_from_state_but_retained_in_table(job, zones):
    for month in (1, 4, 7):
        for service in SERVICES:
            write_to_inbox(job, service, [trip(f"2023-{month:02}-15 12:00:00")])
        query = counts.start_sliding_demand(job, zones)
        query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2 * 4
    assert counts.read_sliding_demand(job).count() == 3 * 4


def test_sessions_are_independent_of_batch_boundaries(job, all_trips):
    feed(job, lambda: spells.start_busy_spells(job), in_month_order=True)
    sessions = defaultdict(list)
    for zone, pickup_ts in sorted(
        rows(
            filter_in_month_trips(all_trips)
            .select("pulocationid", "pickup_ts")
            .dropna()
        )
    ):
        if (
            not sessions[zone]
            or (pickup_ts - sessions[zone][-1][-1]).total_seconds() > 600
        ):
            sessions[zone].append([])
        sessions[zone][-1].append(pickup_ts)
    expected = [
        (zone, session[0], session[-1], len(session))
        for zone in sessions
        for session in sessions[zone]
        if session[1:]
    ]
    assert_rows(spells.read_busy_sessions(job), expected)


def test_session_stays_open_until_both_services_advance_past_its_month(job):
    def process_batch(service: str, *pickups: str) -> list[tuple]:
        write_to_inbox(job, service, [trip(pickup) for pickup in pickups])
        spells.start_busy_spells(job).awaitTermination()
        return rows(spells.read_busy_sessions(job, include_open=False))

    assert not process_batch(
        YELLOW, "2023-01-31 23:40:00", "2023-02-01 00:00:00", "2023-05-01 09:00:00"
    )
    assert not process_batch(GREEN, "2023-01-31 23:50:00", "2023-02-20 09:00:00")
    closed_sessions = process_batch(
        GREEN, "2023-02-01 00:10:00", "2023-02-01 00:20:01", "2023-03-01 09:00:00"
    )
    assert closed_sessions == [
        (1, datetime(2023, 1, 31, 23, 40), datetime(2023, 2, 1, 0, 10), 4)
    ]


def test_deduplication_reads_only_matching_date_partitions(spark, table):
    week_trips = [
        trip(f"2023-01-0{day} 10:0{minute}:00")
        for day in range(1, 8)
        for minute in range(5)
    ]
    trips.append_new_trips(table, make_clean_df(spark, week_trips), "week")
    batch_df = make_clean_df(spark, week_trips[10:12]).withColumn(
        "pickup_date", F.to_date("pickup_ts")
    )
    candidates_df = trips.read_duplicate_candidates(table, table.head(), batch_df)
    partitions = {Path(file).parent.name for file in candidates_df.inputFiles()}
    assert partitions == {"pickup_date=2023-01-03"} and candidates_df.count() == 2
    trips.append_new_trips(
        table, make_clean_df(spark, [trip("2023-05-01 10:00:00")]), "a new day"
    )
    assert table.read().count() == 36


def test_upsert_windows_compacts_superseded_versions(spark, table):
    for version in range(16):
        window_df = spark.sql(
            f"SELECT 0 AS window_start, 'Alder' AS pickup_borough, {version} AS n"
        )
        counts.upsert_windows(table, window_df, f"batch-{version}")
    assert rows(table.read()) == [(0, "Alder", 15)]
