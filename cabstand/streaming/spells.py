"""Sessionize each zone's pickups using an inactivity gap.

A session window would sort all of a hot zone's pickups in one task and not expose open sessions.
Instead, pickups are pre-aggregated into gap-sized time buckets, which cannot span sessions, and the
buckets are merged. Closed sessions are stored as the table's rows and open ones in its ledger.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.functions import times
from cabstand.operators.counting import running_total, sum_columns, trip_count
from cabstand.operators.materialize import checkpoint
from cabstand.sources.stored_table import LEDGER, StoredTable
from cabstand.streaming.job import StreamJob

GAP_SECS = 600
MIN_TRIPS = 2

_SESSION_COLUMNS = ("pulocationid", "first_pickup_ts", "last_pickup_ts", "trip_count")


def _build_partial_sessions(trips: DataFrame, services: Sequence[str]) -> DataFrame:
    """Aggregate pickups by zone and time bucket, recording each service's latest file month."""
    bucket = times.truncate_seconds(
        times.to_seconds(F.col("pickup_ts")), GAP_SECS
    ).alias("slot")
    latest_months = [
        F.max(F.when(F.col("service_color") == service, F.col("file_month"))).alias(
            service
        )
        for service in services
    ]
    return (
        trips.filter("pulocationid IS NOT NULL")
        .groupBy("pulocationid", bucket)
        .agg(
            F.min("pickup_ts").alias("first_pickup_ts"),
            F.max("pickup_ts").alias("last_pickup_ts"),
            trip_count(),
            *latest_months,
        )
        .drop("slot")
    )


def _merge_sessions(partial_sessions: DataFrame, services: Sequence[str]) -> DataFrame:
    """Merge each zone's partial sessions that overlap or are at most ``GAP_SECS`` apart."""
    window = Window.partitionBy("pulocationid").orderBy("first_pickup_ts")
    previous_end = F.max("last_pickup_ts").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = (
        times.seconds_between(previous_end, F.col("first_pickup_ts")) > GAP_SECS
    )
    # Break ties on start time so that the row that opens the session is counted first.
    session_id = running_total(
        "opens", ["pulocationid"], "first_pickup_ts", F.desc("opens")
    )
    return (
        partial_sessions.withColumn("opens", F.when(is_new_session, 1).otherwise(0))
        .withColumn("spell", session_id)
        .groupBy("pulocationid", "spell")
        .agg(
            F.min("first_pickup_ts").alias("first_pickup_ts"),
            F.max("last_pickup_ts").alias("last_pickup_ts"),
            *sum_columns("trip_count"),
            *(F.max(service).alias(service) for service in services),
        )
        .drop("spell")
    )


def _filter_reportable_sessions(sessions: DataFrame) -> DataFrame:
    return sessions.filter(F.col("trip_count") >= MIN_TRIPS).select(*_SESSION_COLUMNS)


def update_sessions(
    table: StoredTable, trips: DataFrame, label: str, services: Sequence[str]
) -> None:
    """Merge a batch into the open sessions and append those that close. Skip a replayed last batch.

    A session closes once it ends more than the gap before the slowest service's latest month.
    """
    head = table.head()
    if head.label == label:
        return
    partial_sessions = _build_partial_sessions(trips, services)
    if head.ledger:
        partial_sessions = partial_sessions.unionByName(table.read(LEDGER, head))
    sessions = checkpoint(_merge_sessions(partial_sessions, services))
    latest_months = sessions.agg(
        *(F.trunc(F.max(service), "month") for service in services)
    ).first()
    expired = F.lit(False)
    if all(latest_months):
        watermark = times.date_literal(min(latest_months)).cast("timestamp_ntz")
        expired = times.seconds_between(F.col("last_pickup_ts"), watermark) > GAP_SECS
    closed = _filter_reportable_sessions(sessions.filter(expired))
    active = sessions.filter(~expired)
    table.merge_recent(
        table.append(closed, label, ledger=active, after=replace(head, ledger=()))
    )


def start_busy_spells(job: StreamJob) -> StreamingQuery:
    """Sessionize pickups per zone with services combined, across micro-batches and restarts."""
    return job.for_each_batch(
        job.timely_trips().select(
            "service_color", "file_month", "pulocationid", "pickup_ts"
        ),
        "append",
        lambda batch, label: update_sessions(
            job.table, batch, label, list(job.inboxes)
        ),
    )


def read_busy_sessions(job: StreamJob, include_open: bool = True) -> DataFrame:
    """Read the closed sessions and, if ``include_open``, the current state of the open ones."""
    head = job.table.head()
    closed = job.table.read(at=head)
    if not include_open:
        return closed
    return closed.unionByName(_filter_reportable_sessions(job.table.read(LEDGER, head)))
