"""Streaming aggregations whose state grows with boroughs and time range, not with trip volume."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.analyses.timeline import daily_counts, flag_daily_anomalies
from cabstand.functions import times
from cabstand.operators.counting import trip_count
from cabstand.operators.zones import attach_zone, explode_trip_ends
from cabstand.sources.stored_table import StoredTable
from cabstand.streaming.job import StreamJob

WINDOW_KEY = ("window_start", "pickup_borough")


def start_borough_counts(job: StreamJob, zones: DataFrame) -> StreamingQuery:
    """Write pickup and dropoff counts and last pickup per service and borough to ``job.table``."""
    counts = (
        explode_trip_ends(job.trips(), "service_color", "pickup_ts")
        .join(zones, "locationid", "left")
        .groupBy("service_color", "trip_end", "borough")
        .agg(trip_count(), F.max("pickup_ts").alias("last_pickup_ts"))
    )
    return job.for_each_batch(counts, "complete", job.table.replace)


def start_daily_anomalies(job: StreamJob) -> StreamingQuery:
    """Write daily counts per service to ``job.table``, flagging outliers from the monthly mean.

    A late-arriving trip changes the mean for its whole month, so each batch recomputes all flags.
    """
    return job.for_each_batch(
        daily_counts(job.trips()),
        "complete",
        lambda df, label: job.table.replace(
            flag_daily_anomalies(df, ["service_color"]), label
        ),
    )


def upsert_windows(table: StoredTable, windows: DataFrame, label: str) -> None:
    """Upsert the updated windows and periodically compact to remove superseded versions."""
    table.merge_recent(table.append(windows, label), WINDOW_KEY)


def start_sliding_demand(
    job: StreamJob, zones: DataFrame, length: str = "1 hour", step: str = "15 minutes"
) -> StreamingQuery:
    """Aggregate pickups and fares per borough over windows of ``length`` that slide by ``step``.

    Each batch upserts the windows it updated, so open windows are visible immediately. The
    watermark is only used to evict state for completed months.
    """
    windows = (
        attach_zone(job.timely_trips(), zones, "pickup")
        .groupBy(F.window("event_time", length, step), "pickup_borough")
        .agg(trip_count(), F.sum("fare_amount").alias("fare_sum"))
        .withColumn("window_start", times.from_seconds(F.unix_seconds("window.start")))
        .select(*WINDOW_KEY, "trip_count", "fare_sum")
    )
    return job.for_each_batch(windows, "update", partial(upsert_windows, job.table))


def read_sliding_demand(job: StreamJob) -> DataFrame:
    return job.table.read_newest(WINDOW_KEY)
