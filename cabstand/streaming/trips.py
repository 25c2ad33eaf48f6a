"""Streaming jobs that write enriched trips, fare alerts and deduplicated trips."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cabstand.defaults import EXTREME_FARE_PER_MILE
from cabstand.functions import trip
from cabstand.operators.materialize import checkpoint, fits_broadcast
from cabstand.operators.zones import attach_zone, enrich_with_zones
from cabstand.schema import TRIP_KEY
from cabstand.sources.stored_table import Commit, StoredTable
from cabstand.streaming.job import StreamJob


def start_enriched_trips(job: StreamJob, zones: DataFrame) -> StreamingQuery:
    """Append cleaned trips with pickup and dropoff zones. Read them with ``job.read_appended``."""
    job = job.with_open_files()
    return job.append_to_files(
        enrich_with_zones(job.trips(), zones), ["service_color", "file_month"]
    )


def fare_alerts(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return trips with a high fare for a short distance or an extreme fare per mile."""
    is_extreme_rate = F.coalesce(
        trip.fare_per_mile() > EXTREME_FARE_PER_MILE, F.lit(False)
    )
    return (
        attach_zone(trips, zones, "pickup")
        .select(
            "service_color",
            "pickup_ts",
            "pulocationid",
            "pickup_zone",
            "fare_amount",
            "trip_distance",
            trip.fare_per_mile(),
            trip.is_high_fare_short().alias("high_fare_short"),
            is_extreme_rate.alias("extreme_rate"),
        )
        .filter("high_fare_short OR extreme_rate")
    )


def start_fare_alerts(job: StreamJob, zones: DataFrame) -> StreamingQuery:
    """Append :func:`fare_alerts` as trips arrive. Read them with ``job.read_appended``."""
    job = job.with_open_files()
    return job.append_to_files(fare_alerts(job.trips(), zones), ["service_color"])


def read_duplicate_candidates(
    table: StoredTable, at: Commit, batch: DataFrame
) -> DataFrame:
    """Read stored trips matching the batch's pickup dates or, for a small batch, its pickup times.

    Files are sorted by time, so predicate pushdown skips most of the batch's latest date, which is
    the partition still being loaded.
    """
    pickup_date = F.col("pickup_date").cast("string")
    pickup_ts = F.col("pickup_ts")
    min_ts_by_date = dict(
        batch.groupBy(pickup_date).agg(F.min(pickup_ts).cast("string")).collect()
    )
    candidates = table.read_partitions(min_ts_by_date, at)
    if min_ts_by_date:
        day_start, min_ts = (
            F.lit(ts).cast("timestamp_ntz") for ts in max(min_ts_by_date.items())
        )
        candidates = candidates.filter((pickup_ts < day_start) | (pickup_ts >= min_ts))
    pickup_times = batch.select(pickup_ts).distinct()
    if fits_broadcast(pickup_times):
        return candidates.join(F.broadcast(pickup_times), "pickup_ts", "left_semi")
    return candidates


def append_new_trips(table: StoredTable, trips: DataFrame, label: str) -> None:
    """Deduplicate ``trips`` and idempotently append those not already in the table."""
    head = table.head()
    batch = checkpoint(trips.select(*TRIP_KEY, trip.pickup_date()))
    combined = batch.withColumn("stored", F.lit(False))
    if head.rows:
        existing = read_duplicate_candidates(table, head, batch).withColumn(
            "stored", F.lit(True)
        )
        combined = combined.unionByName(existing)
    deduplicated = combined.groupBy(*batch.columns).agg(
        F.bool_or("stored").alias("stored")
    )
    new_trips = deduplicated.filter("NOT stored").drop("stored")
    head = table.append(
        new_trips, label, ["pickup_date"], sort_by=["pickup_ts"], after=head
    )
    table.merge_recent(head)


def start_distinct_trips(job: StreamJob) -> StreamingQuery:
    """Append the first occurrence of each trip, dropping duplicates however late they arrive.

    No watermark could safely evict a trip, so the state store would grow into a second copy of the
    table. Instead, each batch is deduplicated against the table's matching date partitions.
    """
    return job.for_each_batch(
        job.trips().select(*TRIP_KEY),
        "append",
        lambda batch, label: append_new_trips(job.table, batch, label),
    )


def read_distinct_trips(job: StreamJob) -> DataFrame:
    return job.table.read().select(*TRIP_KEY)
