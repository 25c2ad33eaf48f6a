"""Maintain a table of clean trips in which a file's latest revision supersedes its older rows.

Each revision is appended together with a ledger entry, and readers filter to the latest revision
per file. The cost of replacing a file therefore depends on the file's size, not the table's.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.analyses.deliveries import get_latest_revisions
from cabstand.operators.cleaning import clean
from cabstand.operators.counting import trip_count
from cabstand.operators.frames import require_no_nulls
from cabstand.operators.materialize import broadcast_if_small, checkpoint, join_hint
from cabstand.sources.stored_table import LEDGER, Commit, StoredTable

_REVISION_KEYS = ["source_file", "revision"]


def read_stored_revisions(
    table: StoredTable, commit: Commit | None = None
) -> DataFrame:
    """Return the latest stored ``revision`` of each ``source_file``."""
    return get_latest_revisions(table.read(LEDGER, commit))


def apply_revisions(table: StoredTable, df: DataFrame) -> None:
    """Append each file's latest ``revision`` in normalized ``df``, if newer than the stored one.

    Revisions are selected before cleaning, so one with no valid trips still supersedes older rows.
    """
    revisions = get_latest_revisions(df)
    head = table.head()
    if head.rows:
        stored = read_stored_revisions(table, head).withColumnRenamed(
            "revision", "stored"
        )
        revisions = revisions.join(stored, "source_file", "left")
        revisions = revisions.filter("stored IS NULL OR revision > stored").drop(
            "stored"
        )
    revisions = checkpoint(revisions)
    require_no_nulls(revisions)
    if head.rows and revisions.isEmpty():
        return
    new_df = df.join(revisions.hint(join_hint(revisions)), _REVISION_KEYS, "left_semi")
    table.append(clean(new_df), "revisions", ledger=revisions, after=head)


def store_originals(table: StoredTable, df: DataFrame) -> None:
    """Store initial deliveries as revision 0, skipping files that are already in the ledger."""
    apply_revisions(table, df.withColumn("revision", F.lit(0)))


def read_current_trips(table: StoredTable, commit: Commit | None = None) -> DataFrame:
    """Return the trips from the latest revision of each file."""
    commit = commit or table.head()
    superseded = table.read(LEDGER, commit).join(
        read_stored_revisions(table, commit), _REVISION_KEYS, "left_anti"
    )
    return table.read(at=commit).join(
        broadcast_if_small(superseded), _REVISION_KEYS, "left_anti"
    )


def compact_trips(table: StoredTable) -> None:
    """Atomically rewrite the table without its superseded revisions."""
    head = table.head()
    table.compact(rows=read_current_trips(table, head), after=head)


def file_summary(table: StoredTable) -> DataFrame:
    """Summarize the current trips of each file in the ledger, including files with none."""
    head = table.head()
    trips_by_file = read_current_trips(table, head).groupBy("source_file")
    totals = trips_by_file.agg(
        trip_count(),
        F.sum("fare_amount").alias("fare_sum"),
        F.min("pickup_ts").alias("first_pickup_ts"),
        F.max("pickup_ts").alias("last_pickup_ts"),
    )
    summary = read_stored_revisions(table, head).join(totals, "source_file", "left")
    return summary.fillna(0, ["trip_count", "fare_sum"])
