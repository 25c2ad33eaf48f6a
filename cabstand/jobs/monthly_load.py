"""Incremental, exactly-once load of deliveries into a stored table of enriched trips.

A delivery is one service's file for one month and must be provided in full. Its trips and its
ledger entry are committed atomically, so an interrupted load is safe to rerun.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions import trip
from cabstand.functions.times import date_literal
from cabstand.operators.cleaning import clean
from cabstand.operators.counting import trip_count
from cabstand.operators.frames import require_no_nulls
from cabstand.operators.materialize import checkpoint, join_hint
from cabstand.operators.zones import enrich_with_zones
from cabstand.sources.stored_table import LEDGER, Commit, StoredTable

logger = logging.getLogger(__name__)

DELIVERY_COLUMNS = ("service_color", "source_file", "file_month")
PARTITION_COLUMNS = ("service_color", "pickup_month")


def get_pending_deliveries(
    table: StoredTable, df: DataFrame, commit: Commit
) -> DataFrame:
    """Return the deliveries in ``df`` that are not in the table's ledger as of ``commit``."""
    incoming = df.select(*DELIVERY_COLUMNS).distinct()
    if not commit.rows:
        return incoming
    return incoming.join(
        table.read(LEDGER, commit), list(DELIVERY_COLUMNS), "left_anti"
    )


def load_deliveries(
    table: StoredTable, df: DataFrame, zones: DataFrame, months_per_commit: int = 1
) -> list[date]:
    """Clean, enrich and append the new deliveries in normalized ``df``; return their months.

    An interruption loses at most ``months_per_commit`` months of progress. Late-arriving trips go
    into new files in their pickup month's partition, so existing trips are not read or rewritten.
    """
    head = table.head()
    pending = checkpoint(get_pending_deliveries(table, df, head))
    require_no_nulls(pending)
    hint = join_hint(pending)
    months = sorted(
        row.file_month for row in pending.select("file_month").distinct().collect()
    )
    batches = [
        months[i : i + months_per_commit]
        for i in range(0, len(months), months_per_commit)
    ]
    if not batches and not head.rows:
        # The initial load creates the table even if the input is empty.
        batches = [[]]
    for batch in batches:
        in_batch = F.col("file_month").isin([date_literal(month) for month in batch])
        deliveries = pending.filter(in_batch)
        new_df = df.filter(in_batch).join(
            deliveries.hint(hint), list(DELIVERY_COLUMNS), "left_semi"
        )
        trips = enrich_with_zones(clean(new_df), zones).select("*", trip.pickup_month())
        head = table.append(
            trips, "load", PARTITION_COLUMNS, ledger=deliveries, after=head
        )
        logger.info(
            "loaded the deliveries of %s into %s", list(map(str, batch)), table.folder
        )
    return months


def load_summary(table: StoredTable) -> DataFrame:
    """Return reconciliation totals per service, pickup month and delivery month."""
    has_boroughs = (
        F.col("pickup_borough").isNotNull() & F.col("dropoff_borough").isNotNull()
    )
    return (
        table.read()
        .groupBy(*PARTITION_COLUMNS, "file_month")
        .agg(
            trip_count(),
            F.sum("fare_amount").alias("fare_sum"),
            F.count_if(has_boroughs).alias("located_trips"),
        )
    )
