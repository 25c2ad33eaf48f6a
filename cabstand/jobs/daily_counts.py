"""Daily pickup counts per service and zone, updated incrementally from new deliveries.

For each key, ``trip_count`` is the total number of trips, ``initial_count`` is the number from the
initial load, and ``last_file_month`` is the latest month in which any of its trips was delivered.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions import trip
from cabstand.operators.counting import sum_columns, trip_count
from cabstand.operators.frames import union_tagged
from cabstand.sources.stored_table import StoredTable

KEY_COLUMNS = ("service_color", "pickup_date", "pulocationid")


def _aggregate_daily_counts(trips: DataFrame, initial: bool) -> DataFrame:
    return trips.groupBy("service_color", trip.pickup_date(), "pulocationid").agg(
        trip_count(),
        F.count_if(F.lit(initial)).alias("initial_count"),
        F.max("file_month").alias("last_file_month"),
    )


def read_daily_counts(table: StoredTable) -> DataFrame:
    return table.read_newest(KEY_COLUMNS)


def merge_delivery(table: StoredTable, trips: DataFrame, delivery_name: str) -> bool:
    """Add the clean trips of the named delivery, or return False if it is already merged.

    The first delivery starts the table. A later one writes only the keys that it touches, with
    their new totals, however far back its late trips reach.
    """
    label = f"delivery-{delivery_name}"
    head = table.head()
    if table.has(label):
        return False
    if not head.rows:
        table.append(_aggregate_daily_counts(trips, initial=True), label, after=head)
        return True
    counts_by_side = {
        "stored": table.read_newest(KEY_COLUMNS, head),
        "new": _aggregate_daily_counts(trips, initial=False),
    }
    updated_counts = (
        union_tagged(counts_by_side, "side")
        .groupBy(*KEY_COLUMNS)
        .agg(
            *sum_columns("trip_count", "initial_count"),
            F.max("last_file_month").alias("last_file_month"),
            F.bool_or(F.col("side") == "new").alias("touched"),
        )
        .filter("touched")
    )
    table.merge_recent(
        table.append(updated_counts.drop("touched"), label, after=head), KEY_COLUMNS
    )
    return True
