"""Enrich and filter trips using the zone lookup table.

The lookup has one row per ``locationid``, so these joins never duplicate rows and an analysis can
aggregate by id before joining. No join hints are used: Spark broadcasts the lookup because its
file is under the broadcast threshold, and would fall back to a shuffle join for a larger one.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.schema import LOCATION_COLUMNS


def attach_zone(df: DataFrame, zones: DataFrame, trip_end: str) -> DataFrame:
    """Add the borough, zone and service zone of the ``"pickup"`` or ``"dropoff"`` location.

    Rows with a null or unmatched id are kept, with nulls in the three new columns.
    """
    lookup = zones.select(
        F.col("locationid").alias("_zone_id"),
        F.col("borough").alias(f"{trip_end}_borough"),
        F.col("zone_name").alias(f"{trip_end}_zone"),
        F.col("service_zone").alias(f"{trip_end}_service_zone"),
    )
    join_condition = F.col(LOCATION_COLUMNS[trip_end]) == F.col("_zone_id")
    return df.join(lookup, join_condition, "left").drop("_zone_id")


def enrich_with_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add zone columns for both the pickup and dropoff locations."""
    return attach_zone(attach_zone(df, zones, "pickup"), zones, "dropoff")


def filter_known_zones(df: DataFrame, zones: DataFrame, *id_columns: str) -> DataFrame:
    """Keep rows whose ``id_columns`` all have a match in the zone lookup."""
    for id_col in id_columns:
        df = df.join(
            zones.select(F.col("locationid").alias(id_col)), id_col, "left_semi"
        )
    return df


def flag_known_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``pickup_listed`` and ``dropoff_listed``, true where the location id is in the lookup."""
    for trip_end, id_col in LOCATION_COLUMNS.items():
        flag_col = f"{trip_end}_listed"
        zone_ids = zones.select(F.col("locationid").alias(flag_col))
        df = df.join(zone_ids, F.col(id_col) == F.col(flag_col), "left")
        df = df.withColumn(flag_col, F.col(flag_col).isNotNull())
    return df


def explode_trip_ends(trips: DataFrame, *keep_cols: str) -> DataFrame:
    """Unpivot each trip into two rows with ``keep_cols``, ``trip_end`` and ``locationid``."""
    location_cols = [
        F.col(id_col).alias(trip_end) for trip_end, id_col in LOCATION_COLUMNS.items()
    ]
    return trips.unpivot(list(keep_cols), location_cols, "trip_end", "locationid")
