"""Readers for a data directory with one ``<table>.parquet`` file or directory per table.

Trips and the zone lookup may instead be CSV with a header row, named ``<table>.csv``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from cabstand.operators.cleaning import clean, normalize_trips
from cabstand.periods import Period
from cabstand.schema import SERVICES
from cabstand.sources import filesystem
from cabstand.sources.csv_files import read_zone_csv
from cabstand.sources.csv_trips import read_raw_csv_trips


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_raw(spark: SparkSession, folder: str, service: str) -> DataFrame:
    """Read the raw trips for one service."""
    if filesystem.exists(spark, csv_path := f"{folder}/{service}_trips.csv"):
        return read_raw_csv_trips(spark, csv_path, service)
    return read_table(spark, folder, f"{service}_trips")


def read_rows(
    spark: SparkSession, folder: str, services: Sequence[str] = SERVICES
) -> DataFrame:
    """Read all rows for ``services``, normalized to the common schema but not cleaned."""
    return normalize_trips(*(read_raw(spark, folder, service) for service in services))


def read_trips(
    spark: SparkSession,
    folder: str,
    services: Sequence[str] = SERVICES,
    period: Period | None = None,
) -> DataFrame:
    """Read the cleaned trips for ``services``, optionally filtered to pickups in ``period``."""
    return clean(read_rows(spark, folder, services), period)


def read_zones(spark: SparkSession, folder: str) -> DataFrame:
    if filesystem.exists(spark, csv_path := f"{folder}/zone_lookup.csv"):
        return read_zone_csv(spark, csv_path)
    return read_table(spark, folder, "zone_lookup")
