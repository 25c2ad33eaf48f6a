"""Query plans for fares and revenue."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.analyses import fares, revenue
from cabstand.defaults import FARE_PER_MILE_PERIOD, HIGH_FARE_PERIOD
from cabstand.operators.materialize import new_work_folder
from cabstand.schema import TRIP_KEY, YELLOW
from cabstand.sources.csv_files import read_csv, write_csv
from cabstand.sources.tables import read_rows, read_trips, read_zones


def _read_fare_per_mile_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_trips(spark, folder, [YELLOW], FARE_PER_MILE_PERIOD)


def filter_high_fare_short(spark: SparkSession, folder: str) -> DataFrame:
    """Return all trips with a fare over $50 and a distance under one mile."""
    return fares.high_fare_short_trips(read_trips(spark, folder)).select(*TRIP_KEY)


def high_fare_short_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Count yellow trips over $50 and under one mile per day in the first week of 2023."""
    daily_counts = fares.high_fare_short_by_day(
        read_trips(spark, folder, [YELLOW], HIGH_FARE_PERIOD)
    )
    return daily_counts.drop("pickup_date")


def high_fare_short_hotspots(spark: SparkSession, folder: str) -> DataFrame:
    """Find the pickup zones where trips over $50 and under one mile are concentrated."""
    return fares.high_fare_short_hotspots(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def mean_fare_per_mile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean fare per mile for yellow trips in March 2023."""
    return fares.mean_fare_per_mile(_read_fare_per_mile_trips(spark, folder))


def fare_per_mile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each yellow trip in March 2023 with its fare per mile and the monthly mean."""
    return fares.fare_per_mile(_read_fare_per_mile_trips(spark, folder))


def fare_per_mile_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return yellow trips in March 2023 that cost over $10,000 per mile."""
    return fares.fare_per_mile_outliers(fare_per_mile(spark, folder))


def fare_per_mile_half_sample(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Return a reproducible 50% sample of March fare-per-mile rows, saved as CSV in ``output``."""
    output = output or new_work_folder(spark, "fare-sample")
    sample = fares.fare_per_mile_sample(_read_fare_per_mile_trips(spark, folder))
    write_csv(sample, output)
    return read_csv(spark, output, sample.schema)


def fare_per_mile_indexed(spark: SparkSession, folder: str) -> DataFrame:
    """Return March fare-per-mile rows with a consecutive index for the scatter plot's x-axis."""
    return fares.fare_per_mile_indexed(_read_fare_per_mile_trips(spark, folder))


def fare_per_mile_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the mean, median and pooled fare per mile by service and month."""
    return fares.fare_per_mile_by_month(read_trips(spark, folder))


def route_fare_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return trips whose fare per mile exceeds five times the route median."""
    return fares.route_fare_outliers(read_trips(spark, folder))


def green_yellow_fare_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Match each green fare to the most recent yellow fare on the same route (as-of join)."""
    return fares.green_yellow_fare_comparison(read_trips(spark, folder))


def monthly_revenue_statement(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate fares, tips, tolls and surcharges by service, month and payment type."""
    return revenue.monthly_revenue_statement(read_trips(spark, folder))


def net_monthly_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly trip counts and fares, both gross and net of duplicates and cancellations."""
    return revenue.net_monthly_trips(read_rows(spark, folder))
