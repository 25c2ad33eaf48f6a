"""Query plans for taxi demand by location, time and passenger count."""

from pyspark.sql import DataFrame, SparkSession

from cabstand.analyses import boroughs, passengers, timeline
from cabstand.defaults import ANOMALY_PERIOD, REPORT_YEAR
from cabstand.schema import YELLOW
from cabstand.sources.tables import read_trips, read_zones


def trips_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Count pickups and dropoffs by service and borough."""
    return boroughs.trips_by_borough(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def top_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five busiest pickup and dropoff boroughs for each service."""
    return boroughs.top_boroughs(_borough_counts(spark, folder))


def top_service_boroughs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten busiest (pickup borough, service) pairs."""
    return boroughs.top_service_boroughs(_borough_counts(spark, folder))


def _borough_counts(spark: SparkSession, folder: str) -> DataFrame:
    return boroughs.count_by_borough(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def monthly_borough_leader(spark: SparkSession, folder: str) -> DataFrame:
    """Return the service with the most trips for each pickup borough and month."""
    return boroughs.monthly_borough_leader(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def borough_flow_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips between boroughs in both directions for each service."""
    return boroughs.borough_flow_matrix(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def top_zones_per_borough(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five busiest pickup and dropoff zones for each service and borough."""
    return boroughs.top_zones_per_borough(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def demand_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate trips, fares and miles by service, pickup borough and zone, with subtotals."""
    return boroughs.demand_rollup(read_trips(spark, folder), read_zones(spark, folder))


def hour_of_week_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Count pickups by service and borough for each of the 168 hours of the week."""
    return boroughs.hour_of_week_demand(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def borough_stratified_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Return a weighted sample of up to 1,000 trips per service and pickup borough."""
    return boroughs.borough_stratified_sample(
        read_trips(spark, folder), read_zones(spark, folder)
    )


def monthly_service_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by month number, with separate columns for yellow and green."""
    return timeline.monthly_service_counts(read_trips(spark, folder))


def busiest_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return the month with the most trips across both services, including its name."""
    return timeline.busiest_month(read_trips(spark, folder))


def daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count trips by service and pickup date."""
    return timeline.daily_counts(read_trips(spark, folder))


def mean_daily_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return the June 2023 yellow trip count and its mean per calendar day."""
    return timeline.mean_daily_trips(
        read_trips(spark, folder, [YELLOW], ANOMALY_PERIOD)
    )


def daily_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the days in June 2023 with yellow trip counts outside 0.2 to 1.8 times the mean."""
    return timeline.daily_anomalies(read_trips(spark, folder, [YELLOW], ANOMALY_PERIOD))


def service_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps of at least six hours without pickups for each service in 2023."""
    return timeline.service_outages(read_trips(spark, folder, period=REPORT_YEAR))


def zone_daily_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Find days in 2023 with unusually high or low demand for each service and pickup zone."""
    return timeline.zone_daily_anomalies(read_trips(spark, folder, period=REPORT_YEAR))


def zone_demand_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return 2023 daily pickups per zone with weekly mean, weekly change and running total."""
    trips = read_trips(spark, folder, period=REPORT_YEAR)
    return timeline.zone_demand_trend(trips, read_zones(spark, folder))


def zone_hourly_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the net flow of taxis by zone and hour."""
    return timeline.zone_hourly_net_flow(read_trips(spark, folder))


def peak_trips_in_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Return the peak number of concurrent trips for each service and day."""
    return timeline.peak_trips_in_progress(read_trips(spark, folder))


def passenger_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the percentage of each service's trips by passenger count."""
    return passengers.passenger_share(read_trips(spark, folder))


def missing_passenger_share(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many of each service's trips have a missing passenger count."""
    return passengers.missing_passenger_share(read_trips(spark, folder))


def passenger_share_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Format the share of each known passenger count as a whole-percent chart label."""
    return passengers.passenger_share_labels(read_trips(spark, folder))


def solo_trip_share(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of single-passenger trips for each pair of service zones."""
    return passengers.solo_trip_share(
        read_trips(spark, folder), read_zones(spark, folder)
    )
