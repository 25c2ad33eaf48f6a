"""K-means clustering of zones by their hourly pickup distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions import trip
from cabstand.operators.counting import count_by, sum_where, sum_columns
from cabstand.operators.materialize import checkpoint
from cabstand.operators.zones import filter_known_zones

_HOURS = range(24)
_SEEDS = (1, 2, 3)

# K-means samples its initial centroids per partition, so fixed partitioning makes it reproducible.
_PROFILE_PARTITIONS = 4


def hourly_profiles(trips: DataFrame, zones: DataFrame, min_trips: int) -> DataFrame:
    """Return hourly pickup shares as ``profile`` for known zones with at least ``min_trips`` pickups."""
    counts = count_by(
        trips, F.col("pulocationid").alias("locationid"), trip.pickup_hour()
    )
    hourly_counts = F.array(
        *(sum_where(F.col("pickup_hour") == hour) for hour in _HOURS)
    )
    return (
        filter_known_zones(counts, zones, "locationid")
        .groupBy("locationid")
        .agg(*sum_columns("trip_count"), hourly_counts.alias("profile"))
        .filter(F.col("trip_count") >= min_trips)
        .withColumn(
            "profile", F.transform("profile", lambda count: count / F.col("trip_count"))
        )
    )


def _assign_clusters(profiles: DataFrame, k: int) -> DataFrame:
    """Add ``cluster`` from the best of several k-means runs, as one may end in a local minimum."""
    k = min(k, profiles.select("profile").distinct().count())
    if k < 2:
        return profiles.withColumn("cluster", F.lit(0))
    points = profiles.withColumn("features", array_to_vector("profile"))
    kmeans = KMeans(k=k, predictionCol="cluster", maxIter=300, tol=1e-9)
    models = [kmeans.fit(points, {kmeans.seed: seed}) for seed in _SEEDS]
    return min(models, key=lambda model: model.summary.trainingCost).transform(points)


def zone_demand_clusters(
    trips: DataFrame, zones: DataFrame, k: int = 4, min_trips: int = 50
) -> DataFrame:
    """Group zones by hourly profile into ``k`` clusters, each identified by its lowest zone id.

    ``centre_distance`` is the Euclidean distance from a profile to its cluster's centroid.
    """
    profiles = hourly_profiles(trips, zones, min_trips)
    repartitioned = profiles.repartition(_PROFILE_PARTITIONS, "locationid")
    assignments = _assign_clusters(
        checkpoint(repartitioned.sortWithinPartitions("locationid")), k
    )
    profile = F.col("profile")
    clusters = assignments.groupBy("cluster").agg(
        F.min("locationid").alias("cluster_id"),
        F.array(*(F.avg(profile[hour]) for hour in _HOURS)).alias("centre"),
    )
    deviations = F.zip_with(profile, "centre", lambda share, mean: share - mean)
    return assignments.join(clusters, "cluster").select(
        "locationid",
        "trip_count",
        (F.array_position(profile, F.array_max(profile)) - 1)
        .cast("int")
        .alias("peak_hour"),
        "cluster_id",
        F.aggregate(deviations, F.lit(0.0), F.hypot).alias("centre_distance"),
    )
