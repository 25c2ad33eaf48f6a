"""Route statistics and graph analyses. A route is an ordered pair of zones.

Trips are aggregated to one row per route in a single pass. Iterative algorithms run on those rows,
so their cost scales with the number of zones rather than the number of trips.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.functions import trip
from cabstand.operators.counting import (
    order_by_count_desc,
    count_by,
    sum_columns,
    top_k,
    trip_count,
)
from cabstand.operators.graphs import connected_components, page_rank, shortest_paths
from cabstand.operators.materialize import checkpoint
from cabstand.operators.quantiles import (
    lower_median_rank,
    nearest_rank,
    order_statistics,
)
from cabstand.operators.zones import enrich_with_zones, filter_known_zones
from cabstand.schema import ROUTE_KEY


def top_routes_by_month(trips: DataFrame, zones: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` routes by trip count per service and calendar month."""
    keys = ["service_color", "pickup_month"]
    routes = (
        trips.filter(trip.has_route())
        .groupBy("service_color", trip.pickup_month(), *ROUTE_KEY)
        .agg(trip_count(), F.avg("fare_amount").alias("mean_fare"))
    )
    return enrich_with_zones(
        top_k(routes, k, order_by_count_desc(*ROUTE_KEY), within=keys), zones
    ).select(
        *keys,
        F.col("rank").alias("route_rank"),
        *ROUTE_KEY,
        "pickup_zone",
        "dropoff_zone",
        "trip_count",
        "mean_fare",
    )


def route_travel_times(trips: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact p90 duration of plausible trips per route."""
    histogram = (
        trips.filter(trip.has_route() & trip.is_plausible())
        .groupBy(*ROUTE_KEY, trip.duration_secs())
        .agg(trip_count(), *sum_columns("trip_distance"))
    )
    total_secs = F.sum(F.col("trip_duration_secs") * F.col("trip_count"))
    return order_statistics(
        histogram,
        ROUTE_KEY,
        "trip_duration_secs",
        {"median_secs": lower_median_rank, "p90_secs": nearest_rank(9, 10)},
        (total_secs / F.sum("trip_count")).alias("mean_secs"),
        (F.sum("trip_distance") / F.sum("trip_count")).alias("mean_miles"),
    ).select(
        *ROUTE_KEY, "trip_count", "mean_secs", "median_secs", "p90_secs", "mean_miles"
    )


def _count_route_trips(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Count trips per route, keeping only routes with both zones in the lookup."""
    counts = count_by(trips.filter(trip.has_route()), *ROUTE_KEY)
    return filter_known_zones(counts, zones, *ROUTE_KEY).select(
        *ROUTE_KEY, "trip_count"
    )


def zone_flow_rank(
    trips: DataFrame, zones: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute each zone's PageRank on the route graph, weighted by trip count.

    With probability ``damping`` the random walk follows a trip from its current zone. Otherwise,
    or if the zone has no pickups, it jumps to a random zone.
    """
    edges = checkpoint(
        _count_route_trips(trips, zones).toDF("source", "target", "weight")
    )
    ranked = page_rank(zones.select(F.col("locationid").alias("node")), edges, damping)
    for endpoint_col, total_col in (("source", "trips_out"), ("target", "trips_in")):
        totals = edges.groupBy(F.col(endpoint_col).alias("node")).agg(
            F.sum("weight").alias(total_col)
        )
        ranked = ranked.join(totals, "node", "left").fillna({total_col: 0})
    return ranked.withColumnRenamed("node", "locationid")


def zone_catchment_regions(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Group zones into regions using connected components.

    Each zone is linked to its most frequent destination other than itself.
    """
    outbound_routes = _count_route_trips(trips, zones).filter(
        "pulocationid != dolocationid"
    )
    top_routes = top_k(
        outbound_routes, 1, order_by_count_desc("dolocationid"), within=["pulocationid"]
    )
    successors = top_routes.select(*ROUTE_KEY).toDF("node", "successor")
    nodes = zones.select(F.col("locationid").alias("node"))
    edges = checkpoint(nodes.join(successors, "node", "left"))
    return edges.join(connected_components(edges), "node").select(
        F.col("node").alias("locationid"),
        F.col("successor").alias("main_destination"),
        F.col("group_id").alias("region_id"),
        F.col("group_size").alias("region_zones"),
    )


def zone_fastest_paths(
    trips: DataFrame, zones: DataFrame, min_trips: int = 3
) -> DataFrame:
    """Compute all-pairs shortest paths between zones by travel time.

    Edges are routes with at least ``min_trips`` plausible trips, weighted by median duration.
    """
    routes = route_travel_times(trips).filter(F.col("trip_count") >= min_trips)
    known_routes = filter_known_zones(routes, zones, *ROUTE_KEY)
    edges = checkpoint(
        known_routes.select(*ROUTE_KEY, "median_secs").toDF(
            "source", "target", "length"
        )
    )
    direct_times = edges.withColumnRenamed("length", "direct_secs")
    return (
        shortest_paths(edges)
        .join(direct_times, ["source", "target"], "left")
        .select(
            F.col("source").alias("origin_id"),
            F.col("target").alias("destination_id"),
            F.col("length").alias("path_secs"),
            F.col("edge_count").alias("leg_count"),
            "direct_secs",
        )
    )
