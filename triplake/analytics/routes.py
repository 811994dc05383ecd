"""Origin-destination analytics: flows, travel times, fares and the route graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from triplake.functions import clock, money
from triplake.functions.values import is_positive
from triplake.operators import graph
from triplake.operators.communities import find_communities
from triplake.operators.joins import lookup
from triplake.operators.marts import is_paid, filter_positive_duration
from triplake.operators.ranks import lower_median, percentiles
from triplake.operators.trips import (
    ROUTE_KEYS,
    has_route,
    route_durations,
    trip_seconds,
)
from triplake.operators.zones import zone_summary
from triplake.schemas import PARTITION_MONTH, SOURCE_MONTH
from triplake.workspace import materialize

RUSH_HOURS = (7, 8, 9, 16, 17, 18, 19)


def flow_matrix(trusted_trips: DataFrame) -> DataFrame:
    """Return the trip count, mean duration, revenue and share of the origin's trips per month and zone pair."""
    origin_keys = (PARTITION_MONTH, "pickup_neighborhood", "pickup_zone")
    return (
        filter_positive_duration(trusted_trips)
        .withColumn("paid", F.when(is_paid(), F.col("total_amount")).otherwise(0.0))
        .groupBy(*origin_keys, "dropoff_neighborhood", "dropoff_zone")
        .agg(
            F.count("*").alias("n_trips"),
            (F.avg(trip_seconds()) / 60).alias("avg_minutes"),
            money.total("paid").alias("revenue"),
        )
        .withColumn(
            "origin_share",
            F.col("n_trips") / F.sum("n_trips").over(Window.partitionBy(*origin_keys)),
        )
    )


def duration_percentiles(trips: DataFrame, min_trips: int = 5) -> DataFrame:
    """Compute exact p50, p90 and p99 durations per route, in and outside weekday rush hours (``rush``)."""
    is_rush_hour = ~clock.is_weekend("pickup_datetime") & F.hour(
        "pickup_datetime"
    ).isin(*RUSH_HOURS)
    quantiles = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}
    durations = route_durations(trips).withColumn("rush", is_rush_hour)
    route_percentiles = percentiles(
        durations, [*ROUTE_KEYS, "rush"], "duration_seconds", quantiles, min_trips
    )
    return route_percentiles.withColumnRenamed("n", "n_trips")


def fare_outliers(
    trips: DataFrame, factor: float = 4, min_trips: int = 10
) -> DataFrame:
    """Find trips whose fare is more than ``factor`` times above or below the exact median for their route."""
    fare = F.col("fare_amount")
    median = F.col("median_fare")
    priced_trips = trips.filter(has_route() & is_positive(fare))
    route_medians = lower_median(
        priced_trips, ROUTE_KEYS, "fare_amount", min_trips
    ).toDF(*ROUTE_KEYS, "route_trips", "median_fare")
    outlier_side = F.when(fare > median * factor, "high").when(
        fare < median / factor, "low"
    )
    outliers = lookup(priced_trips, materialize(route_medians), ROUTE_KEYS).filter(
        outlier_side.isNotNull()
    )
    return outliers.select(
        SOURCE_MONTH,
        "pickup_datetime",
        *ROUTE_KEYS,
        fare,
        median,
        "route_trips",
        outlier_side.alias("side"),
    )


def frequent_routes(trips: DataFrame, support_denominator: int = 500) -> DataFrame:
    """Find routes that account for at least ``1 / support_denominator`` of all trips.

    Route cardinality is low enough that exact counting is as cheap as a sketch, so ``approx_trips`` is exact.
    """
    counts = (
        trips.filter(has_route())
        .groupBy(*ROUTE_KEYS)
        .agg(F.count("*").alias("approx_trips"))
    )
    counts_with_total = counts.withColumn(
        "n_total", counts.agg(F.sum("approx_trips")).scalar()
    )
    return counts_with_total.filter(
        F.col("approx_trips") * support_denominator >= F.col("n_total")
    )


def location_page_rank(trips: DataFrame) -> DataFrame:
    """Return each location's outbound and inbound trip counts and its PageRank in the trip-weighted route graph."""
    edges = materialize(_route_edges(trips))
    endpoints = edges.select("src", "weight", F.lit(0)).union(
        edges.select("dst", F.lit(0), "weight")
    )
    degrees = (
        endpoints.toDF("node", "out", "in")
        .groupBy("node")
        .agg(F.sum("out").alias("n_out"), F.sum("in").alias("n_in"))
    )
    return degrees.join(graph.page_rank(edges), "node").withColumnRenamed(
        "node", "locationid"
    )


def travel_times(trips: DataFrame, min_trips: int = 3) -> DataFrame:
    """Return shortest-path and direct travel times between locations, using median route durations as edge lengths."""
    durations = route_durations(trips).filter(
        F.col("pulocationid") != F.col("dolocationid")
    )
    medians = lower_median(
        durations.withColumn("seconds", F.ceil("duration_seconds")),
        ROUTE_KEYS,
        "seconds",
        min_trips,
    )
    edges = materialize(
        medians.select(*ROUTE_KEYS, "median").toDF("src", "dst", "length")
    )
    paths = graph.shortest_paths(edges).join(
        edges.withColumnRenamed("length", "direct"), ["src", "dst"], "left"
    )
    return paths.toDF(
        "from_locationid", "to_locationid", "best_seconds", "direct_seconds"
    )


def service_areas(
    trips: DataFrame, zones: DataFrame, min_gain: float = 0.002, patience: int = 2
) -> DataFrame:
    """Cluster the locations in ``zones`` by community detection on the route graph, starting from their boroughs.

    ``min_gain`` and ``patience`` are the early-stopping criteria for ``find_communities``.
    """
    initial_communities = zone_summary(zones).select(
        F.col("locationid").alias("node"), F.struct("borough").alias("community")
    )
    edges = _route_edges(trips).filter(F.col("src") != F.col("dst"))
    for endpoint in ("src", "dst"):
        edges = edges.join(
            initial_communities.select(F.col("node").alias(endpoint)),
            endpoint,
            "left_semi",
        )
    edges = materialize(edges)
    degrees = (
        graph.symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(F.sum("weight").alias("n_trips"))
    )
    communities = find_communities(edges, initial_communities, min_gain, patience)
    return degrees.join(communities, "node").withColumnRenamed("node", "locationid")


def _route_edges(trips: DataFrame) -> DataFrame:
    return (
        filter_positive_duration(trips)
        .filter(has_route())
        .groupBy(*ROUTE_KEYS)
        .count()
        .toDF("src", "dst", "weight")
    )
