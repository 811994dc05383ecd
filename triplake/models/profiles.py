"""Clustering of locations by their hourly pickup distribution."""

from __future__ import annotations

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.operators.marts import filter_positive_duration
from triplake.workspace import run_concurrently, materialize

HOURS = 24

_N_INIT = 4
_MAX_INIT_ATTEMPTS = 100
_MAX_ITERATIONS = 1000


def hourly_profiles(trips: DataFrame, min_trips: int = 50) -> DataFrame:
    """Compute ``n_trips`` and ``profile`` (the share of pickups in each of the 24 hours) per ``pulocationid``.

    Only trips with a positive duration are counted. Locations with fewer than ``min_trips`` are dropped.
    """
    counts = F.map_from_entries(F.collect_list(F.struct("hour", "count"))).alias(
        "counts"
    )
    shares = F.transform(
        F.sequence(F.lit(0), F.lit(HOURS - 1)),
        lambda hour: F.coalesce(F.try_element_at("counts", hour), F.lit(0))
        / F.col("n_trips"),
    )
    return (
        filter_positive_duration(trips)
        .filter(F.col("pulocationid").isNotNull())
        .groupBy("pulocationid", F.hour("pickup_datetime").alias("hour"))
        .count()
        .groupBy("pulocationid")
        .agg(F.sum("count").alias("n_trips"), counts)
        .filter(F.col("n_trips") >= min_trips)
        .select("pulocationid", "n_trips", shares.alias("profile"))
    )


def cluster_profiles(profiles: DataFrame, k: int = 4) -> DataFrame:
    """Cluster locations with k-means, capping ``k`` at the number of distinct profiles.

    ``cluster_id`` is the cluster's smallest location id, and ``distance`` is the Euclidean distance to its centroid.
    K-means can converge to a poor local optimum or leave a cluster empty, so several seeds are tried and the
    lowest-cost run with no empty clusters is kept.
    """
    profiles = materialize(profiles)
    k = min(k, profiles.select("profile").distinct().count())
    assigned = (
        _find_best_clustering(profiles, k)
        if k > 1
        else profiles.withColumn("cluster", F.lit(0))
    )
    centroid = F.array(*(F.avg(F.col("profile")[hour]) for hour in range(HOURS))).alias(
        "centre"
    )
    clusters = assigned.groupBy("cluster").agg(
        F.min("pulocationid").alias("cluster_id"), centroid
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda share, mean: (share - mean) * (share - mean)
    )
    distance = F.sqrt(
        F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
    ).alias("distance")
    return assigned.join(clusters, "cluster").select(
        "pulocationid", "n_trips", "cluster_id", distance
    )


def _find_best_clustering(profiles: DataFrame, k: int) -> DataFrame:
    points = profiles.withColumn(
        "features", array_to_vector(F.col("profile"))
    ).sortWithinPartitions("pulocationid")

    def fit(seed: int) -> tuple[float, KMeansModel]:
        model = KMeans(
            k=k, seed=seed, tol=0.0, maxIter=_MAX_ITERATIONS, predictionCol="cluster"
        ).fit(points)
        all_nonempty = sum(size > 0 for size in model.summary.clusterSizes) == k
        return (model.summary.trainingCost if all_nonempty else math.inf), model

    for first_seed in range(0, _MAX_INIT_ATTEMPTS, _N_INIT):
        results = run_concurrently(
            profiles.sparkSession, fit, range(first_seed, first_seed + _N_INIT)
        )
        cost, best_model = min(results, key=lambda result: result[0])
        if cost < math.inf:
            return best_model.transform(points)
    raise RuntimeError(
        f"none of {_MAX_INIT_ATTEMPTS} starts of k-means filled {k} clusters"
    )
