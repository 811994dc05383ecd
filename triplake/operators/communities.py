"""Community detection on weighted, undirected graphs using a parallel Louvain method (Blondel et al., 2008)."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.operators.graph import symmetrize_edges, connected_components, relabel
from triplake.workspace import materialize, materialize_with_metric, temporary_results


def find_communities(
    edges: DataFrame,
    baseline: DataFrame | None = None,
    min_gain: float = 0.002,
    patience: int = 2,
) -> DataFrame:
    """Assign each ``node`` a ``community``, identified by its smallest node id.

    ``edges`` has columns ``src``, ``dst`` and an integer ``weight``. Nodes move to the neighbouring community with the
    highest modularity gain until ``patience`` consecutive iterations gain less than ``min_gain``. Communities are then
    contracted into nodes, and the process repeats until a whole level gains less than ``min_gain``.

    Each community is connected. Modularity is non-negative and at least that of ``baseline``, an existing community
    assignment of all nodes. The result is deterministic.
    """
    if min_gain <= 0 or patience < 1:
        raise ValueError("min_gain and patience must be positive")
    with temporary_results(edges.sparkSession) as persist_result:
        arcs, total_weight = materialize_with_metric(
            symmetrize_edges(edges.select("src", "dst", "weight")), F.sum("weight")
        )
        nodes = arcs.select(F.col("src").alias("node")).distinct()
        candidates = [(0.0, nodes.withColumn("community", F.lit(0)))]
        if total_weight:
            candidates.append(_louvain(arcs, total_weight, min_gain, patience))
        if total_weight and baseline is not None:
            candidates.append(
                (modularity(arcs, baseline, total_weight), nodes.join(baseline, "node"))
            )
        _, best_labels = max(candidates, key=lambda candidate: candidate[0])
        components = _split_disconnected_communities(arcs, best_labels)
        community_ids = components.groupBy("component").agg(
            F.min("node").alias("community")
        )
        return persist_result(
            components.join(community_ids, "component").select("node", "community")
        )


def modularity(arcs: DataFrame, labels: DataFrame, total_weight: int) -> float:
    """Compute the modularity of ``labels``, given symmetrized edges whose weights sum to ``total_weight``."""
    share = F.col("weight") / total_weight
    internal_share = F.sum(F.when(F.col("src") == F.col("dst"), share).otherwise(0.0))
    terms = (
        relabel(arcs, labels, "community")
        .groupBy("src")
        .agg((internal_share - F.sum(share) ** 2).alias("term"))
    )
    return round(terms.agg(F.sum("term")).first()[0], 9)


def _split_disconnected_communities(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Split each community into its connected components, which never decreases modularity."""
    edges = arcs.filter(F.col("src") < F.col("dst")).withColumns(
        {"one": F.col("src"), "other": F.col("dst")}
    )
    internal_edges = (
        relabel(edges, labels, "community")
        .filter(F.col("src") == F.col("dst"))
        .select("one", "other")
    )
    return connected_components(
        internal_edges.union(labels.select("node", "node")).toDF("src", "dst")
    )


def _louvain(
    arcs: DataFrame, total_weight: int, min_gain: float, patience: int
) -> tuple[float, DataFrame]:
    """Run Louvain until a level gains less than ``min_gain``, and return the previous level's modularity and labels."""
    score, labels = _move_nodes(arcs, total_weight, min_gain, patience)
    level_labels = labels
    while True:
        contracted = (
            relabel(arcs, level_labels, "community")
            .groupBy("src", "dst")
            .agg(F.sum("weight").alias("weight"))
        )
        arcs = materialize(contracted)
        new_score, level_labels = _move_nodes(arcs, total_weight, min_gain, patience)
        if new_score < score + min_gain:
            return score, labels
        parents = level_labels.toDF("community", "upper")
        score = new_score
        labels = labels.join(parents, "community").select(
            "node", F.col("upper").alias("community")
        )


def _move_nodes(
    arcs: DataFrame, total_weight: int, min_gain: float, patience: int
) -> tuple[float, DataFrame]:
    """Run one local-moving phase from singleton communities, and return the best modularity and its labels."""
    degrees = arcs.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("degree")
    )
    labels = materialize(degrees.withColumn("community", F.col("node")))
    best_score = float("-inf")
    best_labels = labels
    stalled_iterations = 0
    for iteration in count():
        metrics = F.struct(F.sum("term"), F.count_if("could_gain"))
        next_labels, (score, n_improvable) = materialize_with_metric(
            _local_move_step(arcs, labels, total_weight, iteration), metrics
        )
        score = round(score, 9)
        stalled_iterations = (
            stalled_iterations + 1 if score < best_score + min_gain else 0
        )
        if score > best_score:
            best_score, best_labels = score, labels
        if not n_improvable or stalled_iterations == patience:
            break
        labels = next_labels.select("node", "degree", "community")
    return best_score, best_labels.select("node", "community")


def _local_move_step(
    arcs: DataFrame, labels: DataFrame, total_weight: int, iteration: int
) -> DataFrame:
    """Compute each node's next community, its current modularity ``term``, and whether it ``could_gain`` by moving.

    Nodes that move simultaneously can oscillate by swapping communities. To prevent this, communities are ordered by
    hash and moves are allowed in only one direction of that order, alternating each iteration.
    """
    volumes = labels.groupBy(F.col("community").alias("option")).agg(
        F.sum("degree").alias("volume")
    )
    is_self_loop = F.col("src") == F.col("dst")
    weight = F.col("weight")
    community_links = arcs.join(
        labels.select(F.col("node").alias("dst"), "community"), "dst"
    ).select(
        F.col("src").alias("node"),
        F.col("community").alias("option"),
        F.when(is_self_loop, 0).otherwise(weight).alias("tie"),
        F.when(is_self_loop, weight).otherwise(0).alias("loop"),
    )
    candidates = (
        community_links.union(labels.select("node", "community", F.lit(0), F.lit(0)))
        .groupBy("node", "option")
        .agg(F.sum("tie").alias("tie"), F.sum("loop").alias("loop"))
        .join(volumes, "option")
        .join(labels, "node")
    )
    is_current = F.col("option") == F.col("community")
    degree = F.col("degree")
    volume_without_node = F.col("volume") - F.when(is_current, degree).otherwise(0)
    rank_key = F.struct(
        (F.col("tie") - degree / total_weight * volume_without_node).alias("gain"),
        is_current.alias("stays"),
        "option",
    )
    salt = F.lit(iteration // 2)
    is_allowed = is_current | (
        (F.xxhash64(salt, "option") < F.xxhash64(salt, "community"))
        == bool(iteration % 2)
    )
    term = (
        F.col("tie") + F.col("loop") - degree / total_weight * F.col("volume")
    ) / total_weight
    return candidates.groupBy("node", "degree").agg(
        F.max(F.when(is_allowed, rank_key))["option"].alias("community"),
        F.sum(F.when(is_current, term)).alias("term"),
        (~F.max(rank_key)["stays"]).alias("could_gain"),
    )
