"""Graph algorithms on an edge list with ``src`` and ``dst`` columns.

The algorithms use iterative joins. Intermediate state is checkpointed to the shared work folder, which truncates
lineage and limits recomputation after an executor failure to the work since the last checkpoint.
"""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triplake.operators.joins import broadcast_if_small, is_broadcastable, lookup
from triplake.workspace import materialize, materialize_with_metric, scratch_folder

_CHECKPOINT_INTERVAL = 5
_PASSES_PER_ORDER = 3


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    directions = F.array(
        F.struct("src", "dst"),
        F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")),
    )
    return edges.select(F.inline(directions), *edges.drop("src", "dst").columns)


def relabel(edges: DataFrame, labels: DataFrame, label_column: str) -> DataFrame:
    """Replace each endpoint with that node's ``label_column`` value. The join handles skew from high-degree nodes."""
    can_broadcast = is_broadcastable(labels)
    for endpoint in ("src", "dst"):
        endpoint_labels = labels.select("node", label_column).toDF(endpoint, "new_name")
        edges = (
            lookup(edges, endpoint_labels, [endpoint], small=can_broadcast)
            .withColumn(endpoint, F.col("new_name"))
            .drop("new_name")
        )
    return edges


def connected_components(
    edges: DataFrame, result_folder: str | None = None
) -> DataFrame:
    """Assign each ``node`` of an undirected graph a ``component``, identified by a representative node.

    Each iteration relabels every node with the lowest-hash node among itself and its neighbours. This contracts any
    graph by a constant fraction in expectation, so even a long path takes a logarithmic number of iterations (Bögeholz,
    Brand and Todor, "In-database connected component analysis", 2020). The hash salt is reused for a few iterations, so
    a star graph of any size converges in two. Node ids may be of any orderable type.
    """
    with scratch_folder(edges.sparkSession) as folder:
        edges, label_history = materialize(edges.select("src", "dst"), folder), []
        for iteration in count():
            label_history.append(
                materialize(
                    _lowest_neighbours(edges, iteration // _PASSES_PER_ORDER), folder
                )
            )
            cross_edges = relabel(edges, label_history[-1], "component").filter(
                F.col("src") != F.col("dst")
            )
            remaining = cross_edges.select(
                F.least("src", "dst").alias("src"),
                F.greatest("src", "dst").alias("dst"),
            )
            edges = materialize(remaining.distinct(), folder)
            if edges.isEmpty():
                break
        components = label_history.pop()
        for labels in reversed(label_history):
            merged = lookup(
                labels, components.toDF("component", "merged"), ["component"], "left"
            )
            components = merged.select(
                "node", F.coalesce("merged", "component").alias("component")
            )
        return materialize(components, result_folder)


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` in a directed graph with positive ``weight`` values.

    Scores sum to 1. Iteration stops when the L1 change in scores falls below ``tolerance``, or when the damping factor
    alone guarantees that precision.
    """
    if not 0 < damping < 1:
        raise ValueError("damping must lie between 0 and 1")
    with scratch_folder(edges.sparkSession) as folder:
        endpoints = edges.select("src", "weight").union(edges.select("dst", F.lit(0)))
        nodes, n_nodes = materialize_with_metric(
            endpoints.groupBy("src").agg(F.sum("weight").alias("outflow")),
            F.count("*"),
            folder,
        )
        uniform_prob = 1 / max(n_nodes, 1)
        transitions = broadcast_if_small(
            materialize(_build_transitions(edges, nodes, uniform_prob, damping), folder)
        )
        scores = nodes.select("src", F.lit(uniform_prob)).toDF("node", "score")
        for _ in range(
            0, math.ceil(math.log(tolerance / 2, damping)), _CHECKPOINT_INTERVAL
        ):
            scores, delta = materialize_with_metric(
                _run_power_iterations(scores, transitions),
                F.sum(F.abs(F.col("score") - F.col("earlier"))),
                folder,
            )
            if (delta or 0) < tolerance:
                break
        scores = scores.filter(F.col("node").isNotNull())
        return materialize(
            scores.select(
                "node",
                (F.col("score") / scores.agg(F.sum("score")).scalar()).alias("score"),
            )
        )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Compute the shortest path ``length`` from each ``src`` to every other reachable ``dst``.

    Edge lengths must be non-negative. Each iteration extends only the paths improved by the previous one, until no
    path improves.
    """
    edges = edges.select("src", "dst", "length")
    next_hops = broadcast_if_small(edges.toDF("dst", "next", "step"))
    paths = edges.filter(F.col("src") != F.col("dst")).withColumn(
        "improved", F.lit(True)
    )
    with scratch_folder(edges.sparkSession) as folder:
        while not paths.filter("improved").isEmpty():
            extended_paths = (
                paths.filter("improved")
                .join(next_hops, "dst")
                .filter(F.col("src") != F.col("next"))
            )
            best_paths = (
                paths.select("src", "dst", "length", F.col("length").alias("known"))
                .union(
                    extended_paths.select(
                        "src", "next", F.col("length") + F.col("step"), F.lit(None)
                    )
                )
                .groupBy("src", "dst")
                .agg(
                    F.min("length").alias("length"),
                    (~F.min("length").eqNullSafe(F.min("known"))).alias("improved"),
                )
            )
            paths = materialize(best_paths, folder)
        return materialize(paths.drop("improved"))


def _lowest_neighbours(edges: DataFrame, salt: int) -> DataFrame:
    hashed = (
        F.struct(
            F.xxhash64(F.lit(salt), endpoint).alias("hash"),
            F.col(endpoint).alias("name"),
        )
        for endpoint in ("src", "dst")
    )
    representative = F.min(F.least(*hashed))["name"]
    return (
        symmetrize_edges(edges)
        .groupBy(F.col("src").alias("node"))
        .agg(representative.alias("component"))
    )


def _build_transitions(
    edges: DataFrame, nodes: DataFrame, uniform_prob: float, damping: float
) -> DataFrame:
    """Build the random walk's transition matrix, with probabilities in the ``chance`` column.

    Teleportation goes through a virtual hub node with a null id, so each step is a single sparse matrix-vector product
    with no global aggregation. The hub has a self-loop so that the walk converges at the usual rate even if most nodes
    are dangling.
    """
    hub = F.lit(None).cast(edges.schema["src"].dataType)
    edge_transitions = edges.join(nodes, "src").select(
        "src", "dst", damping * F.col("weight") / F.col("outflow")
    )
    to_hub = nodes.select(
        "src", hub, F.when(F.col("outflow") > 0, 1 - damping).otherwise(1.0)
    )
    from_hub = nodes.select(hub, "src", F.lit(damping * uniform_prob))
    hub_self_loop = edges.sparkSession.range(1, numPartitions=1).select(
        hub, hub, F.lit(1 - damping)
    )
    return (
        edge_transitions.union(to_hub)
        .union(from_hub)
        .union(hub_self_loop)
        .toDF("src", "dst", "chance")
    )


def _run_power_iterations(
    initial_scores: DataFrame, transitions: DataFrame
) -> DataFrame:
    """Return each node's ``score`` after ``_CHECKPOINT_INTERVAL`` iterations, with its initial score as ``earlier``."""

    def propagate(scores: DataFrame) -> DataFrame:
        joined = scores.join(transitions, F.col("node").eqNullSafe(F.col("src")))
        return joined.select("dst", F.col("score") * F.col("chance")).toDF(
            "node", "score"
        )

    scores = initial_scores
    for _ in range(_CHECKPOINT_INTERVAL - 1):
        scores = propagate(scores).groupBy("node").agg(F.sum("score").alias("score"))
    combined = (
        propagate(scores)
        .withColumn("earlier", F.lit(0.0))
        .union(initial_scores.select("node", F.lit(0.0), "score"))
    )
    return combined.groupBy("node").agg(
        F.sum("score").alias("score"), F.sum("earlier").alias("earlier")
    )
