"""Test the graph algorithms and the queries built on them against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations
from operator import itemgetter

import numpy as np
import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    read_table,
    make_trip,
    make_trips_df,
    tuples,
)
from triplake.analytics.resends import MATCH_KEYS, find_near_duplicate_clusters
from triplake.operators import graph
from triplake.operators.communities import find_communities
from triplake.operators.conform import conform
from triplake.queries import routes
from triplake.schemas import YELLOW_COLUMN_MAPPINGS

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def reference_components(nodes, edges):
    """Find connected components using breadth-first search."""
    neighbours = defaultdict(set)
    unvisited = set(nodes)
    components = []
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            component += neighbours[node] & unvisited
            unvisited -= neighbours[node]
        components.append(frozenset(component))
    return set(components)


def members_by_label(rows):
    members = defaultdict(set)
    for node, label in rows:
        members[label].add(node)
    return {frozenset(group) for group in members.values()}


def read_route_durations(data_dir):
    """Return ``(origin, destination, seconds)`` for each trip with both locations and a positive duration."""
    trips = map(
        itemgetter("pulocationid", "dolocationid", PICKUP, DROPOFF),
        read_table(data_dir, "yellow_trips"),
    )
    complete_trips = (values for values in trips if None not in values)
    return [
        (src, dst, (end - start).total_seconds())
        for src, dst, start, end in complete_trips
        if end > start
    ]


def solve_page_rank(weights):
    """Compute the exact PageRank fixed point by solving the linear system."""
    nodes = sorted({node for edge in weights for node in edge})
    node_index = {node: index for index, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (src, dst), weight in weights.items():
        transitions[node_index[src], node_index[dst]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transitions.T, np.ones(len(nodes))
    )
    return dict(zip(nodes, (scores / scores.sum()).tolist()))


def modularity(weights, labels):
    total, volumes = sum(weights.values()), Counter()
    for (src, dst), weight in weights.items():
        volumes[labels[src]] += weight
        volumes[labels[dst]] += weight
    internal_fraction = sum(
        weight / total
        for (src, dst), weight in weights.items()
        if labels[src] == labels[dst]
    )
    return internal_fraction - sum(
        (volume / (2 * total)) ** 2 for volume in volumes.values()
    )


def brute_force_clusters(trips):
    intervals_by_key = defaultdict(list)
    for row in trips:
        match_key = tuple(row[name] for name in MATCH_KEYS)
        if None not in (*match_key, row[PICKUP], row[DROPOFF]) and all(
            map(math.isfinite, match_key)
        ):
            intervals_by_key[match_key].append((row[PICKUP], row[DROPOFF]))
    for match_key, intervals in intervals_by_key.items():
        pairs = combinations(range(len(intervals)), 2)
        edges = [
            (a, b)
            for a, b in pairs
            if all(
                abs(x - y) <= timedelta(seconds=30)
                for x, y in zip(intervals[a], intervals[b])
            )
        ]
        for component in reference_components(range(len(intervals)), edges):
            pickups, dropoffs = zip(*(intervals[member] for member in component))
            if len(component) > 1:
                yield *match_key, len(component), min(pickups), max(pickups), min(
                    dropoffs
                )


def test_connected_components_on_long_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = [(node, node + 1) for node in range(500)] + [
        (1000, 1000 + leaf) for leaf in range(200)
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(180)
    ] + [(-5, -5)]
    actual = graph.connected_components(
        make_df(spark, edges, src="bigint", dst="bigint")
    )
    assert members_by_label(tuples(actual)) == reference_components(
        {node for edge in edges for node in edge}, edges
    )


@pytest.mark.parametrize(
    "weights",
    [
        pytest.param(
            {(0, leaf): leaf for leaf in range(1, 30)}, id="nearly all dead ends"
        ),
        pytest.param(
            {(1, 2): 1, (2, 1): 5, (3, 1): 1, (4, 4): 2}, id="a cycle and a loop"
        ),
    ],
)
def test_page_rank_converges_on_slowly_mixing_graphs(spark, weights):
    edges_df = make_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        src="bigint",
        dst="bigint",
        weight="bigint",
    )
    assert_same_rows(
        graph.page_rank(edges_df), solve_page_rank(weights).items(), tolerance=1e-9
    )


def test_zone_flow_rank(spark, data_dir):
    edges = [(src, dst) for src, dst, _ in read_route_durations(data_dir)]
    out_degrees = Counter(src for src, _ in edges)
    in_degrees = Counter(dst for _, dst in edges)
    expected = [
        (node, out_degrees[node], in_degrees[node], score)
        for node, score in solve_page_rank(Counter(edges)).items()
    ]
    assert_same_rows(routes.zone_flow_rank(spark, data_dir), expected, tolerance=1e-9)


def test_shortest_paths_prefer_multi_hop_path_over_longer_direct_edge(spark):
    edges = [(node, node + 1, 1) for node in range(20)] + [(0, 20, 21)]
    actual = graph.shortest_paths(
        make_df(spark, edges, src="bigint", dst="bigint", length="bigint")
    )
    assert_same_rows(
        actual, [(src, dst, dst - src) for src, dst in combinations(range(21), 2)]
    )


def test_zone_travel_times(spark, data_dir):
    durations = defaultdict(list)
    for src, dst, seconds in read_route_durations(data_dir):
        if src != dst and seconds <= 10_800:
            durations[src, dst].append(seconds)
    direct_times = {
        edge: math.ceil(sorted(times)[(len(times) - 1) // 2])
        for edge, times in durations.items()
        if len(times) >= 3
    }
    nodes = sorted({node for edge in direct_times for node in edge})
    shortest_times = np.array(
        [[direct_times.get((src, dst), np.inf) for dst in nodes] for src in nodes]
    )
    for via in range(len(nodes)):
        shortest_times = np.minimum(
            shortest_times, shortest_times[:, [via]] + shortest_times[[via], :]
        )
    expected = [
        (src, dst, int(shortest_times[row, column]), direct_times.get((src, dst)))
        for row, src in enumerate(nodes)
        for column, dst in enumerate(nodes)
        if src != dst and shortest_times[row, column] < np.inf
    ]
    assert_same_rows(routes.zone_travel_times(spark, data_dir), expected)


def test_communities_recover_ring_of_cliques_regardless_of_row_order(spark):
    cliques = [range(start, start + 5) for start in range(0, 30, 5)]
    edges = [
        (src, dst, 3) for clique in cliques for src, dst in combinations(clique, 2)
    ]
    edges += [(clique[-1], (clique[-1] + 1) % 30, 1) for clique in cliques]
    for rows in (edges, edges[::-1]):
        actual = find_communities(
            make_df(spark, rows, src="bigint", dst="bigint", weight="bigint")
        )
        assert_same_rows(
            actual, [(node, clique[0]) for clique in cliques for node in clique]
        )


def test_zone_communities_are_connected_and_meet_borough_modularity_baseline(
    spark, data_dir
):
    boroughs = defaultdict(list)
    for zone in read_table(data_dir, "zone_lookup"):
        boroughs[zone["locationid"]] += (
            [zone["borough"]] if zone["borough"] is not None else []
        )
    weights = Counter(
        (src, dst)
        for src, dst, _ in read_route_durations(data_dir)
        if src != dst and {src, dst} <= boroughs.keys()
    )
    degrees = Counter(node for edge in weights.elements() for node in edge)

    rows = tuples(routes.zone_communities(spark, data_dir))
    labels = {node: community for node, _, community in rows}
    groups = members_by_label(labels.items())
    assert_same_rows([row[:2] for row in rows], degrees.items())
    assert groups == reference_components(
        labels, [(src, dst) for src, dst in weights if labels[src] == labels[dst]]
    )
    assert all(labels[node] == min(group) for group in groups for node in group)
    borough_modularity = modularity(
        weights, {node: min(names, default=None) for node, names in boroughs.items()}
    )
    assert modularity(weights, labels) >= max(borough_modularity, 0) - 1e-9


def test_near_duplicate_clusters_match_brute_force_around_time_threshold(spark):
    rng, trips = random.Random(3), []
    for vendor, step in enumerate(
        [timedelta(seconds=1), timedelta(seconds=5), timedelta(microseconds=1)]
    ):
        n_steps = timedelta(minutes=8) // step
        for _ in range(700):
            pickup, dropoff = (
                datetime(1970, 1, 1) + rng.randint(-n_steps, n_steps) * step
                for _ in range(2)
            )
            trips.append(make_trip(pickup, dropoff, vendorid=vendor))
    expected = list(brute_force_clusters(trips))
    assert max(cluster[5] for cluster in expected) > 20
    assert_same_rows(
        find_near_duplicate_clusters(
            conform(make_trips_df(spark, trips), YELLOW_COLUMN_MAPPINGS)
        ),
        expected,
    )


def test_multi_day_chain_of_near_duplicates_forms_one_cluster(spark):
    pickups = [
        datetime(2024, 1, 1) + timedelta(seconds=30 * step) for step in range(20_000)
    ]
    trips_df = make_trips_df(
        spark, [make_trip(pickup, pickup + timedelta(minutes=9)) for pickup in pickups]
    )
    expected = (
        1,
        1,
        2,
        2.0,
        12.5,
        20_000,
        pickups[0],
        pickups[-1],
        datetime(2024, 1, 1, 0, 9),
    )
    assert tuples(
        find_near_duplicate_clusters(conform(trips_df, YELLOW_COLUMN_MAPPINGS))
    ) == [expected]
