import random
from itertools import pairwise

import numpy as np
import pytest

from flightmart.analytics.jobs import airport_network_rank
from flightmart.operators.graphs import (
    connected_components,
    shortest_path_lengths,
    page_rank,
)
from tests.builders import values
from tests.compare import cleaned_flights


def exact_page_rank(edges, damping=0.85):
    """Solve the PageRank equations directly."""
    nodes = sorted({node for edge in edges for node in edge[:2]})
    node_index = {node: index for index, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for source, target, weight in edges:
        weights[node_index[source], node_index[target]] += weight
    weights[weights.sum(axis=1) == 0] = 1
    damped_transitions = damping * (weights / weights.sum(axis=1, keepdims=True)).T
    return dict(
        zip(
            nodes,
            np.linalg.solve(
                np.eye(len(nodes)) - damped_transitions,
                np.full(len(nodes), 1 - damping) / len(nodes),
            ),
        )
    )


def test_airport_ranks_match_exact_page_rank(spark, data_dir):
    flights = cleaned_flights(data_dir).query("OriginAirportID != DestAirportID")
    ranks = airport_network_rank(spark, data_dir).collect()

    edges = [
        (origin, dest, 1)
        for origin, dest in zip(flights.OriginAirportID, flights.DestAirportID)
    ]
    assert {row.airport_id: row.score for row in ranks} == pytest.approx(
        exact_page_rank(edges), rel=1e-4
    )
    for row in ranks:
        assert row.departures == (flights.OriginAirportID == row.airport_id).sum()
        assert row.arrivals == (flights.DestAirportID == row.airport_id).sum()


def test_page_rank_converges_on_slow_mixing_graph(spark):
    star = [(0, leaf, leaf) for leaf in range(1, 30)] + [
        (leaf, 0, 1) for leaf in range(1, 30)
    ]
    chain_to_sink = [(node, node + 1, 1) for node in range(100, 140)]
    ring = [(200 + node, 200 + (node + 1) % 7, 10**12) for node in range(7)] + [
        (120, 200, 3)
    ]
    edges = star + chain_to_sink + ring
    scores = page_rank(spark.createDataFrame(edges, "src int, dst int, weight long"))
    assert dict(scores.collect()) == pytest.approx(exact_page_rank(edges), rel=1e-4)


def test_shortest_paths_have_no_hop_limit(spark):
    size = 45
    ring = [("ring", node, (node + 1) % size) for node in range(size)]
    edges = spark.createDataFrame(
        [*ring, *ring, ("other", 0, 20), ("other", 20, 20)],
        "graph string, src int, dst int",
    )
    expected = [
        ("ring", a, b, (b - a) % size)
        for a in range(size)
        for b in range(size)
        if a != b
    ]
    paths = shortest_path_lengths(edges, ["graph"])
    assert sorted(values(paths, "graph", "src", "dst", "hops")) == [
        ("other", 0, 20, 1),
        *expected,
    ]


def test_connected_components_handles_long_paths_and_self_loops(spark):
    nodes = random.Random(4).sample(range(-500, 500), 601)
    paths = [nodes[:300], sorted(nodes[300:600]), [nodes[600]] * 2]
    edges = [("paths", *pair) for path in paths for pair in pairwise(path)] + [
        ("other", nodes[0], nodes[600])
    ]

    components = connected_components(
        spark.createDataFrame(edges, "graph string, src int, dst int"), ["graph"]
    )

    node_components = values(components.filter("graph = 'paths'"), "node", "component")
    assert sorted(node_components) == sorted(
        {(node, min(path)) for path in paths for node in path}
    )
