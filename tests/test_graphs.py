"""Tests for graph algorithms and graph queries against brute-force reference implementations."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from kerbline.operators import convoys
from kerbline.plans.graphs import connected_components, page_rank, shortest_paths
from kerbline.queries import roads
from kerbline.schemas import DOUBLE, LONG, schema
from tests.support import (
    run_reference_query,
    create_df,
    create_landed_df,
    reading,
    run_sql,
    values,
)


def create_edges_df(spark, rows: list[tuple], *weight_cols: str):
    edge_schema = schema(src=LONG, dst=LONG, **dict.fromkeys(weight_cols, DOUBLE))
    return create_df(
        spark, [dict(zip(edge_schema.names, row)) for row in rows], edge_schema
    )


def compute_exact_pagerank(edges: list[tuple]) -> dict:
    nodes = sorted({node for *endpoints, _ in edges for node in endpoints})
    link_matrix = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        link_matrix[nodes.index(dst), nodes.index(src)] = weight
    transition_matrix = 0.85 * link_matrix + (1 - 0.85 * link_matrix.sum(axis=0)) / len(
        nodes
    )
    return dict(zip(nodes, np.linalg.matrix_power(transition_matrix, 500)[:, 0]))


def assert_shortest_paths(
    actual: list[tuple], costs: dict[tuple, float], source, initial_distance: float
) -> None:
    distances = {source: initial_distance}
    for _ in costs:
        for (src, dst), cost in costs.items():
            if distances.get(src, math.inf) + cost < distances.get(dst, math.inf):
                distances[dst] = distances[src] + cost
    assert {node: distance for node, distance, _ in actual} == pytest.approx(distances)
    for node, distance, previous in actual:
        assert (
            previous is None
            if node == source
            else distance == pytest.approx(distances[previous] + costs[previous, node])
        )


def test_connected_components_with_long_chain_star_and_self_loop(spark):
    chain = [(n + 1, n) for n in range(299)]
    star = [(1000, 1001 + n) for n in range(50)]
    components_df = connected_components(
        create_edges_df(
            spark, [*chain, *star, (2000, 2000), (3001, 3000), (3000, 3001)]
        )
    )
    expected = [range(300), range(1000, 1051), [2000], [3000, 3001]]
    assert values(components_df) == [
        (node, component[0], len(component))
        for component in expected
        for node in component
    ]


def test_page_rank_with_hub_cycle_and_dangling_node(spark):
    edges = [(0, 1, 0.9), (0, 3, 0.1), (1, 2, 1.0), (2, 0, 0.5), (2, 3, 0.5)]
    edges += [(leaf, 0, 1.0) for leaf in range(10, 60)]
    ranks_df = page_rank(create_edges_df(spark, edges, "share"), 0.85, 0.01)
    assert dict(values(ranks_df)) == pytest.approx(
        compute_exact_pagerank(edges), rel=0.01
    )


def test_shortest_paths_minimize_cost_not_hop_count(spark):
    costs = {(n, n + 1): 1.0 for n in range(20)} | {
        (0, 20): 50.0,
        (20, 0): 1.0,
        (20, 21): 1.0,
        (99, 5): 1.0,
    }
    sources_df = create_df(
        spark, [{"node": 0, "distance": 2.0}], schema(node=LONG, distance=DOUBLE)
    )
    paths_df = shortest_paths(
        create_edges_df(
            spark, [(*endpoints, cost) for endpoints, cost in costs.items()], "cost"
        ),
        sources_df,
    )
    assert_shortest_paths(values(paths_df), costs, 0, 2.0)


def test_road_rank(spark, sample_dir):
    transfers = run_reference_query("road_transfers", sample_dir).to_pylist()
    scores = dict(values(roads.road_rank(spark, sample_dir)))
    assert scores == pytest.approx(
        compute_exact_pagerank(
            [(t["from_road"], t["to_road"], t["share"]) for t in transfers]
        ),
        rel=0.01,
    )
    assert sum(scores.values()) == pytest.approx(1)


@pytest.mark.parametrize(
    ("tables", "source"),
    [("sample_dir", None), ("awkward_dir", None), ("awkward_dir", "quiet")],
)
def test_fastest_routes(request, spark, tables, source):
    data_dir = request.getfixturevalue(tables)
    valid_roads = run_sql(
        "SELECT * FROM roads WHERE length > 0 AND speed_limit > 0", data_dir
    ).to_pylist()
    travel_times = {
        road["road_name"]: road["length"] / road["speed_limit"] for road in valid_roads
    }
    transfers = run_reference_query("road_transfers", data_dir).to_pylist()
    transfers = [
        t
        for t in transfers
        if t["from_road"] in travel_times and t["to_road"] in travel_times
    ]
    busiest_road = min(
        travel_times,
        key=lambda road: (
            -sum(t["n_transfers"] for t in transfers if t["from_road"] == road),
            road,
        ),
    )
    costs = {
        (t["from_road"], t["to_road"]): travel_times[t["to_road"]] for t in transfers
    }
    start_road = source or busiest_road
    assert_shortest_paths(
        values(roads.fastest_routes(spark, data_dir, source)),
        costs,
        start_road,
        travel_times[start_road],
    )


def test_convoy_pairs_match_brute_force_in_dense_traffic(spark):
    """All vehicles enter two trunk roads together, so a pair qualifies only if it shares another road."""
    rng = random.Random(4)
    entries = [
        (f"P{n}", road, start + rng.random())
        for n in range(60)
        for road, start in [("T1", 0), ("T2", 100)]
    ]
    entries += {
        (f"P{rng.randrange(60)}", rng.choice("abc"), 200 + rng.randrange(80) / 2)
        for _ in range(90)
    }
    roads_by_pair: dict[frozenset, set] = {}
    for (plate_a, road_a, time_a), (plate_b, road_b, time_b) in itertools.combinations(
        entries, 2
    ):
        if plate_a != plate_b and road_a == road_b and abs(time_a - time_b) <= 3:
            roads_by_pair.setdefault(frozenset((plate_a, plate_b)), set()).add(road_a)

    readings_df = create_landed_df(
        spark,
        [
            reading(plate, seconds, 0, road_name=road)
            for plate, road, seconds in entries
        ],
    )
    actual = values(convoys.find_convoy_pairs(readings_df))
    assert sorted(map(sorted, actual)) == sorted(
        sorted(pair)
        for pair, shared_roads in roads_by_pair.items()
        if len(shared_roads) >= 3
    )
