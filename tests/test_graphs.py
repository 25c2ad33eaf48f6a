import random
from unittest.mock import Mock

import numpy as np

from cabstand.analyses.routes import zone_flow_rank
from cabstand.operators import graphs
from cabstand.operators.frames import create_local_df
from cabstand.operators.graphs import connected_components, page_rank, shortest_paths
from cabstand.sources.tables import read_trips
from tests.building import ZONES
from tests.comparing import assert_rows, rows

EDGE_SCHEMA = {"source": "bigint", "target": "bigint"}


def stationary_distribution(weights: np.ndarray, damping: float) -> np.ndarray:
    n = len(weights)
    outflow = weights.sum(axis=1, keepdims=True)
    transition_matrix = np.where(outflow > 0, weights / np.maximum(outflow, 1), 1 / n)
    return np.linalg.solve(
        np.eye(n) - damping * transition_matrix.T, np.full(n, (1 - damping) / n)
    )


def test_page_rank_handles_cycles_self_loops_and_dangling_nodes(spark):
    edges = [(0, 1, 1), (1, 0, 1), (2, 2, 5), (2, 0, 1), (2, 3, 2)]
    weights = np.zeros((5, 5))
    for source, target, weight in edges:
        weights[source, target] = weight
    edges_df = create_local_df(spark, edges, EDGE_SCHEMA | {"weight": "bigint"})
    scores = page_rank(spark.range(5).toDF("node"), edges_df, damping=0.5)
    assert_rows(
        scores,
        enumerate(stationary_distribution(weights, 0.5).tolist()),
        tolerance=1e-8,
    )


def test_zone_flow_rank_converges_in_few_iterations(
    spark, awkward_tables, zones, monkeypatch
):
    monkeypatch.setattr(graphs, "_walk", walk_spy := Mock(wraps=graphs._walk))
    trips = read_trips(spark, awkward_tables)
    zone_ids = [zone[0] for zone in ZONES]
    weights = np.zeros((len(zone_ids), len(zone_ids)), dtype=int)
    for origin, destination in rows(trips.select("pulocationid", "dolocationid")):
        if origin in zone_ids and destination in zone_ids:
            weights[zone_ids.index(origin), zone_ids.index(destination)] += 1
    columns = (
        stationary_distribution(weights, 0.85),
        weights.sum(axis=1),
        weights.sum(axis=0),
    )
    expected = zip(zone_ids, *(column.tolist() for column in columns))
    assert_rows(zone_flow_rank(trips, zones), expected, tolerance=1e-8)
    assert walk_spy.call_count <= 4


def test_long_chains_and_cycles_each_form_one_component(spark):
    nodes = list(range(128))
    random.Random(1).shuffle(nodes)
    chain = nodes[:90]
    cycle = nodes[90:127]
    isolated = nodes[127:]
    edges = [
        *zip(chain, [*chain[1:], None]),
        *zip(cycle, [*cycle[1:], cycle[5]]),
        (isolated[0], None),
    ]
    components = connected_components(
        create_local_df(spark, edges, {"node": "bigint", "successor": "bigint"})
    )
    expected = [
        (node, min(members), len(members))
        for members in (chain, cycle, isolated)
        for node in members
    ]
    assert_rows(components, expected)


def test_shortest_paths_match_floyd_warshall(spark):
    rng, nodes = random.Random(1), range(25)
    edges = {
        (rng.choice(nodes), rng.choice(nodes)): rng.randint(1, 4) for _ in range(55)
    }
    costs = {pair: (length, 1) for pair, length in edges.items()}
    for via in nodes:
        for source in nodes:
            for target in nodes:
                if (source, via) in costs and (via, target) in costs:
                    candidate = tuple(
                        map(sum, zip(costs[source, via], costs[via, target]))
                    )
                    costs[source, target] = min(
                        costs.get((source, target), candidate), candidate
                    )
    edge_rows = [(*pair, length) for pair, length in edges.items()]
    paths = shortest_paths(
        create_local_df(spark, edge_rows, EDGE_SCHEMA | {"length": "bigint"})
    )
    assert_rows(
        paths, [(*pair, *cost) for pair, cost in costs.items() if pair[0] != pair[1]]
    )
