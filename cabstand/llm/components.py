"""Scalable connected components using iterative per-partition graph contraction."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabstand.llm.arrays import Batches, splitmix64
from cabstand.llm.tables import Materializer, skew_safe_left_join

EDGES_PER_TASK = 250_000


def _hash_rank(nodes: np.ndarray) -> np.ndarray:
    """Rank nodes pseudorandomly so that long chains contract as fast as any other graph."""
    return splitmix64(nodes.view(np.uint64)).view(np.int64)


def find_local_roots(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nodes of the given edges and the lowest-ranked node in each one's component."""
    endpoints = np.concatenate([left, right])
    _, first_idx, inverse = np.unique(
        _hash_rank(endpoints), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_idx]
    parent = np.arange(len(first_idx))
    edges = inverse.reshape(2, len(left))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    return nodes, nodes[parent]


def _build_star_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    edges = pa.concat_batches(batches)
    nodes, roots = find_local_roots(edges["left"].to_numpy(), edges["right"].to_numpy())
    return pa.record_batch({"node": nodes, "root": roots, "rank": _hash_rank(roots)})


def _contract_edges(batches: Batches, limit: int) -> Batches:
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(map(len, buffered)) >= limit:
            yield _build_star_edges(buffered)
            buffered = []
    if buffered:
        yield _build_star_edges(buffered)


def connected_components(
    edges: DataFrame, store: Materializer, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label every ``node`` in the ``left``-``right`` edge list with its component's ``root``.

    In each iteration, every task contracts its edges into stars. The roots form the next, smaller
    graph, with edges between stars that share a node. A high-degree node therefore costs only one
    row per task. Once no edges remain, the final roots are propagated back through the levels.
    """
    edges = store(edges)
    levels = []
    while edge_count := edges.count():
        stars = edges.coalesce(math.ceil(edge_count / links_per_task)).mapInArrow(
            partial(_contract_edges, limit=links_per_task),
            "node long, root long, rank long",
        )
        level = store(
            stars.groupBy("node").agg(
                F.min_by("root", "rank").alias("root"),
                F.collect_set("root").alias("roots"),
            )
        )
        levels.append(level.select("node", "root"))
        edges = level.select(
            F.col("root").alias("left"), F.explode("roots").alias("right")
        )
        edges = edges.filter(F.col("left") != F.col("right"))

    roots = levels.pop() if levels else edges.toDF("node", "root")
    for level in reversed(levels):
        joined = skew_safe_left_join(level, roots.toDF("root", "above"), "root")
        roots = store(joined.select("node", F.coalesce("above", "root").alias("root")))
    return roots
