"""Graph algorithms implemented as iterative joins, with checkpoints to truncate lineage."""

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabstand.operators.frames import explode_records, union_all, with_global_aggregate
from cabstand.operators.materialize import broadcast_if_small, checkpoint, join_hint

_TELEPORT_NODE = "hub"
_STEPS_PER_CHECKPOINT = 8

# Path length and edge count are packed into one bigint so that a single min() compares both.
_EDGE_COUNT_BITS = 20


def _build_transitions(nodes: DataFrame, edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition probabilities (``chance``) from ``source`` to ``target``.

    Teleports go through a virtual node, which needs two transitions per node instead of one per
    pair and preserves the relative scores of the real nodes. A zero-probability self-loop on every
    node gives each iteration access to the node's previous score.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outflow"))
    edge_transitions = edges.join(out_weights, "source").select(
        F.col("source").cast("string"),
        F.col("target").cast("string"),
        (damping * F.col("weight") / F.col("outflow")).alias("chance"),
    )
    node = F.col("source").cast("string")
    teleport = F.lit(_TELEPORT_NODE)
    teleport_prob = F.when(F.col("outflow").isNull(), 1.0).otherwise(1 - damping)
    teleport_transitions = (
        with_global_aggregate(
            nodes.select(F.col("node").alias("source")), "nodes", F.count("*")
        )
        .join(out_weights, "source", "left")
        .select(
            explode_records(
                {"source": node, "target": node, "chance": F.lit(0.0)},
                {"source": node, "target": teleport, "chance": teleport_prob},
                {
                    "source": teleport,
                    "target": node,
                    "chance": damping / F.col("nodes"),
                },
                {
                    "source": teleport,
                    "target": teleport,
                    "chance": (1 - damping) / F.col("nodes"),
                },
            )
        )
    )
    return edge_transitions.unionByName(teleport_transitions)


def _walk(moves: DataFrame, scores: DataFrame) -> DataFrame:
    """Run a batch of power iterations, with each node's initial and later scores in ``trail``."""
    next_score = F.sum(F.element_at("trail", -1) * F.col("chance"))
    is_self_loop = F.col("source") == F.col("target")
    histories = scores.select("source", F.array("score").alias("trail"))
    for step in range(_STEPS_PER_CHECKPOINT):
        previous_scores = (
            F.max(F.when(is_self_loop, F.col("trail")[i])) for i in range(step + 1)
        )
        contributions = moves.join(histories, "source").groupBy(
            F.col("target").alias("source")
        )
        histories = contributions.agg(
            F.array(*previous_scores, next_score).alias("trail")
        )
    return histories


def _extrapolate(histories: DataFrame) -> tuple[DataFrame, float]:
    """Return the combination of iterates that minimizes the residual, and a bound on that residual.

    Uses reduced rank extrapolation. Only the Gram matrix of the score deltas and two scalar totals
    are collected to the driver.
    """
    history = F.col("trail")
    steps = range(_STEPS_PER_CHECKPOINT)
    deltas = [history[i + 1] - history[i] for i in steps]
    dot_products = F.array(*(F.array(*(F.sum(x * y) for x in deltas)) for y in deltas))
    gram, total, node_count = histories.agg(
        dot_products, F.sum(history[0]), F.count("*")
    ).first()
    if not node_count or not np.trace(gram):
        return histories.select("source", history[0].alias("score")), 0.0
    gram = np.array(gram) + np.diag(np.diagonal(gram) * 1e-13 + np.trace(gram) * 1e-26)
    weights = np.linalg.solve(gram, np.ones(len(steps)))
    weights /= weights.sum()
    score = sum(weight * history[i + 1] for i, weight in zip(steps, weights.tolist()))
    residual = math.sqrt(node_count * abs(weights @ gram @ weights)) / total
    return histories.select("source", score.alias("score")), residual


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float, tolerance: float = 1e-10
) -> DataFrame:
    """Return each ``node`` with its weighted PageRank ``score``, normalized to sum to 1.

    ``edges`` has ``source``, ``target`` and ``weight``. The random walk follows an edge with
    probability ``damping``; otherwise, or at a dangling node, it teleports to a random node.
    Iteration stops when the total score change in one step is below ``tolerance``.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie strictly between 0 and 1, not {damping}")
    transitions = broadcast_if_small(_build_transitions(nodes, edges, damping))
    scores = checkpoint(
        transitions.select("source", F.lit(1.0).alias("score")).distinct()
    )
    residual = math.inf
    while residual >= tolerance:
        scores, residual = _extrapolate(checkpoint(_walk(transitions, scores)))
    node_scores = with_global_aggregate(
        scores.filter(F.col("source") != _TELEPORT_NODE), "total", F.sum("score")
    )
    return node_scores.select(
        F.col("source").try_cast(nodes.schema["node"].dataType).alias("node"),
        (F.col("score") / F.col("total")).alias("score"),
    )


def _double_walks(walks: DataFrame) -> DataFrame:
    """Extend each walk with the walk that starts at its end node (pointer jumping).

    ``lowest`` is the minimum node on the whole walk, and ``label`` the minimum on its second half.
    """
    next_walks = walks.select(
        F.col("node").alias("end"),
        F.col("end").alias("far_end"),
        F.col("lowest").alias("label"),
    )
    return (
        walks.drop("label")
        .join(next_walks, "end")
        .select(
            "node",
            F.col("far_end").alias("end"),
            F.least("lowest", "label").alias("lowest"),
            "label",
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Find connected components in a graph where each ``node`` has one nullable ``successor``.

    Returns every ``node`` with its component's minimum node (``group_id``) and ``group_size``.
    All nodes in a component lead to the same cycle, whose minimum node labels the component.
    Each join doubles the walk length, so a chain of n nodes takes O(log n) joins.
    """
    walks = edges.select(
        "node",
        F.coalesce("successor", "node").alias("end"),
        F.col("node").alias("lowest"),
    )
    while True:
        walks = checkpoint(_double_walks(_double_walks(walks)))
        successor_labels = walks.select("node", "label").toDF(
            "successor", "label_ahead"
        )
        labelled = edges.join(walks, "node").join(successor_labels, "successor")
        if labelled.filter("label != label_ahead").isEmpty():
            break
    component_window = Window.partitionBy("label")
    return walks.select(
        "node",
        F.min("node").over(component_window).alias("group_id"),
        F.count("*").over(component_window).alias("group_size"),
    )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path ``length`` from each ``source`` to every other reachable ``target``.

    ``edges`` has those three columns, with positive integer lengths. ``edge_count`` is the fewest
    edges among the shortest paths. Each iteration extends only the paths improved by the last one.
    """
    cost = (F.shiftleft(F.col("length").cast("bigint"), _EDGE_COUNT_BITS) + 1).alias(
        "cost"
    )
    edge_costs = checkpoint(
        edges.filter("source != target").select("source", "target", cost)
    )
    next_edges = edge_costs.toDF("target", "next_target", "next_cost")
    hint = join_hint(next_edges)
    paths = frontier = edge_costs
    # Spark would size partitions by the input paths, but the join's fan-out dominates the work.
    num_partitions = edges.sparkSession.sparkContext.defaultParallelism
    while not frontier.isEmpty():
        candidates = (
            frontier.repartition(num_partitions, "source")
            .join(next_edges.hint(hint), "target")
            .filter("source != next_target")
            .selectExpr("source", "next_target AS target", "cost + next_cost AS cost")
        )
        paths = checkpoint(
            union_all([paths.withColumn("old_cost", F.col("cost")), candidates])
            .groupBy("source", "target")
            .agg(F.min("cost").alias("cost"), F.min("old_cost").alias("old_cost"))
        )
        frontier = paths.filter("cost IS DISTINCT FROM old_cost")
    return paths.select(
        "source",
        "target",
        F.shiftright("cost", _EDGE_COUNT_BITS).alias("length"),
        (F.col("cost") % 2**_EDGE_COUNT_BITS).cast("int").alias("edge_count"),
    )
