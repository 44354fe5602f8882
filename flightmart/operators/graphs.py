"""Iterative graph algorithms on a DataFrame of edges from ``src`` to ``dst``.

Every iteration ends with a checkpoint and a convergence check. Each algorithm runs to convergence, with no fixed
iteration limit.
"""

import math
from collections.abc import Sequence
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.workspace import checkpoint, checkpoint_and_measure

_PAGE_RANK_CHECKPOINT_INTERVAL = 8


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 5e-5
) -> DataFrame:
    """Compute the PageRank ``score`` of every ``node``, within a relative ``tolerance`` of the fixed point.

    ``edges`` has one row per pair, with a positive ``weight``. Dangling nodes distribute their score uniformly.
    That only rescales the scores, so the loop solves ``score = 1 + inflow`` without it and normalises at
    the end. No score's relative error exceeds the residual of that equation, and normalising at most doubles it.

    Hub-and-spoke networks converge slowly, so after each checkpoint the loop restarts from the combination of recent
    steps that minimises the residual (reduced rank extrapolation). That saves more than half of the iterations.
    """
    transitions = checkpoint(_build_transition_edges(edges, damping))
    scores = transitions.filter("is_loop").selectExpr("src", "1D AS step_0")
    residual = math.inf
    while residual > tolerance / 2:
        for _ in range(_PAGE_RANK_CHECKPOINT_INTERVAL):
            scores = _propagate_scores(transitions, scores)
        scores = checkpoint(scores)
        extrapolated_expr, extrapolated_residual = _extrapolate_scores(scores)
        # Extrapolate only if it halves the residual. Plain iteration always converges, so the loop ends either way.
        if extrapolated_residual <= residual / 2:
            scores = scores.selectExpr("src", f"{extrapolated_expr} AS step_0")
            residual = extrapolated_residual
        else:
            scores = scores.selectExpr("src", f"{scores.columns[-1]} AS step_0")
    total = scores.agg(F.sum("step_0")).scalar()
    return scores.select(
        F.col("src").alias("node"), (F.col("step_0") / total).alias("score")
    )


def _build_transition_edges(edges: DataFrame, damping: float) -> DataFrame:
    """Compute damped transition probabilities, adding zero-weight self-loops so that joins retain every node."""
    out_weights = edges.groupBy("src").agg(F.sum("weight").alias("outgoing"))
    transitions = edges.join(out_weights, "src").selectExpr(
        "src", "dst", f"{damping}D * weight / outgoing AS share", "false AS is_loop"
    )
    nodes = edges.selectExpr("explode(array(src, dst)) AS src").distinct()
    return transitions.unionByName(
        nodes.selectExpr("src", "src AS dst", "0D AS share", "true AS is_loop")
    )


def _propagate_scores(transitions: DataFrame, scores: DataFrame) -> DataFrame:
    """Add a column with the next step's scores, preserving earlier steps through each node's self-loop."""
    steps = scores.columns[1:]
    return (
        transitions.join(scores.hint("shuffle_hash"), "src")
        .groupBy("dst")
        .agg(
            *(F.expr(f"sum(if(is_loop, {step}, 0)) AS {step}") for step in steps),
            F.expr(f"1 + sum(share * {steps[-1]}) AS step_{len(steps)}"),
        )
        .withColumnRenamed("dst", "src")
    )


def _extrapolate_scores(scores: DataFrame) -> tuple[str, float]:
    """Return SQL for the weighted mean of the steps that minimises the residual, and a bound on that residual."""
    steps = scores.columns[1:]
    deltas = [f"({current} - {previous})" for previous, current in pairwise(steps)]
    upper_indices = np.triu_indices(len(deltas))
    gram_matrix = np.zeros((len(deltas), len(deltas)))
    sums = scores.selectExpr(
        *(
            f"coalesce(sum({deltas[a]} * {deltas[b]}), 0)"
            for a, b in zip(*upper_indices)
        )
    ).first()
    gram_matrix[upper_indices] = gram_matrix.T[upper_indices] = sums

    # Ridge regularisation keeps the matrix invertible and accounts for rounding error in the sums.
    gram_matrix += np.eye(len(deltas)) * (1e-12 * gram_matrix.trace() + 1e-30)
    weights = np.linalg.solve(gram_matrix, np.ones(len(deltas)))
    weights /= weights.sum()
    extrapolated_expr = " + ".join(
        f"{weight}D * {step}" for weight, step in zip(weights, steps[1:])
    )
    return extrapolated_expr, math.sqrt(weights @ gram_matrix @ weights)


def shortest_path_lengths(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Compute the minimum ``hops`` from each ``src`` to every other reachable ``dst``, per ``graph_key``.

    Runs a breadth-first search from all nodes at once. Once all paths up to some depth are known, the frontier is
    extended by known paths of up to half that depth. The early, dense iterations therefore add single edges, while
    a long chain needs only a logarithmic number of iterations.
    """
    path_key = [*graph_key, "src", "dst"]
    paths = (
        edges.filter("src != dst")
        .select(*path_key)
        .distinct()
        .withColumn("hops", F.lit(1))
    )
    depth = 1
    while True:
        paths, metrics = checkpoint_and_measure(paths, deepest=F.max("hops"))
        if metrics["deepest"] != depth:
            return paths
        stride = max(1, depth // 2)
        frontier = paths.filter(f"hops = {depth}").selectExpr(
            *graph_key, "src", "dst AS via"
        )
        suffixes = paths.filter(f"hops <= {stride}").selectExpr(
            *graph_key, "src AS via", "dst", "hops"
        )
        extended = frontier.join(suffixes, [*graph_key, "via"]).selectExpr(
            *path_key, f"hops + {depth} AS hops"
        )
        paths = (
            paths.unionByName(extended.filter("src != dst"))
            .groupBy(*path_key)
            .agg(F.min("hops").alias("hops"))
        )
        depth += stride


def connected_components(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Label each ``node`` with the smallest node of its ``component``, ignoring edge direction, per ``graph_key``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which shorten long paths geometrically, until every component is a star around its
    smallest node. Each window partition holds the distinct neighbours of one node.
    """
    current_edges = checkpoint(
        edges.selectExpr(
            *graph_key, "greatest(src, dst) AS node", "least(src, dst) AS other"
        ).distinct()
    )
    node_window = Window.partitionBy(*graph_key, "node")
    min_node = F.least(F.min("other").over(node_window), "node")
    while True:
        symmetric_edges = current_edges.selectExpr(
            *graph_key, "stack(2, node, other, other, node) AS (node, other)"
        )
        neighbours, metrics = checkpoint_and_measure(
            _deduplicate_edges(symmetric_edges, graph_key).withColumn(
                "component", min_node
            ),
            unsettled=F.expr("count_if(component < node AND component != other)"),
        )
        if not metrics["unsettled"]:
            return neighbours.select(*graph_key, "node", "component").distinct()
        large_stars = neighbours.filter("other >= node").selectExpr(
            *graph_key, "other AS node", "component AS other"
        )
        current_edges = (
            _deduplicate_edges(large_stars, graph_key)
            .withColumn("component", min_node)
            .selectExpr(
                *graph_key,
                "if(other = component, node, other) AS node",
                "component AS other",
            )
        )


def _deduplicate_edges(edges: DataFrame, graph_key: Sequence[str]) -> DataFrame:
    """Deduplicate edges and partition them by node in a single shuffle."""
    return edges.repartition(*graph_key, "node").distinct()
