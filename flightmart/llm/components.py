"""Connected components using union-find, within a partition and across the cluster."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tasks import map_batches
from flightmart.operators.joins import broadcast_if_small
from flightmart.workspace import checkpoint, checkpoint_and_measure

FOREST_SCHEMA = "node bigint, root bigint"

_MIN_EDGES_PER_UNION = 2**16


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its connected component. Roots get no row of their own.

    Each task contracts its edges into star graphs. Every node is then linked to its root's root, and repartitioning
    by node brings overlapping stars into one task. These are the two steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014), so path lengths shrink geometrically. A node has at most one parent edge per task,
    and Spark can split skewed keys in the join on ``root``, so no component has to fit in one task.
    """
    edges_df = edges_df.toDF("node", "root")
    while True:
        forest_df = checkpoint(
            map_batches(edges_df, _union_find_partition, FOREST_SCHEMA)
        )
        candidate_roots_df = forest_df.selectExpr(
            "explode(array(node, root)) AS node", "root"
        )
        nodes_df, metrics = checkpoint_and_measure(
            candidate_roots_df.groupBy("node").agg(
                F.min("root").alias("least"), F.max("root").alias("greatest")
            ),
            disputed=F.expr("count_if(least != greatest)"),
        )
        if not metrics["disputed"]:
            return nodes_df.filter("node != least").selectExpr("node", "least AS root")
        root_updates_df = nodes_df.filter(
            "node = greatest AND least < node"
        ).selectExpr("node AS root", "least")
        joined_df = forest_df.join(broadcast_if_small(root_updates_df), "root", "left")
        edges_df = joined_df.selectExpr(
            "node", "coalesce(least, root) AS root"
        ).repartition("node")


def _union_find_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    yield from union_find(
        (batch["node"].to_numpy(), batch["root"].to_numpy()) for batch in batches
    ).to_batches()


def union_find(edge_batches: Iterable[tuple[np.ndarray, np.ndarray]]) -> pa.Table:
    """Reduce edges, given as pairs of id arrays, to one edge from each non-root ``node`` to its minimum-id ``root``.

    Memory usage scales with the number of nodes, not the number of edges.
    """
    forest = np.empty((2, 0), np.int64)
    buffer, n_buffered = [], 0
    for src, dst in edge_batches:
        buffer.append(np.stack([src, dst]))
        n_buffered += len(src)
        if n_buffered > max(forest.shape[1], _MIN_EDGES_PER_UNION):
            forest = _contract_to_stars(np.hstack([forest, *buffer]))
            buffer = []
            n_buffered = 0
    nodes, roots = _contract_to_stars(np.hstack([forest, *buffer]))
    return pa.table({"node": nodes, "root": roots})


def _contract_to_stars(edges: np.ndarray) -> np.ndarray:
    """Run vectorised union-find: repeatedly attach each root to its smallest adjacent root and compress paths."""
    ids, endpoints = np.unique(edges.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
    return np.stack([ids, ids[parent]])[:, ids != ids[parent]]
