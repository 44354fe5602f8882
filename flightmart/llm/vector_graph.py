"""Construction and range search of a flat proximity graph over the unit vectors of one shard.

See Subramanya et al., "DiskANN: Fast Accurate Billion-point Nearest Neighbor Search on a Single Node" (2019).
A graph is a matrix with one adjacency list per row, padded with -1. Searches are vectorized over batches of queries.
"""

from collections.abc import Iterator

import numpy as np

# Maximum number of vector components gathered per batch, which bounds memory regardless of dimensionality.
_MAX_BATCH_VALUES = 2**21
_MAX_BATCH_ROWS = 1024


def medoid(vectors: np.ndarray) -> int:
    """Return the index of the vector most similar to all others, used as the entry point for every search."""
    return int((vectors @ vectors.sum(axis=0)).argmax())


def build_graph(
    vectors: np.ndarray, degree: int, beam: int, alpha: float
) -> np.ndarray:
    """Build the graph by inserting shuffled vectors in growing batches: search, prune, then add reverse edges."""
    entry_point = medoid(vectors)
    graph = np.full((len(vectors), degree), -1)
    insert_order = np.random.default_rng(0).permutation(
        np.delete(np.arange(len(vectors)), entry_point)
    )
    num_inserted = 0
    while num_inserted < len(insert_order):
        new_nodes = insert_order[num_inserted : num_inserted + 1 + num_inserted // 3]
        num_inserted += len(new_nodes)
        candidates = greedy_search(
            vectors, graph, entry_point, vectors[new_nodes], beam
        )
        graph[new_nodes] = robust_prune(vectors, new_nodes, candidates, degree, alpha)

        rows, columns = np.nonzero(graph[new_nodes] >= 0)
        targets, target_rows = np.unique(
            graph[new_nodes[rows], columns], return_inverse=True
        )
        distances = 1 - np.einsum(
            "ij,ij->i", vectors[new_nodes[rows]], vectors[targets[target_rows]]
        )
        nearest_first = distances.argsort()
        incoming = to_padded_matrix(
            target_rows[nearest_first], new_nodes[rows][nearest_first], len(targets)
        )[:, :beam]
        graph[targets] = robust_prune(
            vectors, targets, np.hstack([graph[targets], incoming]), degree, alpha
        )
    return graph


def to_padded_matrix(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Group ``values`` by row index into a matrix of ``num_rows`` rows, preserving order and padding with -1."""
    order = row_indices.argsort(kind="stable")
    row_indices = row_indices[order]
    col_indices = np.arange(len(row_indices)) - row_indices.searchsorted(row_indices)
    matrix = np.full((num_rows, col_indices.max(initial=0) + 1), -1)
    matrix[row_indices, col_indices] = values[order]
    return matrix


def robust_prune(
    vectors: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``degree`` neighbours for each node.

    Repeatedly selects the nearest candidate and discards those at least ``alpha`` times closer to it than to the node.
    """
    neighbours = np.full((len(nodes), degree), -1)
    for batch in _batch_slices(
        len(nodes), candidates.shape[1] * max(vectors.shape[1], candidates.shape[1])
    ):
        candidate_ids = candidates[batch]
        candidate_vectors = vectors[candidates[batch]]
        rows = np.arange(len(candidate_ids))
        # For unit vectors, cosine distance is half the squared Euclidean distance.
        distances = 1 - (candidate_vectors @ vectors[nodes[batch], :, None])[:, :, 0]
        distances[(candidate_ids < 0) | (candidate_ids == nodes[batch, None])] = np.inf
        prune_thresholds = alpha**2 * (
            1 - candidate_vectors @ candidate_vectors.transpose(0, 2, 1)
        )
        for slot in range(degree):
            nearest = distances.argmin(axis=1)
            neighbours[batch, slot] = np.where(
                distances[rows, nearest] < np.inf, candidate_ids[rows, nearest], -1
            )
            distances[
                (prune_thresholds[rows, nearest] <= distances)
                | (candidate_ids == neighbours[batch, slot, None])
            ] = np.inf
    return neighbours


def greedy_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_point: int,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    """Return the top ``beam`` nodes for each query, found by repeatedly expanding the most similar unvisited node."""
    batches = _batch_slices(len(queries), graph.shape[1] * vectors.shape[1])
    return np.vstack(
        [
            _greedy_search_batch(vectors, graph, entry_point, queries[batch], beam)
            for batch in batches
        ]
    )


def _greedy_search_batch(
    vectors: np.ndarray,
    graph: np.ndarray,
    entry_point: int,
    queries: np.ndarray,
    beam: int,
) -> np.ndarray:
    top_nodes = np.full((len(queries), beam), -1)
    similarities = np.full(top_nodes.shape, -np.inf, vectors.dtype)
    top_nodes[:, 0], similarities[:, 0] = entry_point, queries @ vectors[entry_point]
    unvisited = top_nodes >= 0
    # The extra column is a sentinel for the -1 padding.
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, [entry_point, -1]] = True
    while len(active := np.flatnonzero(unvisited.any(axis=1))):
        current_slots = unvisited[active].argmax(axis=1)
        unvisited[active, current_slots] = False
        neighbours = graph[top_nodes[active, current_slots]]
        is_new = ~seen[active[:, None], neighbours]
        seen[active[:, None], neighbours] = True
        new_similarities = np.where(
            is_new,
            (vectors.take(neighbours, axis=0) @ queries[active, :, None])[:, :, 0],
            -np.inf,
        )
        order = (-np.hstack([similarities[active], new_similarities])).argsort(
            axis=1, kind="stable"
        )[:, :beam]
        for state, updates in (
            (top_nodes, neighbours),
            (similarities, new_similarities),
            (unvisited, is_new),
        ):
            state[active] = np.take_along_axis(
                np.hstack([state[active], updates]), order, axis=1
            )
    return top_nodes


def range_search(
    vectors: np.ndarray,
    graph: np.ndarray,
    queries: np.ndarray,
    seeds: np.ndarray,
    min_cosine: float,
) -> Iterator[np.ndarray]:
    """For each query, yield all in-range nodes reachable from its seeds through in-range nodes only.

    A node is in range if its cosine similarity to the query is at least ``min_cosine``. Results are not limited by a
    beam width. Edges are treated as undirected, since pruning leaves most members of a dense cluster with edges to
    its centre but none from it.
    """
    adjacency = np.zeros((len(vectors), len(vectors)), bool)
    sources, slots = np.nonzero(graph >= 0)
    adjacency[sources, graph[sources, slots]] = adjacency[
        graph[sources, slots], sources
    ] = True
    adjacency = np.packbits(adjacency, axis=1)
    for query, frontier in zip(queries, seeds):
        seen, in_range = np.zeros((2, len(vectors)), bool)
        frontier = frontier[frontier >= 0]
        while len(frontier):
            seen[frontier] = True
            matches = frontier[vectors[frontier] @ query >= min_cosine]
            in_range[matches] = True
            adjacent = np.unpackbits(
                np.bitwise_or.reduce(adjacency[matches]), count=len(vectors)
            ).view(bool)
            frontier = np.flatnonzero(adjacent & ~seen)
        yield np.flatnonzero(in_range)


def _batch_slices(num_rows: int, values_per_row: int) -> list[slice]:
    batch_size = min(max(_MAX_BATCH_VALUES // values_per_row, 1), _MAX_BATCH_ROWS)
    return [
        slice(start, start + batch_size) for start in range(0, num_rows, batch_size)
    ]
