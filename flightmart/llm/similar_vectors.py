"""Near-duplicate embedding detection using a robust-pruned graph built on overlapping cluster shards.

1. Identical vectors are deduplicated into one *node*. Each node is assigned to its nearest few cells, and oversized
   cells are split into shards.
2. One task builds the graph for each shard, and each node's neighbour lists are merged across its shards.
3. Every node is queried against each shard of its cells: a greedy search from the medoid over the merged lists, then
   a range search that expands while the visited nodes are in range. Each match is verified in double precision.
4. A sample of nodes is audited by brute-force comparison with all nodes. If recall is too low, even if only for
   nodes with few links, the search is retried with twice the overlap and twice the beam width.

A pair is counted only in the first cell that contains both nodes, so tasks return counts and spanning trees, never
individual pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.components import find_connected_components, union_find
from flightmart.llm.staging import (
    TILE_KEYS,
    Stage,
    bounded_sample,
    replicate_to_tiles,
    lookup,
    staging,
)
from flightmart.llm.tasks import map_batches, map_groups
from flightmart.llm.vector_cells import (
    Cells,
    as_matrix,
    cosine_similarities,
    to_scaled_float64,
    unit_vectors,
)
from flightmart.llm.vector_graph import (
    build_graph,
    range_search,
    greedy_search,
    medoid,
    to_padded_matrix,
)
from flightmart.operators.joins import broadcast_if_small
from flightmart.sources.tables import create_empty_df
from flightmart.workspace import checkpoint

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SEARCH_RESULT_SCHEMA = (
    "node bigint, root bigint, linked_nodes bigint, linked_rows bigint"
)
_AUDIT_SCHEMA = "node bigint, true_links bigint"
_SAMPLE_PER_CENTROID = 256
_BATCH_ROWS = 256
_QUERIES_TOGETHER = 4096
_MAX_TASKS = 100_000

# Keep expanding through nodes slightly below the threshold, since a match may be reachable only through them.
_RANGE_SLACK = 0.03


@dataclass(frozen=True)
class GraphSearchConfig:
    """Similarity threshold and tuning parameters for the graph search.

    Each node is assigned to ``overlap`` cells, and a shard holds up to roughly ``shard_rows`` nodes. A node keeps
    ``degree`` edges per shard, pruned with the factor ``alpha``, and a search keeps ``beam`` candidates. Cells are
    fitted on at most ``max_sample`` nodes, but all nodes are indexed. Recall is measured on ``audit_share`` of the
    nodes or about ``audit_queries`` nodes, whichever is larger.
    """

    min_cosine: float = 0.9
    min_recall: float = 0.95
    overlap: int = 3
    shard_rows: int = 4096
    degree: int = 24
    beam: int = 24
    alpha: float = 1.2
    max_sample: int = 100_000
    audit_queries: int = 4096
    audit_share: float = 0.05


def cluster_similar_vectors(
    embeddings: DataFrame, search: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Cluster embeddings and return ``vec_id``, ``n_links``, ``component_id``, ``kept`` and ``recall`` for each row.

    ``component_id`` is the smallest id in the row's connected component. ``n_links`` counts the other rows found
    with a similarity of at least ``min_cosine``; pairs below that threshold are never linked. ``recall`` is the
    fraction of audited links that were found and is the same in every row. It is null (unmeasured) if no audited
    vector has a link, either overall or for any dimension that was only partially audited.

    A row is kept with no links if its id is null or its ``embedding`` is null, zero, or has a null or non-finite
    component. Vectors of different dimensions are never linked. Repeated rows count as duplicates of each other.
    Other columns are ignored, and empty input produces empty output.
    """
    is_valid = (
        "vec_id IS NOT NULL AND exists(embedding, value -> value != 0)"
        " AND forall(embedding, value -> value IS NOT NULL AND abs(value) < double('inf'))"
    )
    digests = [
        f"if({is_valid}, xxhash64({seed}, embedding), NULL) AS {name}"
        for seed, name in enumerate(_DIGEST_COLUMNS)
    ]
    hashed = embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding", *digests)
    spark = embeddings.sparkSession
    with staging(spark) as stage:
        grouped = hashed.filter("digest_high IS NOT NULL").groupBy(
            *_DIGEST_COLUMNS, "embedding"
        )
        nodes = stage(
            grouped.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
        )
        dim_counts = (
            nodes.groupBy(F.size("embedding")).count().filter("count > 1").collect()
        )
        results = [
            _run_similarity_search(
                nodes.filter(F.size("embedding") == dim), count, search, stage
            )
            for dim, count in dim_counts
        ]
        matches = reduce(
            DataFrame.union,
            (df for df, _ in results),
            create_empty_df(spark, _SEARCH_RESULT_SCHEMA),
        )
        # Skip dimensions that were fully audited and have no links, since nothing could have been missed.
        recalls = [
            recall
            for (_, count), (_, recall) in zip(dim_counts, results)
            if recall is not None or _audit_sample_size(count, search) < count
        ]

        link_totals = matches.groupBy("node").agg(
            F.sum("linked_rows").alias("linked_rows")
        )
        roots = find_connected_components(matches.select("node", "root"))
        linked_nodes = (
            nodes.join(link_totals, "node", "left")
            .join(roots, "node", "left")
            .selectExpr(
                *_DIGEST_COLUMNS,
                "copies - 1 + coalesce(linked_rows, 0) AS n_links",
                "coalesce(root, node) AS root",
            )
            .filter("n_links > 0")
        )
        clustered = hashed.drop("embedding").join(
            lookup(linked_nodes), _DIGEST_COLUMNS, "left"
        )
        return checkpoint(
            clustered.selectExpr(
                "vec_id",
                "coalesce(n_links, 0) AS n_links",
                "coalesce(root, vec_id) AS component_id",
            )
            .withColumn("kept", F.expr("vec_id <=> component_id"))
            .withColumn(
                "recall",
                F.lit(None if None in recalls else min(recalls, default=None)).cast(
                    "double"
                ),
            )
        )


def _run_similarity_search(
    nodes: DataFrame, count: int, search: GraphSearchConfig, stage: Stage
) -> tuple[DataFrame, float | None]:
    """Search ``count`` nodes of one dimension and return the matches and their recall (None if unmeasured)."""
    n_centroids = math.ceil(math.sqrt(2 * count * search.overlap / search.shard_rows))
    sample = bounded_sample(
        nodes, "node", min(search.max_sample, _SAMPLE_PER_CENTROID * n_centroids)
    )
    cells = Cells.fit(
        unit_vectors(
            to_scaled_float64(sample.select("embedding").toArrow()["embedding"])
        ),
        n_centroids,
    )
    ground_truth = checkpoint(_compute_ground_truth(nodes, count, search, stage))
    while True:
        matches = _search_shards(_assign_shards(nodes, cells, search, stage), search)
        recall = _recall(matches, ground_truth)
        if recall is None or recall >= search.min_recall:
            return matches, recall
        if search.overlap >= n_centroids**2 and search.beam >= min(
            count, search.shard_rows
        ):
            raise RuntimeError(
                f"even the widest search has a recall of {recall:.3f}; raise the degree of the graph"
            )
        search = replace(search, overlap=2 * search.overlap, beam=2 * search.beam)


def _assign_shards(
    nodes: DataFrame, cells: Cells, search: GraphSearchConfig, stage: Stage
) -> DataFrame:
    """Return one row per node and assigned ``cell``, hashed to a ``block`` among that cell's ``blocks``."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = cells.nearest(
                unit_vectors(to_scaled_float64(batch["embedding"])), search.overlap
            )
            offsets = np.arange(len(batch) + 1) * nearest.shape[1]
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, nearest.ravel())
            )

    schema = f"node bigint, copies bigint, embedding {dict(nodes.dtypes)['embedding']}, cells array<bigint>"
    assigned = stage(
        map_batches(nodes.select("node", "copies", "embedding"), assign_cells, schema)
    )
    members = assigned.withColumn("cell", F.explode("cells"))
    block_counts = members.groupBy("cell").agg(
        F.ceil(F.count("*") / search.shard_rows).cast("int").alias("blocks")
    )
    return members.join(lookup(block_counts), "cell").withColumn(
        "block", F.expr("int(pmod(xxhash64(node), blocks))")
    )


def _search_shards(members: DataFrame, search: GraphSearchConfig) -> DataFrame:
    """Build and search the shard graphs. Shards are CPU-heavy, so partition by shard count rather than data size."""
    cells = members.select("cell", "blocks").distinct()
    counts = cells.selectExpr(
        "sum(blocks)", "sum(bigint(blocks) * (blocks + 1) DIV 2)"
    ).first()
    n_shards, n_tiles = (min(count, _MAX_TASKS) for count in counts)
    by_shard = members.select("cell", "block", "node", "embedding").repartition(
        n_shards, "cell", "block"
    )
    shard_graphs = map_groups(
        by_shard,
        ["cell", "block"],
        partial(_build_shard_graph, search),
        "node bigint, neighbours array<bigint>",
    )
    merged_graph = shard_graphs.groupBy("node").agg(
        F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours")
    )
    tiles = replicate_to_tiles(
        members.join(merged_graph.hint("merge"), "node"), F.col("blocks")
    ).repartition(n_tiles, "cell", *TILE_KEYS)
    return checkpoint(
        map_groups(
            tiles,
            ["cell", *TILE_KEYS],
            partial(_search_tile, search),
            _SEARCH_RESULT_SCHEMA,
        )
    )


def _build_shard_graph(search: GraphSearchConfig, shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("node")
    ids = shard["node"].to_numpy()
    graph = build_graph(
        unit_vectors(to_scaled_float64(shard["embedding"])),
        search.degree,
        search.beam,
        search.alpha,
    )
    offsets = np.append(0, np.cumsum((graph >= 0).sum(axis=1)))
    return pa.table(
        {
            "node": ids,
            "neighbours": pa.ListArray.from_arrays(offsets, ids[graph[graph >= 0]]),
        }
    )


def _search_tile(search: GraphSearchConfig, tile: pa.Table) -> pa.Table:
    """Query the low block's graph with the high block's nodes. In most tiles the two are the same block."""
    base_nodes, query_nodes = (
        tile.filter(pc.field("block") == pc.field(key)).sort_by("node")
        for key in TILE_KEYS
    )
    is_same_block = tile["low_block"][0] == tile["high_block"][0]
    adjacency = np.zeros((len(query_nodes), len(base_nodes)), bool)
    for query_idx, matches in enumerate(
        _find_verified_matches(base_nodes, query_nodes, is_same_block, search)
        if adjacency.size
        else ()
    ):
        adjacency[query_idx, matches] = True
    if is_same_block:
        adjacency |= adjacency.T
        np.fill_diagonal(adjacency, False)

    base_ids = base_nodes["node"].to_numpy()
    query_ids = query_nodes["node"].to_numpy()
    matched_rows = np.flatnonzero(adjacency.any(axis=1))
    forest = union_find(
        (base_ids[adjacency[row]], np.full(adjacency[row].sum(), query_ids[row]))
        for row in matched_rows
    )
    sides = (
        [(query_nodes, adjacency, base_nodes)]
        if is_same_block
        else [
            (query_nodes, adjacency, base_nodes),
            (base_nodes, adjacency.T, query_nodes),
        ]
    )
    counts = pa.concat_tables(_link_counts(*side) for side in sides)
    roots = forest["root"].take(pc.index_in(counts["node"], forest["node"]))
    return counts.add_column(1, "root", pc.coalesce(roots, counts["node"]))


def _find_verified_matches(
    base_nodes: pa.Table,
    query_nodes: pa.Table,
    is_same_block: bool,
    search: GraphSearchConfig,
) -> Iterator[np.ndarray]:
    """Yield each query's verified matches as base node indices, skipping pairs that share an earlier cell."""
    exact_base = to_scaled_float64(base_nodes["embedding"])
    exact_queries = to_scaled_float64(query_nodes["embedding"])
    vectors = unit_vectors(exact_base)
    queries = unit_vectors(exact_queries)
    graph = _local_graph(base_nodes)
    seeds = greedy_search(vectors, graph, medoid(vectors), queries, search.beam)
    if is_same_block:
        seeds = np.column_stack([seeds, np.arange(len(query_nodes))])
    in_range = range_search(
        vectors, graph, queries, seeds, search.min_cosine - _RANGE_SLACK
    )

    cell = base_nodes["cell"][0].as_py()
    base_cells = as_matrix(base_nodes["cells"])
    for query, query_cells, candidates in zip(
        exact_queries, as_matrix(query_nodes["cells"]), in_range
    ):
        shares_earlier_cell = (
            base_cells[candidates, :, None] == query_cells[query_cells < cell]
        ).any(axis=(1, 2))
        candidates = candidates[~shares_earlier_cell]
        yield candidates[
            cosine_similarities(query[None], exact_base[candidates])[0]
            >= search.min_cosine
        ]


def _local_graph(nodes: pa.Table) -> np.ndarray:
    """Restrict the merged neighbour lists to edges within the shard, expressed as row indices."""
    neighbours = nodes["neighbours"].combine_chunks()
    targets = pc.index_in(neighbours.flatten(), nodes["node"]).fill_null(-1).to_numpy()
    local_edges = targets.argsort(kind="stable")[(targets < 0).sum() :]
    return to_padded_matrix(
        neighbours.value_parent_indices().to_numpy()[local_edges],
        targets[local_edges],
        len(nodes),
    )


def _link_counts(nodes: pa.Table, adjacency: np.ndarray, targets: pa.Table) -> pa.Table:
    matched_rows = np.flatnonzero(adjacency.any(axis=1))
    copies = targets["copies"].to_numpy()
    row_counts = np.array(
        [copies[adjacency[row]].sum() for row in matched_rows], np.int64
    )
    return pa.table(
        {
            "node": nodes["node"].take(matched_rows),
            "linked_nodes": adjacency[matched_rows].sum(axis=1),
            "linked_rows": row_counts,
        }
    )


def _audit_sample_size(count: int, search: GraphSearchConfig) -> int:
    return min(count, max(search.audit_queries, math.ceil(search.audit_share * count)))


def _compute_ground_truth(
    nodes: DataFrame, count: int, search: GraphSearchConfig, stage: Stage
) -> DataFrame:
    """Compute ``true_links`` for audited nodes that have links, holding one query block in memory at a time."""
    sample_size = _audit_sample_size(count, search)
    n_blocks = math.ceil(sample_size / _QUERIES_TOGETHER)
    hashed = nodes.select(
        "node",
        "embedding",
        F.pmod(F.xxhash64("node", F.lit(1)), F.lit(count)).alias("draw"),
    )
    queries = stage(hashed.filter(F.col("draw") < sample_size))
    samples = (
        queries.filter(F.col("draw") % n_blocks == block).toArrow()
        for block in range(n_blocks)
    )
    counts = (
        checkpoint(_count_exact_neighbours(nodes, sample, search))
        for sample in samples
        if len(sample)
    )
    return reduce(
        DataFrame.union, counts, create_empty_df(nodes.sparkSession, _AUDIT_SCHEMA)
    )


def _count_exact_neighbours(
    nodes: DataFrame, sample: pa.Table, search: GraphSearchConfig
) -> DataFrame:
    """Count ``true_links`` for ``sample`` by blockwise comparison with all nodes, omitting nodes without links."""
    query_ids = sample["node"].to_numpy()
    queries = to_scaled_float64(sample["embedding"])

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(query_ids), np.int64)
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                block = batch.slice(start, _BATCH_ROWS)
                is_match = (
                    cosine_similarities(queries, to_scaled_float64(block["embedding"]))
                    >= search.min_cosine
                )
                counts += (
                    is_match & (query_ids[:, None] != block["node"].to_numpy())
                ).sum(axis=1)
        yield pa.record_batch(
            {"node": query_ids[counts > 0], "true_links": counts[counts > 0]}
        )

    partition_counts = map_batches(
        nodes.select("node", "embedding"), count_matches, _AUDIT_SCHEMA
    )
    return partition_counts.groupBy("node").agg(F.sum("true_links").alias("true_links"))


def _recall(found: DataFrame, audited: DataFrame) -> float | None:
    """Return the minimum recall across link-count buckets (1, 2-4, 5-16, ...), or None if no audited node has a link.

    Each bucket's recall is averaged both per link and per node, so large clusters cannot mask misses in small ones.
    """
    matches = found.join(broadcast_if_small(audited), "node").select(
        "node", "true_links", "linked_nodes"
    )
    per_node = (
        matches.union(audited.selectExpr("*", "0"))
        .groupBy("node", "true_links")
        .sum("linked_nodes")
    )
    buckets = per_node.toDF("node", "true_links", "found").groupBy(
        F.ceil(F.log2("true_links") / 2)
    )
    recalls = buckets.agg(
        F.expr("least(sum(found) / sum(true_links), avg(found / true_links)) AS recall")
    )
    return recalls.agg(F.min("recall")).first()[0]
