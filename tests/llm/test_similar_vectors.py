"""Test embedding clusters against all-pairs cosine similarity."""

import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from flightmart.llm import similar_vectors
from flightmart.llm.similar_vectors import GraphSearchConfig, cluster_similar_vectors
from flightmart.llm.vector_cells import unit_vectors
from flightmart.llm.vector_graph import build_graph, greedy_search, medoid, robust_prune
from tests.builders import values
from tests.llm.corpus import reference_connected_components, with_clashing_columns


def create_vectors_df(spark, ids, vectors):
    table = pa.table(
        {
            "vec_id": pa.array(ids, pa.int64()),
            "embedding": pa.array(vectors, pa.list_(pa.float64())),
        }
    )
    return spark.createDataFrame(table).coalesce(2)


@pytest.fixture(scope="module")
def vectors():
    """Generate noise, pairs above and below the threshold, a cluster far larger than the beam width, and exact duplicates."""
    rng = np.random.default_rng(5)
    noise = rng.normal(size=(1200, 32))
    perturbed = noise[:400] + rng.uniform(0.1, 0.6, (400, 1)) * rng.normal(
        size=(400, 32)
    )
    cluster = noise[500] + 0.15 * rng.normal(size=(300, 32))
    return rng.permutation(
        np.vstack([noise, perturbed, cluster, np.tile(cluster[0], (200, 1))])
    )


def brute_force_adjacency_matrix(vectors):
    normalized = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return (normalized @ normalized.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_robust_prune_drops_edge_dominated_by_shorter_edge():
    angles = np.radians([0, 10, 12, -40])
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    neighbors = robust_prune(
        points, np.array([0]), np.array([[3, 2, 1, 1, 0, -1]]), degree=3, alpha=1.2
    )
    assert neighbors.tolist() == [[1, 3, -1]]


def test_greedy_search_from_medoid_finds_nearest_neighbor():
    rng = np.random.default_rng(1)
    points = unit_vectors(rng.normal(size=(2000, 64)))
    queries = unit_vectors(points[:500] + 0.05 * rng.normal(size=(500, 64)))
    graph = build_graph(points, degree=24, beam=24, alpha=1.2)
    assert (
        greedy_search(points, graph, medoid(points), queries, beam=24)[:, 0]
        == np.arange(500)
    ).mean() > 0.95


@pytest.mark.parametrize("shard_rows", [4096, 256])
def test_search_has_high_recall_and_no_false_positives(spark, vectors, shard_rows):
    ids = range(len(vectors))
    adjacency = brute_force_adjacency_matrix(vectors)
    clusters_df = cluster_similar_vectors(
        create_vectors_df(spark, ids, vectors.tolist()),
        GraphSearchConfig(shard_rows=shard_rows),
    )
    clusters_pdf = clusters_df.toArrow().sort_by("vec_id").to_pandas()

    true_degrees = adjacency.sum(axis=1)
    true_roots = reference_connected_components(ids, np.argwhere(adjacency).tolist())
    assert list(clusters_pdf.vec_id) == list(ids)
    assert (clusters_pdf.n_links <= true_degrees).all()
    assert clusters_pdf.n_links.sum() % 2 == 0
    assert clusters_pdf.n_links.sum() >= 0.99 * true_degrees.sum()
    assert (clusters_pdf.n_links[true_degrees == 1] == 1).mean() >= 0.9
    assert all(
        true_roots[member] == true_roots[root]
        for member, root in zip(ids, clusters_pdf.component_id)
    )
    assert list(clusters_pdf.n_links > 0) == list(
        clusters_pdf.component_id.duplicated(keep=False)
    )
    assert list(clusters_pdf.kept) == list(~clusters_pdf.component_id.duplicated())


def test_failed_recall_audit_increases_shard_overlap(spark, vectors, monkeypatch):
    overlaps = []
    original_search_shards = similar_vectors._search_shards

    def search_shards_spy(members, search):
        overlaps.append(search.overlap)
        return original_search_shards(members, search)

    monkeypatch.setattr(similar_vectors, "_search_shards", search_shards_spy)
    low_overlap_config = replace(GraphSearchConfig(), overlap=1, shard_rows=512)
    clusters_df = cluster_similar_vectors(
        create_vectors_df(spark, range(len(vectors)), vectors.tolist()),
        low_overlap_config,
    )
    assert clusters_df.first().recall >= low_overlap_config.min_recall
    assert overlaps[:2] == [1, 2]


def test_large_cluster_does_not_mask_missed_pairs_in_recall(spark):
    cluster_rows = [(node, 499) for node in range(500)]
    pair_rows = [(node, 1) for node in range(500, 510)]
    audited_df = spark.createDataFrame(
        [*cluster_rows, *pair_rows], "node bigint, true_links bigint"
    )
    found_df = spark.createDataFrame(
        [*cluster_rows, *pair_rows[:4]], "node bigint, linked_nodes bigint"
    )
    assert similar_vectors._recall(found_df, audited_df) == pytest.approx(0.4)


def test_audit_sample_scales_with_input_size(spark, monkeypatch):
    sample_sizes = []
    original_recall = similar_vectors._recall

    def recall_spy(found_df, audited_df):
        sample_sizes.append(audited_df.where("true_links = 1").count())
        return original_recall(found_df, audited_df)

    monkeypatch.setattr(similar_vectors, "_recall", recall_spy)
    monkeypatch.setattr(similar_vectors, "_QUERIES_TOGETHER", 40, raising=False)
    originals = np.random.default_rng(2).normal(size=(1000, 32))
    pairs_df = create_vectors_df(
        spark, range(2000), np.vstack([originals, originals + 0.01]).tolist()
    )
    assert (
        cluster_similar_vectors(pairs_df, GraphSearchConfig(audit_queries=8))
        .first()
        .recall
        >= 0.95
    )
    assert 70 <= sample_sizes[0] <= 130


def test_recall_is_null_when_audit_finds_no_edges(spark):
    clusters_df = cluster_similar_vectors(
        create_vectors_df(spark, range(8), np.eye(8).tolist())
    )
    assert values(clusters_df, "n_links", "recall") == [(0, None)] * 8


def test_clusters_edge_case_vectors(spark):
    rows = [
        (-5, [3, 1, 0], 3, -5),
        (1, [3, 0, 1], 3, -5),
        (2, [3 * 2.0**600, 2.0**600, 0], 3, -5),
        (2, [3 * 2.0**600, 2.0**600, 0], 3, -5),
        (3, [-3, -1, 0], 0, 3),
        (4, [3, 1], 0, 4),
        (5, [7], 1, 5),
        (6, [0.5], 1, 5),
        (None, [3, 1, 0], 0, None),
    ]
    invalid_vectors = (
        None,
        [],
        [0, -0.0, 0],
        [3, None, 0],
        [3, math.nan, 0],
        [math.inf, 1, 0],
    )
    rows += [
        (vec_id, vector, 0, vec_id)
        for vec_id, vector in enumerate(invalid_vectors * 2, 10)
    ]
    ids, embeddings, *_ = zip(*rows)

    clusters_df = cluster_similar_vectors(
        with_clashing_columns(create_vectors_df(spark, ids, embeddings))
    )

    expected = [
        (vec_id, n_links, root, vec_id == root) for vec_id, _, n_links, root in rows
    ]
    assert sorted(
        values(clusters_df, "vec_id", "n_links", "component_id", "kept"), key=str
    ) == sorted(expected, key=str)


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_vectors(create_vectors_df(spark, [], [])).isEmpty()
