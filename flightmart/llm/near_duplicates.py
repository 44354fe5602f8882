"""Detect near-duplicate documents with SuperMinHash, LSH banding, exact Jaccard verification and union-find.

Documents with identical shingle sets are first collapsed to one *representative*. Representatives whose signatures
match in a band share a *bucket*. Connectivity within a bucket is preserved without enumerating all of its pairs:

1. Verify every member against the bucket's *hub*, its most central member. Matching members are connected through
   the hub, so a large cluster of near duplicates costs one comparison per member.
2. A member that does not match its hub may still match another member. Prune it early if too many of its shingles
   are unique to it, as with documents that only quote the same passage.
3. Compare the remaining unmatched members with all members of their hub, in bounded tiles that return spanning trees.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.llm.components import (
    FOREST_SCHEMA,
    find_connected_components,
    union_find,
)
from flightmart.llm.staging import TILE_KEYS, Stage, replicate_to_tiles, lookup, staging
from flightmart.llm.superminhash import (
    band_keys,
    set_digests,
    shingle_sets,
    minhash_signatures,
)
from flightmart.llm.tasks import (
    select_id_and_text,
    map_batches,
    map_groups,
    slice_batches,
)
from flightmart.operators.joins import broadcast_if_small
from flightmart.workspace import checkpoint

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, digest_high bigint, digest_low bigint, buckets array<bigint>"


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. The number of bands, each of ``band_rows`` values, is chosen so that a pair exactly at
    the threshold has a false negative rate of ``miss_rate``. ``block_docs`` and ``block_shingles`` limit the size of
    a block (half a tile) and do not affect the result.
    """

    min_percent: int = 80
    shingle_words: int = 5
    band_rows: int = 6
    miss_rate: float = 1e-6
    block_docs: int = 512
    block_shingles: int = 500_000

    @property
    def bands(self) -> int:
        """The number of bands in a signature."""
        collision_probability = (self.min_percent / 100) ** self.band_rows
        return (
            1
            if collision_probability == 1
            else math.ceil(
                math.log(self.miss_rate) / math.log1p(-collision_probability)
            )
        )


def cluster_near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (smallest id in its cluster) and ``kept`` flag.

    Documents with no words or a null id match nothing and are kept. Duplicate rows of a document get the same result.
    Shingles cover the full text and are compared by 64-bit hash. The similarity threshold is inclusive. Other
    columns are ignored. Empty input returns no rows.
    """
    texts = select_id_and_text(docs)
    with staging(docs.sparkSession) as stage:
        sketches = stage(
            map_batches(texts, partial(_compute_sketches, rule), _SKETCH_SCHEMA)
        )
        duplicate_groups = (
            sketches.filter("n_shingles > 0")
            .groupBy(*_DIGEST_COLUMNS)
            .agg(F.min("doc_id").alias("node"), F.max("doc_id").alias("last"))
            .filter("node != last")
            .drop("last")
        )
        nodes = sketches.join(
            lookup(duplicate_groups), _DIGEST_COLUMNS, "left"
        ).withColumn("node", F.coalesce("node", "doc_id"))
        hub_pairs = _assign_bucket_hubs(
            nodes.filter("node = doc_id AND n_shingles > 0")
        )
        roots = find_connected_components(
            _find_verified_edges(hub_pairs, texts, rule, stage)
        )
        clusters = nodes.join(broadcast_if_small(roots), "node", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "if(doc_id IS NULL, NULL, coalesce(root, node)) AS component_id",
        )
        return checkpoint(
            clusters.withColumn("kept", F.expr("doc_id <=> component_id"))
        )


def drop_near_duplicates(
    docs: DataFrame, rule: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the rows kept by ``cluster_near_duplicates``, with all columns.

    Rows with the same id are kept or dropped together.
    """
    duplicate_ids = broadcast_if_small(
        cluster_near_duplicates(docs, rule).filter("NOT kept").select("doc_id")
    )
    return docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _compute_sketches(
    rule: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], rule.shingle_words)
        keys = band_keys(
            minhash_signatures(shingles, offsets, rule.bands * rule.band_rows),
            rule.bands,
        )
        digests = {
            column: set_digests(shingles, offsets, seed).view(np.int64)
            for seed, column in enumerate(_DIGEST_COLUMNS)
        }
        buckets = pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * rule.bands, keys.view(np.int64).ravel()
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": np.diff(offsets),
                **digests,
                "buckets": buckets,
            }
        )


def _compute_shingle_sets(
    rule: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        shingles, offsets = shingle_sets(batch["text"], rule.shingle_words)
        doc_shingles = pa.ListArray.from_arrays(offsets, shingles.view(np.int64))
        yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": doc_shingles})


def _assign_bucket_hubs(representatives: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``hub`` of each of its buckets: the member with the largest total bucket size."""
    bucket_entries = representatives.select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    shared_buckets = lookup(
        bucket_entries.groupBy("bucket").count().filter("count > 1")
    )
    negative_centrality = -F.sum("count").over(Window.partitionBy("doc_id"))
    members = checkpoint(
        bucket_entries.join(shared_buckets, "bucket").select(
            "bucket", "doc_id", negative_centrality.alias("remoteness")
        )
    )
    hubs = members.groupBy("bucket").agg(
        F.min(F.struct("remoteness", "doc_id"))["doc_id"].alias("hub")
    )
    hub_pairs = members.join(lookup(hubs), "bucket").filter("doc_id != hub")
    return checkpoint(hub_pairs.select("hub", "doc_id").distinct())


def _find_verified_edges(
    hub_pairs: DataFrame, texts: DataFrame, rule: MinHashConfig, stage: Stage
) -> DataFrame:
    """Return verified edges with the same connected components as an all-pairs comparison within each bucket."""
    candidate_ids = lookup(
        hub_pairs.selectExpr("explode(array(hub, doc_id)) AS doc_id").distinct()
    )
    candidate_texts = texts.join(candidate_ids, "doc_id").distinct()
    doc_shingles = stage(
        map_batches(
            candidate_texts,
            partial(_compute_shingle_sets, rule),
            "doc_id bigint, shingles array<bigint>",
        )
    )

    # Plan size estimates ignore array length, so merge hints stop Spark from broadcasting these rows.
    pairs_with_shingles = hub_pairs.join(doc_shingles.hint("merge"), "doc_id").join(
        doc_shingles.toDF("hub", "of_hub").hint("merge"), "hub"
    )
    verified_pairs = checkpoint(
        pairs_with_shingles.withColumn(
            "common", F.expr("bigint(size(array_intersect(shingles, of_hub)))")
        ).selectExpr(
            "hub",
            "doc_id",
            "bigint(size(shingles)) AS n_shingles",
            f"100 * common >= {rule.min_percent} * (size(shingles) - common + size(of_hub)) AS matches_hub",
        )
    )
    members = _prune_by_overlap_bound(
        _select_groups_with_unmatched(verified_pairs, rule).select(
            *verified_pairs.columns
        ),
        doc_shingles,
        rule,
    )
    # Without a checkpoint, chaining into the next Python step would double the worker processes per executor.
    member_edges = checkpoint(
        _compare_unmatched_members(
            _select_groups_with_unmatched(members, rule), doc_shingles, rule
        )
    )
    return (
        verified_pairs.filter("matches_hub").select("doc_id", "hub").union(member_edges)
    )


def _select_groups_with_unmatched(members: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Keep hub groups with multiple members and at least one unmatched, adding unmatched and matched block counts."""
    block_fraction = (
        f"greatest(n_shingles / {rule.block_shingles}, 1 / {rule.block_docs})"
    )
    hub_stats = members.groupBy("hub").agg(
        F.count("*").alias("n_members"),
        F.expr(f"int(ceil(sum(if(matches_hub, 0, {block_fraction})))) AS stray_blocks"),
        F.expr(
            f"int(ceil(sum(if(matches_hub, {block_fraction}, 0)))) AS matching_blocks"
        ),
    )
    return members.join(
        lookup(
            hub_stats.filter("stray_blocks > 0 AND n_members > 1").drop("n_members")
        ),
        "hub",
    )


def _prune_by_overlap_bound(
    members: DataFrame, doc_shingles: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Drop members with too many unshared shingles to reach the similarity threshold."""
    unshared_counts = (
        doc_shingles.join(
            broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi"
        )
        .select("doc_id", F.explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("holders"))
        .filter("holders = 1")
        .groupBy("doc_id")
        .agg(F.count("*").alias("n_own"))
    )
    members_with_counts = members.join(lookup(unshared_counts), "doc_id", "left")
    return members_with_counts.filter(
        f"100 * (n_shingles - coalesce(n_own, 0)) >= {rule.min_percent} * n_shingles"
    ).drop("n_own")


def _compare_unmatched_members(
    members: DataFrame, doc_shingles: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Compare blocks of unmatched members with every block of the same hub.

    Unmatched blocks are numbered first. Matched blocks are compared only with unmatched blocks.
    """
    doc_hash = "xxhash64(doc_id)"
    block_expr = f"int(if(matches_hub, stray_blocks + pmod({doc_hash}, matching_blocks), pmod({doc_hash}, stray_blocks)))"
    members_with_blocks = members.withColumn("block", F.expr(block_expr)).join(
        doc_shingles.hint("merge"), "doc_id"
    )
    tiles = replicate_to_tiles(
        members_with_blocks,
        F.expr("stray_blocks + if(matches_hub, 0, matching_blocks)"),
    )
    tile_inputs = tiles.select("hub", *TILE_KEYS, "block", "doc_id", "shingles")
    return map_groups(
        tile_inputs,
        ["hub", *TILE_KEYS],
        lambda tile: union_find(_find_tile_edges(tile, rule.min_percent)),
        FOREST_SCHEMA,
    )


def _find_tile_edges(
    tile: pa.Table, min_percent: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield edges between each document in the lower block and all similar documents in the tile."""
    ids = tile["doc_id"].to_numpy()
    doc_shingles = tile["shingles"].combine_chunks()
    encoded = doc_shingles.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    sizes = doc_shingles.value_lengths().to_numpy().astype(np.int64)
    offsets = np.cumsum(sizes) - sizes
    for row in np.flatnonzero(tile["block"].to_numpy() == tile["low_block"].to_numpy()):
        shingle_mask = np.zeros(len(encoded.dictionary), bool)
        shingle_mask[codes[offsets[row] : offsets[row] + sizes[row]]] = True
        intersection_sizes = np.add.reduceat(
            shingle_mask.take(codes), offsets, dtype=np.int64
        )
        similar_ids = ids[
            100 * intersection_sizes
            >= min_percent * (sizes + sizes[row] - intersection_sizes)
        ]
        yield similar_ids, np.full(len(similar_ids), ids[row])
