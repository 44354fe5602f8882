"""Test SuperMinHash signatures against the published algorithm, and clusters against all-pairs Jaccard similarity."""

import itertools
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from flightmart.definitions import load_sql_definition
from flightmart.llm import jobs
from flightmart.llm.components import find_connected_components
from flightmart.llm.near_duplicates import (
    MinHashConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from flightmart.llm.superminhash import minhash_signatures
from flightmart.llm.words import GOLDEN_GAMMA, mix64
from flightmart.operators import joins
from tests.builders import values
from tests.compare import assert_same_rows
from tests.faults import lose_shuffle_output
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_words,
    make_random_text,
    reference_connected_components,
    with_clashing_columns,
    split_words,
)


def shingles_of(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    } - {()}


def brute_force_clusters(texts, min_percent):
    shingle_sets = dict(enumerate(map(shingles_of, texts)))
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if left and 100 * len(left & right) >= min_percent * len(left | right)
    ]
    roots = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def signature_without_early_stop(elements, n_slots):
    signature = [2**64 - 1] * n_slots
    for element in elements.tolist():
        permutation = list(range(n_slots))
        draws = mix64(
            np.array(
                [
                    (element + step * GOLDEN_GAMMA) % 2**64
                    for step in range(1, n_slots + 1)
                ],
                np.uint64,
            )
        )
        for rank, draw in enumerate(draws.tolist()):
            swap_index = rank + ((draw >> 40) * (n_slots - rank) >> 24)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 40 | draw % 2**40
            )
    return signature


def test_early_stopping_and_sparse_permutations_preserve_signatures():
    offsets = np.cumsum([0, 1, 0, 2, 30, 400])
    elements = np.random.default_rng(1).integers(
        2**64, size=offsets[-1], dtype=np.uint64
    )
    expected = [
        signature_without_early_stop(elements[start:end], 48)
        for start, end in itertools.pairwise(offsets)
    ]
    assert minhash_signatures(elements, offsets, 48).tolist() == expected


def test_jaccard_estimate_is_unbiased_with_lower_variance_than_standard_minhash():
    unions = np.random.default_rng(2).integers(2**64, size=(1500, 40), dtype=np.uint64)
    left, right = (
        minhash_signatures(subset.ravel(), np.arange(1501) * 30, 128)
        for subset in (unions[:, :30], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.65 * 0.25 / 128


def test_connected_components_merges_long_chains_and_large_stars_across_partitions(
    spark, settings
):
    ids = random.Random(3).sample(range(-500, 500), 500)
    edges = [
        *itertools.pairwise(ids[:200]),
        *((ids[200], leaf) for leaf in ids[201:490]),
        (ids[495], ids[495]),
    ]
    edges_df = spark.createDataFrame(
        pa.table(dict(zip("ab", zip(*edges))))
    ).repartition(4)
    no_coalesce_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.shuffle.partitions": 3,
    }
    with settings(no_coalesce_conf):
        roots = values(find_connected_components(edges_df), "node", "root")
    assert sorted(roots) == sorted(
        pair
        for pair in reference_connected_components(ids, edges).items()
        if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    ("rule", "broadcast_limit"),
    [
        (MinHashConfig(85), joins.BROADCAST_LIMIT_BYTES),
        (MinHashConfig(80, block_docs=16), -1),
    ],
)
def test_clusters_match_brute_force(spark, monkeypatch, rule, broadcast_limit):
    rng = random.Random(4)
    article = make_random_text("article", 200)
    passage = make_random_text("passage", 80)
    texts = [
        replace_words(article, *rng.sample(range(0, 200, 20), rng.randint(2, 6)))
        for _ in range(120)
    ]
    texts += [
        replace_words(article, *rng.sample(range(200), rng.randint(2, 7)), mark=i)
        for i in range(40)
    ]
    texts += [
        replace_words(make_random_text("chain", 150), *range(0, 7 * step, 7))
        for step in range(20)
    ]
    texts += [f"{passage} {make_random_text(i, rng.randint(3, 40))}" for i in range(80)]
    # Threshold boundary cases: the shorter texts share exactly 17 and 16 of the longer texts' 20 shingles.
    texts += [
        make_random_text(threshold, 4 + n_shingles)
        for threshold in (17, 16)
        for n_shingles in (20, threshold)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "Éa",
        "éa",
        make_random_text("long", 30_000),
        replace_words(make_random_text("long", 30_000), 29_000),
    ]
    texts += [texts[0].upper()] * 30
    rng.shuffle(texts)

    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    clusters_df = cluster_near_duplicates(documents(spark, *enumerate(texts)), rule)
    lose_shuffle_output(spark)
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
        texts, rule.min_percent
    )


def test_deduplication_keeps_one_id_per_cluster_and_preserves_columns(spark):
    rows = [
        (None, make_random_text(1)),
        *[(5, make_random_text(1))] * 2,
        *[(7, replace_words(make_random_text(1), 50))] * 2,
        (8, None),
        (9, None),
    ]
    docs_df = with_clashing_columns(documents(spark, *rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert Counter(values(deduplicated_df, "doc_id")) == {None: 1, 5: 2, 8: 1, 9: 1}
    assert deduplicated_df.columns == docs_df.columns


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark)).isEmpty()


def test_job_matches_sql_definition(spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        expected = pa.table(conn.sql(load_sql_definition("document_duplicates")))
    assert_same_rows(jobs.document_duplicates(spark, sample_dir), expected)
