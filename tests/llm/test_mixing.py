"""Test source mixing against hand-computed targets, and sampling against a sort-based reference."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from flightmart.llm import jobs
from flightmart.llm.mixing import MixConfig, mix_documents, plan_mix
from tests.builders import values
from tests.compare import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    with_clashing_columns,
    split_words,
)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    sizes = {"B": 10, "a": 110, "é": 400, None: 480}
    docs_df = documents(
        spark, *((size, "w " * size, source) for source, size in sizes.items())
    )
    # The weights are 5, 4, 1 and 5. B is capped at 30 words, which raises "a" to 388, so it is capped too.
    targets = dict(values(plan_mix(docs_df, MixConfig((5, 4, 1))), "source", "target"))
    assert targets == pytest.approx(
        {"B": 30, "a": 330, "é": 640 / 6, None: 640 * 5 / 6}
    )


def test_sample_is_prefix_of_pareto_ranking(spark):
    rows = [(i, "w " * (1 + i % 7), "big" if i < 900 else "rest") for i in range(1000)]
    priority = F.expr(
        "CASE WHEN doc_id < 20 THEN 1024 WHEN doc_id % 2 = 0 THEN 4 ELSE 1 END"
    )
    plan_df = plan_mix(
        documents(spark, *rows),
        MixConfig({"big": 1}, budget=1.2, priority=lambda size: priority),
    )
    plan_rows = plan_df.selectExpr(
        "*", "shiftrightunsigned(xxhash64(doc_id, 0), 12) / pow(2, 52) AS uniform"
    ).collect()

    assert {row.copies for row in plan_rows if row.source == "rest"} == {0}
    take_all_rows = [row for row in plan_rows if row.doc_id < 20]
    candidate_rows = [row for row in plan_rows if 20 <= row.doc_id < 900]
    assert {row.copies for row in take_all_rows} == {2}
    remaining_budget = (
        take_all_rows[0].target
        - take_all_rows[0].source_size
        - sum(row.size for row in take_all_rows)
    )
    weights = {row.doc_id: 1 if row.doc_id % 2 else 4 for row in candidate_rows}
    base_rate = remaining_budget / sum(
        weights[row.doc_id] * row.size for row in candidate_rows
    )

    def odds(probability):
        return probability / (1 - probability)

    for row in sorted(
        candidate_rows,
        key=lambda row: odds(row.uniform) / odds(base_rate * weights[row.doc_id]),
    ):
        assert row.copies == 1 + (row.size / 2 <= remaining_budget)
        remaining_budget -= row.size
    for weight in (1, 4):
        sampled_fraction = (
            sum(
                row.copies - 1
                for row in candidate_rows
                if weights[row.doc_id] == weight
            )
            / 440
        )
        assert sampled_fraction == pytest.approx(base_rate * weight, abs=0.05)


def test_edge_case_rows_are_replicated_as_planned(spark):
    rows = [
        *((i, text, "odd") for i, text in enumerate(EDGE_CASE_TEXTS)),
        (None, "no id", None),
        (20, "", "void"),
    ]
    rows += [(30, "same row " * 40, "twice")] * 2
    docs_df = with_clashing_columns(documents(spark, *rows))
    config = MixConfig(
        (1,), priority=lambda size: F.when(size > 4, math.nan).when(size > 1, -1)
    )

    plan_rows = plan_mix(docs_df, config).collect()
    mixed_df = mix_documents(docs_df, config)

    assert Counter(row[:2] for row in plan_rows) == Counter(
        (doc_id, len(split_words(text))) for doc_id, text, _ in rows
    )
    assert {
        row.copies for row in plan_rows if row.source in ("odd", None) and row.size
    } == {3}
    assert {row.copies for row in plan_rows if not row.size} == {0}
    assert Counter(values(mixed_df, "doc_id")) == Counter(
        row.doc_id for row in plan_rows for _ in range(row.copies)
    )
    assert mixed_df.columns == docs_df.columns
    assert "hashpartitioning" not in get_physical_plan(mixed_df)


def test_empty_input_returns_empty_mix(spark):
    assert mix_documents(documents(spark), MixConfig((1,))).isEmpty()


def test_job_is_within_half_a_document_of_targets_regardless_of_partitioning(
    spark, sample_dir
):
    plan_df = jobs.source_mix(spark, sample_dir)
    plan_pdf = plan_df.toArrow().to_pandas()
    source_stats = plan_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(plan_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2
    ).all()
    assert (plan_pdf.taken <= 3 * plan_pdf["size"]).all()
    repartitioned_df = jobs.read_corpus_table(
        spark, sample_dir, "documents"
    ).repartition(5)
    assert_same_rows(plan_mix(repartitioned_df, jobs.TRAINING_MIX), plan_df)
