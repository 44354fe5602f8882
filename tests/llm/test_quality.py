"""Test quality metrics against a pure-Python reference, and learned rules on held-out examples."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from flightmart.llm import jobs
from flightmart.llm.decision_lists import first_match, learn_rules
from flightmart.llm.quality import (
    drop_low_quality_documents,
    evaluate_quality,
    learn_quality_rules,
)
from tests.builders import values
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_clashing_columns,
    split_words,
)

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def generate_labelled_points(seed, n_samples):
    points = pd.DataFrame(
        np.random.default_rng(seed).random((n_samples, 4)), columns=list("abcd")
    )
    return (
        points,
        ((points.a > 0.8) | ((points.b <= 0.3) & (points.c > 0.6))).to_numpy(),
    )


def to_column_arrays(points):
    return {name: points[name].to_numpy() for name in points}


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    train_points, train_labels = generate_labelled_points(1, 4000)
    rules = learn_rules(
        to_column_arrays(train_points), train_labels ^ (np.arange(4000) % 25 == 0)
    )
    test_points, test_labels = generate_labelled_points(2, 2000)
    predictions_df = spark.createDataFrame(test_points).select(
        first_match(rules).isNotNull().alias("matched")
    )
    assert (np.array(values(predictions_df, "matched")) == test_labels).mean() > 0.98
    assert 2 <= len(rules) <= 4


@pytest.mark.parametrize("share", [0, 0.3, 1])
def test_uninformative_labels_produce_no_rules(share):
    points, _ = generate_labelled_points(3, 1000)
    assert (
        learn_rules(
            to_column_arrays(points), np.random.default_rng(4).random(1000) < share
        )
        == []
    )


def test_first_matching_rule_takes_precedence(spark):
    matches_df = spark.range(4).select(first_match(["id > 2", "id > 0"]).alias("rule"))
    assert values(matches_df, "rule") == [None, "id > 0", "id > 0", "id > 2"]


def test_edge_case_metrics_match_reference_and_filter_preserves_columns(spark):
    repetitive_texts = [
        f"{make_random_text(1, 15)} {make_random_text(2, n_unique)} {make_random_text(1, 15)}"
        for n_unique in (30, 29)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "c a b",
        "c",
        "x\n\n \nx\nx\r\n \nx",
        "<a|b> 5% #*$&",
        *repetitive_texts,
    ]
    texts += [
        make_random_text(3, 49),
        make_random_text(3, 50),
        make_random_text(3, 50),
        make_random_text(4, 400_000),
    ]
    docs_df = with_clashing_columns(
        documents(spark, *((None, text) for text in texts), partitions=1)
    )

    assert values(evaluate_quality(docs_df, []), *BASE_COLUMNS) == [
        compute_reference_metrics(text) for text in texts
    ]
    filtered_df = drop_low_quality_documents(docs_df, ["n_words > 1000"])
    assert values(filtered_df, "text") == [
        repetitive_texts[0],
        make_random_text(3, 50),
        make_random_text(3, 50),
    ]
    assert filtered_df.columns == docs_df.columns
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_empty_inputs_and_null_labels_produce_no_rules(spark):
    labels_df = spark.sql("VALUES (1L, NULL), (2L, 0), (2L, 1), (NULL, 0)").toDF(
        "doc_id", "quality"
    )
    assert learn_quality_rules(documents(spark), labels_df) == []
    assert (
        learn_quality_rules(
            documents(spark, (1, make_random_text(1))), labels_df.limit(0)
        )
        == []
    )
    assert drop_low_quality_documents(documents(spark), []).isEmpty()


def test_rules_from_bounded_sample_classify_held_out_documents(spark, sample_dir):
    docs_df, labels_df = (
        jobs.read_corpus_table(spark, sample_dir, name)
        for name in ("documents", "labels")
    )
    rules = learn_quality_rules(
        docs_df, labels_df.where("doc_id % 3 > 0"), max_labelled=250
    )
    quality_df = evaluate_quality(
        docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id"), rules
    ).where("NOT base_failed")
    confusion_counts = Counter(values(quality_df, "row.quality", "kept"))
    assert set(confusion_counts) == {(1, True), (0, False)}


def test_job_metrics_match_reference(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    quality_pdf = (
        jobs.document_quality(spark, sample_dir).toArrow().sort_by("doc_id").to_pandas()
    )
    assert list(quality_pdf[list(BASE_COLUMNS)].itertuples(index=False)) == [
        compute_reference_metrics(text) for text in texts
    ]
    assert not (quality_pdf.kept & quality_pdf.base_failed).any()
