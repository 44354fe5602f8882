"""Test the pipeline end to end on a corpus that exercises every stage. The low-quality documents are synthetic."""

from collections import Counter

import pytest

import corpus_pipeline
from flightmart.llm.pieces import decode_pieces
from tests.builders import values
from tests.faults import Stop, inject_failure
from tests.llm.corpus import (
    documents,
    replace_words,
    make_random_text,
    with_clashing_columns,
)

FOOTER = "Subscribe to our letter"


def write_input_dataset(spark, data_dir, rows, labels):
    with_clashing_columns(documents(spark, *rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    spark.createDataFrame(labels, "doc_id bigint, quality int").coalesce(
        1
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_all_stages_and_resumes_after_failure(spark, tmp_path):
    clean_rows = [
        (i, f"{make_random_text(i)}\n{FOOTER}", None if i >= 4 else "rare")
        for i in range(30)
    ]
    low_quality_rows = [
        (i, f"{make_random_text(i).replace(' ', '$$$ ')}\n{FOOTER}", "rare")
        for i in range(30, 40)
    ]
    edge_case_rows = [
        (40, make_random_text(5), None),
        (41, replace_words(make_random_text(6), 50), "rare"),
        (42, None, None),
        (43, "too short", None),
    ]
    labels = [(i, int(i < 30)) for i in range(20, 36)]
    data_dir = write_input_dataset(
        spark, tmp_path, [*clean_rows, *low_quality_rows, *edge_case_rows], labels
    )
    output_dir = f"{tmp_path}/out"

    with inject_failure(corpus_pipeline, "mix_documents"), pytest.raises(Stop):
        corpus_pipeline.run(spark, data_dir, output_dir)
    with inject_failure(corpus_pipeline, "drop_near_duplicates"):
        encoded_df = corpus_pipeline.run(spark, data_dir, output_dir)

    stage_dirs = [f"{output_dir}/{name}" for name, _ in corpus_pipeline.STAGES]
    filtered_df, stripped_df, deduplicated_df, mixed_df = map(
        spark.read.parquet, stage_dirs[:-1]
    )
    assert (
        sorted(values(filtered_df, "doc_id"))
        == sorted(values(stripped_df, "doc_id"))
        == [*range(30), 40, 41]
    )
    assert values(
        stripped_df.filter(f"text LIKE '%{FOOTER}' OR n_chars != length(text)"),
        "doc_id",
    ) == [0]
    assert sorted(values(deduplicated_df, "doc_id")) == list(range(30))
    assert Counter(values(mixed_df, "source")) == {"rare": 12, None: 18}
    assert (
        mixed_df.columns == spark.read.parquet(f"{data_dir}/documents.parquet").columns
    )
    assert sorted(values(decode_pieces(encoded_df), "doc_id", "text")) == sorted(
        values(mixed_df, "doc_id", "text")
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_input_dataset(spark, tmp_path, [], [])
    ).isEmpty()
