"""Five-stage pipeline that converts raw documents into token IDs for a training mix.

Each stage takes ``(spark, docs, data_dir)``, and all but the last preserve the input schema. The first stage drops
null and empty texts; see each operator's docstring for other edge cases.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.jobs import TRAINING_MIX, read_corpus_table
from flightmart.llm.line_templates import drop_template_lines
from flightmart.llm.mixing import mix_documents
from flightmart.llm.near_duplicates import drop_near_duplicates
from flightmart.llm.pieces import encode_pieces
from flightmart.llm.quality import drop_low_quality_documents, learn_quality_rules
from flightmart.session import build_session
from flightmart.sources import filesystem
from flightmart.sources.tables import store
from flightmart.workspace import new_scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or the rules learned from the ``labels`` table."""
    return drop_low_quality_documents(
        docs, learn_quality_rules(docs, read_corpus_table(spark, data_dir, "labels"))
    )


def deduplicate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that match recurring templates and recompute ``n_chars``. No documents are dropped.

    Each template is kept in the first document that contains it, so no passage is lost from the corpus. Near-duplicates
    count as one document and keep the lines unique to their group, so the next stage can select one of them.
    """
    deduplicated_docs = drop_template_lines(docs, keep_first=True)
    return deduplicated_docs.withColumn("n_chars", F.length("text").cast("bigint"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster, linking documents at 80% five-word shingle similarity."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Downsample or upsample (up to 3x) documents so that each source reaches its target share of words."""
    return mix_documents(docs, TRAINING_MIX)


def tokenise(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Return ``doc_id``, SentencePiece ``ids`` and ``n_tokens`` for every row, including repeated documents."""
    return encode_pieces(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("minhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("sentencepiece_encoding", tokenise),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written under ``output_dir`` (by default, the cluster's shared scratch directory) and read
    back by the next. Rerunning with the same ``output_dir`` resumes after the last completed stage.
    """
    output_root = output_dir or new_scratch_path(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if filesystem.exists(spark, f"{output_root}/{name}/_SUCCESS"):
            docs = spark.read.parquet(f"{output_root}/{name}")
        else:
            docs = store(stage(spark, docs, sf_dir), name, output_root)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to the token ids of a training mix."
    )
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and labels.parquet",
    )
    parser.add_argument(
        "--output", required=True, help="the folder for the table of each stage"
    )
    options = parser.parse_args()
    run(build_session(), options.data, options.output).selectExpr(
        "count(*) AS rows", "sum(n_tokens) AS tokens"
    ).show()
