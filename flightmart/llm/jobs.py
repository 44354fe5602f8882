"""Jobs that run the corpus operators on a data directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.line_templates import strip_templates
from flightmart.llm.mixing import MixConfig, plan_mix
from flightmart.llm.near_duplicates import MinHashConfig, cluster_near_duplicates
from flightmart.llm.pieces import encode_pieces
from flightmart.llm.quality import evaluate_quality, learn_quality_rules
from flightmart.llm.similar_vectors import cluster_similar_vectors
from flightmart.llm.token_shards import write_token_shards
from flightmart.workspace import new_scratch_path

TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.0, max_epochs=3)
END_OF_DOCUMENT_ID = 2


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``embeddings``, ``pages`` or ``conversations``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise each document with SentencePiece and report whether the ids decode back to the original text."""
    return encode_pieces(read_corpus_table(spark, data_dir, "documents"), verify=True)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents"), TRAINING_MIX)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster embeddings at a cosine similarity of at least 0.9 and count each vector's neighbours."""
    return cluster_similar_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def token_shard_digests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents as token shards, then read back each document's offset, length and checksum."""
    shard_dir = f"{output_dir or new_scratch_path(spark)}/tokens"
    shards = write_token_shards(
        read_corpus_table(spark, data_dir, "documents"), shard_dir, END_OF_DOCUMENT_ID
    )
    return shards.documents().select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def template_free_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove boilerplate lines whose template recurs across documents."""
    stripped_df = strip_templates(read_corpus_table(spark, data_dir, "documents"))
    return stripped_df.select("row.doc_id", "text", "n_lines", "n_dropped")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents with at least 85% Jaccard similarity over five-word shingles."""
    return cluster_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), MinHashConfig(min_percent=85)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and evaluate the base rules and the rules learned from labels."""
    docs_df = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    quality_df = evaluate_quality(
        docs_df,
        learn_quality_rules(docs_df, read_corpus_table(spark, data_dir, "labels")),
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return quality_df.select("row.doc_id", *count_cols, "base_failed", "kept", "rule")
