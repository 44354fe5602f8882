"""Utilities for locating tokenizer vocabulary files and broadcasting them to the executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

from flightmart.operators.joins import BROADCAST_LIMIT_BYTES

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"


def vocabulary_path(name: str) -> str:
    """Return the path of a file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise RuntimeError(
            f"pass the path of a vocabulary, or set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {name}"
        )
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


def broadcast_vocabulary(
    spark: SparkSession, path: str | None, default_name: str
) -> Broadcast:
    """Broadcast the bytes of a vocabulary file, so the file only needs to exist on the driver."""
    vocab_file = Path(path or vocabulary_path(default_name))
    if vocab_file.stat().st_size > BROADCAST_LIMIT_BYTES:
        raise ValueError(
            f"{vocab_file} is too large for a vocabulary: over {BROADCAST_LIMIT_BYTES} bytes"
        )
    return spark.sparkContext.broadcast(vocab_file.read_bytes())
