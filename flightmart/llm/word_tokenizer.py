"""Batch text encoding with the ``tokenizers`` library."""

import json
import os
from collections.abc import Callable, Sequence
from functools import lru_cache, partial
from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from flightmart.llm.words import CachedWordEncoder, Words

_WORDS_PER_CALL = 128
_MARKER = "\x01"

# Normalisers that use no context across whitespace, in their serialised tokenizer config form.
_WORD_LOCAL_NORMALISERS = (
    *(
        {"type": normaliser_type}
        for normaliser_type in (
            "NFC",
            "NFD",
            "NFKC",
            "NFKD",
            "Lowercase",
            "StripAccents",
        )
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_PROBE_TEXT = " It's  1 2,\ta - !\n\nb\r\n\x0b\x0c'd é "


@lru_cache(maxsize=1)
def load_encoder(content: bytes) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts as token ids without adding special tokens. Cached per worker.

    A tokenizer that discards whitespace gives the same ids for a whole text as for its individual words. In that
    case ids are cached by word and only cache misses are tokenized, which are a small fraction of natural text.
    """
    # Spark gives each task one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _supports_per_word_encoding(tokenizer, json.loads(content)):
        return lambda texts: _encode_texts(tokenizer, texts.to_pylist())
    encoder = CachedWordEncoder(partial(_encode_words, tokenizer))
    return lambda texts: encoder.encode(Words.of(texts))


def _supports_per_word_encoding(tokenizer: Tokenizer, config: dict) -> bool:
    def pre_tokenize(text: str) -> list[str]:
        return [part for part, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    normaliser = config["normalizer"] or {"normalizers": []}
    return (
        all(
            step in _WORD_LOCAL_NORMALISERS
            for step in normaliser.get("normalizers", [normaliser])
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and tokenizer.pre_tokenizer is not None
        and pre_tokenize(_PROBE_TEXT)
        == [part for word in _PROBE_TEXT.split() for part in pre_tokenize(word)]
    )


def _encode_texts(tokenizer: Tokenizer, texts: Sequence[str]) -> pa.ListArray:
    return pa.array(
        [_encode_text(tokenizer, text) for text in texts], pa.list_(pa.int32())
    )


def _encode_words(tokenizer: Tokenizer, words: list[str]) -> pa.ListArray:
    """Encode words in batches to reduce call overhead, splitting the ids on a marker appended to each word."""
    marker_ids = _encode_text(tokenizer, _MARKER)
    ids = []
    for batch in batched(words, _WORDS_PER_CALL):
        ids += _encode_text(tokenizer, f" {_MARKER} ".join([*batch, ""]))
    ids = np.array(ids, np.int32)
    ends = np.flatnonzero(np.isin(ids, marker_ids))
    if len(marker_ids) == 1 and len(ends) == len(words):
        return pa.ListArray.from_arrays(
            np.append(0, ends - np.arange(len(ends))), np.delete(ids, ends)
        )
    # The marker is ambiguous (e.g. a word contains it), so encode each word separately.
    return _encode_texts(tokenizer, words)


def _encode_text(tokenizer: Tokenizer, text: str) -> list[int]:
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
