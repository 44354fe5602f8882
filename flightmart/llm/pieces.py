"""Encode text to SentencePiece token ids using streaming Viterbi, and decode ids back to text."""

import math
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.llm.tasks import select_id_and_text, map_batches, slice_batches
from flightmart.llm.viterbi import NO_PIECE, Segmenter
from flightmart.llm.vocabularies import PIECE_MODEL_FILE, broadcast_vocabulary
from flightmart.llm.words import CachedWordEncoder, Words

SPACE_MARK = "▁"

# Protobuf field numbers and enum values in the SentencePiece model file, and its out-of-vocabulary character penalty.
_PIECES, _PIECE_TYPE, _USER_DEFINED = 1, 3, 4
_TRAINER_SPEC, _MODEL_TYPE = 2, 3
_UNIGRAM, _BPE = 1, 2
_UNKNOWN_PENALTY = 10.0

_WORD_CACHE_SIZE = 2**19
_DECODE_BATCH_SIZE = 512


def encode_pieces(
    docs: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Tokenise each row's full text without a shuffle, returning ``doc_id``, ``ids`` and ``n_tokens``.

    The ids match SentencePiece's own output, without BOS or EOS tokens. ``verify`` adds a ``round_trip`` flag for
    whether they decode to the original text. It is false if normalisation changes the text or the text contains
    U+2581, the model's whitespace marker. Null or empty text has no ids, and duplicate rows are each encoded. Other
    columns are ignored. Empty input returns no rows.
    """
    content = broadcast_vocabulary(docs.sparkSession, model_path, PIECE_MODEL_FILE)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(content.value)
        for batch in slice_batches(batches):
            ids = model.encode(batch["text"])
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_tokens": ids.value_lengths().cast(pa.int64()),
            }
            if verify:
                columns["round_trip"] = pc.equal(model.decode(ids), batch["text"])
            yield pa.record_batch(columns)

    schema = "doc_id bigint, ids array<int>, n_tokens bigint" + (
        ", round_trip boolean" if verify else ""
    )
    return map_batches(select_id_and_text(docs), encode_batches, schema)


def decode_pieces(encoded: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode each row's ``ids``, returning ``doc_id`` and ``text``.

    A null list decodes to null. Null ids and control ids are skipped, and invalid UTF-8 bytes are replaced with
    U+FFFD. An out-of-vocabulary id raises an error.
    """
    content = broadcast_vocabulary(encoded.sparkSession, model_path, PIECE_MODEL_FILE)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = load_model(content.value)
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_SIZE):
                rows = batch.slice(start, _DECODE_BATCH_SIZE)
                yield pa.record_batch(
                    {"doc_id": rows["doc_id"], "text": model.decode(rows["ids"])}
                )

    rows = encoded.select(
        F.col("doc_id").cast("bigint"), F.col("ids").cast("array<int>")
    )
    return map_batches(rows, decode_batches, "doc_id bigint, text string")


class PieceModel:
    """A unigram or BPE tokeniser implemented as Viterbi path scoring.

    In a unigram model, a piece's score is its log-probability. A BPE model has no probabilities, but its encoding is
    the unique path on which every adjacent pair, re-encoded in isolation, yields the same two pieces. Those
    transitions score zero and all others are disallowed, so the same search reproduces the BPE merges exactly.
    User-defined symbols are always single pieces, so the search runs only on the text between them.
    """

    def __init__(self, content: bytes):
        model_type = _read_proto_field(
            _read_proto_field(content, _TRAINER_SPEC, b""), _MODEL_TYPE, _UNIGRAM
        )
        if model_type not in (_UNIGRAM, _BPE):
            raise ValueError("only unigram and BPE models split words into pieces")
        model = self._model = sentencepiece.SentencePieceProcessor(model_proto=content)
        ids = range(len(model))
        self._spellings = [model.id_to_piece(piece_id) for piece_id in ids]
        self._scores = [model.get_score(piece_id) for piece_id in ids]
        self._byte_ids = {
            int(self._spellings[piece_id][1:-1], 16): piece_id
            for piece_id in ids
            if model.is_byte(piece_id)
        }
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        self._pieces = {
            self._spellings[piece_id]: piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        }
        self._surfaces = pa.array(map(self._surface, ids), pa.binary())
        self._leading_space = (
            b" " if model.normalize("a").startswith(SPACE_MARK) else b""
        )
        self._is_seam = _build_split_table(self._pieces)
        piece_types = (
            _read_proto_field(piece_proto, _PIECE_TYPE, 0)
            for piece_proto in _iter_proto_values(content, _PIECES)
        )
        self._symbols = _compile_longest_match_pattern(
            piece
            for piece, piece_type in zip(self._spellings, piece_types)
            if piece_type == _USER_DEFINED
        )

        score_fn = self._merge_gain if model_type == _BPE else self._unigram_gain
        self.segmenter = Segmenter(
            self._pieces, score_fn, self._fallback, min(self._scores) - _UNKNOWN_PENALTY
        )
        self._words = CachedWordEncoder(self._segment_all, _WORD_CACHE_SIZE)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text to ids. No piece spans a split point, so the words between split points can be cached."""
        normalised = [
            self._model.normalize(text).encode() for text in texts.to_pylist()
        ]
        content = np.frombuffer(b"".join(normalised), np.uint8)
        text_offsets = np.cumsum([0, *map(len, normalised)])
        is_boundary = np.zeros(len(content) + 1, bool)
        is_boundary[1:-1] = self._is_seam[
            content[:-1].astype(np.uint16) << 8 | content[1:]
        ]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_offsets), pa.py_buffer(content)]
        words = pa.Array.from_buffers(pa.large_string(), len(word_offsets) - 1, buffers)
        ids = self._words.encode(
            Words.from_lists(
                pa.ListArray.from_arrays(word_offsets.searchsorted(text_offsets), words)
            )
        )
        return ids if self._byte_ids else self._with_unknown_runs_merged(ids)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to text."""
        piece_bytes = self._surfaces.take(ids.flatten()).fill_null(b"")
        offsets = [0, *pc.cumulative_sum(ids.value_lengths().fill_null(0)).to_pylist()]
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, piece_bytes), b""
        ).to_pylist()
        texts = [
            text.removeprefix(self._leading_space).decode("utf-8", "replace")
            for text in joined
        ]
        return pc.if_else(ids.is_valid(), pa.array(texts, pa.string()), None)

    def _segment_all(self, words: list[str]) -> pa.ListArray:
        ids, offsets = [], [0]
        for word in words:
            for index, part in enumerate(self._symbols.split(word)):
                ids += (
                    [self._pieces[part]] if index % 2 else self.segmenter.segment(part)
                )
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(np.array(offsets), np.array(ids, np.int32))

    def _with_unknown_runs_merged(self, ids: pa.ListArray) -> pa.ListArray:
        is_unknown = ids.values.to_numpy() == self._model.unk_id()
        offsets = ids.offsets.to_numpy()
        repeat_indices = np.setdiff1d(
            np.flatnonzero(is_unknown[1:] & is_unknown[:-1]) + 1, offsets
        )
        return pa.ListArray.from_arrays(
            offsets - repeat_indices.searchsorted(offsets),
            np.delete(ids.values, repeat_indices),
        )

    def _fallback(self, character: str) -> list[int]:
        return (
            [self._byte_ids[byte] for byte in character.encode()]
            if self._byte_ids
            else [self._model.unk_id()]
        )

    def _surface(self, piece_id: int) -> bytes:
        if self._model.is_byte(piece_id):
            return bytes([int(self._spellings[piece_id][1:-1], 16)])
        if self._model.is_control(piece_id) or self._model.is_unknown(piece_id):
            return self._model.decode([piece_id]).encode()
        return self._spellings[piece_id].replace(SPACE_MARK, " ").encode()

    def _unigram_gain(self, previous_id: int, piece_id: int) -> float:
        return self._scores[piece_id]

    def _merge_gain(self, previous_id: int, piece_id: int) -> float:
        adjacent_pieces = [
            self._spellings[token_id]
            for token_id in (previous_id, piece_id)
            if token_id != NO_PIECE
        ]
        parts = list("".join(adjacent_pieces))
        while merges := [
            (-self._scores[self._pieces[left + right]], index)
            for index, (left, right) in enumerate(pairwise(parts))
            if left + right in self._pieces
        ]:
            _, index = min(merges)
            parts[index : index + 2] = [parts[index] + parts[index + 1]]
        return 0.0 if parts == adjacent_pieces else -math.inf


@lru_cache(maxsize=1)
def load_model(content: bytes) -> PieceModel:
    """Load a model from ``.model`` file bytes. Each worker process reuses it and its word cache across tasks."""
    return PieceModel(content)


def _build_split_table(pieces: Iterable[str]) -> np.ndarray:
    """Build a lookup table of safe split points, indexed by byte pair as a 16-bit integer.

    A pair is safe to split if it spans a character boundary and does not occur in any piece.
    """
    can_split = np.ones((256, 256), bool)
    can_split[:, 0x80:0xC0] = False
    for pair in {pair for piece in pieces for pair in pairwise(piece.encode())}:
        can_split[pair] = False
    return can_split.ravel()


def _compile_longest_match_pattern(pieces: Iterable[str]) -> re.Pattern:
    """Compile a regex with one capture group that matches the longest of ``pieces`` at a given position."""
    alternatives = "|".join(map(re.escape, sorted(pieces, key=len, reverse=True)))
    return re.compile(f"({alternatives or '(?!)'})")


def _read_proto_field(
    message: bytes, field_number: int, default: bytes | int
) -> bytes | int:
    return [default, *_iter_proto_values(message, field_number)][-1]


def _iter_proto_values(message: bytes, field_number: int) -> Iterator[bytes | int]:
    """Yield the values of a protobuf field. Needed because the SentencePiece API exposes no model or piece type."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        if tag & 7 == 0:
            value, position = _read_varint(message, position)
        else:
            size, position = (
                _read_varint(message, position)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], position)
            )
            value = message[position : position + size]
            position = position + size
        if tag >> 3 == field_number:
            yield value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while True:
        value |= (message[position] & 0x7F) << shift
        if message[position] < 0x80:
            return value, position + 1
        position, shift = position + 1, shift + 7
