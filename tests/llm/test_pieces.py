"""Test SentencePiece encoding against the reference library, brute-force segmentation and round trips."""

import itertools
import struct
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st

from flightmart.llm import jobs
from flightmart.llm.pieces import PieceModel, decode_pieces, encode_pieces
from flightmart.llm.viterbi import Segmenter
from flightmart.llm.vocabularies import PIECE_MODEL_FILE, vocabulary_path
from flightmart.llm.words import CachedWordEncoder, Words
from tests.builders import values
from tests.compare import get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_clashing_columns,
)

# Serialized trainer specs that override only the model type when appended to a model file.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_CHARACTERS = b"\x12\x02\x18\x04"


@pytest.fixture(scope="module")
def content():
    return Path(vocabulary_path(PIECE_MODEL_FILE)).read_bytes()


@pytest.fixture(scope="module")
def model(content):
    return PieceModel(content)


@pytest.fixture(scope="module")
def library(content):
    return sentencepiece.SentencePieceProcessor(model_proto=content)


def encode_vocab_entry(piece, piece_type):
    """Serialize one vocabulary entry in the SentencePiece model protobuf format."""
    message = b"\x0a%c%b\x15%b\x18%c" % (
        len(piece),
        piece,
        struct.pack("<f", -len(piece) ** 0.5),
        piece_type,
    )
    return b"\x0a%c%b" % (len(message), message)


def make_segmenter(scores):
    scores_by_id = list(scores.values())
    return Segmenter(
        {piece: piece_id for piece_id, piece in enumerate(scores)},
        lambda _, piece_id: scores_by_id[piece_id],
        list,
        -99,
    )


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("the in-=_.*\n é▁", max_size=80))
def test_arbitrary_text_encoding_matches_sentencepiece(model, library, text):
    ids = model.encode(pa.array([text]))
    assert ids.to_pylist() == [library.encode(text)]
    assert model.decode(ids).to_pylist() == [text.replace("▁", " ")]


@pytest.mark.parametrize(
    "text",
    [" " * 999, "=" * 3001, "a" * 2000, make_random_text(1, 3000).replace(" ", "")],
    ids=len,
)
def test_long_word_encoding_matches_sentencepiece(model, library, text):
    assert model.encode(pa.array([text])).to_pylist() == [library.encode(text)]


def test_unigram_scores_match_sentencepiece(content):
    processor = sentencepiece.SentencePieceProcessor(model_proto=content + AS_UNIGRAM)
    words = make_random_text(2, 500).split()
    encoded = PieceModel(content + AS_UNIGRAM).encode(pa.array(words)).to_pylist()
    assert processor.decode(encoded) == words
    assert [sum(map(processor.get_score, ids)) for ids in encoded] == [
        sum(map(processor.get_score, ids)) for ids in processor.encode(words)
    ]


def test_consecutive_unknown_characters_map_to_one_id_without_byte_fallback():
    # Serialize a synthetic unigram model: the unknown piece followed by five normal pieces.
    content = encode_vocab_entry(b"<unk>", 2) + b"".join(
        encode_vocab_entry(piece.encode(), 1) for piece in ("▁", "a", "b", "ab", "b▁a")
    )
    texts = ["ab xy é", "xab aab", "", "a x"]
    expected = sentencepiece.SentencePieceProcessor(model_proto=content).encode(texts)
    assert PieceModel(content).encode(pa.array(texts)).to_pylist() == expected


def test_user_defined_symbol_encoding_matches_sentencepiece(content):
    symbols = ("<|tool|>", "<|tool|>call", "ngthe", "▁¶¶")
    extended_proto = content + b"".join(
        encode_vocab_entry(symbol.encode(), 4) for symbol in symbols
    )
    parts = (*symbols, "<|to", "le", "ning", " ", "¶")
    texts = ["".join(combination) for combination in itertools.product(parts, repeat=3)]
    expected = sentencepiece.SentencePieceProcessor(model_proto=extended_proto).encode(
        texts
    )
    assert PieceModel(extended_proto).encode(pa.array(texts)).to_pylist() == expected


def test_gain_cache_eviction_does_not_change_encoding(content, library, monkeypatch):
    monkeypatch.setattr(Segmenter, "REMEMBERED_GAINS", 100)
    assert PieceModel(content).encode(pa.array([make_random_text(5)])).to_pylist() == [
        library.encode(make_random_text(5))
    ]


def test_rejects_unsupported_model_types(content):
    with pytest.raises(ValueError, match="unigram and BPE"):
        PieceModel(content + AS_CHARACTERS)


@settings(deadline=None)
@given(
    st.dictionaries(st.text("ab", min_size=2, max_size=3), st.integers(-9, -1)),
    st.text("ab", max_size=14),
)
def test_segmentation_maximizes_score(multichar_scores, text):
    scores = {"a": -3, "b": -4} | multichar_scores

    def best_score(suffix):
        return max(
            (
                scores[piece] + best_score(suffix[len(piece) :])
                for piece in scores
                if suffix.startswith(piece)
            ),
            default=0,
        )

    pieces = [
        list(scores)[piece_id] for piece_id in make_segmenter(scores).segment(text)
    ]
    assert "".join(pieces) == text
    assert sum(scores[piece] for piece in pieces) == best_score(text)


def test_emits_ids_incrementally_from_unbounded_stream(model, library):
    chars_read = itertools.count()
    char_stream = (
        character
        for character, _ in zip(itertools.cycle("▁streamingviterbi"), chars_read)
    )
    ids = list(itertools.islice(model.segmenter.segment(char_stream), 200))
    assert ids == library.encode(" ".join(["streamingviterbi"] * 200))[:200]
    assert next(chars_read) - len(library.decode(ids)) < 50


@pytest.mark.parametrize("slots", [1, 40, 4000])
def test_word_cache_does_not_change_encoding(slots):
    def encode_every_third_byte(words):
        return pa.array(
            [list(word.encode()[::3]) for word in words], pa.list_(pa.int32())
        )

    encoder = CachedWordEncoder(encode_every_third_byte, slots)
    shared_prefix_text = " ".join(
        "a" * length + suffix
        for length in (0, 1, 21, 22, 23, 24, 30)
        for suffix in ("b", "c", "b\0\0\0")
    )
    for text in (
        make_random_text(1),
        shared_prefix_text,
        "",
        make_random_text(1),
        shared_prefix_text,
    ):
        expected = [byte for word in text.split() for byte in word.encode()[::3]]
        assert encoder.encode(Words.of(pa.array([text]))).to_pylist() == [expected]


def test_edge_case_rows_round_trip_without_shuffle(spark, library):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, make_random_text(3, 50_000)),
    ]
    encoded_df = encode_pieces(
        with_clashing_columns(documents(spark, *rows, partitions=1))
    )
    assert values(encoded_df, "doc_id", "ids") == [
        (doc_id, library.encode(text or "")) for doc_id, text in rows
    ]
    assert values(decode_pieces(encoded_df), "doc_id", "text") == [
        (doc_id, text or "") for doc_id, text in rows
    ]
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert encode_pieces(documents(spark)).isEmpty()


def test_decodes_edge_case_ids(spark, library):
    hello_ids = library.encode("hello")
    lone_byte_id = library.piece_to_id("<0xE6>")
    id_lists = [
        None,
        [],
        [library.bos_id(), *hello_ids, None, library.eos_id()],
        [lone_byte_id],
    ]
    encoded_df = spark.createDataFrame(
        pa.table({"doc_id": range(4), "ids": id_lists})
    ).coalesce(1)
    assert values(decode_pieces(encoded_df), "text") == [None, "", "hello", "�"]


def test_job_encoding_matches_sentencepiece(spark, sample_dir, library):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    encoded = jobs.document_pieces(spark, sample_dir).toArrow().sort_by("doc_id")
    assert encoded["ids"].to_pylist() == library.encode(texts)
    assert all(encoded["round_trip"].to_pylist())
