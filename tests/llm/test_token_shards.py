"""Test the wavelet matrix against plain arrays, and stored token shards against whole-text tokenizer output."""

import itertools
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from flightmart.llm import jobs
from flightmart.llm.token_shards import write_token_shards
from flightmart.llm.vocabularies import WORD_TOKENIZER_FILE, vocabulary_path
from flightmart.llm.wavelet import WaveletMatrix
from flightmart.llm.word_tokenizer import load_encoder
from tests.builders import values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    with_clashing_columns,
)

EOS_TOKEN_ID = 2
ROWS = [
    (None, "no id"),
    (-7, "a twin"),
    (-7, "a twin"),
    *enumerate(EDGE_CASE_TEXTS),
    (2**40, make_random_text(1, 20_000)),
    (2**41, "z"),
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(vocabulary_path(WORD_TOKENIZER_FILE))
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        EOS_TOKEN_ID,
    ]


@pytest.fixture(scope="module", params=[WORD_TOKENIZER_FILE, "byte_bpe_50k.json"])
def encoders(request):
    path = vocabulary_path(request.param)
    return load_encoder(Path(path).read_bytes()), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def shards(spark, tmp_path_factory):
    docs_df = with_clashing_columns(documents(spark, *reversed(ROWS)))
    return write_token_shards(
        docs_df,
        f"{tmp_path_factory.mktemp('tokens')}/100% é",
        EOS_TOKEN_ID,
        shard_tokens=10,
    )


@pytest.fixture(scope="module")
def stream(encode):
    return [
        (doc_id, offset, token)
        for doc_id, text in ROWS
        for offset, token in enumerate(encode(text))
    ]


@pytest.mark.parametrize("length", [1, 511, 512, 513, 3000])
@pytest.mark.parametrize("alphabet", [[0], [1, 0], [5, 255, 256, 49_407], [3, 2**20]])
def test_wavelet_matrix_access_rank_and_select_match_array(length, alphabet):
    ids = np.random.default_rng(length).choice(alphabet, length)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token in (*alphabet, 4, 2**30, -1):
        counts = matrix.rank(np.full(length + 1, token), np.arange(length + 1))
        assert counts.tolist() == [0, *np.cumsum(ids == token)]
        assert (
            matrix.select(token, np.arange(counts[-1])).tolist()
            == np.flatnonzero(ids == token).tolist()
        )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.text()
        | st.lists(st.sampled_from([*"aΣİ'sd1 \n\x0b\xa0́", "<|endoftext|>"])).map(
            "".join
        )
    )
)
def test_batch_encoding_matches_whole_text_tokenization(encoders, texts):
    encode_batch, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert encode_batch(pa.array(texts, pa.string())).to_pylist() == expected


def test_documents_are_read_back_in_id_order(shards, encode):
    stored_rows = shards.documents().orderBy("start").collect()
    assert shards.manifest.count() > 3
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in stored_rows
    ] == [(doc_id, encode(text)) for doc_id, text in ROWS]
    assert [row.start for row in stored_rows] == [
        0,
        *itertools.accumulate(row.n_tokens for row in stored_rows[:-1]),
    ]


def test_token_count_search_and_lookup_match_token_stream(spark, shards, stream):
    tokens = [token for *_, token in stream]
    query_tokens = [EOS_TOKEN_ID, tokens[-10], 10**6]
    assert dict(shards.count(query_tokens).collect()) == {
        token: tokens.count(token) for token in query_tokens
    }
    assert sorted(
        values(shards.find(EOS_TOKEN_ID), "position", "doc_id", "offset")
    ) == [
        (position, doc_id, offset)
        for position, (doc_id, offset, token) in enumerate(stream)
        if token == EOS_TOKEN_ID
    ]
    positions_df = spark.range(-7, len(tokens) + 20, 7).toDF("position")
    assert (
        sorted(values(shards.tokens_at(positions_df), "position", "token"))
        == list(enumerate(tokens))[::7]
    )


def test_empty_input_writes_no_shards_and_existing_directory_is_rejected(
    spark, tmp_path
):
    assert (
        write_token_shards(documents(spark), f"{tmp_path}/tokens", EOS_TOKEN_ID)
        .documents()
        .isEmpty()
    )
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark), f"{tmp_path}/tokens", EOS_TOKEN_ID)


def test_job_round_trips_all_documents_across_partitions(
    spark, request, sample_dir, encode
):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    encoded = [np.array(encode(text), "<u4") for text in table["text"].to_pylist()]
    lengths = [len(ids) for ids in encoded]
    expected = zip(
        table["doc_id"].to_pylist(),
        [0, *itertools.accumulate(lengths)],
        lengths,
        map(zlib.crc32, encoded),
    )
    with request.getfixturevalue("settings")(
        {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        assert sorted(
            map(tuple, jobs.token_shard_digests(spark, sample_dir).collect())
        ) == list(expected)
