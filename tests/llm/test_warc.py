"""Test WARC I/O and WAT/WET derivatives. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
import json
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PythonException

from flightmart.llm.warc import read_warc, write_warc
from flightmart.llm.warc_derivatives import build_derivatives, derive_records
from flightmart.llm.web_pages import parse_html, read_response
from tests.builders import values
from tests.compare import get_physical_plan
from tests.llm.corpus import table, with_clashing_columns

PAGE = b"<title>A &amp; B</title><p>caf\xe9 <b>au</b>\nlait<br><a href='/x?a=1&amp;b=2'>more</a>"
LATIN_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nSet-Cookie: a\r\nSet-Cookie: b\r\n\r\n"


def digest(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def record(name, block, record_type="response", *extra_fields):
    fields = [
        f"WARC-Type: {record_type}",
        f"warc-record-id: <urn:{name}>",
        "WARC-Date: 2020-01-06T00:00:00Z",
        *extra_fields,
    ]
    return "\r\n".join(["WARC/1.0", *fields, f"Content-Length: {len(block)}"]), block


def serialise_record(header, block):
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def members(path):
    """Yield each record's header fields and block, one gzip member at a time, without using the reader under test."""
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, block = (
            decompressor.decompress(remaining)
            .removesuffix(b"\r\n\r\n")
            .split(b"\r\n\r\n", 1)
        )
        yield dict(
            line.split(": ", 1) for line in header.decode().split("\r\n")[1:]
        ), block
        remaining = decompressor.unused_data


def create_records_df(spark, *records):
    return table(
        spark,
        pa.schema({"header": pa.string(), "block": pa.binary()}),
        records,
        partitions=1,
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            '<!DOCTYPE html><script>var t="</p>";</script><style>p{}</style>a<!-- <p>b -->c',
            "ac",
        ),
        ('<img alt="1 > 0">1 < 2 &lt;p&gt;&nbsp;&#233;', "1 < 2 <p> é"),
        (
            "<UL><LI>one<li>two</ul><p>\n</p>three<script>never closed",
            "one\ntwo\nthree",
        ),
        ("<a " * 30_000, ("<a " * 30_000).strip()),
        ("&#" + "1" * 5000 + ";", "�"),
    ],
    ids=range(5),
)
def test_parse_html_extracts_only_visible_text(markup, text):
    assert parse_html(markup)["text"] == text


@pytest.mark.parametrize(
    ("fields", "body", "text", "problem"),
    [
        (
            b"Transfer-Encoding: chunked",
            b"4\r\n<p>a\r\n1;x\r\nb\r\n0\r\n\r\n",
            "ab",
            None,
        ),
        (b"Transfer-Encoding: chunked", b"<p>joined already", "joined already", None),
        (
            b"Content-Encoding: gzip",
            gzip.compress(b"<p>packed", mtime=0),
            "packed",
            None,
        ),
        (b"Content-Encoding: br", b"unknown packing", None, "unreadable_encoding"),
        (b"Content-Type: text/plain; charset=nonsense", b"a  <b>\xff", "a  <b>�", None),
        (b"Server: x", b'<meta charset="cp1252">\x80', "€", None),
        (b"Content-Type: image/png", b"\x89PNG", None, "not_text"),
    ],
    ids=range(7),
)
def test_decodes_body_according_to_http_headers(fields, body, text, problem):
    page = read_response(b"HTTP/1.1 200 OK\r\n" + fields + b"\r\n\r\n" + body)
    assert (page.get("text"), page.get("problem")) == (text, problem)


@given(
    st.sampled_from(
        [b"", b"HTTP/2 200", LATIN_HEAD, b"HTTP/2 200\nTransfer-Encoding: chunked\n\n"]
    ),
    st.binary(),
)
def test_read_response_returns_either_text_or_failure_reason(head, rest):
    page = read_response(head + rest)
    assert ("text" in page) != ("problem" in page)


def test_derivatives_preserve_source_ids_headers_and_digests(spark, tmp_path):
    extra_fields = (
        f"WARC-Payload-Digest: {digest(PAGE)}",
        "WARC-Block-Digest: sha1:WRONG",
        "WARC-Target-URI: http://a/é",
    )
    page_record = record("page", LATIN_HEAD + PAGE, "response", *extra_fields)
    dns_record = record("lookup", b"a. 60 IN A 192.0.2.1")
    input_dir = tmp_path / "in 100%"
    input_dir.mkdir()
    (input_dir / "a.warc.gz").write_bytes(
        b"".join(
            gzip.compress(serialise_record(*rec)) for rec in (page_record, dns_record)
        )
    )
    (input_dir / "b.warc").write_bytes(
        serialise_record(*record("nested", serialise_record(*page_record), "resource"))
    )

    files_df = build_derivatives(spark, str(input_dir), f"{tmp_path}/out")

    derived = {
        (fields["WARC-Refers-To"], name.split(".")[-2]): (fields, block)
        for name in values(files_df, "file")
        for fields, block in members(tmp_path / "out" / name)
    }
    assert set(derived) == {
        ("<urn:page>", "wat"),
        ("<urn:page>", "wet"),
        ("<urn:lookup>", "wat"),
    }
    for fields, block in derived.values():
        assert (fields["WARC-Block-Digest"], fields["Content-Length"]) == (
            digest(block),
            str(len(block)),
        )
    (wat_header, wat_block), (wet_header, wet_block) = (
        derived["<urn:page>", "wat"],
        derived["<urn:page>", "wet"],
    )
    assert (wat_header["WARC-Type"], wet_header["WARC-Type"]) == (
        "metadata",
        "conversion",
    )
    assert wet_block.decode() == "café au lait\nmore"
    assert (
        wat_header["WARC-Sibling-Record-ID"]
        == wet_header["WARC-Record-ID"]
        != wat_header["WARC-Record-ID"]
    )
    assert wet_header["WARC-Sibling-Record-ID"] == wat_header["WARC-Record-ID"]
    assert (
        wet_header["WARC-Source-Payload-Digest"],
        wet_header["WARC-Target-URI"],
    ) == (digest(PAGE), "http://a/é")

    metadata = json.loads(wat_block)
    assert [
        ": ".join(field.values()) for field in metadata.pop("warc_headers")
    ] == page_record[0].split("\r\n")[1:]
    assert [field["value"] for field in metadata.pop("http_headers")] == [
        "text/html; charset=latin-1",
        "a",
        "b",
    ]
    assert metadata == {
        "block_digest": digest(page_record[1]),
        "block_intact": False,
        "payload_digest": digest(PAGE),
        "payload_intact": True,
        "status": 200,
        "title": "A & B",
        "links": ["/x?a=1&b=2"],
    }
    assert json.loads(derived["<urn:lookup>", "wat"][1])["problem"] == "not_http"


def test_derive_records_handles_null_empty_duplicate_and_large_records(spark):
    empty_record = record("empty", LATIN_HEAD)
    large_record = record("long", LATIN_HEAD + b"<p>word" * 400_000)
    records_df = with_clashing_columns(
        create_records_df(
            spark,
            (None, b"x"),
            (empty_record[0], None),
            empty_record,
            empty_record,
            large_record,
        )
    )
    derived_df = derive_records(records_df)
    assert values(
        derived_df.filter("type = 'conversion'").selectExpr("length(block) AS size"),
        "size",
    ) == [0, 0, 1_999_999]
    assert derived_df.filter("type = 'metadata'").count() == 4
    assert "Exchange" not in get_physical_plan(derived_df)


def test_warc_write_read_round_trip(spark, tmp_path):
    records = [
        record("bytes", bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"),
        record("é", b""),
    ]
    write_warc(create_records_df(spark, *records), f"{tmp_path}/some")
    assert values(read_warc(spark, f"{tmp_path}/some"), "header", "block") == records
    assert write_warc(
        derive_records(create_records_df(spark)), f"{tmp_path}/none"
    ).isEmpty()
    assert read_warc(spark, f"{tmp_path}/none").isEmpty()


def test_truncated_file_raises_error_with_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(serialise_record(*record("page", PAGE))[:-20])
    with pytest.raises(PythonException, match="cut.warc: a record is cut off"):
        read_warc(spark, str(tmp_path)).collect()
