"""Parse archived HTTP responses into status, headers, page title, text and links."""

import html
import re
import zlib

PAGE_SCHEMA = (
    "head_length int, status int, http_headers array<struct<name: string, value: string>>,"
    " title string, text string, links array<string>, problem string"
)

# A body that decompresses to more than this is treated as a decompression bomb.
MAX_DECOMPRESSED_BYTES = 2**28

_END_OF_HEADERS = re.compile(rb"\r?\n\r?\n|\Z")
_STATUS = re.compile(r"HTTP/[0-9.]+ +([0-9]{3})")
_HTTP_FIELD = re.compile(r"^([^\s:]+):[ \t]*(.*(?:\n[ \t].*)*)", re.MULTILINE)
_CHUNK_SIZE = re.compile(rb"\s*([0-9a-fA-F]+)[^\n]*\n")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_ZLIB_OR_GZIP_WBITS = 47

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+"""
_HIDDEN_CONTENT = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|(script|style|title|template|noscript)(?=[\s>])[^<>]*+>(.*?)(?:</\1\s*>|\Z))",
    re.IGNORECASE | re.DOTALL,
)
_TAG = re.compile(rf"<[/!?]?([a-zA-Z][^\s/<>]*+)({_ATTRIBUTES})>")
_HREF = re.compile(
    r"""\shref\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.IGNORECASE
)

# The HTML elements that start a new line.
_BLOCK_ELEMENTS = frozenset(
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td th tr ul".split()
)


def read_response(block: bytes) -> dict:
    """Parse an HTTP response into ``PAGE_SCHEMA`` fields. If ``text`` is missing, ``problem`` gives the reason."""
    status_match = _STATUS.match(block[:32].decode("latin-1"))
    if status_match is None:
        return {"head_length": 0, "problem": "not_http"}
    head_length = _END_OF_HEADERS.search(block).end()
    head = block[:head_length].decode("latin-1")
    headers = [
        (name, " ".join(value.split())) for name, value in _HTTP_FIELD.findall(head)
    ]
    response = {
        "head_length": head_length,
        "status": int(status_match[1]),
        "http_headers": headers,
    }

    header_map = {name.lower(): value.lower() for name, value in headers}
    media_type = header_map.get("content-type", "text/html")
    if not media_type.startswith(("text/html", "text/plain", "application/xhtml")):
        return response | {"problem": "not_text"}
    body = block[head_length:]
    if "chunked" in header_map.get("transfer-encoding", ""):
        body = _decode_chunked_body(body)
    if (
        header_map.get("content-encoding", "identity") not in ("", "identity")
        and (body := _decompress_body(body)) is None
    ):
        return response | {"problem": "unreadable_encoding"}
    content = _decode_text(body, media_type)
    return response | (
        {"text": content}
        if media_type.startswith("text/plain")
        else parse_html(content)
    )


def parse_html(markup: str) -> dict:
    """Extract the ``title``, visible ``text`` (one line per block element) and ``links`` from HTML."""
    titles = [
        content
        for element, content in _HIDDEN_CONTENT.findall(markup)
        if element.lower() == "title"
    ]
    parts = _TAG.split(_HIDDEN_CONTENT.sub("", markup).replace("\n", " "))
    text_parts, links = [parts[0]], []
    for element, attributes, trailing_text in zip(
        map(str.lower, parts[1::3]), parts[2::3], parts[3::3]
    ):
        text_parts.append(
            f"\n{trailing_text}" if element in _BLOCK_ELEMENTS else trailing_text
        )
        if element == "a" and (href_match := _HREF.search(attributes)):
            links.append(href_match[href_match.lastindex].replace("&amp;", "&"))
    lines = filter(None, map(_to_plain_text, "".join(text_parts).split("\n")))
    return {
        "title": _to_plain_text(titles[0]) if titles else None,
        "text": "\n".join(lines),
        "links": links,
    }


def _to_plain_text(markup: str) -> str:
    # Replace oversized character references: int() rejects thousands of digits, and a code point needs at most seven.
    sanitized = (
        re.sub(r"&#0*+[0-9]{8,};?|&#0{8,}[0-9]*;?", "�", markup)
        if "&#" in markup
        else markup
    )
    return " ".join(html.unescape(sanitized).split())


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode chunked transfer encoding, or return the body unchanged if it does not start with a chunk.

    Some crawlers store the decoded body but keep the original Transfer-Encoding header.
    """
    chunks, position = [], 0
    while size_match := _CHUNK_SIZE.match(body, position):
        position = min(size_match.end() + int(size_match[1], 16), len(body))
        chunks.append(body[size_match.end() : position])
        if not chunks[-1]:
            break
    return b"".join(chunks) if chunks else body


def _decompress_body(body: bytes) -> bytes | None:
    decompressor = zlib.decompressobj(_ZLIB_OR_GZIP_WBITS)
    try:
        content = decompressor.decompress(body, MAX_DECOMPRESSED_BYTES)
    except zlib.error:
        return None
    return content if decompressor.eof else None


def _decode_text(body: bytes, media_type: str) -> str:
    """Decode with the HTTP header's charset, falling back to one declared at the start of the page, then UTF-8."""
    charset_match = _CHARSET.search(media_type.encode()) or _CHARSET.search(
        body, 0, 1024
    )
    try:
        content = body.decode(
            charset_match[1].decode() if charset_match else "utf-8", "replace"
        )
        content.encode()
    except (LookupError, UnicodeError):
        content = body.decode("utf-8", "replace")
    return content.removeprefix("﻿")
