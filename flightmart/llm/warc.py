"""Read and write WARC files (ISO 28500) as DataFrames of records.

A record consists of a ``header``, from the version line to the last field, and a content ``block``. The header is
stored as raw text to preserve all fields, their order and their formatting; use ``get_header_field`` to read a value.
"""

import io
import re
import zlib
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from itertools import takewhile
from typing import BinaryIO

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.files import create_file, open_file, resolve_new_output_dir
from flightmart.llm.tasks import SLICE_BYTES, map_batches, slice_batches
from flightmart.sources.tables import store

VERSION = "WARC/1.1"
RECORD_SCHEMA = "header string, block binary"

_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)\s*$", re.IGNORECASE | re.MULTILINE
)
_GZIP_MAGIC = b"\x1f\x8b"
_GZIP_WBITS = 31

# The base32 alphabets used by Spark's `conv` and by RFC 4648, respectively.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def get_header_field(name: str, header_col: str = "header") -> Column:
    """Return the value of the first header field matching ``name`` (case-insensitive), or null if missing or empty."""
    value = F.regexp_extract(header_col, rf"(?i)\n\Q{name}\E:[ \t]*([^\r\n]*)", 1)
    return F.nullif(F.rtrim(value), F.lit(""))


def format_warc_digest(sha1_hex_col: str) -> Column:
    """Convert a column of hex SHA-1 digests to the WARC header format: ``sha1:`` followed by base32."""
    groups = [
        F.lpad(F.conv(F.substring(sha1_hex_col, start, 10), 16, 32), 8, "0")
        for start in (1, 11, 21, 31)
    ]
    return F.concat(
        F.lit("sha1:"), F.translate(F.concat(*groups), _CONV_DIGITS, _BASE32_DIGITS)
    )


def with_header(df: DataFrame, fields: Mapping[str, Column]) -> DataFrame:
    """Add a ``header`` column with the non-null ``fields`` and the digest and length of each row's ``block``.

    Line breaks in values are replaced with spaces to prevent header injection.
    """
    fields = {
        **fields,
        "WARC-Block-Digest": format_warc_digest("_sha1"),
        "Content-Length": F.length("block"),
    }
    lines = [
        F.concat(
            F.lit(f"{name}: "),
            F.replace(
                F.replace(value.cast("string"), F.lit("\r")), F.lit("\n"), F.lit(" ")
            ),
        )
        for name, value in fields.items()
    ]
    header = F.concat_ws("\r\n", F.lit(VERSION), *lines)
    return (
        df.withColumn("_sha1", F.sha1("block"))
        .withColumn("header", header)
        .drop("_sha1")
    )


def read_warc(
    spark: SparkSession, path: str, glob_pattern: str = "*.warc*"
) -> DataFrame:
    """Read records from the plain or gzipped WARC files under ``path`` whose names match ``glob_pattern``.

    Each task streams whole files and buffers only a few records at a time. A truncated or non-WARC file fails the
    job with an error naming the file, so records are never silently dropped.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file_path"].to_pylist()):
            try:
                yield from _read_file(uri)
            except (OSError, ValueError) as error:
                raise OSError(f"cannot read {uri}: {error}") from error

    files = spark.read.load(
        path, format="binaryFile", pathGlobFilter=glob_pattern, recursiveFileLookup=True
    )
    return map_batches(
        files.select("_metadata.file_path"), read_partition, RECORD_SCHEMA
    )


def write_warc(
    records: DataFrame,
    output_dir: str,
    suffix: Column | None = None,
    gzip_level: int = 1,
) -> DataFrame:
    """Write records to a new directory, one gzip member per record, and return a manifest of the files.

    Each partition writes one file per ``suffix`` value, ``warc.gz`` by default. The manifest lists each ``file`` with
    its count of ``records``, and is stored as the ``files`` table once all files are complete.
    """
    spark = records.sparkSession
    output_uri = resolve_new_output_dir(spark, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams, record_counts = {}, Counter()
        with ExitStack() as open_files:
            for batch in slice_batches(batches, "block"):
                for header, block, extension in zip(*batch.to_pydict().values()):
                    filename = f"part-{TaskContext.get().partitionId():06}.{extension}"
                    if filename not in streams:
                        streams[filename] = open_files.enter_context(
                            create_file(f"{output_uri}/{filename}")
                        )
                    streams[filename].write(
                        zlib.compress(
                            b"%b\r\n\r\n%b\r\n\r\n" % (header, block),
                            gzip_level,
                            _GZIP_WBITS,
                        )
                    )
                    record_counts[filename] += 1
        if record_counts:
            yield pa.record_batch(
                {"file": list(record_counts), "records": list(record_counts.values())}
            )

    extension = (F.lit("warc.gz") if suffix is None else suffix).alias("ending")
    output_df = records.select(F.col("header").cast("binary"), "block", extension)
    return store(
        map_batches(output_df, write_partition, "file string, records bigint"),
        "files",
        output_dir,
    )


def _read_file(uri: str) -> Iterator[pa.RecordBatch]:
    with open_file(uri) as file:
        is_gzipped = file.read(2) == _GZIP_MAGIC
        file.seek(0)
        stream = io.BufferedReader(
            pa.CompressedInputStream(file, "gzip") if is_gzipped else file
        )
        records, buffered_bytes = [], 0
        for header, block in _iter_records(stream):
            records.append(
                {"header": header.decode("utf-8", "replace"), "block": block}
            )
            buffered_bytes += len(header) + len(block)
            if buffered_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(records)
                records, buffered_bytes = [], 0
        if records:
            yield pa.RecordBatch.from_pylist(records)


def _iter_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    """Yield (header, block) pairs. Blocks are read by Content-Length, so they may contain anything, even records."""
    for first_line in stream:
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"a record starts with {first_line[:20]!r}")
        header = first_line + b"".join(takewhile(bytes.strip, stream))
        length_match = _CONTENT_LENGTH.search(header)
        if length_match is None or len(
            block := stream.read(int(length_match[1]))
        ) < int(length_match[1]):
            raise ValueError("a record is cut off or does not state its length")
        yield header.rstrip(b"\r\n"), block
