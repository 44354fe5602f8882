"""Read a landing folder of flight CSV files, each with its own header and one record per line.

A numbered delivery is stored in a ``file_id=<number>`` subfolder and may have several part files. Any other file is a
standalone delivery whose ``file_id`` is a hash of its path. Files are ordered by delivery number, with unnumbered
files last, and then by path. Spark ignores files whose names start with ``_`` or ``.``, so a sender can finish
writing a file under a hidden name before renaming it.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import broadcast_if_small
from flightmart.operators.numbering import add_row_numbers_by_order
from flightmart.schema import FLIGHT_COLUMNS
from flightmart.sources.csv_records import (
    ENCODING,
    MAX_EXTRA_COLUMNS,
    Headers,
    parse_records,
)
from flightmart.sources.tables import UNLIMITED_FILE_AGE_OPTIONS, store
from flightmart.workspace import checkpoint

QUARANTINE_COLUMNS = (
    "file_id",
    "path",
    "line_number",
    "reason",
    "bad_column",
    "record_text",
)

_READ_OPTIONS = {"recursiveFileLookup": True, "lineSep": "\n"}
_FILE_ID_EXPR = r"try_cast(regexp_extract(path, r'.*/file_id=(-?\d+)/', 1) AS bigint)"
_NUMERIC_FIELD_PATTERN = r'(?:^|,)"?\d[\d.]*"?(?:,|$)'
_LINE_COLUMNS = ("path", "split_start", "record_text")


class BadRecordError(ValueError):
    """Raised when a strict read encounters a malformed record."""


@dataclass(frozen=True)
class ParsedDeliveries:
    """Parsed deliveries, with one row in ``records`` for every non-empty line after a header.

    ``extras`` maps the output columns for the senders' extra fields to their source header names.
    """

    records: DataFrame
    extras: Mapping[str, str]

    def good_records(self) -> DataFrame:
        """Return the records that parsed successfully.

        Each has ``file_id``, the flight columns, the extra columns, its file's ``missing_columns`` and ``src_order``,
        a sort key that follows file order.
        """
        columns = (
            "file_id",
            *FLIGHT_COLUMNS,
            *self.extras,
            "missing_columns",
            "src_order",
        )
        return self.records.filter("reason IS NULL").selectExpr(*columns)

    def bad_records(self) -> DataFrame:
        """Return the malformed records with their source location, rejection reason and original text."""
        return self.records.filter("reason IS NOT NULL").selectExpr(*QUARANTINE_COLUMNS)

    def require_all_good(self) -> None:
        """Raise ``BadRecordError`` for the first bad record, if there is one."""
        bad_record = (
            self.records.filter("reason IS NOT NULL")
            .orderBy("src_order")
            .select(*QUARANTINE_COLUMNS)
            .first()
        )
        if bad_record:
            column_suffix = (
                f" in column {bad_record.bad_column}" if bad_record.bad_column else ""
            )
            raise BadRecordError(
                f"{bad_record.path}, line {bad_record.line_number}: {bad_record.reason}{column_suffix}"
            )


def file_id() -> Column:
    """Derive the delivery ID from a row's ``path``."""
    return F.expr(f"coalesce({_FILE_ID_EXPR}, xxhash64(path))")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``location`` and ``file_id`` of every file in a landing folder, without opening the files."""
    listing = spark.read.format("binaryFile").options(**_READ_OPTIONS).load(folder)
    file_paths = listing.selectExpr("path AS location", "_metadata.file_path AS path")
    return file_paths.select("location", file_id().alias("file_id"))


def read_lines(spark: SparkSession, folder: str, encoding: str = ENCODING) -> DataFrame:
    """Read all lines from a landing folder or a single file. A filter on ``path`` prunes files without opening them."""
    return _decode_with_file_metadata(
        spark.read.options(**_READ_OPTIONS).text(folder), encoding
    )


def read_listed_files(
    spark: SparkSession, locations: Sequence[str], encoding: str = ENCODING
) -> DataFrame:
    """Read all lines from files returned by ``list_files``, without listing their folder again."""
    escaped_paths = [
        re.sub(r"[][{}*?\\]", r"\\\g<0>", location) for location in locations
    ]
    return _decode_with_file_metadata(
        spark.read.options(**_READ_OPTIONS).text(escaped_paths), encoding
    )


def stream_lines(
    spark: SparkSession, folder: str, files_per_batch: int, encoding: str = ENCODING
) -> DataFrame:
    """Streaming version of ``read_lines``. Each file is read once, entirely within a single micro-batch."""
    reader = spark.readStream.options(
        **_READ_OPTIONS,
        **UNLIMITED_FILE_AGE_OPTIONS,
        maxFilesPerTrigger=files_per_batch,
    )
    return _decode_with_file_metadata(reader.text(folder), encoding)


def _decode_with_file_metadata(text: DataFrame, encoding: str) -> DataFrame:
    # The text source returns each line's raw bytes, so they can be decoded with any single-byte encoding.
    line_bytes = r"if(endswith(value, '\r'), substr(binary(value), 1, octet_length(value) - 1), binary(value))"
    return text.select(
        F.expr("_metadata.file_path AS path"),
        F.expr("_metadata.file_block_start AS split_start"),
        F.decode(F.expr(line_bytes), encoding).alias("record_text"),
    )


def parse_deliveries(
    lines: DataFrame, staging_dir: str | None = None, keep_extras: bool = False
) -> ParsedDeliveries:
    """Parse the lines of complete files, given in scan order, using each file's first line as its header.

    Parsing is expensive and its result is read several times, so it is staged as Parquet in ``staging_dir``.
    Columns that are neither flight columns nor a row index are only read if ``keep_extras`` is set. Any additional
    columns in ``lines`` are passed through to the records.
    """
    headers = Headers.of(
        extract_header_lines(lines).withColumns(
            {"file_key": F.xxhash64("path"), "file_id": file_id()}
        )
    )
    if keep_extras and len(headers.extra_names) > MAX_EXTRA_COLUMNS:
        raise ValueError(
            f"the headers name over {MAX_EXTRA_COLUMNS} extra columns, such as {headers.extra_names[:5]}"
        )
    extras = {
        f"extra_{index}": name
        for index, name in enumerate(headers.extra_names)
        if keep_extras
    }

    indexed_lines = lines.withColumns(
        {"scan_id": F.monotonically_increasing_id(), "file_key": F.xxhash64("path")}
    )
    parsed_lines = parse_records(indexed_lines, headers, extras).selectExpr(
        "file_id",
        "path",
        "split_start",
        "xxhash64(file_key, split_start) AS split_key",
        "scan_id",
        *FLIGHT_COLUMNS,
        *extras,
        *(name for name in lines.columns if name not in _LINE_COLUMNS),
        "missing_columns",
        "reason",
        "bad_column",
        "record_text = '' AS is_empty",
        "if(reason IS NULL, NULL, record_text) AS record_text",
    )
    numbered_lines = _with_line_numbers(
        store(parsed_lines, "parsed_lines", staging_dir)
    )
    return ParsedDeliveries(
        numbered_lines.filter("line_number > 1 AND NOT is_empty"), extras
    )


def extract_header_lines(lines: DataFrame) -> DataFrame:
    """Return the ``path`` and ``header_line`` of each file.

    Lines with a numeric field are rarely headers, so the first pass drops their text and keeps only the earliest
    position. Only files that start with such a line are scanned again.
    """
    first_lines = checkpoint(_get_first_line_per_file(find_header_candidates(lines)))
    unresolved_paths = first_lines.filter("header_line IS NULL").select("path")
    if unresolved_paths.isEmpty():
        return first_lines
    rescanned_headers = _get_first_line_per_file(
        _filter_first_splits(lines).join(broadcast_if_small(unresolved_paths), "path")
    )
    return first_lines.filter("header_line IS NOT NULL").unionByName(rescanned_headers)


def find_header_candidates(lines: DataFrame) -> DataFrame:
    """Return the minimum ``scan_id`` per file and line text without sorting. Lines with numeric fields group as null."""
    candidate_text = F.when(
        ~F.col("record_text").rlike(_NUMERIC_FIELD_PATTERN), F.col("record_text")
    ).alias("record_text")
    return (
        _filter_first_splits(lines)
        .groupBy("path", candidate_text)
        .agg(F.min("scan_id").alias("scan_id"))
    )


def _filter_first_splits(lines: DataFrame) -> DataFrame:
    return lines.filter("split_start = 0").withColumn(
        "scan_id", F.monotonically_increasing_id()
    )


def _get_first_line_per_file(lines: DataFrame) -> DataFrame:
    return lines.groupBy("path").agg(
        F.min_by("record_text", "scan_id").alias("header_line")
    )


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add the per-file ``line_number`` and the global ``src_order``, without shuffling the lines.

    Scan IDs are consecutive within a split, so only the splits need to be sorted. The lines are then joined to a
    small lookup with one key and two offsets per split.
    """
    file_window = Window.partitionBy("path").orderBy("split_start")
    splits = (
        lines.groupBy("path", "split_start", "split_key")
        .agg(F.count("*").alias("lines"), F.min("scan_id").alias("first_id"))
        .withColumn("lines_before", F.sum("lines").over(file_window) - F.col("lines"))
    )
    numbered_splits = add_row_numbers_by_order(
        splits,
        [F.expr(_FILE_ID_EXPR).asc_nulls_last(), "path", "split_start"],
        "split_no",
    )
    split_offsets = numbered_splits.selectExpr(
        "split_key",
        "lines_before + 1 - first_id AS line_shift",
        "shiftleft(split_no, 33) - first_id AS order_shift",
    )
    return lines.join(broadcast_if_small(split_offsets), "split_key").selectExpr(
        *lines.columns,
        "scan_id + line_shift AS line_number",
        "scan_id + order_shift AS src_order",
    )
