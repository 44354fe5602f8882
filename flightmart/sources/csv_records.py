"""Parse flight CSV lines into typed columns using the header of each line's source file.

Files differ in their columns and column order. Each line is joined to the column positions of its file, so a single
projection handles all files. Lines are parsed independently, so a large file is processed in parallel across its
splits.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.csv_fields import split_fields, parse_record
from flightmart.functions.sql_text import string_array_literal
from flightmart.operators.joins import broadcast_if_size_fits
from flightmart.schema import (
    NON_NULL_COLUMNS,
    FLIGHT_COLUMNS,
    FLIGHT_TYPES,
    INDEX_HEADERS,
)
from flightmart.workspace import checkpoint, checkpoint_and_measure

ENCODING = "ISO-8859-1"
MAX_EXTRA_COLUMNS = 1000

# Upper bounds for broadcast size estimates: bytes per file (three numeric keys) and per column of a layout.
_FILE_BYTES = 32
_COLUMN_BYTES = 48


@dataclass(frozen=True)
class Headers:
    """Per-file header metadata, with the file count, distinct layout count and all extra column names."""

    files: DataFrame
    n_files: int
    n_layouts: int
    extra_names: list[str]

    @classmethod
    def of(cls, files: DataFrame) -> "Headers":
        """Parse the ``header_line`` of each file. Each must have a unique bigint ``file_key`` and a ``file_id``.

        A first line with no flight column names is probably a data row, so its values do not count as extra columns.
        """
        extra_columns_expr = (
            f"if(size(missing_columns) < {len(FLIGHT_COLUMNS)}, extra_columns, NULL)"
        )
        extra_names_expr = f"slice(sort_array(array_distinct(flatten(collect_set({extra_columns_expr})))), 1, {MAX_EXTRA_COLUMNS + 1})"
        headers_df, metrics = checkpoint_and_measure(
            describe_headers(files.withColumn("layout", F.xxhash64("header_line"))),
            n_files=F.count("*"),
            n_layouts=F.size(F.collect_set("layout")),
            extra_names=F.expr(extra_names_expr),
        )
        return cls(headers_df, **metrics)


def describe_headers(files: DataFrame) -> DataFrame:
    """Replace each file's ``header_line`` with the following metadata columns.

    ``header_names``     the unquoted column names, in header order
    ``has_index``        whether the file has a row index column
    ``missing_columns``  the flight columns missing from the file
    ``extra_columns``    the distinct names that are neither flight columns nor an index
    """
    flight_columns = string_array_literal(FLIGHT_COLUMNS)
    index_headers = string_array_literal(INDEX_HEADERS)
    metadata_columns = {
        "has_index": F.arrays_overlap("header_names", index_headers),
        "missing_columns": F.array_except(flight_columns, "header_names"),
        "extra_columns": F.array_except(
            "header_names", F.concat(flight_columns, index_headers)
        ),
    }
    return (
        files.withColumn("header_names", split_fields("header_line"))
        .drop("header_line")
        .withColumns(metadata_columns)
    )


def parse_records(
    lines: DataFrame, headers: Headers, extras: Mapping[str, str], values: bool = True
) -> DataFrame:
    """Parse each line's ``record_text`` using the header for its ``file_key``, and add that file's ``file_id``.

    Adds the typed flight columns, plus the ``reason`` and leftmost ``bad_column`` for bad records. ``extras`` maps
    additional string columns to their source header names. A value that cannot be cast marks the record as bad rather
    than silently becoming null. Empty lines are not records; it is up to the caller to skip or count them.
    Validation checks that only need to identify bad records can pass ``values=False``.
    """
    source_columns = string_array_literal([*FLIGHT_COLUMNS, *extras.values()])
    positions = F.transform(
        source_columns,
        lambda name: F.array_position("header_names", name).cast("int") - 1,
    )
    layouts = headers.files.select(
        "layout",
        positions.alias("positions"),
        F.size("header_names").alias("width"),
        "missing_columns",
    )
    # Millions of files share a few layouts, so both lookups are small enough to broadcast and avoid shuffling lines.
    files = broadcast_if_size_fits(
        headers.files.select("file_key", "file_id", "layout"),
        headers.n_files * _FILE_BYTES,
    )
    column_types = FLIGHT_TYPES | dict.fromkeys(extras, "string")
    layouts = broadcast_if_size_fits(
        checkpoint(layouts.distinct()),
        headers.n_layouts * len(column_types) * _COLUMN_BYTES,
    )

    record = parse_record(
        "record_text", "width", "positions", column_types, NON_NULL_COLUMNS, values
    )
    lines_with_layout = lines.join(files, "file_key").join(layouts, "layout")
    return (
        lines_with_layout.withColumn("record", record)
        .select("*", "record.*")
        .drop("record")
    )


def parse_archived_lines(
    files: DataFrame, lines: DataFrame, values: bool = True
) -> DataFrame:
    """Parse archived ``line_bytes`` using each file's registered header. Lines from unlisted files are skipped."""
    headers = Headers.of(
        files.selectExpr("file_id AS file_key", "file_id", "header_line")
    )
    decoded_lines = lines.withColumn(
        "record_text", F.decode("line_bytes", ENCODING)
    ).drop("line_bytes")
    return parse_records(
        decoded_lines.withColumnRenamed("file_id", "file_key"), headers, {}, values
    )
