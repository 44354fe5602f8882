"""Data quality checks for delivered CSV files, based on the file registry and archived lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import csv_fields
from flightmart.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from flightmart.functions.sql_text import string_array_literal
from flightmart.operators.numbering import add_row_numbers_by_position
from flightmart.schema import FLIGHT_COLUMNS, OPTIONAL_COLUMNS
from flightmart.sources.csv_records import describe_headers, parse_archived_lines


def _parse_non_empty_lines(
    files: DataFrame, lines: DataFrame, values: bool = False
) -> DataFrame:
    return parse_archived_lines(files, lines.filter("length(line_bytes) > 0"), values)


def good_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the ``file_id`` and typed flight columns of every record that parses successfully."""
    return (
        _parse_non_empty_lines(files, lines, values=True)
        .filter("reason IS NULL")
        .select("file_id", *FLIGHT_COLUMNS)
    )


def check_flight_files(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Validate each file's header against the flight schema and count its bad records.

    ``passed`` is true if the file has no bad records and contains every column the star schema requires.
    """
    counts = (
        _parse_non_empty_lines(files, lines)
        .groupBy("file_id")
        .agg(F.count("*").alias("records"), F.count("reason").alias("bad_records"))
    )
    has_required_columns = (
        F.size(
            F.array_except("missing_columns", string_array_literal(OPTIONAL_COLUMNS))
        )
        == 0
    )
    return (
        describe_headers(files)
        .join(counts, "file_id", "left")
        .fillna(0, ["records", "bad_records"])
        .select(
            "file_id",
            "file_name",
            "has_index",
            *(
                F.array_join(F.sort_array(column), ",").alias(column)
                for column in ("missing_columns", "extra_columns")
            ),
            "records",
            "bad_records",
            (has_required_columns & (F.col("bad_records") == 0)).alias("passed"),
        )
    )


def bad_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Return every malformed record with its failure reason, text and line number (the header is line 1)."""
    # All lines are numbered, but text is shuffled only for the bad ones.
    parsed_lines = parse_archived_lines(files, lines, values=False).selectExpr(
        "line_id",
        "file_id",
        "reason",
        "bad_column",
        "if(reason IS NULL, '', record_text) AS record_text",
    )
    return (
        add_row_numbers_by_position(
            parsed_lines, "line_id", "place", within=["file_id"]
        )
        .filter("record_text != ''")
        .selectExpr(
            "line_id",
            "file_id",
            "place + 1 AS line_number",
            "reason",
            "bad_column",
            "record_text",
        )
    )


def infer_csv_column_types(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) for each column of each file from all its valid records.

    Integer columns with missing values are inferred as double, as in DataFrame libraries without nullable integers.
    """
    # Most records in a file share the same field types, so aggregate by type pattern before exploding.
    type_patterns = (
        _parse_non_empty_lines(files, lines)
        .select(
            "file_id",
            "reason",
            csv_fields.classify_fields("record_text").alias("kinds"),
        )
        .filter("reason IS NULL")
        .groupBy("file_id", "kinds")
        .agg(F.count("*").alias("records"))
    )
    is_missing = F.col("kind") == csv_fields.MISSING
    widest_type = F.max("kind")
    inferred_type = (
        F.when(widest_type == csv_fields.WHOLE_NUMBER, "bigint")
        .when(widest_type == csv_fields.TEXT, "string")
        .otherwise("double")
    )
    column_stats = (
        type_patterns.select(
            "file_id", "records", F.posexplode("kinds").alias("place", "kind")
        )
        .groupBy("file_id", "place")
        .agg(
            F.sum(F.when(is_missing, F.col("records")).otherwise(0)).alias(
                "null_values"
            ),
            F.sum(F.when(is_missing, 0).otherwise(F.col("records"))).alias(
                "filled_values"
            ),
            inferred_type.alias("inferred_type"),
        )
    )
    return column_stats.join(describe_headers(files), "file_id").selectExpr(
        "file_id",
        "place + 1 AS position",
        "header_names[place] AS column_name",
        "null_values",
        "filled_values",
        "inferred_type",
    )


def resent_records(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each file's valid records that duplicate a record first seen in an earlier file, on all 37 typed values.

    Loads do not deduplicate, so these flights are double-counted in every report. Matching ignores the index column,
    column order and number formatting. Only record fingerprints are shuffled.
    """
    return (
        good_records(files, lines)
        .withColumns(fingerprint(FLIGHT_COLUMNS))
        .groupBy(*FINGERPRINT_COLUMNS, "file_id")
        .agg(F.count("*").alias("copies"))
        .withColumn(
            "first_file_id",
            F.min("file_id").over(Window.partitionBy(*FINGERPRINT_COLUMNS)),
        )
        .groupBy("file_id", "first_file_id")
        .agg(F.sum("copies").alias("resent_records"))
        .withColumn(
            "share",
            F.col("resent_records")
            / F.sum("resent_records").over(Window.partitionBy("file_id")),
        )
        .filter("first_file_id < file_id")
    )
