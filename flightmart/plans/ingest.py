"""Ingestion of CSV files from a landing folder into typed and cleaned flight records."""

from collections.abc import Collection, Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.functions.csv_fields import NUMBER_PATTERN
from flightmart.operators.numbering import add_row_numbers_by_position
from flightmart.plans.exports import export_cleaned
from flightmart.plans.extras import resolve_column_names
from flightmart.schema import CLEANED_COLUMNS, DERIVED_COLUMNS, FLIGHT_COLUMNS
from flightmart.sources.deliveries import ParsedDeliveries, parse_deliveries, read_lines
from flightmart.sources.multiline import assemble_records
from flightmart.sources.tables import store
from flightmart.warehouse.cleaning import DEFAULT_RULES, CleaningRules, clean_flights
from flightmart.warehouse.day_formats import INFER, with_inferred_dates

QUARANTINE = "quarantine"


def quarantine(
    deliveries: ParsedDeliveries, output_dir: str, strict: bool = False
) -> None:
    """Overwrite the quarantine table with the invalid records. If ``strict``, also raise an error for the first one."""
    store(deliveries.bad_records(), QUARANTINE, output_dir)
    if strict:
        deliveries.require_all_good()


def clean_deliveries(deliveries: ParsedDeliveries, rules: CleaningRules) -> DataFrame:
    """Clean the valid records. If ``rules.day_format`` is ``INFER``, also add each flight's inferred date format."""
    records = deliveries.good_records()
    if rules.day_format != INFER:
        return clean_flights(records, rules)
    flights = clean_flights(
        records.withColumn("day_text", F.col("FlightDate")),
        replace(rules, day_format=None),
    )
    return with_inferred_dates(flights, "day_text")


def get_date_format_columns(rules: CleaningRules) -> list[str]:
    """Return the additional columns to load when the date format is inferred."""
    return ["date_format"] if rules.day_format == INFER else []


def read_flight_csv(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Read the valid records from all files in ``input_dir``, typed by header name, and quarantine invalid ones."""
    deliveries = parse_deliveries(read_lines(spark, input_dir))
    quarantine(deliveries, output_dir, strict)
    return deliveries.good_records().selectExpr("file_id", *FLIGHT_COLUMNS)


def read_multiline_records(
    spark: SparkSession, input_dir: str, output_dir: str, strict: bool = False
) -> DataFrame:
    """Read files like ``read_flight_csv``, but allow line breaks in quoted fields.

    Each valid record also gets a ``record_no`` among its delivery's valid records and a count of ``line_breaks``. In
    the quarantine table, ``line_number`` counts records. Unlike in other loads, an unclosed quote affects later lines.
    """
    deliveries = parse_deliveries(assemble_records(read_lines(spark, input_dir)))
    quarantine(deliveries, output_dir, strict)
    records = deliveries.records.filter("reason IS NULL").select(
        "file_id", "line_breaks", *FLIGHT_COLUMNS, "src_order"
    )
    numbered = add_row_numbers_by_position(
        records, "src_order", "record_no", within=["file_id"]
    )
    return numbered.select("file_id", "record_no", "line_breaks", *FLIGHT_COLUMNS)


def clean_flight_files(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    rules: CleaningRules = DEFAULT_RULES,
) -> DataFrame:
    """Clean all files in ``input_dir``, write the compressed export, and return the cleaned flights.

    A rule is skipped for files that lack the column it applies to.
    """
    deliveries = parse_deliveries(read_lines(spark, input_dir), keep_extras=True)
    flights = clean_deliveries(deliveries, rules)
    run_concurrently(
        spark,
        lambda: quarantine(deliveries, output_dir),
        lambda: export_cleaned(
            restore_source_columns(flights, deliveries.extras), output_dir
        ),
    )
    return flights.selectExpr("file_id", *CLEANED_COLUMNS)


def cast_numeric_extras(flights: DataFrame, extras: Collection[str]) -> DataFrame:
    """Cast each string column in ``extras`` to double if all its values are numeric or null."""
    if not extras:
        return flights
    non_numeric_counts = flights.agg(
        *(F.count_if(~F.col(name).rlike(NUMBER_PATTERN)).alias(name) for name in extras)
    ).first()
    return flights.withColumns(
        {
            name: F.col(name).cast("double")
            for name in extras
            if non_numeric_counts[name] == 0
        }
    )


def restore_source_columns(
    flights: DataFrame, extras: Mapping[str, str], *trailing_columns: str
) -> DataFrame:
    """Select the cleaned flight columns, with ``extras`` under their source names, followed by ``trailing_columns``."""
    column_names = resolve_column_names(extras.values())
    renamed_extras = [
        F.col(column).alias(column_names[header_name])
        for column, header_name in extras.items()
    ]
    return flights.select(
        "file_id", *FLIGHT_COLUMNS, *renamed_extras, *DERIVED_COLUMNS, *trailing_columns
    )
