"""Jobs that export or load the flights in a data directory and return results read back from the output."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.plans.exports import describe_exports, export_cleaned, export_star
from flightmart.plans.loading import load_flights, summarise_by_carrier
from flightmart.schema import CLEANED_COLUMNS, DERIVED_COLUMNS, OPTIONAL_COLUMNS
from flightmart.sources.tables import flight_feed, read_raw_flights, store
from flightmart.sources.targets import ParquetTable, Target, WriteMode
from flightmart.warehouse.cleaning import load_cleaned
from flightmart.workspace import new_scratch_path, scratch_folder


def cleaned_csv_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the cleaned flights as gzip CSV, verify the export, and read it back with its types restored."""
    flights = load_cleaned(spark, data_dir).selectExpr(*CLEANED_COLUMNS, "src_order")
    return export_cleaned(flights, output_dir or new_scratch_path(spark))


def export_star_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export both fact tables and all six dimensions as CSV, and return a summary of each export."""
    cleaned = load_cleaned(spark, data_dir).drop(*OPTIONAL_COLUMNS, *DERIVED_COLUMNS)
    # Building the tables takes five scans. Staging the cleaned flights lets each scan prune to the few columns it
    # needs, instead of also reading the twelve that the cleaning rules check.
    with scratch_folder(spark) as staging_dir:
        return describe_exports(
            export_star(
                store(cleaned, "cleaned", staging_dir),
                output_dir or new_scratch_path(spark),
            )
        )


def append_flights_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: Target | None = None,
) -> DataFrame:
    """Clean and append the raw flights and then the feed to ``vuelos``, and return the table's totals per carrier.

    ``table`` is the target database or file-based table. It defaults to a Parquet table in ``output_dir``.
    """
    table = table or ParquetTable(f"{output_dir or new_scratch_path(spark)}/vuelos")
    load_flights(read_raw_flights(spark, data_dir), table, WriteMode.APPEND)
    load_flights(flight_feed(spark, data_dir), table, WriteMode.APPEND)
    return summarise_by_carrier(table.read(spark))
