"""CSV exports of the cleaned flights and the star schema."""

import logging
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.sources import filesystem
from flightmart.sources.csv_export import (
    export_header,
    read_export,
    verify_export,
    write_export,
)
from flightmart.warehouse.star import STAR_TABLES, build_star_table, summarise_flights
from flightmart.warehouse.summary import FlightSummary

CLEANED_EXPORT = "airline_cleaned.csv.gz"

_log = logging.getLogger(__name__)


def export_cleaned(flights: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the gzip export of the cleaned flights, verify it, and read it back."""
    spark = flights.sparkSession
    path = f"{output_dir}/{CLEANED_EXPORT}"
    write_export(flights, path, compression="gzip")
    verify_export(spark, path, flights.schema)
    _log.info("exported and verified %s", path)
    return read_export(spark, path, flights.schema)


@dataclass(frozen=True)
class TableExport:
    """An exported table's ``path`` and the ``rows`` read back from it. Empty tables are skipped and have no path."""

    name: str
    path: str | None
    rows: DataFrame


def export_star_table(
    flights: DataFrame, summary: FlightSummary, name: str, output_dir: str
) -> TableExport:
    """Build one star schema table and export it as ``<name>.csv``, unless it is empty."""
    spark = flights.sparkSession
    path = f"{output_dir}/{name}.csv"
    rows = build_star_table(flights, summary, name)
    if summary.counts[name] == 0:
        _log.warning("%s is empty and is not exported", name)
        if filesystem.exists(spark, path):
            # Clear stale rows so they are not mistaken for this run's output.
            write_export(rows.limit(0), path)
        return TableExport(name, None, rows.limit(0))
    write_export(rows, path)
    _log.info("exported %s", path)
    return TableExport(name, path, read_export(spark, path, rows.schema))


def export_star(flights: DataFrame, output_dir: str) -> list[TableExport]:
    """Export both fact tables and all six dimensions concurrently."""
    summary = summarise_flights(flights)
    return run_concurrently(
        flights.sparkSession,
        *(
            partial(export_star_table, flights, summary, name, output_dir)
            for name in STAR_TABLES
        ),
    )


def describe_exports(exports: list[TableExport]) -> DataFrame:
    """Return each table's export status, plus the row count and header read from its files."""

    def describe_export(export: TableExport) -> DataFrame:
        header = (
            ",".join(export_header(export.rows.sparkSession, export.path))
            if export.path
            else None
        )
        return export.rows.agg(
            F.lit(export.name).alias("table_name"),
            F.lit(export.path is not None).alias("exported"),
            F.count("*").alias("row_count"),
            F.lit(header).cast("string").alias("header_line"),
        )

    spark = exports[0].rows.sparkSession
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, *(partial(describe_export, export) for export in exports)
        ),
    )
