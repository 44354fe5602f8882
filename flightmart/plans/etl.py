"""End-to-end batch ETL from delivered CSV files to the cleaned export, the star schema and the reporting table."""

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.functions.numbers import sum_or_zero
from flightmart.plans.exports import export_cleaned, export_star
from flightmart.plans.ingest import (
    restore_source_columns,
    clean_deliveries,
    get_date_format_columns,
    quarantine,
    cast_numeric_extras,
)
from flightmart.schema import CLEANED_COLUMNS
from flightmart.sources.deliveries import parse_deliveries, read_lines
from flightmart.sources.tables import store
from flightmart.sources.targets import Target, WriteMode
from flightmart.warehouse.cleaning import DEFAULT_RULES, CleaningRules
from flightmart.warehouse.star import STAR_TABLES
from flightmart.workspace import scratch_folder

_log = logging.getLogger(__name__)


def run_etl(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    table: Target,
    mode: WriteMode | str,
    rules: CleaningRules = DEFAULT_RULES,
    strict: bool = False,
    load_extra_columns: bool = False,
) -> DataFrame:
    """Run all stages and return each table's row count and control total, computed from the written output.

    The files are parsed once, and later stages read only fully written tables. An error in any stage aborts the run.
    Everything in ``output_dir`` is overwritten and ``table`` is loaded last, so a failed run is safe to retry.
    Repeating a successful run in append mode duplicates its rows, which is why ``mode`` has no default.

    Extra source columns are always included in the cleaned export. Loading them into ``table`` is opt-in, because
    its schema would otherwise change between runs. When loaded, all-numeric extra columns are cast to double.
    """
    mode = WriteMode(mode)
    with scratch_folder(spark) as staging_dir:
        _log.info("reading and cleaning the files in %s", input_dir)
        deliveries = parse_deliveries(
            read_lines(spark, input_dir), staging_dir, keep_extras=True
        )
        cleaned = clean_deliveries(deliveries, rules)
        extras_to_load = deliveries.extras if load_extra_columns else {}
        staging_columns = [
            "file_id",
            *CLEANED_COLUMNS,
            *extras_to_load,
            *get_date_format_columns(rules),
            "src_order",
        ]
        _, flights = run_concurrently(
            spark,
            lambda: quarantine(deliveries, output_dir, strict),
            lambda: store(cleaned.select(staging_columns), "cleaned", staging_dir),
        )

        _log.info("exporting the cleaned flights and the star schema to %s", output_dir)
        _, star_exports = run_concurrently(
            spark,
            lambda: export_cleaned(
                restore_source_columns(cleaned, deliveries.extras), output_dir
            ),
            lambda: export_star(flights, output_dir),
        )

        _log.info("loading %s in mode %s", table, mode)
        typed_flights = cast_numeric_extras(flights, extras_to_load)
        table.write(
            restore_source_columns(
                typed_flights, extras_to_load, *get_date_format_columns(rules)
            ),
            mode,
        )

    totals = [_compute_control_total("vuelos", table.read(spark), "DuracionVuelo")]
    totals += [
        _compute_control_total(
            export.name, export.rows, STAR_TABLES[export.name].control_column
        )
        for export in star_exports
    ]
    return reduce(DataFrame.union, totals)


def _compute_control_total(name: str, rows: DataFrame, column: str) -> DataFrame:
    return rows.agg(
        F.expr(f"'{name}' AS table_name"),
        F.count("*").alias("row_count"),
        sum_or_zero(column).cast("double").alias("control_total"),
    )
