"""Command-line interface."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from flightmart.catalog import JOBS, run_job
from flightmart.plans.etl import run_etl
from flightmart.plans.growing_star import IncrementalStarSchema
from flightmart.plans.resumable import ResumableLoad
from flightmart.reports.runner import run_reports, run_sql
from flightmart.session import build_session
from flightmart.sources.deliveries import BadRecordError, stream_lines
from flightmart.sources.targets import (
    CatalogTable,
    DatabaseTable,
    ParquetTable,
    Target,
    WriteMode,
)
from flightmart.streaming.landing import LandedFlights
from flightmart.warehouse.cleaning import CleaningRules
from flightmart.warehouse.day_formats import INFER


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("flightmart").setLevel(logging.INFO)
    try:
        options.run(options)
    except BadRecordError as error:
        raise SystemExit(f"bad record: {error}") from error


def _etl(options: argparse.Namespace) -> None:
    """Clean a directory of CSV files, export the cleaned data and star schema, and load the reporting table."""
    totals = run_etl(
        build_session(),
        options.input,
        options.output,
        _build_target(options, options.partition_by),
        options.mode,
        _build_cleaning_rules(options),
        strict=options.strict,
        load_extra_columns=options.load_extra_columns,
    )
    _show(totals, options)


def _reports(options: argparse.Namespace) -> None:
    """Print the five standard reports on the reporting table."""
    for title, report in run_reports(
        build_session(), _build_target(options), options.output
    ).items():
        print(title)
        _show(report, options)


def _sql(options: argparse.Namespace) -> None:
    """Run a Spark SQL statement against the reporting table, exposed as vuelos."""
    _show(run_sql(build_session(), _build_target(options), options.statement), options)


def _load(options: argparse.Namespace) -> None:
    """Load pending files from a landing directory. Rerun to resume an interrupted load."""
    loader = ResumableLoad(
        build_session(),
        options.input,
        options.output,
        _build_cleaning_rules(options),
        options.load_extra_columns,
    )
    loader.run(options.files_per_step)
    _show(loader.ledger().orderBy("file_id"), options)


def _watch(options: argparse.Namespace) -> None:
    """Stream files from a landing directory into the cleaned flights table."""
    spark = build_session()
    lines = stream_lines(spark, options.input, options.files_per_step)
    table = LandedFlights(
        spark,
        options.output,
        _build_cleaning_rules(options),
        options.load_extra_columns,
    )
    table.follow(lines, options.every).awaitTermination()


def _refresh(options: argparse.Namespace) -> None:
    """Incrementally load new landing files into the flights and star schema tables, preserving existing keys."""
    star_schema = IncrementalStarSchema(
        build_session(), options.output, _build_cleaning_rules(options)
    )
    star_schema.refresh(options.input)
    _show(star_schema.figures(), options)


def _run(options: argparse.Namespace) -> None:
    """Run a job on a data directory."""
    _show(run_job(build_session(), options.job, options.data, options.output), options)


def _jobs(options: argparse.Namespace) -> None:
    """List the available jobs."""
    for name, job in JOBS.items():
        print(f"{name:32}{inspect.getdoc(job).splitlines()[0]}")


def _show(df: DataFrame, options: argparse.Namespace) -> None:
    df.show(options.rows, truncate=False)


def _build_cleaning_rules(options: argparse.Namespace) -> CleaningRules:
    return CleaningRules(day_format=options.day_format)


def _build_target(
    options: argparse.Namespace, partition_by: Sequence[str] = ()
) -> Target:
    if options.table_path:
        return ParquetTable(options.table_path, partition_by)
    if options.catalog_table:
        return CatalogTable(options.catalog_table, partition_by)
    if partition_by:
        raise SystemExit("--partition-by does not apply to a database table")
    lines = (
        options.jdbc_properties.read_text(encoding="utf-8").splitlines()
        if options.jdbc_properties
        else []
    )
    properties = dict(
        line.split("=", 1) for line in lines if line and not line.startswith("#")
    )
    return DatabaseTable(options.jdbc_url, options.jdbc_table, properties)


def _build_parser() -> argparse.ArgumentParser:
    io_parser = argparse.ArgumentParser(add_help=False)
    io_parser.add_argument(
        "--input", required=True, help="the landing folder of CSV files"
    )
    io_parser.add_argument("--output", required=True, help="the folder to write to")
    io_parser.add_argument(
        "--day-format",
        help=f"the Spark pattern of FlightDate if it is not yyyy-MM-dd, or {INFER}",
    )

    extra_cols_parser = argparse.ArgumentParser(add_help=False)
    extra_cols_parser.add_argument(
        "--load-extra-columns",
        action="store_true",
        help="also load the senders' extra columns",
    )

    batch_parser = argparse.ArgumentParser(add_help=False)
    batch_parser.add_argument(
        "--files-per-step",
        type=int,
        default=1000,
        help="how many files to load at a time",
    )

    target_parser = argparse.ArgumentParser(add_help=False)
    target_group = target_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--table-path", help="the reporting table is this Parquet folder"
    )
    target_group.add_argument(
        "--catalog-table", help="the reporting table has this name in the Spark catalog"
    )
    target_group.add_argument(
        "--jdbc-url", help="the reporting table is in this database"
    )
    target_parser.add_argument(
        "--jdbc-table", default="vuelos", help="its name in the database"
    )
    target_parser.add_argument(
        "--jdbc-properties",
        type=Path,
        help="a file of key=value lines, such as user and password",
    )

    parser = argparse.ArgumentParser(
        prog="flightmart", description="An airline on-time performance warehouse."
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    etl_parser = add_command("etl", _etl, io_parser, extra_cols_parser, target_parser)
    etl_parser.add_argument(
        "--mode",
        required=True,
        choices=list(WriteMode),
        help="what happens to the table's earlier rows",
    )
    etl_parser.add_argument(
        "--partition-by",
        nargs="+",
        default=(),
        metavar="COLUMN",
        help="split the table by these columns",
    )
    etl_parser.add_argument(
        "--strict", action="store_true", help="fail on any bad record"
    )

    add_command("reports", _reports, target_parser).add_argument(
        "--output", help="also export the reports to this folder"
    )
    add_command("sql", _sql, target_parser).add_argument("statement")
    add_command("load", _load, io_parser, extra_cols_parser, batch_parser)
    add_command("refresh", _refresh, io_parser)

    watch_parser = add_command(
        "watch", _watch, io_parser, extra_cols_parser, batch_parser
    )
    watch_parser.add_argument(
        "--every",
        help='keep running, at an interval such as "5 minutes", after catching up',
    )

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="a name that the command jobs lists"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument("--output", help="the folder to write to")

    add_command("jobs", _jobs)
    return parser
