"""Run reports against the loaded ``vuelos`` table."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.reports import standard
from flightmart.sources.csv_export import write_export
from flightmart.sources.tables import store
from flightmart.sources.targets import DatabaseTable, Target
from flightmart.workspace import checkpoint, scratch_folder

_REPORT_INPUTS = (
    "Reporting_Airline",
    "OriginAirportID",
    "Origin",
    "Dest",
    "DepTime",
    "DepDelayMinutes",
    "ArrDelayMinutes",
    "Cancelled",
    "CRSElapsedTime",
    "ActualElapsedTime",
)


@dataclass(frozen=True)
class Report:
    """A standard report and the SQL expressions that map its columns to the digest columns."""

    title: str
    build: Callable[[DataFrame], DataFrame]
    subject: str
    measure: str
    flights: str = "NULL"

    @property
    def name(self) -> str:
        return self.build.__name__


# The standard reports in output order, with their user-facing titles.
STANDARD_REPORTS = (
    Report(
        "Aerolínea con más vuelos",
        standard.top_airlines,
        "aerolinea",
        "porcentaje",
        "total_vuelos",
    ),
    Report(
        "Retraso promedio por aeropuerto",
        standard.airport_delays,
        "aeropuerto",
        "retraso_promedio",
    ),
    Report(
        "Porcentaje de vuelos cancelados por aerolínea",
        standard.airline_cancellations,
        "aerolinea",
        "porcentaje_cancelado",
        "total_vuelos",
    ),
    Report(
        "Distribución de retrasos por hora",
        standard.delays_by_hour,
        "hora",
        "retraso_promedio",
        "cantidad_vuelos",
    ),
    Report(
        "Tiempo real vs. planeado en vuelos",
        standard.route_overruns,
        "origen || '-' || destino",
        "diferencia",
    ),
)


def run_reports(
    spark: SparkSession, table: Target, output_dir: str | None = None
) -> dict[str, DataFrame]:
    """Compute the five reports and return them in order, keyed by title, each with its own schema.

    If ``output_dir`` is set, each is also exported there as ``<report name>.csv``. A database table is read only once
    and staged in shared storage. For file-based tables, each report scans only the columns it needs.
    """

    def run_report(report: Report, flights: DataFrame) -> DataFrame:
        # A report has at most 25 rows, so coalesce to a single partition to preserve their order.
        report_df = checkpoint(report.build(flights).coalesce(1))
        if output_dir:
            write_export(report_df, f"{output_dir}/{report.name}.csv")
        return report_df

    with scratch_folder(spark) as staging_dir:
        flights = table.read(spark)
        if isinstance(table, DatabaseTable):
            flights = store(
                flights.select(*_REPORT_INPUTS), "report_inputs", staging_dir
            )
        results = run_concurrently(
            spark,
            *(partial(run_report, report, flights) for report in STANDARD_REPORTS),
        )
    return {
        report.title: report_df for report, report_df in zip(STANDARD_REPORTS, results)
    }


def build_report_digest(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union the ``run_reports`` results into one table of position, subject, main measure and flight count."""
    position = F.row_number().over(Window.partitionBy("report").orderBy("row_id"))
    digests = [
        results[report.title].selectExpr(
            f"'{report.name}' AS report",
            "monotonically_increasing_id() AS row_id",
            f"string({report.subject}) AS subject",
            f"{report.measure} AS measure",
            f"bigint({report.flights}) AS flights",
        )
        for report in STANDARD_REPORTS
    ]
    return reduce(DataFrame.union, digests).select(
        "report", position.alias("position"), "subject", "measure", "flights"
    )


def run_sql(spark: SparkSession, table: Target, statement: str) -> DataFrame:
    """Register ``table`` as the temporary view ``vuelos`` and run an ad-hoc Spark SQL statement."""
    table.read(spark).createOrReplaceTempView("vuelos")
    return spark.sql(statement)
