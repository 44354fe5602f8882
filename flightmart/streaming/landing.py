"""Exactly-once ingestion of CSV files from a landing directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.functions.delays import is_major_delay
from flightmart.functions.numbers import sum_or_zero
from flightmart.plans.extras import ExtraColumnRegistry
from flightmart.plans.ingest import clean_deliveries, get_date_format_columns
from flightmart.schema import CLEANED_COLUMNS
from flightmart.sources.deliveries import parse_deliveries, stream_lines
from flightmart.sources.versioned import VersionedTable
from flightmart.streaming.live_table import StreamingTable
from flightmart.warehouse.cleaning import DEFAULT_RULES, CleaningRules
from flightmart.workspace import scratch_folder


class LandedFlights(StreamingTable):
    """Cleaned flights from the files in a ``stream_lines`` stream. Bad records are written to ``quarantine``.

    With ``keep_extras``, the schema evolves to include extra source columns as they first appear. Date formats are
    inferred from the parts of a delivery that arrive in the same batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: CleaningRules = DEFAULT_RULES,
        keep_extras: bool = False,
    ):
        super().__init__(spark, folder)
        self.rules = rules
        self.keep_extras = keep_extras
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine")
        self.extra_columns = ExtraColumnRegistry(spark, f"{folder}/extra_columns")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(self.spark) as staging_dir:
            deliveries = parse_deliveries(batch_df, staging_dir, self.keep_extras)
            added_columns = [
                *get_date_format_columns(self.rules),
                *self.extra_columns.admit(deliveries.extras),
            ]
            flights = clean_deliveries(deliveries, self.rules).select(
                "file_id", *CLEANED_COLUMNS, *added_columns
            )
            self.table.add_columns(flights.schema)
            run_concurrently(
                self.spark,
                lambda: self.table.append(flights, batch_id),
                lambda: self.quarantine.append(deliveries.bad_records(), batch_id),
            )


def load_landed_files(
    spark: SparkSession, input_dir: str, output_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Load files that have landed since the last run, then aggregate the full table by delivery and day."""
    table = LandedFlights(spark, f"{output_dir}/landed_flights")
    return (
        table.catch_up(stream_lines(spark, input_dir, files_per_batch))
        .groupBy("file_id", "FlightDate")
        .agg(
            F.count("*").alias("flights"),
            F.count_if(is_major_delay()).alias("major_delays"),
            sum_or_zero("DepDelayMinutes").alias("dep_delay_minutes"),
        )
    )
