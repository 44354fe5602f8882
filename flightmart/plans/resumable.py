"""Resumable batch loading of a landing directory. Restarting after a failure neither loses nor duplicates rows."""

import logging
from collections.abc import Iterator, Mapping, Sequence
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.concurrency import run_concurrently
from flightmart.plans.extras import ExtraColumnRegistry
from flightmart.plans.ingest import clean_deliveries, get_date_format_columns
from flightmart.schema import CLEANED_COLUMNS, CLEANED_TYPES, to_ddl
from flightmart.sources import filesystem
from flightmart.sources.deliveries import (
    ParsedDeliveries,
    list_files,
    parse_deliveries,
    read_listed_files,
)
from flightmart.sources.tables import create_empty_df
from flightmart.warehouse.cleaning import DEFAULT_RULES, CleaningRules
from flightmart.workspace import checkpoint, scratch_folder

_COUNT_COLUMNS = ("records", "bad_records", "dropped_rows")
_LEDGER_SCHEMA = to_ddl(dict.fromkeys(("file_id", *_COUNT_COLUMNS), "bigint"))

_log = logging.getLogger(__name__)


class ResumableLoad:
    """Loads the deliveries in ``input_dir`` into the ``vuelos`` table under ``output_dir``.

    The table and the quarantine are partitioned by delivery, and loading a delivery overwrites its partitions. The
    delivery is committed to the ledger only afterwards, so a restart at any point skips committed deliveries and
    overwrites any partial output from the rest. Deliveries must be complete before they land.

    With ``keep_extras``, the table schema evolves to include each extra source column when it first appears.
    """

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        rules: CleaningRules = DEFAULT_RULES,
        keep_extras: bool = False,
    ):
        self.spark = spark
        self.input_dir = input_dir
        self.rules = rules
        self.keep_extras = keep_extras
        self.table_path = f"{output_dir}/vuelos_by_file"
        self.quarantine_path = f"{output_dir}/quarantine_by_file"
        self.ledger_path = f"{output_dir}/finished_files"
        self.extra_columns = ExtraColumnRegistry(spark, f"{output_dir}/extra_columns")

    def run(self, files_per_step: int = 1000) -> None:
        """Load all pending deliveries in batches. An interruption loses at most one batch of work."""
        for step in self.steps(files_per_step):
            self.mark_finished(self.load(step))
            _log.info("finished %d more deliveries in %s", len(step), self.input_dir)

    def steps(self, size: int) -> Iterator[dict[int, list[str]]]:
        """Yield batches of up to ``size`` deliveries not yet in the ledger, each mapping file IDs to file paths.

        The landing directory is listed only once.
        """
        pending_files = list_files(self.spark, self.input_dir).join(
            self.ledger(), "file_id", "left_anti"
        )
        deliveries = checkpoint(
            pending_files.groupBy("file_id")
            .agg(F.collect_list("location"))
            .orderBy("file_id")
        )
        yield from map(dict, batched(deliveries.toLocalIterator(), size))

    def pending(self, limit: int) -> list[int]:
        """Return the IDs of the next ``limit`` deliveries that are not in the ledger."""
        return list(next(self.steps(limit), ()))

    def load(self, step: Mapping[int, Sequence[str]]) -> DataFrame:
        """Write the cleaned and bad records for a batch of deliveries and return their ledger entries."""
        lines = read_listed_files(
            self.spark, [path for paths in step.values() for path in paths]
        )
        with scratch_folder(self.spark) as staging_dir:
            deliveries = parse_deliveries(lines, staging_dir, self.keep_extras)
            added_columns = [
                *get_date_format_columns(self.rules),
                *self.extra_columns.admit(deliveries.extras),
            ]
            flights = clean_deliveries(deliveries, self.rules).select(
                *CLEANED_COLUMNS, *added_columns, "file_id"
            )
            *_, ledger_entries = run_concurrently(
                self.spark,
                lambda: _replace_partitions(flights, self.table_path),
                lambda: _replace_partitions(
                    deliveries.bad_records(), self.quarantine_path
                ),
                lambda: checkpoint(self._count_records(deliveries, list(step))),
            )
        return ledger_entries

    def mark_finished(self, ledger_entries: DataFrame) -> None:
        """Append loaded deliveries to the ledger."""
        ledger_entries.coalesce(1).write.mode("append").parquet(self.ledger_path)

    def ledger(self) -> DataFrame:
        """Return the committed deliveries with their counts of records, bad records and rows dropped by cleaning."""
        return self._read(self.ledger_path, _LEDGER_SCHEMA)

    def table(self) -> DataFrame:
        """Return the cleaned flights loaded so far."""
        base_ddl = to_ddl(
            {
                **CLEANED_TYPES,
                **dict.fromkeys(get_date_format_columns(self.rules), "string"),
                "file_id": "bigint",
            }
        )
        return self._read(
            self.table_path,
            StructType([*StructType.fromDDL(base_ddl), *self.extra_columns.schema()]),
        )

    def reconcile(self, files: DataFrame) -> DataFrame:
        """Return the ledger counts and the actual table row count for each file in the ``files`` registry."""
        loaded_counts = (
            self.table().groupBy("file_id").agg(F.count("*").alias("loaded_rows"))
        )
        return (
            files.select("file_id", "file_name")
            .join(self.ledger(), "file_id", "left")
            .join(loaded_counts, "file_id", "left")
            .fillna(0, [*_COUNT_COLUMNS, "loaded_rows"])
        )

    def _count_records(
        self, deliveries: ParsedDeliveries, file_ids: list[int]
    ) -> DataFrame:
        records = deliveries.records
        counts = records.groupBy("file_id").agg(
            F.count("*").alias("records"),
            F.count("reason").alias("bad_records"),
            F.count_if(F.isnull("reason") & ~self.rules.is_clean(records)).alias(
                "dropped_rows"
            ),
        )
        # Include empty deliveries so that they are also marked as finished.
        file_ids_df = self.spark.sql(
            f"SELECT explode(array({', '.join(f'{file_id}L' for file_id in file_ids)})) AS file_id"
        )
        return file_ids_df.join(counts, "file_id", "left").fillna(0)

    def _read(self, path: str, schema: StructType | str) -> DataFrame:
        if filesystem.exists(self.spark, path):
            return self.spark.read.schema(schema).parquet(path)
        return create_empty_df(self.spark, schema)


def _replace_partitions(rows: DataFrame, path: str) -> None:
    rows.write.partitionBy("file_id").option("partitionOverwriteMode", "dynamic").mode(
        "overwrite"
    ).parquet(path)
