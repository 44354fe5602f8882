"""Incremental loading of deliveries into the flights table and the star schema, preserving existing keys."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.functions.numbers import sum_or_zero
from flightmart.functions.sql_text import sql_name
from flightmart.operators.joins import broadcast_if_small, null_safe_join
from flightmart.operators.merging import refresh_groups
from flightmart.operators.numbering import (
    add_row_numbers_by_position,
    add_row_numbers_by_order,
)
from flightmart.plans.ingest import clean_deliveries
from flightmart.schema import CLEANED_COLUMNS
from flightmart.sources.deliveries import (
    list_files,
    parse_deliveries,
    read_listed_files,
)
from flightmart.sources.patched import PatchedTable
from flightmart.sources.tables import create_empty_df
from flightmart.sources.versioned import VersionedTable
from flightmart.warehouse import facts
from flightmart.warehouse.cleaning import (
    DEFAULT_RULES,
    CleaningRules,
    filter_valid_dates,
)
from flightmart.warehouse.dimensions import (
    AIRLINE_ATTRIBUTES,
    AIRPORT_ATTRIBUTES,
    airlines_from_totals,
    airports_from_totals,
    aggregate_member_totals,
)
from flightmart.warehouse.facts import AIRPORT_DAY_KEY
from flightmart.warehouse.star import STAR_TABLES
from flightmart.workspace import checkpoint, scratch_folder

_AIRPORT_DAY_TABLE = "fact_operaciones_aeropuertos"
_CONTROL_TOTALS_SCHEMA = (
    "table_name string, row_count bigint, control_total double, keyed_total double"
)


class IncrementalStarSchema:
    """``vuelos`` and the eight star schema tables, stored under ``base_dir`` and exposed as ``tables``.

    Their contents match a full load of all deliveries so far, except that new airport days continue the
    ``ID_Operacion`` sequence. Each step first logs its input files, and table writes are idempotent per step. An
    interrupted step is therefore replayed with the same files before any new step starts.
    """

    def __init__(
        self, spark: SparkSession, base_dir: str, rules: CleaningRules = DEFAULT_RULES
    ):
        self.spark = spark
        self.folder = base_dir
        self.rules = rules
        self.tables = {"vuelos": self._table("vuelos", "FlightDate", "ID_Vuelo")}
        self.tables |= {
            name: self._table(name, id_column=table.number)
            for name, table in STAR_TABLES.items()
        }
        self.tables[_AIRPORT_DAY_TABLE] = PatchedTable(
            spark,
            f"{base_dir}/{_AIRPORT_DAY_TABLE}",
            "ID_Tiempo",
            list(AIRPORT_DAY_KEY),
            "ID_Operacion",
        )
        self.quarantine = self._table("quarantine")
        self._begun = self._table("begun_steps", id_column="step")
        self._finished = self._table("finished_steps", id_column="step")

    def refresh(
        self,
        input_dir: str,
        file_filter: Column | None = None,
        files_per_step: int = 10_000,
    ) -> None:
        """Load unprocessed deliveries from a landing folder in ascending ``file_id`` order.

        No other files are opened. ``file_filter`` is a predicate on ``file_id`` that excludes incomplete deliveries.
        """
        step = self._begun.last_id()
        if step > self._finished.last_id():
            self._apply(step)
        available_files = checkpoint(
            list_files(self.spark, input_dir).filter(
                F.lit(True) if file_filter is None else file_filter
            )
        )
        while True:
            new_files = (
                available_files.join(self._begun.read(), "file_id", "left_anti")
                if step
                else available_files
            )
            file_ids = [
                file_id
                for (file_id,) in new_files.select("file_id")
                .distinct()
                .sort("file_id")
                .take(files_per_step)
            ]
            if file_ids:
                step += 1
                id_offset_sql = f"{self.tables['vuelos'].last_id()}L AS flights_before"
                self._begun.append(
                    new_files.filter(f"file_id <= {file_ids[-1]}").selectExpr(
                        "*", f"{step} AS step", id_offset_sql
                    )
                )
                self._apply(step)
            if len(file_ids) < files_per_step:
                return

    def figures(self) -> DataFrame:
        """Return each table's row count, control total, and ID-weighted control total, which detects changed keys."""
        check_columns = {"vuelos": ("DuracionVuelo", None)}
        check_columns |= {
            name: (table.control_column, table.number)
            for name, table in STAR_TABLES.items()
        }
        totals = [
            table.read().agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                sum_or_zero(control_column).cast("double").alias("control_total"),
                F.expr(
                    f"coalesce(sum(double({sql_name(control_column)}) * {id_column}), 0)"
                    if id_column
                    else "double(NULL)"
                ),
            )
            for (name, table), (control_column, id_column) in zip(
                self.tables.items(), check_columns.values()
            )
            if table.exists()
        ]
        return reduce(
            DataFrame.union, totals, create_empty_df(self.spark, _CONTROL_TOTALS_SCHEMA)
        )

    def _table(
        self, name: str, day_column: str | None = None, id_column: str | None = None
    ) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/{name}", day_column, id_column
        )

    def _apply(self, step: int) -> None:
        files = self._begun.read().filter(F.col("step") == step).collect()
        id_offset = files[0].flights_before
        with scratch_folder(self.spark) as staging_dir:
            deliveries = parse_deliveries(
                read_listed_files(self.spark, [file.location for file in files]),
                staging_dir,
            )
            numbered = add_row_numbers_by_position(
                clean_deliveries(deliveries, self.rules), "src_order", "place"
            )
            rows = numbered.selectExpr(
                "file_id", *CLEANED_COLUMNS, f"place + {id_offset} AS ID_Vuelo"
            )
            run_concurrently(
                self.spark,
                lambda: self.tables["vuelos"].append(rows, step),
                lambda: self.quarantine.append(deliveries.bad_records(), step),
            )

        all_flights = self.tables["vuelos"].read()
        new_flights = all_flights.filter(f"ID_Vuelo > {id_offset}").selectExpr(
            "*", "ID_Vuelo AS src_order"
        )
        run_concurrently(
            self.spark,
            lambda: self.tables["fact_vuelos"].append(
                facts.to_flight_fact(new_flights), step
            ),
            lambda: self._update_airport_days(new_flights),
            lambda: self._update_members(
                "dim_aerolinea",
                AIRLINE_ATTRIBUTES,
                airlines_from_totals,
                new_flights,
                step,
            ),
            lambda: self._update_members(
                "dim_aeropuerto",
                AIRPORT_ATTRIBUTES,
                airports_from_totals,
                new_flights,
                step,
            ),
            lambda: self._extend(
                "dim_tiempo", {"ID_Tiempo": "FlightDate"}, new_flights, step
            ),
            lambda: self._extend(
                "dim_cancelacion",
                {"CancellationCode": "CancellationCode"},
                new_flights,
                step,
            ),
            lambda: self._extend("dim_desviaciones", {}, new_flights, step),
            lambda: self._extend("dim_retraso", {}, new_flights, step),
        )
        self._finished.append(
            self.spark.range(step, step + 1, numPartitions=1).toDF("step")
        )

    def _extend(
        self, name: str, natural_key: Mapping[str, str], flights: DataFrame, step: int
    ) -> None:
        """Append dimension rows built from new flights, skipping those whose ``natural_key`` already exists."""
        table = self.tables[name]
        id_column = STAR_TABLES[name].number
        if natural_key and table.exists():
            existing_keys = (
                table.read().select(*natural_key).toDF(*natural_key.values())
            )
            flights = null_safe_join(
                flights,
                broadcast_if_small(existing_keys),
                existing_keys.columns,
                "left_anti",
            )
        rows = STAR_TABLES[name].build(flights)
        table.append(
            (
                rows.withColumn(id_column, F.col(id_column) + table.last_id())
                if id_column
                else rows
            ),
            step,
        )

    def _update_members(
        self,
        name: str,
        attributes: Mapping[str, str],
        build_dimension: Callable,
        flights: DataFrame,
        step: int,
    ) -> None:
        """Append partial sums and counts for the new flights, then rebuild the dimension from those of all steps."""
        totals_table = self._table(f"{name}_totals")
        totals_table.append(aggregate_member_totals(flights, attributes), step)
        partial_totals = totals_table.read()
        sums = [
            F.sum(column).alias(column)
            for column in partial_totals.drop(*attributes, "first_seen").columns
        ]
        totals = partial_totals.groupBy(*attributes).agg(
            F.min("first_seen").alias("first_seen"), *sums
        )
        self.tables[name].overwrite(build_dimension(totals))

    def _update_airport_days(self, flights: DataFrame) -> None:
        """Recompute the airport days that have new flights. Idempotent, since a rerun reuses the assigned IDs."""
        table = self.tables[_AIRPORT_DAY_TABLE]
        flights_table = self.tables["vuelos"]
        key = list(AIRPORT_DAY_KEY)

        def compute_measures_with_ids(affected_flights: DataFrame) -> DataFrame:
            measures = facts.airport_day_measures(affected_flights)
            if not table.exists():
                return add_row_numbers_by_order(measures, key, "ID_Operacion")
            existing_ids = table.read(flights_table.days_of(flights)).select(
                *key, "ID_Operacion"
            )
            joined = checkpoint(measures.join(existing_ids, key, "left"))
            new_rows = add_row_numbers_by_order(
                joined.filter("ID_Operacion IS NULL"),
                key,
                "ID_Operacion",
                table.last_id(),
            )
            return joined.filter("ID_Operacion IS NOT NULL").unionByName(new_rows)

        refresh_groups(
            table,
            flights_table,
            filter_valid_dates(flights),
            AIRPORT_DAY_KEY,
            compute_measures_with_ids,
        )
