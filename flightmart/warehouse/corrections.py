"""Maintain the current version of each flight as the feed delivers new flights and corrections."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.functions.calendar import parse_date
from flightmart.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from flightmart.operators.latest import get_latest_per_key
from flightmart.operators.merging import insert_if_absent, refresh_groups, upsert_latest
from flightmart.schema import CLEANED_COLUMNS, FLIGHT_COLUMNS, FLIGHT_KEY, MESSAGE_ORDER
from flightmart.sources.patched import PatchedTable
from flightmart.sources.versioned import VersionedTable
from flightmart.warehouse.cleaning import DEFAULT_RULES, clean_flights, nan_to_null
from flightmart.warehouse.facts import (
    AIRPORT_DAY_KEY,
    AIRPORT_DAY_INPUTS,
    airport_day_measures,
)

_NULL_MESSAGE_COLUMNS = (
    "CAST(NULL AS timestamp) AS sent_at",
    "CAST(NULL AS bigint) AS message_id",
)
_NULL_SRC_ORDER = "CAST(NULL AS bigint) AS src_order"

# Feed messages always supersede raw records, which have a null timestamp and therefore sort first.
_VERSION_ORDER = (*MESSAGE_ORDER, "src_order")


def has_flight_key() -> Column:
    """Return a predicate for raw records with a usable flight key: a non-null carrier and a valid date."""
    return F.isnotnull("Reporting_Airline") & F.isnotnull(parse_date("FlightDate"))


def keyed_records(records: DataFrame) -> DataFrame:
    """Return records with a flight key, clean or not, parsing ``FlightDate`` and replacing NaN with null."""
    return nan_to_null(records.filter(has_flight_key())).withColumn(
        "FlightDate", parse_date("FlightDate")
    )


class CurrentFlights:
    """The latest version of each flight, stored under ``folder``.

    Versions that fail cleaning are stored but filtered out by ``read``. They act as tombstones, preventing an older,
    late-arriving message from restoring a deleted flight. Records without a flight key are stored in ``unkeyed``.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.latest = PatchedTable(
            spark, f"{folder}/current_flights", "FlightDate", FLIGHT_KEY
        )
        self.unkeyed = VersionedTable(spark, f"{folder}/unkeyed_records")

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self.latest.exists() and self.unkeyed.exists()

    def load(self, raw: DataFrame) -> None:
        """Run a full load from the raw flights, keeping the last record in file order for each flight key."""
        records = raw.selectExpr(*FLIGHT_COLUMNS, "src_order", *_NULL_MESSAGE_COLUMNS)
        latest = get_latest_per_key(
            keyed_records(records), FLIGHT_KEY, ["src_order"]
        ).drop("src_order")
        run_concurrently(
            self.spark,
            lambda: self.latest.overwrite(latest),
            lambda: self.unkeyed.overwrite(records.filter(~has_flight_key())),
        )

    def apply(self, feed: DataFrame) -> None:
        """Apply inserts, updates and deletes. Idempotent and independent of message order and batching."""
        unkeyed = feed.filter(~has_flight_key()).selectExpr("*", _NULL_SRC_ORDER)
        run_concurrently(
            self.spark,
            lambda: upsert_latest(self.latest, keyed_records(feed), MESSAGE_ORDER),
            lambda: insert_if_absent(self.unkeyed, unkeyed, ["message_id"]),
        )

    def read(self) -> DataFrame:
        """Return flights whose latest version is clean. ``message_id`` is null for versions from the raw flights."""
        return clean_flights(self.latest.read()).selectExpr(
            *CLEANED_COLUMNS, "message_id"
        )


def build_airport_day_entries(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Project keyed records to the columns needed by the airport-day fact, plus an ``is_clean`` flag."""
    flagged = keyed_records(records).withColumn(
        "is_clean", DEFAULT_RULES.is_clean(records)
    )
    return flagged.selectExpr(*FLIGHT_KEY, *order_by, *AIRPORT_DAY_INPUTS, "is_clean")


def current_airport_days(entries: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Compute airport-day measures from each flight's latest entry by ``order_by``, if that entry is clean."""
    return airport_day_measures(
        get_latest_per_key(entries, FLIGHT_KEY, order_by).filter("is_clean")
    )


class CurrentAirportDays:
    """The airport-day fact for the current flights, stored under ``folder``.

    The fact is recomputed from a narrow, append-only ``log`` of all records, so flight-level rows are never rewritten.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.log = VersionedTable(spark, f"{folder}/airport_day_log", "FlightDate")
        self.fact = PatchedTable(
            spark, f"{folder}/current_airport_days", "ID_Tiempo", list(AIRPORT_DAY_KEY)
        )

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self.fact.exists()

    def load(self, raw: DataFrame) -> None:
        """Run a full load from the raw flights, overwriting existing data."""
        self.log.overwrite(
            build_airport_day_entries(
                raw.selectExpr("*", *_NULL_MESSAGE_COLUMNS), _VERSION_ORDER
            )
        )
        self.fact.overwrite(_compute_measures(self.log.read(), refreshed=False))

    def apply(self, feed: DataFrame) -> None:
        """Append new messages to the log, then recompute only the affected airport days."""
        entries = build_airport_day_entries(
            feed.selectExpr("*", _NULL_SRC_ORDER), _VERSION_ORDER
        )
        insert_if_absent(self.log, entries, ["message_id"])
        refresh_groups(
            self.fact,
            self.log,
            entries,
            AIRPORT_DAY_KEY,
            partial(_compute_measures, refreshed=True),
        )

    def read(self) -> DataFrame:
        """Return the fact table. ``refreshed`` flags rows recomputed since the initial load."""
        return self.fact.read()


def _compute_measures(entries: DataFrame, refreshed: bool) -> DataFrame:
    return current_airport_days(entries, _VERSION_ORDER).withColumn(
        "refreshed", F.lit(refreshed)
    )


def restated_airline_months(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Compute the changes the feed would make per carrier and month, without writing anything.

    Records are reduced to their arrival delay and a fingerprint of the remaining columns. A single aggregation gets
    each flight's before and after state, so the table is shuffled once rather than built twice and joined.
    """
    state_columns = ("delay", *FINGERPRINT_COLUMNS)
    baseline = _fingerprint_records(raw, ["src_order"]).withColumn(
        "is_sent", F.lit(False)
    )
    updates = get_latest_per_key(
        _fingerprint_records(feed, MESSAGE_ORDER), FLIGHT_KEY, MESSAGE_ORDER
    ).drop(*MESSAGE_ORDER)
    flights = (
        baseline.unionByName(
            updates.selectExpr("*", _NULL_SRC_ORDER, "true AS is_sent")
        )
        .groupBy(*FLIGHT_KEY)
        .agg(
            F.bool_or("is_sent").alias("is_sent"),
            *(
                F.expr(f"max_by({name}, src_order) AS stored_{name}")
                for name in state_columns
            ),
            *(
                F.expr(f"max_by({name}, is_sent) AS sent_{name}")
                for name in state_columns
            ),
        )
        .selectExpr(
            "Reporting_Airline AS airline",
            "trunc(FlightDate, 'month') AS month_start",
            "stored_delay AS before",
            "if(is_sent, sent_delay, stored_delay) AS after",
            f"is_sent AND ({' OR '.join(f'stored_{name} != sent_{name}' for name in FINGERPRINT_COLUMNS)}) AS differs",
        )
    )
    return (
        flights.groupBy("airline", "month_start")
        .agg(
            F.expr("count_if(before IS NULL AND after IS NOT NULL) AS inserted"),
            F.expr(
                "count_if(before IS NOT NULL AND after IS NOT NULL AND differs) AS updated"
            ),
            F.expr("count_if(before IS NOT NULL AND after IS NULL) AS deleted"),
            F.count("before").alias("flights_before"),
            F.count("after").alias("flights_after"),
            F.avg("before").alias("mean_arr_delay_before"),
            F.avg("after").alias("mean_arr_delay_after"),
        )
        .filter("inserted + updated + deleted > 0")
    )


def _fingerprint_records(records: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Return each record's fingerprint and arrival ``delay``, which is null if and only if the record is not clean."""
    delay = F.when(DEFAULT_RULES.is_clean(records), F.col("ArrDelayMinutes"))
    fingerprinted = keyed_records(records).withColumns(
        {"delay": delay, **fingerprint()}
    )
    return fingerprinted.select(*FLIGHT_KEY, *order_by, "delay", *FINGERPRINT_COLUMNS)
