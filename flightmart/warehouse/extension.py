"""Load the star schema incrementally from the feed, preserving existing surrogate keys and continuing their sequence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.joins import null_safe_join
from flightmart.operators.latest import get_latest_per_key
from flightmart.operators.numbering import (
    add_row_numbers_by_position,
    add_row_numbers_by_order,
)
from flightmart.schema import FLIGHT_KEY, MESSAGE_ORDER
from flightmart.sources.versioned import VersionedTable
from flightmart.warehouse.cleaning import clean_flights, clean_records
from flightmart.warehouse.corrections import keyed_records
from flightmart.warehouse.dimensions import (
    AIRPORT_ATTRIBUTES,
    attribute_columns,
    members,
)
from flightmart.warehouse.facts import FLIGHT_FACT_INPUTS, to_flight_fact

_FLIGHT_NUMBER = "Flight_Number_Reporting_Airline AS Numero_Vuelo"
_STORED_FLIGHT_KEY = (
    "FechaVuelo",
    "ID_Aerolinea",
    "Numero_Vuelo",
    "ID_Aeropuerto_Origen",
)


class FlightFact:
    """The ``fact_vuelos`` table, stored under ``folder``.

    The flight number is also stored, as ``Numero_Vuelo``. This completes the natural key, so new flights can be
    detected with an anti join against the table itself.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, f"{folder}/growing_fact_vuelos", "FechaVuelo", "ID_Vuelo"
        )

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self.table.exists()

    def load(self, raw: DataFrame) -> None:
        """Run a full load from the raw flights, overwriting existing data."""
        numbered = add_row_numbers_by_position(
            clean_flights(raw), "src_order", "ID_Vuelo"
        )
        self.table.overwrite(to_flight_fact(numbered, _FLIGHT_NUMBER))

    def apply(self, feed: DataFrame) -> DataFrame:
        """Append new flights whose latest message is clean, in message order, and return the appended rows."""
        latest = get_latest_per_key(keyed_records(feed), FLIGHT_KEY, MESSAGE_ORDER)
        incoming = clean_records(latest).select(
            *FLIGHT_FACT_INPUTS, "Flight_Number_Reporting_Airline", *MESSAGE_ORDER
        )
        affected_dates = self.table.days_of(
            keyed_records(feed).selectExpr("FlightDate AS FechaVuelo")
        )
        existing = (
            self.table.read(affected_dates)
            .select(*_STORED_FLIGHT_KEY)
            .toDF(*FLIGHT_KEY)
            .distinct()
        )

        last_id = self.table.last_id()
        inserts = add_row_numbers_by_order(
            incoming.join(existing, list(FLIGHT_KEY), "left_anti"),
            MESSAGE_ORDER,
            "ID_Vuelo",
            last_id,
        )
        self.table.append(to_flight_fact(inserts, _FLIGHT_NUMBER))
        return self.read().filter(F.col("ID_Vuelo") > last_id)

    def read(self) -> DataFrame:
        """Return the full fact table."""
        return self.table.read().drop("Numero_Vuelo")


class AirportDimension:
    """The members of ``dim_aeropuerto``, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(
            spark, f"{folder}/growing_dim_aeropuerto", id_column="ID_Aeropuerto"
        )

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self.table.exists()

    def load(self, raw: DataFrame) -> None:
        """Run a full load from the raw flights, overwriting existing data."""
        airports = members(clean_records(raw), AIRPORT_ATTRIBUTES, "ID_Aeropuerto")
        self.table.overwrite(airports.withColumn("is_new", F.lit(False)))

    def apply(self, feed: DataFrame) -> None:
        """Append new attribute combinations from any clean message, in order of first appearance."""
        incoming = (
            clean_records(feed)
            .groupBy(*attribute_columns(AIRPORT_ATTRIBUTES))
            .agg(F.min(F.struct(*MESSAGE_ORDER)).alias("first_seen"))
        )
        unmatched = null_safe_join(
            incoming, self.table.read(), list(AIRPORT_ATTRIBUTES), "left_anti"
        )
        inserts = add_row_numbers_by_order(
            unmatched, ["first_seen"], "ID_Aeropuerto", self.table.last_id()
        )
        self.table.append(inserts.drop("first_seen").withColumn("is_new", F.lit(True)))

    def read(self) -> DataFrame:
        """Return all dimension members. ``is_new`` flags those added from the feed."""
        return self.table.read()
