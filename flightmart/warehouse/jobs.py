"""Jobs that build and maintain the warehouse tables from a data directory.

Each job writes under ``output_dir`` (by default a new shared scratch directory) and returns the stored data.
"""

from pyspark.sql import DataFrame, SparkSession

from flightmart.schema import CLEANED_COLUMNS, FLIGHT_KEY
from flightmart.sources.tables import flight_feed, read_raw_flights, store
from flightmart.warehouse import (
    corrections,
    cube,
    dimensions,
    facts,
    history,
    star,
    versions,
)
from flightmart.warehouse.cleaning import load_cleaned
from flightmart.warehouse.corrections import CurrentAirportDays, CurrentFlights
from flightmart.warehouse.extension import AirportDimension, FlightFact
from flightmart.workspace import new_scratch_path


def clean_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean the raw flights and write them to the flat table ``vuelos``."""
    return store(
        load_cleaned(spark, data_dir).selectExpr(*CLEANED_COLUMNS, "src_order"),
        "vuelos",
        output_dir,
    )


def fact_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the flight fact, with consecutive IDs in file order."""
    return store(
        facts.fact_flights(load_cleaned(spark, data_dir)), "fact_vuelos", output_dir
    )


def preview_fact_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five rows of the flight fact."""
    return facts.first_fact_flights(load_cleaned(spark, data_dir))


def conformed_fact_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the conformed flight fact, with foreign keys to the six dimensions."""
    return store(
        star.conformed_fact_flights(load_cleaned(spark, data_dir)),
        "conformed_fact_vuelos",
        output_dir,
    )


def fact_airport_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the fact table of traffic and delays per airport and day."""
    return store(
        facts.fact_airport_daily(load_cleaned(spark, data_dir)),
        "fact_operaciones_aeropuertos",
        output_dir,
    )


def dim_airline(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the carrier dimension."""
    return store(
        dimensions.dim_airline(load_cleaned(spark, data_dir)),
        "dim_aerolinea",
        output_dir,
    )


def dim_airport(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the airport dimension."""
    return store(
        dimensions.dim_airport(load_cleaned(spark, data_dir)),
        "dim_aeropuerto",
        output_dir,
    )


def dim_date(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the date dimension."""
    return store(
        dimensions.dim_date(load_cleaned(spark, data_dir)), "dim_tiempo", output_dir
    )


def dim_cancellation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the cancellation reason dimension."""
    return store(
        dimensions.dim_cancellation(load_cleaned(spark, data_dir)),
        "dim_cancelacion",
        output_dir,
    )


def dim_diversion(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the diversion dimension."""
    return store(
        dimensions.dim_diversion(load_cleaned(spark, data_dir)),
        "dim_desviaciones",
        output_dir,
    )


def dim_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the dimension of delay causes and categories."""
    return store(
        dimensions.dim_delay(load_cleaned(spark, data_dir)), "dim_retraso", output_dir
    )


def airport_attribute_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 history of airport attributes."""
    return store(
        history.airport_attribute_history(load_cleaned(spark, data_dir)),
        "airport_history",
        output_dir,
    )


def flight_airport_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join each flight to its origin and destination airport versions as of the flight date."""
    airport_history = airport_attribute_history(spark, data_dir, output_dir)
    flights_with_versions = history.with_airport_versions(
        load_cleaned(spark, data_dir), airport_history
    ).select(
        "src_order",
        "FlightDate",
        "OriginAirportID",
        "origin_version",
        "DestAirportID",
        "dest_version",
    )
    return store(flights_with_versions, "flight_airport_versions", output_dir)


def upsert_flight_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the current flights table. The first run initializes the table from the raw flights."""
    flights = CurrentFlights(spark, output_dir or new_scratch_path(spark))
    if not flights.exists():
        flights.load(read_raw_flights(spark, data_dir))
    flights.apply(flight_feed(spark, data_dir))
    return flights.read()


def refresh_airport_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute the airport days affected by the feed. The first run initializes the fact from the raw flights."""
    airport_days = CurrentAirportDays(spark, output_dir or new_scratch_path(spark))
    if not airport_days.exists():
        airport_days.load(read_raw_flights(spark, data_dir))
    airport_days.apply(flight_feed(spark, data_dir))
    return airport_days.read()


def append_fact_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's new flights to the stored flight fact, and return the appended rows."""
    fact = FlightFact(spark, output_dir or new_scratch_path(spark))
    if not fact.exists():
        fact.load(read_raw_flights(spark, data_dir))
    return fact.apply(flight_feed(spark, data_dir))


def extend_dim_airport(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append the feed's new airports and attribute combinations to the stored airport dimension."""
    airports = AirportDimension(spark, output_dir or new_scratch_path(spark))
    if not airports.exists():
        airports.load(read_raw_flights(spark, data_dir))
    airports.apply(flight_feed(spark, data_dir))
    return airports.read()


def restated_airline_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the feed would change each carrier's monthly metrics."""
    return corrections.restated_airline_months(
        read_raw_flights(spark, data_dir), flight_feed(spark, data_dir)
    )


def flight_version_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the full version history of each flight, and return each version's validity period and changes."""
    raw = read_raw_flights(spark, data_dir)
    feed = flight_feed(spark, data_dir)
    store(
        versions.get_unkeyed_records(raw, feed), "records_without_history", output_dir
    )
    flight_versions = store(
        versions.build_flight_versions(raw, feed), "flight_versions", output_dir
    )
    return flight_versions.select(*FLIGHT_KEY, *versions.VERSION_COLUMNS)


def warehouse_delay_cube(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse: cube.Warehouse | None = None,
) -> DataFrame:
    """Load the star schema into a warehouse and build the delay cube from its tables.

    ``warehouse`` resolves table names to targets. It defaults to Parquet tables under ``output_dir``.
    """
    warehouse = warehouse or cube.parquet_warehouse(
        f"{output_dir or new_scratch_path(spark)}/warehouse"
    )
    cube.load_warehouse(load_cleaned(spark, data_dir), warehouse)
    return cube.build_delay_cube(spark, warehouse)
