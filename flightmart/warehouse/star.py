"""Define and build the full star schema."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.operators.joins import broadcast_if_small, null_safe_join
from flightmart.operators.numbering import add_row_numbers_by_position
from flightmart.warehouse import dimensions, facts
from flightmart.warehouse.dimensions import AIRLINE_ATTRIBUTES, AIRPORT_ATTRIBUTES
from flightmart.warehouse.summary import MEMBER_COLUMNS, FlightSummary
from flightmart.workspace import checkpoint


@dataclass(frozen=True)
class StarTable:
    """Specification for building a star schema table from the cleaned flights.

    ``number`` is the surrogate key column, if any. The sum of ``control_column`` is reported as each load's control
    total. ``source_rows`` returns the predicate for contributing flights, so counting its matches shows whether the
    table is empty without building it.
    """

    build: Callable[..., DataFrame]
    number: str | None
    control_column: str
    source_rows: Callable[[], Column] = partial(F.lit, True)


STAR_TABLES = {
    "fact_vuelos": StarTable(facts.fact_flights, "ID_Vuelo", "ID_Retraso"),
    "fact_operaciones_aeropuertos": StarTable(
        facts.fact_airport_daily,
        "ID_Operacion",
        "Retrasos_Promedio_Total",
        partial(F.isnotnull, "FlightDate"),
    ),
    "dim_aerolinea": StarTable(
        dimensions.dim_airline, "ID_Aerolinea", "Tiempo_Promedio_Retraso"
    ),
    "dim_aeropuerto": StarTable(
        dimensions.dim_airport, "ID_Aeropuerto", "Cantidad_Vuelos_Diarios"
    ),
    "dim_tiempo": StarTable(dimensions.dim_date, None, "DíaDeLaSemana"),
    "dim_cancelacion": StarTable(
        dimensions.dim_cancellation,
        "ID_Cancelacion",
        "ID_Cancelacion",
        dimensions.has_cancellation_code,
    ),
    "dim_desviaciones": StarTable(
        dimensions.dim_diversion,
        "ID_Desviacion",
        "Retraso_Desviacion",
        dimensions.has_diversion_details,
    ),
    "dim_retraso": StarTable(
        dimensions.dim_delay,
        "ID_Retraso",
        "Retraso_TotalMinutos",
        dimensions.has_delay_details,
    ),
}

# Surrogate keys assigned sequentially to flights in file order, mapped to their tables.
_SEQUENTIAL_KEYS = {
    "ID_Vuelo": "fact_vuelos",
    "ID_Desviacion": "dim_desviaciones",
    "ID_Retraso": "dim_retraso",
}

_CONFORMED_KEYS = (
    "ID_Aerolinea",
    "ID_Aeropuerto_Origen",
    "ID_Aeropuerto_Destino",
    "ID_Cancelacion",
    "ID_Desviacion",
    "ID_Retraso",
)


def build_star(
    flights: DataFrame, names: Sequence[str] = tuple(STAR_TABLES)
) -> dict[str, DataFrame]:
    """Build the named tables, by default both facts and all six dimensions."""
    tables = run_concurrently(
        flights.sparkSession,
        *(partial(STAR_TABLES[name].build, flights) for name in names),
    )
    return dict(zip(names, tables))


def summarise_flights(flights: DataFrame) -> FlightSummary:
    """Compute the aggregates shared by the star schema tables, including source row counts by table name."""
    return FlightSummary.of(
        flights, {name: table.source_rows() for name, table in STAR_TABLES.items()}
    )


def build_star_table(
    flights: DataFrame, summary: FlightSummary, name: str
) -> DataFrame:
    """Build the named table. The four small dimensions need only ``summary``; the others scan ``flights`` once."""
    table = STAR_TABLES[name]
    if name in ("dim_aerolinea", "dim_aeropuerto", "dim_cancelacion"):
        return table.build(summary.members())
    if name == "dim_tiempo":
        return table.build(summary.days())
    if name in _SEQUENTIAL_KEYS.values():
        return table.build(flights, summary.blocks({table.number: name}))
    return table.build(flights)


def conformed_fact_flights(flights: DataFrame) -> DataFrame:
    """Return each flight's foreign keys to the six dimensions. Every non-null key matches exactly one row.

    The delay and diversion dimensions are as large as the fact, so their keys are generated in the same pass as
    ``ID_Vuelo`` to avoid a join. Flights have no destination attributes, so the destination resolves to the
    airport's lowest surrogate key, or null if the airport never appears as an origin.
    """
    return _with_conformed_keys(flights).selectExpr(
        "ID_Vuelo", "FlightDate AS ID_Tiempo", *_CONFORMED_KEYS
    )


def joinable_fact_flights(
    flights: DataFrame, summary: FlightSummary | None = None
) -> DataFrame:
    """Build ``fact_vuelos`` with all its columns, replacing its keys with those of ``conformed_fact_flights``."""
    keyed_flights = _with_conformed_keys(flights, summary)
    fact = facts.to_flight_fact(
        keyed_flights, f"struct({', '.join(_CONFORMED_KEYS)}) AS conformed"
    )
    return fact.withColumns(
        {key: F.col("conformed")[key] for key in _CONFORMED_KEYS}
    ).drop("conformed")


def _with_conformed_keys(
    flights: DataFrame, summary: FlightSummary | None = None
) -> DataFrame:
    key_predicates = {
        key: STAR_TABLES[name].source_rows() for key, name in _SEQUENTIAL_KEYS.items()
    }
    blocks = summary.blocks(_SEQUENTIAL_KEYS) if summary else None
    keyed_flights, lookups = run_concurrently(
        flights.sparkSession,
        lambda: add_row_numbers_by_position(
            flights, "src_order", key_predicates, blocks=blocks
        ),
        lambda: _build_key_lookups(
            summary.members() if summary else _get_first_occurrences(flights)
        ),
    )
    for lookup in lookups:
        keyed_flights = null_safe_join(
            keyed_flights,
            broadcast_if_small(lookup),
            on=lookup.columns[:-1],
            how="left",
        )
    return keyed_flights


def _get_first_occurrences(flights: DataFrame) -> DataFrame:
    return checkpoint(
        flights.groupBy(*MEMBER_COLUMNS).agg(F.min("src_order").alias("src_order"))
    )


def _build_key_lookups(first_occurrences: DataFrame) -> list[DataFrame]:
    """Build lookup tables, each with the join key columns first and the surrogate key last.

    Surrogate keys depend only on order of first appearance, so all lookups can be built from ``first_occurrences``.
    """
    airline_columns = AIRLINE_ATTRIBUTES.values()
    airport_columns = AIRPORT_ATTRIBUTES.values()
    airlines, origins, cancellations = run_concurrently(
        first_occurrences.sparkSession,
        lambda: dimensions.members(
            first_occurrences, {name: name for name in airline_columns}, "ID_Aerolinea"
        ),
        lambda: dimensions.members(
            first_occurrences,
            {name: name for name in airport_columns},
            "ID_Aeropuerto_Origen",
        ),
        lambda: dimensions.dim_cancellation(first_occurrences).select(
            "CancellationCode", "ID_Cancelacion"
        ),
    )
    destinations = origins.groupBy(F.col("OriginAirportID").alias("DestAirportID")).agg(
        F.min("ID_Aeropuerto_Origen").alias("ID_Aeropuerto_Destino")
    )
    return [airlines, origins, destinations, cancellations]
