"""Build the six dimensions. Surrogate keys are consecutive from 1, in order of first appearance in the source."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions import delays
from flightmart.functions.calendar import iso_weekday, season
from flightmart.functions.numbers import mean_of_two
from flightmart.operators.joins import null_safe_join
from flightmart.operators.numbering import (
    BlockSizes,
    add_row_numbers_by_position,
    add_row_numbers_by_order,
)

# Mappings from dimension attributes to their source flight columns.
AIRLINE_ATTRIBUTES = {
    "Codigo_IATA": "Reporting_Airline",
    "DOT_ID": "DOT_ID_Reporting_Airline",
}
AIRPORT_ATTRIBUTES = {
    "Codigo_Aeropuerto": "OriginAirportID",
    "Nombre_Aeropuerto": "Origin",
    "Ciudad": "OriginCityName",
    "Estado": "OriginState",
    "WAC_Code": "OriginWac",
}
_DELAY_ATTRIBUTES = {
    "Retraso_Aerolinea": "CarrierDelay",
    "Retraso_Clima": "WeatherDelay",
    "Retraso_Trafico_Aereo": "NASDelay",
    "Retraso_Seguridad": "SecurityDelay",
    "Retraso_Llegada_Tardia_Avion": "LateAircraftDelay",
    "Retraso_Salida": "DepDelayMinutes",
    "Retraso_Llegada": "ArrDelayMinutes",
}

_AVERAGED_COLUMNS = ("DepDelayMinutes", "ArrDelayMinutes", "Cancelled")


def attribute_columns(attributes: Mapping[str, str]) -> list[Column]:
    """Return the source flight columns aliased to their dimension attribute names."""
    return [F.col(source).alias(name) for name, source in attributes.items()]


def members(
    flights: DataFrame,
    attributes: Mapping[str, str],
    surrogate_key: str,
    *measures: Column,
) -> DataFrame:
    """Return one row per distinct attribute combination, with any ``measures`` and a generated ``surrogate_key``."""
    grouped = flights.groupBy(*attribute_columns(attributes)).agg(
        F.min("src_order").alias("first_seen"), *measures
    )
    return add_row_numbers_by_order(grouped, ["first_seen"], surrogate_key).drop(
        "first_seen"
    )


def additive_measures() -> dict[str, Column]:
    """Return the sum and count aggregates used to derive member statistics, keyed by output column name."""
    partial_aggs = {
        f"{agg}_{name}": F.expr(f"{agg}({name})")
        for name in _AVERAGED_COLUMNS
        for agg in ("sum", "count")
    }
    return {"flights": F.count("*"), **partial_aggs}


def aggregate_member_totals(
    flights: DataFrame, attributes: Mapping[str, str]
) -> DataFrame:
    """Compute the ``first_seen`` position and additive sums and counts for each attribute combination.

    ``flights`` may be pre-aggregated, with each row holding a group's minimum ``src_order`` and ``additive_measures``.
    """
    measures = additive_measures()
    if set(measures) <= set(flights.columns):
        measures = {name: F.sum(name) for name in measures}
    totals = [measure.alias(name) for name, measure in measures.items()]
    return flights.groupBy(*attribute_columns(attributes)).agg(
        F.min("src_order").alias("first_seen"), *totals
    )


def _members_with_statistics(
    totals: DataFrame, attributes: Mapping[str, str], surrogate_key: str
) -> DataFrame:
    """Return members with ``flights``, ``mean_delay`` and ``cancelled_share`` per natural key (the first attribute).

    Per-member sums and counts are re-aggregated, so the flights are scanned only once.
    """
    natural_key = next(iter(attributes))
    numbered = add_row_numbers_by_order(totals, ["first_seen"], surrogate_key)

    dep_delay, arr_delay, cancel_rate = (
        F.expr(f"try_divide(sum(sum_{name}), sum(count_{name}))")
        for name in _AVERAGED_COLUMNS
    )
    statistics = numbered.groupBy(natural_key).agg(
        F.sum("flights").alias("flights"),
        mean_of_two(dep_delay, arr_delay).alias("mean_delay"),
        cancel_rate.alias("cancelled_share"),
    )
    return null_safe_join(
        numbered.select(*attributes, surrogate_key), statistics, [natural_key], "left"
    )


def dim_airline(flights: DataFrame) -> DataFrame:
    """Build ``dim_aerolinea``: one row per carrier code and DOT ID, with measures computed per carrier code."""
    return airlines_from_totals(aggregate_member_totals(flights, AIRLINE_ATTRIBUTES))


def airlines_from_totals(totals: DataFrame) -> DataFrame:
    """Build ``dim_aerolinea`` from the output of ``aggregate_member_totals``."""
    return _members_with_statistics(
        totals, AIRLINE_ATTRIBUTES, "ID_Aerolinea"
    ).selectExpr(
        *AIRLINE_ATTRIBUTES,
        "ID_Aerolinea",
        "cancelled_share AS Promedio_Cancelaciones",
        "mean_delay AS Tiempo_Promedio_Retraso",
    )


def dim_airport(flights: DataFrame) -> DataFrame:
    """Build ``dim_aeropuerto``: one row per combination of origin airport attributes, with measures per airport ID.

    Airports that appear only as destinations are excluded. ``Nombre_Aeropuerto`` is the airport code, and
    ``Cantidad_Vuelos_Diarios`` is the total flight count across all days.
    """
    return airports_from_totals(aggregate_member_totals(flights, AIRPORT_ATTRIBUTES))


def airports_from_totals(totals: DataFrame) -> DataFrame:
    """Build ``dim_aeropuerto`` from the output of ``aggregate_member_totals``."""
    return _members_with_statistics(
        totals, AIRPORT_ATTRIBUTES, "ID_Aeropuerto"
    ).selectExpr(
        *AIRPORT_ATTRIBUTES,
        "ID_Aeropuerto",
        "flights AS Cantidad_Vuelos_Diarios",
        "mean_delay AS Promedio_Retrasos",
        "cancelled_share AS Promedio_Cancelaciones",
    )


def dim_date(flights: DataFrame) -> DataFrame:
    """Build ``dim_tiempo``: one row per flight date, plus a null row if any date failed to parse."""
    flight_date = F.col("ID_Tiempo")
    calendar_columns = {
        "Año": F.year(flight_date),
        "Mes": F.month(flight_date),
        "Día": F.dayofmonth(flight_date),
        "DíaDeLaSemana": iso_weekday(flight_date),
        "Trimestre": F.quarter(flight_date),
        "Estación": season(flight_date),
    }
    return (
        flights.selectExpr("FlightDate AS ID_Tiempo")
        .distinct()
        .withColumns(calendar_columns)
    )


def has_cancellation_code() -> Column:
    """Return a predicate for flights that contribute to ``dim_cancelacion``."""
    return F.isnotnull("CancellationCode")


def dim_cancellation(flights: DataFrame) -> DataFrame:
    """Build ``dim_cancelacion``: one row per distinct cancellation code, including codes on non-cancelled flights."""
    flights_with_code = flights.filter(has_cancellation_code())
    codes = members(
        flights_with_code, {"CancellationCode": "CancellationCode"}, "ID_Cancelacion"
    )
    return codes.withColumn(
        "Razón_Cancelacion", delays.cancellation_reason("CancellationCode")
    )


def has_diversion_details() -> Column:
    """Return a predicate for flights that have a row in ``dim_desviaciones``."""
    return delays.is_diverted() & F.expr(
        "Div1AirportID IS NOT NULL AND ArrTime IS NOT NULL AND CRSArrTime IS NOT NULL"
    )


def dim_diversion(flights: DataFrame, blocks: BlockSizes | None = None) -> DataFrame:
    """Build ``dim_desviaciones``: one row per diverted flight with a known diversion airport.

    ``Retraso_Desviacion`` subtracts the HHMM times as plain numbers; ``diversion_airports`` reports actual minutes.
    """
    diverted = flights.filter(has_diversion_details())
    return add_row_numbers_by_position(
        diverted, "src_order", "ID_Desviacion", blocks=blocks
    ).selectExpr(
        "Div1AirportID AS ID_Aeropuerto_Desviado",
        "ArrTime AS Hora_Nueva_Llegada",
        "CRSArrTime",
        "ID_Desviacion",
        "ArrTime - CRSArrTime AS Retraso_Desviacion",
    )


def has_delay_details() -> Column:
    """Return a predicate for flights that have a row in ``dim_retraso``."""
    return F.expr(
        " AND ".join(f"{source} IS NOT NULL" for source in _DELAY_ATTRIBUTES.values())
    )


def dim_delay(flights: DataFrame, blocks: BlockSizes | None = None) -> DataFrame:
    """Build ``dim_retraso``: one row per flight with all delay columns populated, so it grows with the flight fact."""
    total_delay = delays.total_delay()
    return add_row_numbers_by_position(
        flights.filter(has_delay_details()), "src_order", "ID_Retraso", blocks=blocks
    ).select(
        *attribute_columns(_DELAY_ATTRIBUTES),
        "ID_Retraso",
        total_delay.alias("Retraso_TotalMinutos"),
        delays.delay_category(total_delay).alias("Retraso_Categoria"),
    )
