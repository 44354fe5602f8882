"""Build the two fact tables."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.delays import MAJOR_DELAY_MINUTES, is_severe_delay
from flightmart.functions.numbers import mean_of_two, sum_or_zero
from flightmart.operators.numbering import (
    BlockSizes,
    add_row_numbers_by_position,
    add_row_numbers_by_order,
)
from flightmart.schema import FLIGHT_COLUMNS
from flightmart.warehouse.cleaning import filter_valid_dates

# Maps the key columns of the airport-day fact to their source flight columns.
AIRPORT_DAY_KEY = {"ID_Aeropuerto": "OriginAirportID", "ID_Tiempo": "FlightDate"}

# Maps each flight fact column to a SQL expression over the cleaned and numbered flights.
_FLIGHT_FACT_COLUMNS = {
    "FechaVuelo": "FlightDate",
    "ID_Aeropuerto_Origen": "OriginAirportID",
    "ID_Aeropuerto_Destino": "DestAirportID",
    "ID_Aerolinea": "Reporting_Airline",
    "Distancia": "Distance",
    "HoraSalidaProgramada": "CRSDepTime",
    "HoraSalidaReal": "DepTime",
    "HoraLlegadaProgramada": "CRSArrTime",
    "HoraLlegadaReal": "ArrTime",
    "DuracionPlanificada": "CRSElapsedTime",
    "DuracionReal": "ActualElapsedTime",
    "Cancelado": "Cancelled",
    "Desviado": "Diverted",
    "TaxiOut": "TaxiOut",
    "TaxiIn": "TaxiIn",
    "ID_Vuelo": "ID_Vuelo",
    "ID_Tiempo": "FlightDate",
    "RetrasoFlag": f"if(DepDelayMinutes > {MAJOR_DELAY_MINUTES}, 1, 0)",
    "ID_Retraso": "if(DepDelayMinutes > 0, ID_Vuelo, NULL)",
    "ID_Cancelacion": "if(Cancelled = 1, ID_Vuelo, NULL)",
    "ID_Desviacion": "if(Diverted = 1, ID_Vuelo, NULL)",
}
FLIGHT_FACT_INPUTS = (
    *(name for name in FLIGHT_COLUMNS if name in _FLIGHT_FACT_COLUMNS.values()),
    "DepDelayMinutes",
)

# Maps each summed measure of the airport-day fact to its source column.
_DAILY_MINUTES = {
    "Total_TaxiOut": "TaxiOut",
    "Total_TaxiIn": "TaxiIn",
    "Retrasos_Aerolinea": "CarrierDelay",
    "Retrasos_Clima": "WeatherDelay",
    "Retrasos_Trafico_Aereo": "NASDelay",
    "Retrasos_Seguridad": "SecurityDelay",
    "Retrasos_Llegada_Tardia_Avion": "LateAircraftDelay",
}
AIRPORT_DAY_INPUTS = (
    "Cancelled",
    "DepDelayMinutes",
    "ArrDelayMinutes",
    *_DAILY_MINUTES.values(),
)


def to_flight_fact(flights: DataFrame, *extra_exprs: str) -> DataFrame:
    """Project cleaned flights that already have an ``ID_Vuelo`` to the fact schema, followed by ``extra_exprs``."""
    return flights.selectExpr(
        *(f"{source} AS {name}" for name, source in _FLIGHT_FACT_COLUMNS.items()),
        *extra_exprs,
    )


def fact_flights(flights: DataFrame, blocks: BlockSizes | None = None) -> DataFrame:
    """Build ``fact_vuelos``: one row per cleaned flight, with ``ID_Vuelo`` numbered from 1 in file order.

    ``ID_Retraso``, ``ID_Cancelacion`` and ``ID_Desviacion`` are copies of that ID for delayed, cancelled and diverted
    flights. They are not foreign keys to the corresponding dimensions; use ``conformed_fact_flights`` for those.
    """
    return to_flight_fact(
        add_row_numbers_by_position(flights, "src_order", "ID_Vuelo", blocks=blocks)
    )


def first_fact_flights(flights: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first rows of ``fact_vuelos``, using a top-k scan instead of numbering the whole table."""
    head = flights.orderBy("src_order").limit(num_rows)
    return to_flight_fact(
        head.withColumn(
            "ID_Vuelo", F.row_number().over(Window.orderBy("src_order")).cast("bigint")
        )
    )


def airport_day_measures(flights: DataFrame) -> DataFrame:
    """Aggregate traffic, delays and delay causes, including arrival measures, by origin airport and day."""
    departure_delay = F.avg("DepDelayMinutes")
    arrival_delay = F.avg("ArrDelayMinutes")
    return (
        filter_valid_dates(flights)
        .groupBy(
            *(F.col(source).alias(name) for name, source in AIRPORT_DAY_KEY.items())
        )
        .agg(
            F.count("*").alias("Vuelos_Atendidos"),
            sum_or_zero("Cancelled").alias("Vuelos_Cancelados"),
            departure_delay.alias("Retrasos_Promedio_Salida"),
            arrival_delay.alias("Retrasos_Promedio_Llegada"),
            *(
                sum_or_zero(source).alias(name)
                for name, source in _DAILY_MINUTES.items()
            ),
            F.count_if(is_severe_delay()).alias("Retrasos_Severos"),
            mean_of_two(departure_delay, arrival_delay).alias(
                "Retrasos_Promedio_Total"
            ),
        )
    )


def fact_airport_daily(flights: DataFrame) -> DataFrame:
    """Build ``fact_operaciones_aeropuertos``: the airport-day measures, with IDs ordered by airport and then day."""
    return add_row_numbers_by_order(
        airport_day_measures(flights), list(AIRPORT_DAY_KEY), "ID_Operacion"
    )
