"""The five standard reports on the cleaned flights.

Each report is a single aggregation with a map-side combine. Rankings sort by the rounded output value and break ties
by the report's grouping key, so they are deterministic.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.clocks import clock_hour
from flightmart.functions.delays import is_cancelled
from flightmart.functions.numbers import percentage, round_half_up


def with_traffic_share(airline_counts: DataFrame) -> DataFrame:
    """Add ``porcentaje``: each row's ``total_vuelos`` as a percentage of the grand total."""
    total_flights = airline_counts.agg(F.sum("total_vuelos")).scalar()
    return airline_counts.withColumn(
        "porcentaje", round_half_up(percentage(F.col("total_vuelos"), total_flights))
    )


def with_cancelled_share(airline_counts: DataFrame) -> DataFrame:
    """Add ``porcentaje_cancelado``: ``vuelos_cancelados`` as a percentage of ``total_vuelos``."""
    cancelled_pct = percentage(F.col("vuelos_cancelados"), F.col("total_vuelos"))
    return airline_counts.withColumn(
        "porcentaje_cancelado", round_half_up(cancelled_pct)
    )


def flight_counts() -> list[Column]:
    """Return the aggregate expressions for ``total_vuelos`` and ``vuelos_cancelados``."""
    return [
        F.count("*").alias("total_vuelos"),
        F.count_if(is_cancelled()).alias("vuelos_cancelados"),
    ]


def filter_with_durations(flights: DataFrame) -> DataFrame:
    """Keep flights that have both a scheduled and an actual duration."""
    return flights.filter(
        "ActualElapsedTime IS NOT NULL AND CRSElapsedTime IS NOT NULL"
    )


def mean_overrun() -> Column:
    """Return the ``diferencia`` aggregate: mean of actual minus scheduled minutes, rounded only after averaging."""
    return round_half_up(F.expr("avg(ActualElapsedTime - CRSElapsedTime)")).alias(
        "diferencia"
    )


def top_airlines(flights: DataFrame, top: int = 5) -> DataFrame:
    """Return the carriers with the most flights and their share of all flights."""
    airline_counts = flights.groupBy(F.col("Reporting_Airline").alias("aerolinea")).agg(
        F.count("*").alias("total_vuelos")
    )
    return (
        with_traffic_share(airline_counts)
        .orderBy(F.desc("total_vuelos"), "aerolinea")
        .limit(top)
    )


def airport_delays(flights: DataFrame, top: int = 10) -> DataFrame:
    """Return the origin airports with the highest mean arrival delay. No minimum flight count is applied."""
    return (
        flights.filter("ArrDelayMinutes IS NOT NULL")
        .groupBy(F.col("OriginAirportID").alias("aeropuerto"))
        .agg(round_half_up(F.avg("ArrDelayMinutes")).alias("retraso_promedio"))
        .orderBy(F.desc("retraso_promedio"), "aeropuerto")
        .limit(top)
    )


def airline_cancellations(flights: DataFrame, top: int = 5) -> DataFrame:
    """Return the carriers with the highest cancellation rate.

    Cleaning drops most cancelled flights; ``cleaning_loss_by_airline`` shows how many are missing from this report.
    """
    airline_counts = flights.groupBy(F.col("Reporting_Airline").alias("aerolinea")).agg(
        *flight_counts()
    )
    return (
        with_cancelled_share(airline_counts)
        .orderBy(F.desc("porcentaje_cancelado"), "aerolinea")
        .limit(top)
    )


def delays_by_hour(flights: DataFrame) -> DataFrame:
    """Compute the mean departure delay and flight count per actual departure hour.

    HHMM times outside 0 to 2359 are excluded. Invalid times in that range, such as 975, are grouped under a null hour.
    """
    return (
        flights.filter("DepDelayMinutes IS NOT NULL AND DepTime BETWEEN 0 AND 2359")
        .groupBy(clock_hour("DepTime").alias("hora"))
        .agg(
            round_half_up(F.avg("DepDelayMinutes")).alias("retraso_promedio"),
            F.count("*").alias("cantidad_vuelos"),
        )
        .orderBy(F.asc_nulls_last("hora"))
    )


def route_overruns(flights: DataFrame, top: int = 10) -> DataFrame:
    """Return the routes whose mean actual duration most exceeds their mean scheduled duration."""
    return (
        filter_with_durations(flights)
        .groupBy(F.col("Origin").alias("origen"), F.col("Dest").alias("destino"))
        .agg(
            round_half_up(F.avg("ActualElapsedTime")).alias("tiempo_real"),
            round_half_up(F.avg("CRSElapsedTime")).alias("tiempo_planificado"),
            mean_overrun(),
        )
        .orderBy(F.desc("diferencia"), "origen", "destino")
        .limit(top)
    )
