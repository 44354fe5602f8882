"""Route-level reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.quantiles import nearest_rank_percentiles
from flightmart.reports.standard import mean_overrun, filter_with_durations
from flightmart.warehouse.cleaning import filter_valid_dates
from flightmart.workspace import checkpoint

_ROUTE_KEY = ("OriginAirportID", "DestAirportID")


def worst_routes_per_airline(
    flights: DataFrame, top: int = 10, min_flights: int = 5
) -> DataFrame:
    """Return each carrier's top routes by mean schedule overrun, among those with at least ``min_flights`` flights."""
    rank_window = Window.partitionBy("aerolinea").orderBy(
        F.desc("diferencia"), "origen", "destino"
    )
    return (
        filter_with_durations(flights)
        .withColumnsRenamed(
            {"Reporting_Airline": "aerolinea", "Origin": "origen", "Dest": "destino"}
        )
        .groupBy("aerolinea", "origen", "destino")
        .agg(F.count("*").alias("total_vuelos"), mean_overrun())
        .filter(f"total_vuelos >= {min_flights}")
        .withColumn("position", F.row_number().over(rank_window))
        .filter(f"position <= {top}")
        .select(
            "aerolinea", "position", "origen", "destino", "total_vuelos", "diferencia"
        )
    )


def route_time_percentiles(flights: DataFrame) -> DataFrame:
    """Compute each route's exact duration percentiles, mean scheduled duration and share flown within schedule."""
    histogram = (
        filter_with_durations(flights)
        .groupBy("Origin", "Dest", "ActualElapsedTime")
        .agg(
            F.count("*").alias("flights"),
            F.sum("CRSElapsedTime").alias("planned"),
            F.expr("count_if(ActualElapsedTime <= CRSElapsedTime) AS within_plan"),
        )
    )
    return nearest_rank_percentiles(
        histogram,
        group=["Origin", "Dest"],
        value="ActualElapsedTime",
        count="flights",
        percents={"p50_minutes": 50, "p80_minutes": 80, "p95_minutes": 95},
        also=[
            F.expr("sum(planned) / sum(flights) AS mean_planned_minutes"),
            F.expr("sum(within_plan) / sum(flights) AS within_plan_share"),
        ],
    )


def _count_flights_by_route_quarter(flights: DataFrame) -> DataFrame:
    quarter = F.trunc("FlightDate", "quarter").alias("quarter_start")
    return (
        filter_valid_dates(flights)
        .groupBy(*_ROUTE_KEY, quarter, F.col("Reporting_Airline").alias("airline"))
        .agg(F.count("*").alias("flights"))
    )


def route_competition(flights: DataFrame) -> DataFrame:
    """Compute the leading carrier and market concentration per route and quarter.

    ``concentration`` is the Herfindahl index, the sum of the squared shares: 1 for a monopoly and 1/n for n equal
    carriers. Ties for the leading carrier are broken by ascending carrier code.
    """
    return (
        _count_flights_by_route_quarter(flights)
        .groupBy(*_ROUTE_KEY, "quarter_start")
        .agg(
            F.sum("flights").alias("flights"),
            F.count("*").alias("carriers"),
            F.min_by("airline", F.struct(-F.col("flights"), "airline")).alias(
                "leading_airline"
            ),
            (F.max("flights") / F.sum("flights")).alias("leading_share"),
            (F.sum(F.pow("flights", 2)) / F.pow(F.sum("flights"), 2)).alias(
                "concentration"
            ),
        )
    )


def route_turnover(flights: DataFrame) -> DataFrame:
    """Count the routes each carrier kept, opened and closed from one calendar quarter to the next.

    The first quarter in the data is excluded because it has no previous quarter to compare against.
    """
    quarterly_counts = checkpoint(_count_flights_by_route_quarter(flights))
    first_quarter, last_quarter = (
        quarterly_counts.agg(agg_fn("quarter_start")).scalar()
        for agg_fn in (F.min, F.max)
    )
    # Also emit each route in the following quarter, so that closed routes have a row to be counted.
    stack_expr = "stack(2, quarter_start, true, add_months(quarter_start, 3), false) AS (quarter_start, is_flown)"
    return (
        quarterly_counts.selectExpr("airline", *_ROUTE_KEY, stack_expr)
        .groupBy("airline", "quarter_start", *_ROUTE_KEY)
        .agg(
            F.bool_or("is_flown").alias("flown"),
            F.bool_or(~F.col("is_flown")).alias("flown_before"),
        )
        .groupBy("airline", "quarter_start")
        .agg(
            F.expr("count_if(flown AND flown_before)").alias("kept"),
            F.expr("count_if(NOT flown_before)").alias("opened"),
            F.expr("count_if(NOT flown)").alias("closed"),
        )
        .filter(
            (F.col("quarter_start") > first_quarter)
            & (F.col("quarter_start") <= last_quarter)
        )
    )
