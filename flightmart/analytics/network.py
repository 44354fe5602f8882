"""Route network graph analytics. Flights are reduced to route edges in one pass, before any iterative processing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.graphs import (
    connected_components,
    shortest_path_lengths,
    page_rank,
)
from flightmart.warehouse.cleaning import filter_valid_dates
from flightmart.workspace import checkpoint

_EDGE_EXPRS = ("OriginAirportID AS src", "DestAirportID AS dst")


def airport_network_rank(flights: DataFrame) -> DataFrame:
    """Compute each airport's traffic and PageRank, with routes weighted by flight count. Scores sum to 1."""
    routes = checkpoint(
        flights.selectExpr(*_EDGE_EXPRS)
        .filter("src != dst")
        .groupBy("src", "dst")
        .agg(F.count("*").alias("weight"))
    )
    traffic = (
        routes.selectExpr(
            "stack(2, src, weight, 0L, dst, 0L, weight) AS (node, departures, arrivals)"
        )
        .groupBy("node")
        .agg(
            F.sum("departures").alias("departures"), F.sum("arrivals").alias("arrivals")
        )
    )
    return traffic.join(page_rank(routes), "node").withColumnRenamed(
        "node", "airport_id"
    )


def fewest_legs_between_airports(flights: DataFrame) -> DataFrame:
    """Compute the shortest path length, in legs, between airports within each carrier's network."""
    routes = flights.selectExpr("Reporting_Airline AS airline", *_EDGE_EXPRS)
    return shortest_path_lengths(routes, ["airline"]).toDF(
        "airline", "from_airport_id", "to_airport_id", "legs"
    )


def airline_network_components(flights: DataFrame) -> DataFrame:
    """Find the connected components of each carrier's monthly network, each labelled by its smallest airport ID."""
    group_keys = ["airline", "month_start"]
    routes = filter_valid_dates(flights).selectExpr(
        "Reporting_Airline AS airline",
        "trunc(FlightDate, 'month') AS month_start",
        *_EDGE_EXPRS
    )
    return (
        connected_components(routes, group_keys)
        .withColumnsRenamed({"node": "airport_id", "component": "component_id"})
        .withColumn(
            "component_airports",
            F.count("*").over(Window.partitionBy(*group_keys, "component_id")),
        )
    )
