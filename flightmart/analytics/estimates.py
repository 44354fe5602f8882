"""Single-pass estimates for exploring very large tables. Only small partial aggregates are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.sampling import sample_per_group
from flightmart.warehouse.cleaning import filter_valid_dates

# Keys that identify a distinct flight, route or aircraft, hashed to a type that HLL sketches accept.
_DISTINCT_KEY_EXPRS = {
    "distinct_flights": "xxhash64(FlightDate, Flight_Number_Reporting_Airline, OriginAirportID)",
    "distinct_routes": "xxhash64(OriginAirportID, DestAirportID)",
    "distinct_aircraft": "if(Tail_Number IS NULL, NULL, xxhash64(Tail_Number))",
}


def approx_delay_percentiles(
    flights: DataFrame, rank_error: float = 0.0002
) -> DataFrame:
    """Estimate p50, p90 and p99 departure delay per airport, with a relative rank error of at most ``rank_error``."""
    percentiles = F.approx_percentile(
        "DepDelayMinutes", [0.5, 0.9, 0.99], round(1 / rank_error)
    )
    return (
        flights.groupBy(F.col("OriginAirportID").alias("airport_id"))
        .agg(F.count("*").alias("flights"), percentiles.alias("delays"))
        .selectExpr(
            "* EXCEPT (delays)",
            "delays[0] AS p50_delay",
            "delays[1] AS p90_delay",
            "delays[2] AS p99_delay",
        )
    )


def approx_distinct_traffic(flights: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimate each carrier's distinct flights, routes and aircraft, per month and overall (period ``all``).

    Overall counts merge the monthly HyperLogLog sketches to avoid a second scan. The default sketch
    size has a standard error under 1%.
    """
    monthly_sketches = (
        filter_valid_dates(flights)
        .groupBy(
            F.col("Reporting_Airline").alias("airline"),
            F.trunc("FlightDate", "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("records"),
            *(
                F.expr(f"hll_sketch_agg({key}, {lg_config_k}) AS {name}")
                for name, key in _DISTINCT_KEY_EXPRS.items()
            ),
        )
    )
    return (
        monthly_sketches.selectExpr(
            "*", "explode(array(left(string(month_start), 7), 'all')) AS period"
        )
        .groupBy("airline", "period")
        .agg(
            F.sum("records").alias("records"),
            *(
                F.expr(f"hll_sketch_estimate(hll_union_agg({name})) AS {name}")
                for name in _DISTINCT_KEY_EXPRS
            ),
        )
    )


def busiest_routes(flights: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the routes that account for more than ``min_share`` of all flights.

    Route cardinality is low enough that map-side counts are as small as a frequent-items sketch, so the
    counts are computed exactly.
    """
    route_counts = flights.groupBy("Origin", "Dest").agg(
        F.count("*").alias("estimated_flights")
    )
    total = route_counts.agg(F.sum("estimated_flights")).scalar()
    return route_counts.withColumn("total_flights", total).filter(
        f"estimated_flights > total_flights * {min_share}"
    )


def sample_flights_by_airline(
    flights: DataFrame, size: int = 1000, seed: int = 42
) -> DataFrame:
    """Draw a reproducible random sample per carrier. ``weight`` is the number of flights each row represents."""
    projected = flights.selectExpr(
        "src_order", "Reporting_Airline AS airline", "Origin", "Dest", "DepDelayMinutes"
    )
    return sample_per_group(projected, "airline", "src_order", size, seed)
