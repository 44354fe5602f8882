"""Analytics jobs that run on the flights in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.analytics import estimates, network, rotations, timetable
from flightmart.sources.tables import read_raw_flights
from flightmart.warehouse.cleaning import clean_records, load_cleaned


def flight_local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each flight's HHMM times to local timestamps."""
    return timetable.flight_local_times(load_cleaned(spark, data_dir))


def route_zone_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each route's time zone shift and count the flights whose times are inconsistent with it."""
    return timetable.route_zone_shifts(load_cleaned(spark, data_dir))


def airport_peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 60-minute window with the most scheduled departures per airport and month."""
    return timetable.airport_peak_hours(load_cleaned(spark, data_dir))


def taxi_out_by_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean taxi-out time and departure delay by level of schedule congestion."""
    return timetable.taxi_out_by_congestion(load_cleaned(spark, data_dir))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count scheduled connections and those missed because of delays."""
    return timetable.missed_connections(load_cleaned(spark, data_dir))


def aircraft_turnarounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each flight with its aircraft's previous leg."""
    return rotations.aircraft_turnarounds(
        clean_records(read_raw_flights(spark, data_dir))
    )


def knock_on_delay_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace late-aircraft delays back to the originating flight."""
    return rotations.knock_on_delay_chains(
        clean_records(read_raw_flights(spark, data_dir))
    )


def aircraft_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each aircraft's legs, block hours and idle days per month."""
    return rotations.aircraft_utilisation(
        clean_records(read_raw_flights(spark, data_dir))
    )


def airport_network_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank airports by PageRank in the route network."""
    return network.airport_network_rank(load_cleaned(spark, data_dir))


def fewest_legs_between_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum number of legs between any two airports on a single carrier."""
    return network.fewest_legs_between_airports(load_cleaned(spark, data_dir))


def airline_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of each carrier's monthly route network."""
    return network.airline_network_components(load_cleaned(spark, data_dir))


def approx_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 departure delay per airport."""
    return estimates.approx_delay_percentiles(load_cleaned(spark, data_dir))


def approx_distinct_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct flight, route and aircraft counts per carrier."""
    return estimates.approx_distinct_traffic(load_cleaned(spark, data_dir))


def approx_busiest_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the routes that exceed a minimum share of all flights."""
    return estimates.busiest_routes(load_cleaned(spark, data_dir))


def sample_flights_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible sample of 1,000 flights per carrier."""
    return estimates.sample_flights_by_airline(load_cleaned(spark, data_dir))
