"""Reporting jobs for the flight data in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.plans.loading import load_flights
from flightmart.reports import airlines, airports, routes, standard
from flightmart.reports.runner import build_report_digest, run_reports
from flightmart.sources.tables import read_raw_flights
from flightmart.sources.targets import ParquetTable, Target, WriteMode
from flightmart.warehouse.cleaning import load_cleaned
from flightmart.workspace import new_scratch_path, scratch_folder


def run_all_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: Target | None = None,
) -> DataFrame:
    """Export the five standard reports on ``vuelos``, and return a digest of all their rows.

    ``table`` is an already loaded database or file-based table. If omitted, the raw flights are loaded first.
    """
    with scratch_folder(spark) as staging_dir:
        if table is None:
            table = ParquetTable(f"{staging_dir}/vuelos")
            load_flights(read_raw_flights(spark, data_dir), table, WriteMode.REPLACE)
        return build_report_digest(
            run_reports(
                spark, table, f"{output_dir or new_scratch_path(spark)}/reports"
            )
        )


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five carriers with the most flights."""
    return standard.top_airlines(load_cleaned(spark, data_dir))


def airport_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten origin airports with the highest mean arrival delay."""
    return standard.airport_delays(load_cleaned(spark, data_dir))


def airline_cancellations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five carriers with the highest cancellation rate."""
    return standard.airline_cancellations(load_cleaned(spark, data_dir))


def delays_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report departure delay per hour of the day."""
    return standard.delays_by_hour(load_cleaned(spark, data_dir))


def route_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the ten routes that exceed their scheduled duration the most."""
    return standard.route_overruns(load_cleaned(spark, data_dir))


def airline_calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each carrier's flights and delays by month, quarter and year."""
    return airlines.airline_calendar_rollup(load_cleaned(spark, data_dir))


def airline_monthly_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank carriers by on-time performance in each month."""
    return airlines.airline_monthly_scorecard(load_cleaned(spark, data_dir))


def delay_cause_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each carrier's delay minutes by the five delay causes."""
    return airlines.delay_cause_shares(load_cleaned(spark, data_dir))


def cancellation_reasons_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cancellation reasons by carrier and season."""
    return airlines.cancellation_reasons_by_season(read_raw_flights(spark, data_dir))


def adjusted_airline_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each carrier's delay with that of other carriers at the same airports on the same days."""
    return airlines.adjusted_airline_delays(load_cleaned(spark, data_dir))


def delay_category_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each airport's flights by weekday and delay category."""
    return airports.delay_category_mix(load_cleaned(spark, data_dir))


def airport_two_way_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily departures and arrivals per airport."""
    return airports.airport_two_way_traffic(load_cleaned(spark, data_dir))


def airport_rolling_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each airport's traffic and delay over the trailing 7 and 28 days."""
    return airports.airport_rolling_delays(load_cleaned(spark, data_dir))


def airport_disruption_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of heavily delayed days at each airport."""
    return airports.airport_disruption_spells(load_cleaned(spark, data_dir))


def unusual_airport_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days whose delay is an outlier for their airport."""
    return airports.unusual_airport_days(load_cleaned(spark, data_dir))


def diversion_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the diversion airports for each destination."""
    return airports.diversion_airports(read_raw_flights(spark, data_dir))


def worst_routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each carrier's top ten routes by mean schedule overrun."""
    return routes.worst_routes_per_airline(load_cleaned(spark, data_dir))


def route_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of flight duration per route."""
    return routes.route_time_percentiles(load_cleaned(spark, data_dir))


def route_competition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure carrier market concentration per route and quarter."""
    return routes.route_competition(load_cleaned(spark, data_dir))


def route_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the routes that each carrier kept, opened and closed in each quarter."""
    return routes.route_turnover(load_cleaned(spark, data_dir))
