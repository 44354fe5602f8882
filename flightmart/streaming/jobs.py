"""Streaming jobs that process all available feed files in a data directory and then stop.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from flightmart.sources.tables import read_flight_feed_stream
from flightmart.streaming.live_table import StreamingTable
from flightmart.streaming.messages import CleanMessages, FlightStatus
from flightmart.streaming.summaries import (
    AirlineReport,
    AirportDays,
    FeedHealth,
    SevereDelayBursts,
)
from flightmart.workspace import new_scratch_path


def _process_available_feed(
    kind: type[StreamingTable],
    name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
) -> DataFrame:
    return kind(spark, f"{output_dir or new_scratch_path(spark)}/{name}").catch_up(
        read_flight_feed_stream(spark, data_dir)
    )


def stream_clean_flights(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clean, deduplicate and store incoming messages."""
    return _process_available_feed(
        CleanMessages, "clean_messages", spark, data_dir, output_dir
    )


def stream_latest_flight_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the latest reported status of each flight."""
    return _process_available_feed(
        FlightStatus, "flight_status", spark, data_dir, output_dir
    )


def stream_airport_daily(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain daily airport metrics, with corrections superseding earlier records."""
    return _process_available_feed(
        AirportDays, "airport_days", spark, data_dir, output_dir
    )


def stream_airline_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each carrier's traffic share and cancellation percentage."""
    return _process_available_feed(
        AirlineReport, "airline_report", spark, data_dir, output_dir
    )


def stream_severe_delay_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Detect bursts of severe delay reports at each airport."""
    return _process_available_feed(
        SevereDelayBursts, "severe_delay_bursts", spark, data_dir, output_dir
    )


def stream_feed_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor redeliveries, invalid records and late reports per hour and carrier."""
    return _process_available_feed(
        FeedHealth, "feed_health", spark, data_dir, output_dir
    )
