"""Completeness checks that detect missing deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions.calendar import parse_date
from flightmart.reports.airports import aggregate_airport_days


def reporting_gaps(raw: DataFrame, min_expected_flights: int = 5) -> DataFrame:
    """Find date ranges in which an airport has no records but at least ``min_expected_flights`` were expected.

    A missing delivery produces no bad rows, so it only shows up as a gap. Expected traffic is based on the airport's
    daily mean from its first record to its last. Raw records are used, so a day with only cancellations is not a gap.
    An ongoing gap is reported up to the latest date on which any airport has a record.
    """
    airport_days = aggregate_airport_days(
        raw.withColumn("FlightDate", parse_date("FlightDate"))
    )
    end_date_exclusive = airport_days.agg(F.date_add(F.max("flight_day"), 1)).scalar()
    day_window = Window.partitionBy("airport_id").orderBy("flight_day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    span_days = (
        F.datediff(
            F.max("flight_day").over(full_window), F.min("flight_day").over(full_window)
        )
        + 1
    )
    gap_days = (
        F.datediff(
            F.coalesce(F.lead("flight_day").over(day_window), end_date_exclusive),
            "flight_day",
        )
        - 1
    )
    return airport_days.select(
        "airport_id",
        F.date_add("flight_day", 1).alias("first_day"),
        F.date_add("flight_day", gap_days).alias("last_day"),
        gap_days.alias("silent_days"),
        (gap_days * F.sum("flights").over(full_window) / span_days).alias(
            "expected_flights"
        ),
    ).filter(f"silent_days > 0 AND expected_flights >= {min_expected_flights}")
