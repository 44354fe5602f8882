"""Record-level data quality checks for rejected, duplicate and inconsistent flights."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions import delays
from flightmart.functions.calendar import iso_weekday
from flightmart.functions.clocks import minute_of_day
from flightmart.functions.fingerprints import FINGERPRINT_COLUMNS, fingerprint
from flightmart.functions.numbers import percentage
from flightmart.functions.sql_text import string_array_literal
from flightmart.schema import CAUSE_COLUMNS, TIME_OF_DAY_COLUMNS, FLIGHT_KEY
from flightmart.warehouse.cleaning import DEFAULT_RULES, CleaningRules, nan_to_null

# Carriers must report causes for arrival delays of at least this many minutes, and may round each cause's minutes.
_CAUSE_REQUIRED_MIN_DELAY = 15
_CAUSE_SUM_TOLERANCE = 0.5


def cleaning_rejects(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the full records rejected by cleaning, each with its first failed rule and number of failed rules."""
    predicates = rules.tests(raw)
    is_negative = ", ".join(
        f"{name} < 0" if name in rules.non_negative else "false" for name in predicates
    )
    first_failure = F.array_position("passed", False).cast("int") - 1
    failure_details = {
        "failed_column": F.get(string_array_literal(predicates), first_failure),
        "reason": F.when(
            F.get(F.expr(f"array({is_negative})"), first_failure), "negative"
        ).otherwise("missing"),
        "failed_rules": F.size(F.array_remove("passed", True)),
    }
    rejects = raw.filter(~rules.is_clean(raw)).withColumn(
        "passed", F.expr(f"array({', '.join(predicates.values())})")
    )
    return rejects.withColumns(failure_details).drop("passed")


def cleaning_loss_by_airline(
    raw: DataFrame, rules: CleaningRules = DEFAULT_RULES
) -> DataFrame:
    """Count each carrier's flights, cancellations and diversions before and after cleaning."""
    stages = {"raw": F.lit(True), "clean": F.col("is_clean")}
    metrics = {
        "flights": F.lit(True),
        "cancelled": delays.is_cancelled(),
        "diverted": delays.is_diverted(),
    }
    counts = [
        F.count_if(stages[stage] & metrics[metric]).alias(f"{stage}_{metric}")
        for stage in stages
        for metric in metrics
    ]
    cancellation_rates = {
        f"{stage}_cancelled_pct": percentage(
            F.col(f"{stage}_cancelled"), F.col(f"{stage}_flights")
        )
        for stage in stages
    }
    return (
        raw.withColumn("is_clean", rules.is_clean(raw))
        .groupBy(F.col("Reporting_Airline").alias("airline"))
        .agg(*counts)
        .withColumns(cancellation_rates)
    )


def repeated_flights(raw: DataFrame) -> DataFrame:
    """Find duplicate flights. ``versions`` is 1 for exact duplicates and greater when records conflict.

    Records are shuffled as fingerprints. Grouping by fingerprint first collapses exact duplicates map-side and
    spreads the versions of a heavily duplicated flight across tasks to avoid skew.
    """
    versions = (
        nan_to_null(
            raw.filter("FlightDate IS NOT NULL AND Reporting_Airline IS NOT NULL")
        )
        .withColumns(fingerprint())
        .groupBy(*FLIGHT_KEY, *FINGERPRINT_COLUMNS)
        .agg(
            F.count("*").alias("copies"),
            F.min("src_order").alias("first"),
            F.max("src_order").alias("last"),
        )
    )
    return (
        versions.groupBy(*FLIGHT_KEY)
        .agg(
            F.sum("copies").alias("records"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_src_order"),
            F.max("last").alias("last_src_order"),
        )
        .filter("records > 1")
    )


def flight_consistency_checks(flights: DataFrame) -> DataFrame:
    """Return one row per cleaned flight and failed check. These flights still reach the star schema and reports."""
    reported_date_parts = F.array("Year", "Quarter", "Month", "DayofMonth", "DayOfWeek")
    expected_date_parts = F.array(
        *(
            part("FlightDate")
            for part in (F.year, F.quarter, F.month, F.dayofmonth, iso_weekday)
        )
    )
    cause_sum = " + ".join(CAUSE_COLUMNS)
    checks = {
        "bad_date": F.isnull("FlightDate"),
        "calendar_mismatch": F.isnotnull("FlightDate")
        & (reported_date_parts != expected_date_parts),
        "bad_clock": reduce(
            or_,
            (
                F.isnotnull(column) & F.isnull(minute_of_day(column))
                for column in TIME_OF_DAY_COLUMNS
            ),
        ),
        "partial_causes": ~delays.has_all_delay_causes()
        & F.isnotnull(F.coalesce(*CAUSE_COLUMNS)),
        "cause_sum": F.expr(
            f"ArrDelayMinutes >= {_CAUSE_REQUIRED_MIN_DELAY} AND abs({cause_sum} - ArrDelayMinutes) > {_CAUSE_SUM_TOLERANCE}"
        ),
        "cancelled_but_flown": delays.is_cancelled(),
        "diversion_unknown": delays.is_diverted() & F.isnull("Div1AirportID"),
        "same_airport": F.expr("OriginAirportID = DestAirportID"),
    }
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return flights.select(
        "src_order", F.explode(failed_checks).alias("check_name")
    ).filter("check_name IS NOT NULL")
