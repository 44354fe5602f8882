"""Loading typed records into the reporting table ``vuelos``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.delays import is_major_delay
from flightmart.schema import CLEANED_COLUMNS
from flightmart.sources.targets import Target, WriteMode
from flightmart.warehouse.cleaning import DEFAULT_RULES, CleaningRules, clean_flights


def load_flights(
    raw: DataFrame,
    table: Target,
    mode: WriteMode | str,
    rules: CleaningRules = DEFAULT_RULES,
) -> None:
    """Clean raw flights or feed messages and write them to ``table``. Append mode does not upsert or deduplicate."""
    table.write(clean_flights(raw, rules).selectExpr(*CLEANED_COLUMNS), mode)


def summarise_by_carrier(flights: DataFrame) -> DataFrame:
    """Return per-carrier summary statistics for validating a load."""
    return flights.groupBy("Reporting_Airline").agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(FlightDate IS NULL) AS undated_rows"),
        F.min("FlightDate").alias("first_day"),
        F.max("FlightDate").alias("last_day"),
        F.count_if(is_major_delay()).alias("major_delays"),
        F.sum("DuracionVuelo").alias("total_duration"),
    )


def summarise_date_formats(flights: DataFrame) -> DataFrame:
    """Count flights by delivery, date format and flight date, to validate a load that inferred date formats."""
    return flights.groupBy("file_id", "date_format", "FlightDate").agg(
        F.count("*").alias("flights")
    )
