"""Clean raw flight records into the ``vuelos`` table. No step shuffles, and filters are pushed down to the scan."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.functions.calendar import parse_date
from flightmart.functions.delays import MAJOR_DELAY_MINUTES
from flightmart.functions.sql_text import sql_name
from flightmart.sources.tables import read_raw_flights

# For records from CSV deliveries, this field lists the columns missing from the source file.
_MISSING_COLUMNS_FIELD = "missing_columns"
_FLOAT_TYPES = ("float", "double")


@dataclass(frozen=True)
class CleaningRules:
    """Validation rules: ``required`` columns must be non-null, and ``non_negative`` columns must be at least 0.

    Most cancelled and diverted flights have no actual times, so the default rules drop them. Pass shorter lists
    to keep them. ``day_format`` is a Spark datetime pattern, for sources whose dates are not yyyy-MM-dd.
    """

    required: Sequence[str] = (
        "FlightDate",
        "DepTime",
        "ArrTime",
        "Origin",
        "Dest",
        "Reporting_Airline",
    )
    non_negative: Sequence[str] = (
        "DepDelayMinutes",
        "ArrDelayMinutes",
        "TaxiOut",
        "TaxiIn",
        "CRSElapsedTime",
        "ActualElapsedTime",
    )
    day_format: str | None = None

    def tests(self, raw: DataFrame) -> dict[str, str]:
        """Return the SQL validation predicate for each column, in rule order. Predicates never evaluate to null.

        NaN counts as missing. A rule is skipped if its column is absent from the table or the record's source file.
        """
        dtypes = dict(raw.dtypes)
        predicates = {}
        for name in (*self.required, *self.non_negative):
            if name not in dtypes:
                continue
            predicate = f"{name} IS NOT NULL"
            if name in self.non_negative:
                predicate += f" AND {name} >= 0"
            if dtypes[name] in _FLOAT_TYPES:
                predicate += f" AND NOT isnan({name})"
            predicates[name] = f"({predicate} OR {_column_missing_expr(raw, name)})"
        return predicates

    def is_clean(self, raw: DataFrame) -> Column:
        """Return a boolean column that is true for records in ``raw`` that pass every rule."""
        return F.expr(" AND ".join(self.tests(raw).values()) or "true")


DEFAULT_RULES = CleaningRules()


def _column_missing_expr(raw: DataFrame, name: str) -> str:
    return (
        f"array_contains({_MISSING_COLUMNS_FIELD}, '{name}')"
        if _MISSING_COLUMNS_FIELD in raw.columns
        else "false"
    )


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every column. Spark sorts NaN above all numbers, and NaN propagates through sums."""
    columns = [(sql_name(name), dtype) for name, dtype in df.dtypes]
    return df.selectExpr(
        *(
            f"nanvl({name}, NULL) AS {name}" if dtype in _FLOAT_TYPES else name
            for name, dtype in columns
        )
    )


def clean_records(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Return the records that pass the rules, with NaN replaced by null and all other values unchanged."""
    return nan_to_null(raw.filter(rules.is_clean(raw)))


def clean_flights(raw: DataFrame, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Filter to valid records, parse the flight date and add two derived columns. Duplicates are retained.

    ``FlightDate`` is parsed after the rules are applied, so an unparseable date becomes null and its row is kept.
    ``DuracionVuelo`` subtracts the two HHMM times as plain numbers (09:30 to 11:00 gives 170); the duration in
    minutes is ``ActualElapsedTime``. ``RetrasoImportante`` is 1 for a departure over 15 minutes late.
    """
    input_columns = set(raw.columns)
    column_exprs = {}
    if ("FlightDate", "string") in raw.dtypes:
        column_exprs["FlightDate"] = parse_date("FlightDate", rules.day_format)
    if {"DepTime", "ArrTime"} <= input_columns:
        column_exprs["DuracionVuelo"] = F.expr("ArrTime - DepTime")
    if "DepDelayMinutes" in input_columns:
        flag = f"if(DepDelayMinutes > {MAJOR_DELAY_MINUTES}, 1, 0)"
        column_exprs["RetrasoImportante"] = F.expr(
            f"if({_column_missing_expr(raw, 'DepDelayMinutes')}, NULL, {flag})"
        )
    return (
        clean_records(raw, rules).withColumns(column_exprs).drop(_MISSING_COLUMNS_FIELD)
    )


def filter_valid_dates(flights: DataFrame) -> DataFrame:
    """Return the cleaned flights whose date was parsed successfully."""
    return flights.filter("FlightDate IS NOT NULL")


def load_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the raw flights in ``data_dir``."""
    return clean_flights(read_raw_flights(spark, data_dir))
