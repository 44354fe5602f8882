"""Normalisation and imputation of raw records before cleaning, using values from the same or other records."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.calendar import parse_date
from flightmart.operators.joins import broadcast_if_small
from flightmart.warehouse.cleaning import DEFAULT_RULES
from flightmart.workspace import checkpoint

# Maps each code column to its corresponding ID column and entity type.
_CODE_COLUMNS = {
    "Reporting_Airline": ("DOT_ID_Reporting_Airline", "airline"),
    "Origin": ("OriginAirportID", "airport"),
    "Dest": ("DestAirportID", "airport"),
}
REPAIRED_COLUMNS = ("FlightDate", *_CODE_COLUMNS)


def repair_records(raw: DataFrame) -> DataFrame:
    """Repair codes and dates, returning all records with a ``repairs`` count and ``was_clean`` and ``is_clean`` flags.

    Codes are trimmed and uppercased. A missing code is imputed with the most frequent code for its ID, with ties
    broken by lowest code point. An unparseable date is rebuilt from the year, month and day columns. Values that
    cannot be repaired are left unchanged. The repair is idempotent.
    """
    is_clean = DEFAULT_RULES.is_clean(raw)
    records = raw.withColumns(
        {"original": F.struct(*REPAIRED_COLUMNS), "was_clean": is_clean}
    )
    records = records.withColumns(
        {code_column: _normalise_code(code_column) for code_column in _CODE_COLUMNS}
    )
    most_frequent_codes = checkpoint(_get_most_frequent_codes(records))
    for code_column, (id_column, entity_type) in _CODE_COLUMNS.items():
        lookup = broadcast_if_small(
            most_frequent_codes.filter(F.col("kind") == entity_type).selectExpr(
                f"id AS {id_column}", "usual"
            )
        )
        imputed_code = F.expr(
            f"coalesce(nullif({code_column}, ''), usual, {code_column})"
        )
        records = (
            records.join(lookup, id_column, "left")
            .withColumn(code_column, imputed_code)
            .drop("usual")
        )

    date_from_parts = parse_date(
        F.format_string("%04d-%02d-%02d", "Year", "Month", "DayofMonth")
    ).cast("string")
    repaired_date = F.when(
        parse_date("FlightDate").isNull(), F.coalesce(date_from_parts, "FlightDate")
    ).otherwise(F.col("FlightDate"))
    repair_count = F.expr(
        " + ".join(f"int(NOT {name} <=> original.{name})" for name in REPAIRED_COLUMNS)
    )
    return records.withColumn("FlightDate", repaired_date).select(
        *raw.columns,
        repair_count.alias("repairs"),
        "was_clean",
        is_clean.alias("is_clean"),
    )


def _normalise_code(code_column: str) -> Column:
    return F.translate(
        F.trim(code_column), string.ascii_lowercase, string.ascii_uppercase
    )


def _get_most_frequent_codes(records: DataFrame) -> DataFrame:
    stack_args = ", ".join(
        f"'{entity_type}', {id_column}, {code_column}"
        for code_column, (id_column, entity_type) in _CODE_COLUMNS.items()
    )
    return (
        records.selectExpr(
            f"stack({len(_CODE_COLUMNS)}, {stack_args}) AS (kind, id, code)"
        )
        .filter("code != ''")
        .groupBy("kind", "id", "code")
        .count()
        .groupBy("kind", "id")
        .agg(F.expr("min_by(code, struct(-count, code)) AS usual"))
    )
