"""Parse flight dates by inferring the date formats used in each input file."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.calendar import parse_date
from flightmart.operators.joins import broadcast_if_small
from flightmart.workspace import checkpoint

# Pass this instead of a date format to infer the formats of each input file during a load.
INFER = "infer"

DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy/MM/dd",
    "yyyyMMdd",
    "MM/dd/yyyy",
    "dd/MM/yyyy",
    "dd.MM.yyyy",
)


def with_inferred_dates(flights: DataFrame, date_column: str) -> DataFrame:
    """Replace ``date_column`` with the parsed ``FlightDate`` and its ``date_format``, both null if parsing fails.

    When several ``DATE_FORMATS`` match, use the one that parses the most rows with the same ``file_id``, breaking ties
    by list order. For example, 03/04/2020 is in April if its file also contains 25/04/2020, and in March otherwise.
    """
    parsed_dates = [
        _parse_date_strict(date_column, date_format) for date_format in DATE_FORMATS
    ]
    # Date strings have low cardinality within a file, so aggregate before parsing.
    value_counts = flights.groupBy("file_id", date_column).count()
    match_counts = [
        F.sum(F.col("count") * parsed_date.isNotNull().cast("int"))
        for parsed_date in parsed_dates
    ]
    file_stats = checkpoint(
        value_counts.groupBy("file_id").agg(F.array(*match_counts).alias("readable"))
    )

    def build_candidate(index: int) -> Column:
        rank = F.struct(
            F.col("readable")[index].alias("dates"), F.lit(-index).alias("precedence")
        ).alias("rank")
        return F.struct(
            rank,
            F.lit(DATE_FORMATS[index]).alias("format"),
            parsed_dates[index].alias("day"),
        )

    candidates = F.array(*map(build_candidate, range(len(DATE_FORMATS))))
    return (
        flights.join(broadcast_if_small(file_stats), "file_id")
        .withColumn(
            "best",
            F.array_max(
                F.filter(candidates, lambda candidate: candidate["day"].isNotNull())
            ),
        )
        .withColumns(
            {"FlightDate": F.col("best.day"), "date_format": F.col("best.format")}
        )
        .drop(date_column, "readable", "best")
    )


def _parse_date_strict(column: str, date_format: str) -> Column:
    """Parse a date that fully matches ``date_format``, with one digit per pattern letter. Return null if invalid."""
    date_regex = re.sub(
        "yyyy|MM|dd",
        lambda token: rf"(?<{token[0]}>\d{{{len(token[0])}}})",
        re.escape(date_format),
    )
    pattern = rf"\A{date_regex}\z"
    return F.when(
        F.col(column).rlike(pattern),
        parse_date(F.regexp_replace(column, pattern, "${yyyy}-${MM}-${dd}")),
    )
