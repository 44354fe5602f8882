"""Rounding, ratios and null handling for measures."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.functions.sql_text import sql_name

_PRE_ROUND_SCALE = 10


def round_half_up(value: Column, scale: int = 2) -> Column:
    """Round to ``scale`` decimal places with ties away from zero, so that a mean of 1.005 becomes 1.01.

    Pre-rounding removes floating-point error that could otherwise make an exact tie round the wrong way.
    """
    return F.round(F.round(value, _PRE_ROUND_SCALE), scale)


def percentage(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator`` as a percentage of ``denominator``, or null if the denominator is 0."""
    return F.try_divide(numerator * 100.0, denominator)


def sum_or_zero(column: str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.expr(f"coalesce(sum({sql_name(column)}), 0)")


def mean_of_two(first: Column, second: Column) -> Column:
    """Return the unweighted mean of two values, ignoring nulls."""
    return F.coalesce((first + second) / 2, first, second)
