"""Helpers for quoting identifiers and literals in SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal with a single JVM call instead of several per element."""
    literals = (
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
    return F.expr(f"CAST(array({', '.join(literals)}) AS array<string>)")


def sql_name(column: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + column.replace("`", "``") + "`"
