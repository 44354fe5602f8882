"""Column profiling with exact statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from flightmart.functions.sql_text import sql_name, string_array_literal


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's missing and distinct counts, plus its range if numeric or its maximum length otherwise.

    Numbers are compared as doubles, and NaN counts as missing.
    """
    numeric_columns = [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]
    non_numeric_columns = [name for name in df.columns if name not in numeric_columns]
    counts = [
        F.expr("sum(if(value IS NULL, rows, 0)) AS missing_values"),
        F.count("value").alias("distinct_values"),
    ]

    numeric_groups = _histogram(df, numeric_columns, "nanvl(double({}), NULL)").groupBy(
        "column_name"
    )
    string_groups = _histogram(df, non_numeric_columns, "string({})").groupBy(
        "column_name"
    )
    return numeric_groups.agg(
        *counts,
        F.expr("sum(if(value < 0, rows, 0)) AS negative_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ).unionByName(
        string_groups.agg(*counts, F.expr("max(length(value)) AS max_length")),
        allowMissingColumns=True,
    )


def _histogram(df: DataFrame, columns: Sequence[str], cast_template: str) -> DataFrame:
    """Return the number of ``rows`` for each ``value`` of each column.

    A single aggregation over (column, value) covers all columns and reduces to the distinct values map-side. Every
    column also gets a null entry with a zero count, so that it is profiled even when the table is empty.
    """
    value_exprs = ", ".join(cast_template.format(sql_name(name)) for name in columns)
    value_counts = (
        df.selectExpr(f"posexplode(array({value_exprs})) AS (place, value)")
        .groupBy("place", "value")
        .count()
    )
    column_indices = df.sparkSession.range(0, len(columns), numPartitions=1)
    return value_counts.union(
        column_indices.selectExpr("int(id)", cast_template.format("NULL"), "0L")
    ).select(
        F.get(string_array_literal(columns), "place").alias("column_name"),
        "value",
        F.col("count").alias("rows"),
    )
