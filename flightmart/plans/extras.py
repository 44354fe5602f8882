"""Schema evolution for extra source columns beyond the 37 standard flight columns."""

import math
from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from flightmart.functions.csv_fields import NUMBER_PATTERN
from flightmart.functions.sql_text import sql_name, string_array_literal
from flightmart.schema import CLEANED_COLUMNS, FLIGHT_KEY
from flightmart.sources.csv_records import MAX_EXTRA_COLUMNS
from flightmart.sources.versioned import VersionedTable

_RESERVED_COLUMNS = ("file_id", *CLEANED_COLUMNS, "date_format", "write_id")


def resolve_column_names(
    header_names: Iterable[str], existing_columns: Collection[str] = ()
) -> dict[str, str]:
    """Map header names to unique column names, appending underscores on collision. Ignores case, as Spark does."""
    used_names = {name.lower() for name in (*_RESERVED_COLUMNS, *existing_columns)}
    column_names = {}
    for header_name in header_names:
        name = header_name
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        column_names[header_name] = name
    return column_names


class ExtraColumnRegistry:
    """Registry of a loaded table's extra columns, stored at ``path``. The columns hold the raw source strings."""

    def __init__(self, spark: SparkSession, path: str):
        self._register = VersionedTable(spark, path)

    def names(self) -> dict[str, str]:
        """Return the mapping from registered header names to table column names."""
        return (
            dict(sorted(self._register.read().collect()))
            if self._register.exists()
            else {}
        )

    def schema(self) -> StructType:
        """Return the schema of the registered columns."""
        return StructType(
            [StructField(name, StringType()) for name in self.names().values()]
        )

    def admit(self, extras: Mapping[str, str]) -> list[Column]:
        """Register any new ``extras`` from parsed deliveries and return expressions for all registered columns.

        Names are registered before any row uses them and never change, so a load can be interrupted at any point.
        """
        registered = self.names()
        if new_names := resolve_column_names(
            (name for name in extras.values() if name not in registered),
            registered.values(),
        ):
            if len(registered) + len(new_names) > MAX_EXTRA_COLUMNS:
                raise ValueError(
                    f"the table would have over {MAX_EXTRA_COLUMNS} extra columns with {list(new_names)[:5]}"
                )
            entries = F.arrays_zip(
                string_array_literal(new_names).alias("header_name"),
                string_array_literal(new_names.values()).alias("column_name"),
            )
            self._register.append(
                self._register.spark.range(1).select(F.inline(entries))
            )
        parsed_columns = {
            header_name: F.col(column) for column, header_name in extras.items()
        }
        null_string = F.lit(None).cast("string")
        return [
            parsed_columns.get(header_name, null_string).alias(name)
            for header_name, name in (registered | new_names).items()
        ]


def unpivot_extra_columns(
    flights: DataFrame, column_names: Mapping[str, str]
) -> DataFrame:
    """Unpivot loaded flights to one row per non-null extra value, parsed as a number where possible.

    A flight with no extra values yields one row with a null column name and null values.
    """
    value_map = F.map_from_arrays(
        string_array_literal(column_names),
        F.array(*map(sql_name, column_names.values())).cast("array<string>"),
    )
    non_null_entries = F.explode_outer(
        F.map_filter(value_map, lambda _, value: value.isNotNull())
    ).alias("column_name", "value")
    number = F.when(
        F.col("value").rlike(NUMBER_PATTERN), F.col("value").try_cast("double")
    )
    return (
        flights.select("file_id", *FLIGHT_KEY, non_null_entries)
        .withColumn("number_value", F.when(F.abs(number) < math.inf, number))
        .withColumn("text_value", F.when(F.isnull("number_value"), F.col("value")))
        .drop("value")
    )
