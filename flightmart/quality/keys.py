"""Referential integrity and join cardinality checks between the flight fact table and its dimensions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.sql_text import string_array_literal

# Maps each foreign key of the flight fact table to the dimension table and column that a user would join it to.
STAR_FOREIGN_KEYS = {
    "ID_Tiempo": ("dim_tiempo", "ID_Tiempo"),
    "ID_Aerolinea": ("dim_aerolinea", "Codigo_IATA"),
    "ID_Aeropuerto_Origen": ("dim_aeropuerto", "Codigo_Aeropuerto"),
    "ID_Aeropuerto_Destino": ("dim_aeropuerto", "Codigo_Aeropuerto"),
    "ID_Retraso": ("dim_retraso", "ID_Retraso"),
    "ID_Cancelacion": ("dim_cancelacion", "ID_Cancelacion"),
    "ID_Desviacion": ("dim_desviaciones", "ID_Desviacion"),
}
AUDITED_TABLES = (
    "fact_vuelos",
    *dict.fromkeys(table for table, _ in STAR_FOREIGN_KEYS.values()),
)


def star_key_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per foreign key, count fact rows with a null key or with zero, one or many matches, and compute the join size.

    No join is executed. Fact and dimension rows for all foreign keys are counted per key value in one aggregation, so
    skewed keys and fan-out add no extra cost.
    """
    fact = tables["fact_vuelos"]
    fact_keys = ", ".join(
        ", ".join(_normalise_join_key(fk_index, fact, column))
        for fk_index, column in enumerate(STAR_FOREIGN_KEYS)
    )
    fk_indices = fact.sparkSession.range(0, len(STAR_FOREIGN_KEYS), numPartitions=1)
    key_dfs = [
        fact.selectExpr(f"stack({len(STAR_FOREIGN_KEYS)}, {fact_keys})", "1L", "0L"),
        *(
            tables[table].selectExpr(
                *_normalise_join_key(fk_index, tables[table], column), "0L", "1L"
            )
            for fk_index, (table, column) in enumerate(STAR_FOREIGN_KEYS.values())
        ),
        # A zero-count placeholder row keeps each foreign key in the result even when all tables are empty.
        fk_indices.selectExpr("int(id)", "bigint(NULL)", "string(NULL)", "0L", "0L"),
    ]
    return (
        reduce(DataFrame.union, key_dfs)
        .toDF("link", "number", "text", "facts", "members")
        .groupBy("link", "number", "text")
        .agg(
            F.sum("facts").alias("facts"),
            F.expr(
                "if(number IS NULL AND text IS NULL, NULL, sum(members)) AS matches"
            ),
        )
        .groupBy(
            F.get(string_array_literal(STAR_FOREIGN_KEYS), "link").alias("fact_column")
        )
        .agg(
            F.expr("sum(if(matches IS NULL, facts, 0)) AS null_keys"),
            F.expr("sum(if(matches = 0, facts, 0)) AS orphans"),
            F.expr("sum(if(matches = 1, facts, 0)) AS matched_once"),
            F.expr("sum(if(matches > 1, facts, 0)) AS matched_many"),
            F.expr("sum(facts * coalesce(matches, 0)) AS joined_rows"),
        )
    )


def _normalise_join_key(
    fk_index: int, df: DataFrame, column: str
) -> tuple[str, str, str]:
    """Return SQL expressions for (foreign key index, bigint value, string value), so all key types share one schema."""
    dtype = dict(df.dtypes)[column]
    if dtype == "string":
        return str(fk_index), "bigint(NULL)", column
    return (
        str(fk_index),
        f"bigint(unix_date({column}))" if dtype == "date" else f"bigint({column})",
        "string(NULL)",
    )
