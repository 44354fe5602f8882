"""Load the star schema into a warehouse and build a delay cube from its tables."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.concurrency import run_concurrently
from flightmart.operators.joins import broadcast_if_small
from flightmart.sources.targets import DatabaseTable, ParquetTable, Target, WriteMode
from flightmart.warehouse.star import (
    STAR_TABLES,
    build_star_table,
    joinable_fact_flights,
    summarise_flights,
)

# Resolves a table name to its target: a directory, a catalog table or a database table.
Warehouse = Callable[[str], Target]

_CUBE_DIMENSIONS = ("airline", "origin_state", "season", "delay_category")

# Maps each small cube dimension to (table, primary key, foreign key in the fact, attribute).
_SMALL_DIMENSIONS = {
    "airline": ("dim_aerolinea", "ID_Aerolinea", "ID_Aerolinea", "Codigo_IATA"),
    "origin_state": (
        "dim_aeropuerto",
        "ID_Aeropuerto",
        "ID_Aeropuerto_Origen",
        "Estado",
    ),
    "season": ("dim_tiempo", "ID_Tiempo", "ID_Tiempo", "Estación"),
}


def load_warehouse(flights: DataFrame, warehouse: Warehouse) -> None:
    """Overwrite both facts and all six dimensions. The flight fact is written with foreign keys to the dimensions."""
    summary = summarise_flights(flights)
    builders = {name: partial(build_star_table, name=name) for name in STAR_TABLES}
    builders["fact_vuelos"] = joinable_fact_flights

    def load_table(name: str) -> None:
        warehouse(name).write(builders[name](flights, summary), WriteMode.REPLACE)

    run_concurrently(
        flights.sparkSession, *(partial(load_table, name) for name in builders)
    )


def build_delay_cube(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Build a cube of flight counts and delays by carrier, origin state, season and delay category.

    ``rolled_up`` is the grouping ID bitmask, with values 8, 4, 2 and 1 for those dimensions respectively. Flights are
    pre-aggregated by the dimensions and destination, so only the aggregates are expanded into the 16 grouping sets.
    """
    fact = warehouse("fact_vuelos").read(spark)
    for dimension, (table, key, fact_key, attribute) in _SMALL_DIMENSIONS.items():
        lookup = (
            warehouse(table)
            .read(spark)
            .select(F.col(key).alias(fact_key), F.col(attribute).alias(dimension))
        )
        fact = fact.join(broadcast_if_small(lookup), fact_key, "left")

    # Most flights have no delay row. Salt their null join keys with unique, non-matching values to avoid skew.
    salted = fact.withColumn("ID_Retraso", F.expr("coalesce(ID_Retraso, -ID_Vuelo)"))
    pre_aggregated = (
        salted.join(warehouse("dim_retraso").read(spark), "ID_Retraso", "left")
        .withColumnRenamed("Retraso_Categoria", "delay_category")
        .groupBy(*_CUBE_DIMENSIONS, "ID_Aeropuerto_Destino")
        .agg(
            F.count("*").alias("flights"),
            F.sum("RetrasoFlag").alias("major_delays"),
            F.sum("Retraso_TotalMinutos").alias("delay"),
            F.count("Retraso_TotalMinutos").alias("delay_rows"),
        )
    )
    cube = pre_aggregated.cube(*_CUBE_DIMENSIONS).agg(
        F.grouping_id().cast("int").alias("rolled_up"),
        F.sum("flights").alias("flights"),
        F.sum("major_delays").alias("major_delays"),
        F.count_distinct("ID_Aeropuerto_Destino").alias("destinations"),
        F.expr("try_divide(sum(delay), sum(delay_rows)) AS mean_total_delay"),
    )
    return cube.select(
        "rolled_up",
        *_CUBE_DIMENSIONS,
        "flights",
        "major_delays",
        "destinations",
        "mean_total_delay",
    )


def parquet_warehouse(path: str) -> Warehouse:
    """Return a warehouse of Parquet tables under ``path``."""
    return lambda name: ParquetTable(f"{path}/{name}")


def jdbc_warehouse(url: str, properties: Mapping[str, str]) -> Warehouse:
    """Return a JDBC-backed warehouse. Reads are range-partitioned on each table's surrogate key, if it has one."""
    return lambda name: DatabaseTable(
        url, name, properties, split_column=STAR_TABLES[name].number, split_bounds=None
    )
