"""Write targets for the reporting table: a Parquet directory, the Spark catalog or a JDBC database."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from enum import StrEnum
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from flightmart.sources import filesystem
from flightmart.sources.tables import require_same_columns


class WriteMode(StrEnum):
    """Whether a load appends to or replaces existing rows. Both modes create the table if it does not exist."""

    APPEND = "append"
    REPLACE = "replace"


def _save_mode(mode: WriteMode | str) -> str:
    return "append" if WriteMode(mode) is WriteMode.APPEND else "overwrite"


def _writer(
    df: DataFrame, mode: WriteMode | str, partition_by: Sequence[str]
) -> DataFrameWriter:
    if not partition_by:
        return df.write.mode(_save_mode(mode))
    # Rebalance to avoid every task writing a small file to every partition. This also splits skewed partitions.
    return (
        df.hint("rebalance", *partition_by)
        .write.partitionBy(*partition_by)
        .mode(_save_mode(mode))
    )


class Target(Protocol):
    """A table that can be written to and read back."""

    def write(self, df: DataFrame, mode: WriteMode | str) -> None:
        """Write ``df``, creating the table from its schema if the table does not exist."""

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows of the table."""


@dataclass(frozen=True)
class ParquetTable:
    """A directory of Parquet files, optionally partitioned by the ``partition_by`` columns."""

    path: str
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, mode: WriteMode | str) -> None:
        if mode == WriteMode.APPEND and filesystem.glob_exists(
            df.sparkSession, f"{self.path}/[^_.]*"
        ):
            self._require_same_layout(df)
        _writer(df, mode, self.partition_by).parquet(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.path)

    def _require_same_layout(self, df: DataFrame) -> None:
        spark = df.sparkSession
        partition_glob = "".join(f"/{column}=*" for column in self.partition_by)
        if not filesystem.glob_exists(spark, f"{self.path}{partition_glob}/*.parquet"):
            raise ValueError(
                f"the table at {self.path} is not partitioned by {list(self.partition_by)}"
            )
        # Partition column types are inferred from directory names, so they are not compared.
        new_df, stored_df = (
            frame.drop(*self.partition_by) for frame in (df, self.read(spark))
        )
        require_same_columns(new_df, stored_df.schema, self.path)


@dataclass(frozen=True)
class CatalogTable:
    """A managed table in the session catalog, stored in the catalog's default format."""

    name: str
    partition_by: Sequence[str] = ()

    def write(self, df: DataFrame, mode: WriteMode | str) -> None:
        _writer(df, mode, self.partition_by).saveAsTable(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table, written and read using up to ``connections`` parallel connections.

    ``properties`` holds the user, password and any other JDBC options. Reads are partitioned on ``split_column``, by
    default the scheduled departure, which every usable delivery has. The bounds only set the partition stride:
    out-of-range and null values are still read. If ``split_bounds`` is None, the bounds are queried from the database.
    """

    url: str = field(repr=False)
    table: str = "vuelos"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16
    batch_size: int = 100_000
    split_column: str | None = "CRSDepTime"
    split_bounds: tuple[int, int] | None = (500, 2300)

    def write(self, df: DataFrame, mode: WriteMode | str) -> None:
        writer = df.write.options(
            batchsize=self.batch_size, numPartitions=self.connections
        )
        writer.jdbc(self.url, self.table, _save_mode(mode), dict(self.properties))

    def read(self, spark: SparkSession) -> DataFrame:
        read_jdbc = partial(spark.read.jdbc, self.url, properties=dict(self.properties))
        if self.split_column is None:
            return read_jdbc(self.table)
        column = f'"{self.split_column}"'
        bounds_query = f"(SELECT min({column}) AS low, max({column}) AS high FROM {self.table}) extremes"
        low, high = self.split_bounds or read_jdbc(bounds_query).first()
        return read_jdbc(
            self.table,
            self.split_column,
            low or 0,
            high or 0,
            numPartitions=self.connections,
        )
