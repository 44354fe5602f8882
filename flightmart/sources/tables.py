"""Read the four Parquet input tables from a data directory and write results to an output directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from flightmart.schema import FEED_SCHEMA
from flightmart.workspace import new_scratch_path

# A file stream silently skips files more than maxFileAge older than the newest file seen, and backfills keep their
# old modification times. The cost of never skipping a file is that Spark tracks the name of every file it has read.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}


def read_raw_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed, uncleaned flight records. ``src_order`` is each record's position in the source file."""
    return spark.read.parquet(f"{data_dir}/flights_raw.parquet")


def flight_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed of new flights and corrections, with one row per message delivery."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/flight_feed.parquet")


def read_flight_feed_stream(
    spark: SparkSession, data_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read the feed as a file stream, including files added later."""
    # A file stream requires a directory or a glob. A glob matches both a single file and a directory of files.
    pattern = f"{data_dir}/{{flight_feed.parquet}}"
    reader = spark.readStream.schema(FEED_SCHEMA).options(
        **UNLIMITED_FILE_AGE_OPTIONS, maxFilesPerTrigger=files_per_batch
    )
    return reader.parquet(pattern)


def flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the registry of delivered CSV files: ``file_id``, ``file_name`` and ``header_line``."""
    return spark.read.schema(
        "file_id bigint, file_name string, header_line string"
    ).parquet(f"{data_dir}/flight_files.parquet")


def flight_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived lines of the delivered files: ``line_id``, ``file_id`` and ``line_bytes``."""
    return spark.read.schema(
        "line_id bigint, file_id bigint, line_bytes binary"
    ).parquet(f"{data_dir}/flight_lines.parquet")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.read.schema(schema).parquet()


def store(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write ``df`` as the table ``name``, overwriting any existing data, and return the stored table.

    If ``output_dir`` is omitted, write to a new scratch directory on the cluster's shared storage.
    """
    spark = df.sparkSession
    path = f"{output_dir or new_scratch_path(spark)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def require_same_columns(df: DataFrame, schema: StructType, path: str) -> None:
    """Raise if column names or types differ from ``schema``. Spark does not enforce a schema on Parquet appends."""
    mismatched_columns = set(df.dtypes) ^ {
        (field.name, field.dataType.simpleString()) for field in schema
    }
    if mismatched_columns:
        raise ValueError(
            f"the new rows and the table at {path} differ in the columns {sorted(mismatched_columns)}"
        )
