"""Data quality jobs for the files and flights in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flightmart.quality import coverage, drift, files, keys, records, repairs
from flightmart.quality.profile import profile_columns
from flightmart.sources.tables import (
    flight_files,
    flight_lines,
    read_raw_flights,
    store,
)
from flightmart.warehouse.cleaning import load_cleaned
from flightmart.warehouse.star import build_star


def check_flight_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each delivered file's header and records before it is loaded."""
    return files.check_flight_files(
        flight_files(spark, data_dir), flight_lines(spark, data_dir)
    )


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine every malformed CSV record with its location, failure reason and original text."""
    bad_records = files.bad_records(
        flight_files(spark, data_dir), flight_lines(spark, data_dir)
    )
    return store(bad_records, "bad_records", output_dir)


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delivered file from all its values."""
    return files.infer_csv_column_types(
        flight_files(spark, data_dir), flight_lines(spark, data_dir)
    )


def resent_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that duplicate records from earlier files, which a load would double-count."""
    return files.resent_records(
        flight_files(spark, data_dir), flight_lines(spark, data_dir)
    )


def delivery_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each delivery's measure distributions and null rates against all earlier deliveries."""
    return drift.delivery_drift(
        files.good_records(flight_files(spark, data_dir), flight_lines(spark, data_dir))
    )


def repair_flight_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the raw flights with normalised codes and imputed codes and dates, and return a summary per record."""
    repaired = store(
        repairs.repair_records(read_raw_flights(spark, data_dir)),
        "repaired_flights",
        output_dir,
    )
    return repaired.select(
        "src_order", *repairs.REPAIRED_COLUMNS, "repairs", "was_clean", "is_clean"
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which an airport has no records although flights were expected."""
    return coverage.reporting_gaps(read_raw_flights(spark, data_dir))


def cleaning_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the full raw records rejected by cleaning, and return the first rule that each one fails."""
    rejects = store(
        records.cleaning_rejects(read_raw_flights(spark, data_dir)),
        "rejected_flights",
        output_dir,
    )
    return rejects.select("src_order", "failed_column", "reason", "failed_rules")


def cleaning_loss_by_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many cancellations and diversions cleaning excludes from the reports, per carrier."""
    return records.cleaning_loss_by_airline(read_raw_flights(spark, data_dir))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw flight column for missing values, distinct values and range."""
    return profile_columns(read_raw_flights(spark, data_dir).drop("src_order"))


def repeated_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate flights, distinguishing exact duplicates from conflicting versions."""
    return records.repeated_flights(read_raw_flights(spark, data_dir))


def flight_consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag inconsistencies in the flights that pass cleaning."""
    return records.flight_consistency_checks(load_cleaned(spark, data_dir))


def star_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure row loss and fan-out in joins from the flight fact table to each dimension."""
    return keys.star_key_audit(
        build_star(load_cleaned(spark, data_dir), keys.AUDITED_TABLES)
    )
