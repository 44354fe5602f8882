"""Tests that results are recomputed identically when shuffle files are lost, as in an executor failure."""

import pytest

from flightmart.sources.deliveries import parse_deliveries, read_lines
from flightmart.warehouse.cleaning import load_cleaned
from flightmart.warehouse.dimensions import dim_airport
from flightmart.warehouse.facts import fact_flights
from flightmart.warehouse.star import conformed_fact_flights
from tests.builders import write_csv
from tests.faults import lose_shuffle_output


def assert_recovers_from_data_loss(df):
    original_rows = df.collect()
    lose_shuffle_output(df.sparkSession)
    assert original_rows
    assert sorted(df.collect(), key=repr) == sorted(original_rows, key=repr)


@pytest.mark.parametrize("build", [fact_flights, dim_airport, conformed_fact_flights])
def test_surrogate_keys_are_stable_after_shuffle_loss(spark, awkward_dir, build):
    assert_recovers_from_data_loss(
        build(load_cleaned(spark, awkward_dir).repartition(5))
    )


def test_line_numbers_are_stable_after_shuffle_loss(spark, settings, tmp_path):
    write_csv(tmp_path / "flights.csv", *map(str, range(2000)), header=["Year"])
    with settings({"spark.sql.files.maxPartitionBytes": 1500}):
        records = parse_deliveries(read_lines(spark, str(tmp_path))).records
    assert_recovers_from_data_loss(
        records.select("Year", "line_number", "src_order").repartition(3)
    )
