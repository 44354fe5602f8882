"""Tests for each reporting table target. JDBC tests use Derby embedded in the Spark JVM, so no server is needed."""

import uuid

import pytest

from flightmart.definitions import load_sql_definition
from flightmart.plans.jobs import append_flights_table
from flightmart.plans.loading import load_flights, summarise_by_carrier
from flightmart.reports import runner
from flightmart.reports.jobs import run_all_reports
from flightmart.reports.runner import build_report_digest, run_reports
from flightmart.sources.tables import read_raw_flights, store
from flightmart.sources.targets import (
    CatalogTable,
    DatabaseTable,
    ParquetTable,
    WriteMode,
)
from flightmart.warehouse.cube import jdbc_warehouse
from flightmart.warehouse.jobs import warehouse_delay_cube
from tests.builders import make_flight, make_raw_df, values
from tests.compare import assert_same_rows, run_sql


@pytest.fixture
def database(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    # Disable predicate pushdown: Derby stores strings as CLOBs, which it cannot compare.
    return DatabaseTable(
        f"jdbc:derby:memory:{uuid.uuid4().hex};create=true",
        properties={"pushDownPredicate": "false"},
    )


@pytest.fixture
def parquet(tmp_path):
    return ParquetTable(f"{tmp_path}/vuelos")


@pytest.fixture
def partitioned(tmp_path):
    return ParquetTable(f"{tmp_path}/vuelos", partition_by=["Year", "Month"])


@pytest.fixture
def catalog():
    return CatalogTable(f"vuelos_{uuid.uuid4().hex}")


@pytest.mark.parametrize("home", ["parquet", "partitioned", "catalog", "database"])
def test_load_creates_appends_and_replaces(spark, request, home):
    table = request.getfixturevalue(home)
    raw_df = make_raw_df(
        spark,
        make_flight(),
        make_flight(FlightDate="soon", DayofMonth=99),
        make_flight(DepTime=None),
    )
    for mode, copies in (
        (WriteMode.APPEND, 1),
        (WriteMode.APPEND, 2),
        (WriteMode.REPLACE, 1),
    ):
        load_flights(raw_df, table, mode)
        assert values(
            summarise_by_carrier(table.read(spark)), "row_count", "undated_rows"
        ) == [(2 * copies, copies)]


def test_jdbc_reports_match_parquet_reports(spark, awkward_dir, database, parquet):
    for table in (database, parquet):
        load_flights(read_raw_flights(spark, awkward_dir), table, WriteMode.REPLACE)
    assert database.read(spark).rdd.getNumPartitions() == database.connections
    assert_same_rows(
        build_report_digest(run_reports(spark, database)),
        build_report_digest(run_reports(spark, parquet)),
    )


def test_reports_use_single_parallel_jdbc_scan_without_calendar_columns(
    spark, database, monkeypatch
):
    records = [
        make_flight(DayofMonth=None, CRSDepTime=hour * 100) for hour in range(6, 22)
    ]
    load_flights(make_raw_df(spark, *records), database, WriteMode.REPLACE)
    assert (
        database.read(spark).selectExpr("spark_partition_id()").distinct().count() > 8
    )

    def store_and_clear_source(df, *args):
        stored_df = store(df, *args)
        load_flights(make_raw_df(spark), database, WriteMode.REPLACE)
        return stored_df

    monkeypatch.setattr(runner, "store", store_and_clear_source)
    digest_df = build_report_digest(run_reports(spark, database))
    assert sorted(values(digest_df, "flights"), key=str) == [16, 16, 16, None, None]


def test_jdbc_cube_matches_sql_definition(spark, awkward_dir, database):
    cube_df = warehouse_delay_cube(
        spark, awkward_dir, warehouse=jdbc_warehouse(database.url, database.properties)
    )
    assert_same_rows(
        cube_df, run_sql(load_sql_definition("warehouse_delay_cube"), awkward_dir)
    )


def test_load_and_report_jobs_use_supplied_table(spark, awkward_dir, database):
    summary_df = append_flights_table(spark, awkward_dir, table=database)
    assert_same_rows(
        summary_df, run_sql(load_sql_definition("append_flights_table"), awkward_dir)
    )
    top_airline_df = run_all_reports(spark, "unused", table=database).filter(
        "report = 'top_airlines' AND position = 1"
    )
    assert values(top_airline_df, "flights") == [max(values(summary_df, "row_count"))]


def test_parquet_append_rejects_schema_mismatch(spark, parquet):
    parquet.write(spark.range(1), "append")
    with pytest.raises(ValueError, match="differ"):
        parquet.write(spark.range(1).selectExpr("string(id) AS id"), "append")


def test_partitioned_append_rejects_unpartitioned_table(spark, parquet, partitioned):
    df = make_raw_df(spark, make_flight())
    parquet.write(df, "append")
    with pytest.raises(ValueError, match="not partitioned"):
        partitioned.write(df, "append")


def test_write_rejects_unknown_mode(spark, parquet):
    with pytest.raises(ValueError):
        parquet.write(spark.range(1), "merge")


def test_repr_omits_credentials():
    # The password is a dummy value.
    assert "made-up" not in repr(
        DatabaseTable("jdbc:x:y;password=made-up", properties={"password": "made-up"})
    )
