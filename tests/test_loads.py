"""Tests for the end-to-end ETL and resumable loads, including failure recovery. Malformed records are synthetic."""

import pytest
from pyspark.errors import StreamingQueryException

from flightmart.plans import etl, resumable
from flightmart.plans.etl import run_etl
from flightmart.plans.exports import export_star
from flightmart.plans.extras import unpivot_extra_columns
from flightmart.plans.growing_star import IncrementalStarSchema
from flightmart.plans.resumable import ResumableLoad
from flightmart.schema import FLIGHT_COLUMNS
from flightmart.sources.csv_export import read_export
from flightmart.sources.deliveries import ParsedDeliveries, stream_lines
from flightmart.sources.targets import ParquetTable
from flightmart.streaming.landing import LandedFlights
from flightmart.warehouse.day_formats import with_inferred_dates
from flightmart.warehouse.star import build_star
from tests.builders import NO_CAUSES, make_cleaned_df, make_flight, values, write_csv
from tests.compare import assert_same_rows, with_read_counter
from tests.faults import Stop, inject_failure


@pytest.fixture
def landing(tmp_path):
    landing_dir = tmp_path / "landing zone"
    delayed = make_flight(
        DepDelayMinutes=20, ArrDelayMinutes=10, AirTime=75, **NO_CAUSES
    )
    write_csv(
        landing_dir / "file_id=2" / "z.csv",
        make_flight(),
        "cut,off",
        make_flight(TaxiIn=-1),
    )
    write_csv(
        landing_dir / "file_id=10" / "a.csv",
        delayed,
        delayed,
        header=("", *FLIGHT_COLUMNS, "AirTime"),
    )
    write_csv(landing_dir / "file_id=11" / "no records.csv")
    return landing_dir


def test_etl_writes_all_tables_and_is_idempotent(spark, landing, tmp_path):
    table = ParquetTable(f"{tmp_path}/vuelos")
    for _ in range(2):
        totals = run_etl(spark, str(landing), f"{tmp_path}/out", table, "replace")
        assert values(totals, "table_name", "row_count", "control_total") == [
            ("vuelos", 3, 510),
            ("fact_vuelos", 3, 5),
            ("fact_operaciones_aeropuertos", 1, 10),
            ("dim_aerolinea", 1, 10),
            ("dim_aeropuerto", 1, 3),
            ("dim_tiempo", 1, 1),
            ("dim_cancelacion", 0, 0),
            ("dim_desviaciones", 0, 0),
            ("dim_retraso", 2, 60),
        ]
    assert values(spark.read.parquet(f"{tmp_path}/out/quarantine"), "record_text") == [
        "cut,off"
    ]
    assert read_export(spark, f"{tmp_path}/out/airline_cleaned.csv.gz").count() == 3


def test_etl_scans_flights_once_plus_once_per_large_table(
    spark, landing, tmp_path, monkeypatch
):
    write_csv(landing / "diverted.csv", make_flight(Diverted=1, Div1AirportID=7))
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        etl,
        "export_star",
        lambda flights, output_dir: export_star(
            with_read_counter(flights, rows_read), output_dir
        ),
    )
    table = ParquetTable(f"{tmp_path}/vuelos")
    run_etl(spark, str(landing), f"{tmp_path}/out", table, "replace")
    assert rows_read.value == 5 * table.read(spark).count() == 20


def test_failed_stage_aborts_etl_before_table_write(spark, landing, tmp_path):
    table = ParquetTable(f"{tmp_path}/vuelos")
    with inject_failure(etl, "export_cleaned"), pytest.raises(Stop):
        run_etl(spark, str(landing), f"{tmp_path}/out", table, "append")
    assert not (tmp_path / "vuelos").exists()

    run_etl(
        spark, str(landing), f"{tmp_path}/out", table, "append", load_extra_columns=True
    )
    assert values(table.read(spark).orderBy("AirTime"), "AirTime") == [None, 75, 75]


@pytest.mark.parametrize(
    "place",
    [(resumable, "_replace_partitions", 3), (ResumableLoad, "mark_finished", 2)],
    ids=["writing", "recording"],
)
def test_failed_load_resumes_without_data_loss_or_duplicates(
    spark, landing, tmp_path, place
):
    load = ResumableLoad(spark, str(landing), f"{tmp_path}/out")
    with inject_failure(*place), pytest.raises(Stop):
        load.run(files_per_step=1)
    assert load.pending(10) == [10, 11]

    load.run()

    manifest = spark.sql(
        "SELECT explode(array(2L, 10L, 11L, 12L)) AS file_id, 'name' AS file_name"
    )
    reconciled_df = load.reconcile(manifest).orderBy("file_id")
    counts = values(
        reconciled_df, "records", "bad_records", "dropped_rows", "loaded_rows"
    )
    assert counts == [(3, 1, 1, 1), (2, 0, 0, 2), (0, 0, 0, 0), (0, 0, 0, 0)]
    assert spark.read.parquet(load.quarantine_path).count() == 1


def test_processed_files_are_not_reread(spark, landing, tmp_path):
    load = ResumableLoad(spark, str(landing), f"{tmp_path}/out")
    load.run()
    # Reading this file would fail.
    (landing / "file_id=2" / "damaged.csv.gz").write_bytes(b"not gzip")
    write_csv(landing / "a loose [file], 100% é {*}.csv", make_flight())

    load.run()

    assert load.table().count() == 4
    assert load.pending(10) == []


def test_landing_directory_is_listed_once_per_run(spark, landing, tmp_path):
    load = ResumableLoad(spark, str(landing), f"{tmp_path}/out")
    with inject_failure(resumable, "list_files", 2):
        load.run(files_per_step=2)
    assert load.ledger().count() == 3


@pytest.mark.parametrize("streamed", [False, True], ids=["restartable", "streamed"])
def test_schema_evolution_adds_columns_after_failed_load(spark, tmp_path, streamed):
    def run_load():
        if streamed:
            streaming_load = LandedFlights(spark, f"{tmp_path}/out", keep_extras=True)
            return (
                streaming_load.catch_up(stream_lines(spark, f"{tmp_path}/in", 10)),
                streaming_load.extra_columns,
            )
        batch_load = ResumableLoad(
            spark, f"{tmp_path}/in", f"{tmp_path}/out", keep_extras=True
        )
        batch_load.run()
        return batch_load.table(), batch_load.extra_columns

    write_csv(
        tmp_path / "in" / "file_id=1" / "a.csv",
        "AAA,075",
        "AAA,NA",
        header=("Origin", "AirTime"),
    )
    run_load()
    write_csv(
        tmp_path / "in" / "file_id=2" / "b.csv",
        "AAA, 7,1e999",
        header=("Origin", "airtime", "a.b `c`"),
    )
    with inject_failure(ParsedDeliveries, "bad_records"), pytest.raises(
        (Stop, StreamingQueryException)
    ):
        run_load()
    table, extra_columns = run_load()

    assert table.drop("file_id").columns[-3:] == ["AirTime", "a.b `c`", "airtime_"]
    unpivoted_rows = values(
        unpivot_extra_columns(table, extra_columns.names()),
        "file_id",
        "column_name",
        "number_value",
        "text_value",
    )
    assert sorted(unpivoted_rows, key=str) == [
        (1, "AirTime", 75, None),
        (1, None, None, None),
        (2, "a.b `c`", None, "1e999"),
        (2, "airtime", None, " 7"),
    ]


def test_ambiguous_date_format_is_inferred_per_file(spark):
    expected = [
        (1, "03/04/2020", "MM/dd/yyyy", "2020-03-04"),
        (1, "20200229", "yyyyMMdd", "2020-02-29"),
        (1, "06.01.2020", "dd.MM.yyyy", "2020-01-06"),
        (1, "1582/10/10", "yyyy/MM/dd", "1582-10-10"),
        (2, "03/04/2020", "dd/MM/yyyy", "2020-04-03"),
        *[(2, "25/04/2020", "dd/MM/yyyy", "2020-04-25")] * 2,
        (2, "04/25/2020", "MM/dd/yyyy", "2020-04-25"),
        *(
            (3, text, None, None)
            for text in (
                None,
                "20210229",
                "06x01x2020",
                "0000-01-01",
                "2020-01-06\n",
                "3/4/2020",
            )
        ),
    ]
    raw_df = spark.createDataFrame(
        [row[:2] for row in expected], "file_id long, sent string"
    )
    raw_df = raw_df.coalesce(1).selectExpr("*", "sent AS day")
    parsed_df = with_inferred_dates(raw_df, "day").selectExpr(
        "file_id", "sent", "date_format", "string(FlightDate)"
    )
    assert sorted(map(tuple, parsed_df.collect()), key=str) == sorted(expected, key=str)


def test_incremental_star_refresh_matches_full_build_after_failure(spark, tmp_path):
    delayed = make_flight(
        OriginAirportID=5,
        DepDelayMinutes=20,
        CancellationCode="B",
        Diverted=1,
        Div1AirportID=3,
        **NO_CAUSES,
    )
    first_batch = [delayed, make_flight(FlightDate="soon")]
    second_batch = [
        make_flight(CancellationCode="A"),
        delayed,
        make_flight(FlightDate="never"),
    ]
    star = IncrementalStarSchema(spark, f"{tmp_path}/star")
    write_csv(tmp_path / "in" / "file_id=1" / "a.csv", *first_batch)
    star.refresh(f"{tmp_path}/in")
    # Reading this file would fail.
    (tmp_path / "in" / "file_id=1" / "damaged.csv.gz").write_bytes(b"not gzip")
    write_csv(tmp_path / "in" / "file_id=2" / "b.csv", *second_batch, "cut,off")

    with inject_failure(IncrementalStarSchema, "_update_members"), pytest.raises(Stop):
        star.refresh(f"{tmp_path}/in")
    star.refresh(f"{tmp_path}/in")
    with inject_failure(IncrementalStarSchema, "_apply"):
        star.refresh(f"{tmp_path}/in")

    for name, expected_df in build_star(
        make_cleaned_df(spark, *first_batch, *second_batch)
    ).items():
        assert_same_rows(
            star.tables[name].read().drop("ID_Operacion"),
            expected_df.drop("ID_Operacion"),
        )
    airport_days = star.tables["fact_operaciones_aeropuertos"].read()
    assert sorted(values(airport_days, "ID_Operacion", "ID_Aeropuerto")) == [
        (1, 5),
        (2, 1),
    ]
    assert star.quarantine.read().count() == 1
