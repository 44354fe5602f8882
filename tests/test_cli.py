import pytest

from flightmart.catalog import JOBS
from flightmart.cli import main
from flightmart.schema import FLIGHT_COLUMNS
from flightmart.streaming.landing import LandedFlights
from tests.builders import make_flight, write_csv

pytestmark = pytest.mark.usefixtures("spark")


def test_csv_to_reports_end_to_end(tmp_path, capsys):
    write_csv(tmp_path / "flights.csv", make_flight(), make_flight(ArrDelayMinutes=25))
    table_args = ["--table-path", f"{tmp_path}/vuelos"]

    main(
        [
            "etl",
            "--input",
            f"{tmp_path}/flights.csv",
            "--output",
            f"{tmp_path}/out",
            "--mode",
            "replace",
            *table_args,
        ]
    )
    assert "fact_vuelos" in capsys.readouterr().out

    main(["reports", *table_args])
    stdout = capsys.readouterr().out
    assert stdout.index("Retraso promedio por aeropuerto") < stdout.index("12.5")

    main(["sql", *table_args, "SELECT sum(Distance) FROM vuelos"])
    assert "1000.0" in capsys.readouterr().out


def test_load_and_watch_commands_ingest_landing_directory(spark, tmp_path):
    write_csv(tmp_path / "in" / "flights.csv", make_flight())
    main(["load", "--input", f"{tmp_path}/in", "--output", f"{tmp_path}/loaded"])
    main(["watch", "--input", f"{tmp_path}/in", "--output", f"{tmp_path}/watched"])
    assert spark.read.parquet(f"{tmp_path}/loaded/vuelos_by_file").count() == 1
    assert LandedFlights(spark, f"{tmp_path}/watched").read().count() == 1


@pytest.mark.parametrize("day_format", ["dd.MM.yyyy", "infer"])
@pytest.mark.parametrize("command", ["etl", "load", "watch"])
def test_ingest_commands_support_extra_columns_and_custom_date_formats(
    spark, tmp_path, command, day_format
):
    record = make_flight(FlightDate="06.01.2020", AirTime=75)
    write_csv(
        tmp_path / "in" / "flights.csv", record, header=(*FLIGHT_COLUMNS, "AirTime")
    )
    options = [
        "--input",
        f"{tmp_path}/in",
        "--output",
        str(tmp_path),
        "--load-extra-columns",
    ]
    if command == "etl":
        options += ["--mode", "replace", "--table-path", f"{tmp_path}/vuelos_by_file"]

    main([command, *options, "--day-format", day_format])

    landed_flights = LandedFlights(spark, str(tmp_path))
    flights_df = (
        landed_flights.read()
        if command == "watch"
        else spark.read.parquet(f"{tmp_path}/vuelos_by_file")
    )
    assert flights_df.selectExpr("string(FlightDate)", "double(AirTime)").collect() == [
        ("2020-01-06", 75)
    ]


@pytest.mark.parametrize(
    ("job", "table"), [("top_airlines", "top_airlines"), ("dim_date", "dim_tiempo")]
)
def test_run_command_writes_to_output_directory(
    spark, awkward_dir, tmp_path, job, table
):
    main(["run", job, "--data", awkward_dir, "--output", str(tmp_path)])
    assert not spark.read.parquet(f"{tmp_path}/{table}").isEmpty()


def test_etl_command_requires_write_mode():
    with pytest.raises(SystemExit):
        main(["etl", "--input", "in", "--output", "out", "--table-path", "vuelos"])


def test_jobs_command_lists_one_job_per_line(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )
