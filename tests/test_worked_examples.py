"""Test each job's boundaries, ties and nulls against hand-computed results. The malformed lines are synthetic."""

import math
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import date

import pytest

from flightmart.catalog import JOBS
from flightmart.schema import FLIGHT_COLUMNS
from tests.builders import (
    FEED_START,
    NO_CAUSES,
    to_csv_line,
    make_flight,
    make_message,
    write_table,
)

MONDAY = date(2020, 1, 6)


@dataclass(frozen=True)
class Example:
    """A job's input and its expected rows after the ``where`` filter. Each file is a header followed by data lines."""

    expected: list[tuple]
    raw: list[dict] = field(default_factory=list)
    feed: list[dict] = field(default_factory=list)
    files: list[list[str]] = field(default_factory=list)
    where: str = "true"
    columns: str = "*"


def make_flight_on(day, **overrides):
    return make_flight(FlightDate=day, **overrides)


def scored(total):
    return make_flight(**NO_CAUSES | {"NASDelay": total})


REQUIRED_COLUMNS = [name for name in FLIGHT_COLUMNS if name != "Year"]

EXAMPLES = {
    "airline_calendar_rollup": Example(
        raw=[
            *[make_flight_on("2020-03-31", DepDelayMinutes=15)] * 3,
            make_flight_on("2020-04-01", DepDelayMinutes=61),
            make_flight_on("soon"),
        ],
        expected=[
            ("month", "QA", 2020, 1, 3, 3, 0, 0, 1, 15, 0),
            ("month", "QA", 2020, 2, 4, 1, 1, 1, 1, 61, 0),
            ("quarter", "QA", 2020, 1, None, 3, 0, 0, 1, 15, 0),
            ("quarter", "QA", 2020, 2, None, 1, 1, 1, 1, 61, 0),
            ("year", "QA", 2020, None, None, 4, 1, 1, 1, 26.5, 0),
            ("airline", "QA", None, None, None, 4, 1, 1, 1, 26.5, 0),
            ("total", None, None, None, None, 4, 1, 1, 1, 26.5, 0),
        ],
    ),
    "airline_monthly_scorecard": Example(
        raw=[
            make_flight_on("2019-01-31", DepDelayMinutes=16),
            make_flight_on("2019-11-30"),
            *[make_flight(DepDelayMinutes=15)] * 2,
            make_flight(Reporting_Airline="QB"),
            make_flight(Reporting_Airline="QC", DepDelayMinutes=16),
        ],
        where="month_start = '2020-01-01'",
        expected=[
            ("QA", date(2020, 1, 1), 2, 50, 100, 1, None, 0),
            ("QB", date(2020, 1, 1), 1, 25, 100, 1, None, None),
            ("QC", date(2020, 1, 1), 1, 25, 0, 3, None, None),
        ],
    ),
    "delay_cause_shares": Example(
        raw=[
            make_flight(**NO_CAUSES | {"CarrierDelay": 30, "NASDelay": 10}),
            scored(-5),
            make_flight(CarrierDelay=99),
            make_flight(Reporting_Airline="QB", **NO_CAUSES),
        ],
        where="cause IN ('CarrierDelay', 'NASDelay')",
        expected=[
            ("QA", "CarrierDelay", 1, 30, 0.75),
            ("QA", "NASDelay", 1, 10, 0.25),
            ("QB", "CarrierDelay", 0, 0, None),
            ("QB", "NASDelay", 0, 0, None),
        ],
    ),
    "cancellation_reasons_by_season": Example(
        raw=[
            make_flight_on(
                "2019-12-01", Cancelled=1, CancellationCode="B", DepTime=None
            ),
            make_flight_on("2020-02-29", CancellationCode="A"),
            make_flight_on("2020-03-01", Cancelled=1),
            make_flight_on("2020-05-31", Cancelled=1, CancellationCode="b"),
        ],
        expected=[
            ("QA", "Invierno", "Condiciones climáticas", 1, 2, 50),
            ("QA", "Primavera", "Indefinido", 2, 2, 100),
        ],
    ),
    "delay_category_mix": Example(
        raw=[
            *map(scored, (0, -1, 15, 15.5, 60, 60.5)),
            scored(5) | {"LateAircraftDelay": None},
            make_flight_on("2020-01-12"),
        ],
        expected=[(1, 1, 7, 1, 2, 2, 1, 1), (1, 7, 1, 0, 0, 0, 0, 1)],
    ),
    "airport_two_way_traffic": Example(
        raw=[
            make_flight(DepDelayMinutes=4, ArrDelayMinutes=9),
            make_flight(DestAirportID=1, TaxiIn=7),
        ],
        expected=[(1, MONDAY, 2, 1, 2, 10, 0, 7), (2, MONDAY, 0, 1, None, None, 9, 5)],
    ),
    "airport_rolling_delays": Example(
        raw=[
            *[make_flight_on("2020-01-01", DepDelayMinutes=30)] * 2,
            make_flight_on("2020-01-07"),
            make_flight_on("2020-01-08"),
            make_flight_on("2020-01-29"),
        ],
        expected=[
            (1, date(2020, 1, 1), 2, 2, 2, 30, 30),
            (1, date(2020, 1, 7), 1, 3, 3, 20, 20),
            (1, date(2020, 1, 8), 1, 2, 4, 0, 15),
            (1, date(2020, 1, 29), 1, 1, 3, 0, 0),
        ],
    ),
    "airport_disruption_spells": Example(
        raw=[
            make_flight_on(f"2020-01-0{day}", DepDelayMinutes=delay)
            for day, delay in ((1, 60), (2, 61), (3, 15), (4, 16), (6, 16))
        ],
        expected=[(1, date(2020, 1, 1), date(2020, 1, 2), 2, 2, 1, 121, 0)],
    ),
    "diversion_airports": Example(
        raw=[
            make_flight(Diverted=1, Div1AirportID=3, ArrTime=10, CRSArrTime=2350),
            make_flight(Diverted=1, Div1AirportID=3, ArrTime=2400, CRSArrTime=1200),
            make_flight(Diverted=1, Div1AirportID=3, ArrTime=975),
            make_flight(Diverted=1, ArrTime=None),
            make_flight(Div1AirportID=3),
        ],
        expected=[(2, 3, 3, 0.75, 2, -350), (2, None, 1, 0.25, 0, None)],
    ),
    "worst_routes_per_airline": Example(
        raw=[
            *[
                make_flight(Dest="a", ActualElapsedTime=90.134),
                make_flight(Dest="Z", ActualElapsedTime=90.125),
            ]
            * 5,
            *[make_flight(Dest="early", ActualElapsedTime=89.875)] * 5,
            *[make_flight(Dest="rare", ActualElapsedTime=200)] * 4,
        ],
        expected=[
            ("QA", 1, "AAA", "Z", 5, 0.13),
            ("QA", 2, "AAA", "a", 5, 0.13),
            ("QA", 3, "AAA", "early", 5, -0.13),
        ],
    ),
    "route_time_percentiles": Example(
        raw=[
            make_flight(ActualElapsedTime=minutes)
            for minutes in (80, 80, 85, 90, 91, 92, 93, 94, 95, 200)
        ],
        expected=[("AAA", "BBB", 10, 91, 94, 200, 90, 0.4)],
    ),
    "route_competition": Example(
        raw=[
            *(make_flight(Reporting_Airline=code) for code in "aaaZZZqq"),
            make_flight_on("2020-04-01"),
            make_flight_on("soon"),
        ],
        expected=[
            (1, 2, date(2020, 1, 1), 8, 3, "Z", 3 / 8, 22 / 64),
            (1, 2, date(2020, 4, 1), 1, 1, "QA", 1, 1),
        ],
    ),
    "check_flight_files": Example(
        files=[
            [
                ",".join(["", *REQUIRED_COLUMNS, "b", "B", "b"]),
                "",
                f"0,{to_csv_line(make_flight(), REQUIRED_COLUMNS)},,,",
            ],
            [",".join(name for name in REQUIRED_COLUMNS if name != "Dest")],
            [",".join(FLIGHT_COLUMNS), "cut,off"],
        ],
        expected=[
            (1, "1.csv", True, "Year", "B,b", 1, 0, True),
            (2, "2.csv", False, "Dest,Year", "", 0, 0, False),
            (3, "3.csv", False, "", "", 1, 1, False),
        ],
    ),
    "quarantine_bad_records": Example(
        files=[
            [
                "Year,DepTime",
                "",
                "2020,NA",
                ",x",
                ",1",
                '2020,"1',
                "1e-999,1",
                "2020.00000000000000001,1",
            ]
        ],
        columns="line_number, reason, bad_column, record_text",
        expected=[
            (4, "bad_number", "DepTime", ",x"),
            (5, "missing_integer", "Year", ",1"),
            (6, "malformed", None, '2020,"1'),
            (7, "bad_number", "Year", "1e-999,1"),
            (8, "bad_number", "Year", "2020.00000000000000001,1"),
        ],
    ),
    "infer_csv_column_types": Example(
        files=[
            [
                ",big,gap,none,day",
                f"-0,{2**63},1,NA,2020-01-06",
                f"{2**63 - 1},1,,,1",
                "bad,line",
            ],
            ["no,records"],
        ],
        expected=[
            (1, 1, "", 0, 2, "bigint"),
            (1, 2, "big", 0, 2, "double"),
            (1, 3, "gap", 1, 1, "double"),
            (1, 4, "none", 2, 0, "double"),
            (1, 5, "day", 0, 2, "string"),
        ],
    ),
    "resent_records": Example(
        files=[
            [",Year,Origin", "0,2020,AAA", "1,2021,AAA", ",Year,Origin"],
            ["Origin,Year,Unnamed: 0", '"AAA",2020.0,77', "AAA,2022,78"],
            [",Year,Origin", ",Year,Origin", "0,2023,AAA"],
        ],
        expected=[(2, 1, 1, 0.5)],
    ),
    "delivery_drift": Example(
        files=[
            ["TaxiIn", "1", "2", "3", "4"],
            ["TaxiIn", "4", "NA"],
            ["Distance", "9"],
            ["TaxiIn", *"12344"],
        ],
        where="column_name = 'TaxiIn'",
        expected=[
            (1, "TaxiIn", 4, 0, 0, None, None),
            (2, "TaxiIn", 1, 4, 0.5, 0, 0.75),
            (3, "TaxiIn", 0, 5, 1, 1 / 6, None),
            (4, "TaxiIn", 5, 5, 0, 2 / 7, 0),
        ],
    ),
    "reporting_gaps": Example(
        raw=[
            *[make_flight_on("2020-01-01"), make_flight_on("2020-01-04")] * 6,
            make_flight_on("2020-01-31", OriginAirportID=9),
        ],
        expected=[
            (1, date(2020, 1, 2), date(2020, 1, 3), 2, 6),
            (1, date(2020, 1, 5), date(2020, 1, 31), 27, 81),
        ],
    ),
    "repair_flight_records": Example(
        raw=[
            make_flight(Origin=" aaé ", Dest="ZZZ"),
            make_flight(Origin=None, Dest="bbb", FlightDate="6 Jan"),
            make_flight(Origin=" ", Dest="", FlightDate="soon", Month=13),
            make_flight(
                OriginAirportID=7,
                Origin=None,
                Dest=None,
                Reporting_Airline="",
                DOT_ID_Reporting_Airline=None,
            ),
        ],
        expected=[
            (10, "2020-01-06", "QA", "AAé", "ZZZ", 1, True, True),
            (20, "2020-01-06", "QA", "AAé", "BBB", 3, False, True),
            (30, "soon", "QA", "AAé", "BBB", 2, True, True),
            (40, "2020-01-06", "", None, "BBB", 1, False, False),
        ],
    ),
    "cleaning_loss_by_airline": Example(
        raw=[
            make_flight(),
            make_flight(Cancelled=1, DepTime=math.nan),
            make_flight(Reporting_Airline=None, Diverted=1),
        ],
        expected=[("QA", 2, 1, 0, 1, 0, 0, 50, 0), (None, 1, 0, 1, 0, 0, 0, 0, None)],
    ),
    "profile_raw_columns": Example(
        raw=[
            make_flight(TaxiIn=minutes, Dest=code)
            for minutes, code in (
                (0.0, ""),
                (-0.0, "🛫🛫"),
                (-3, None),
                (math.nan, "a"),
                (None, "A"),
            )
        ],
        where="column_name IN ('TaxiIn', 'Dest', 'NASDelay')",
        expected=[
            ("TaxiIn", 2, 2, 1, -3, 0, None),
            ("Dest", 1, 4, None, None, None, 2),
            ("NASDelay", 5, 0, 0, None, None, None),
        ],
    ),
    "repeated_flights": Example(
        raw=[
            make_flight(TaxiIn=None),
            make_flight(TaxiIn=math.nan),
            make_flight(),
            make_flight_on("soon"),
            make_flight_on("soon"),
            make_flight_on(None),
            make_flight_on(None),
        ],
        expected=[
            ("2020-01-06", "QA", 1, 1, 3, 2, 10, 30),
            ("soon", "QA", 1, 1, 2, 1, 40, 50),
        ],
    ),
    "flight_consistency_checks": Example(
        raw=[
            scored(15.5) | {"ArrDelayMinutes": 15, "DepTime": 2400, "CRSArrTime": None},
            scored(15.6) | {"ArrDelayMinutes": 15, "ArrTime": 960},
            make_flight_on("2020-02-30", Month=9, NASDelay=0, Diverted=1),
            make_flight(DayOfWeek=2, Cancelled=1, DestAirportID=1),
        ],
        expected=[
            *((20, check) for check in ("cause_sum", "bad_clock")),
            *(
                (30, check)
                for check in ("bad_date", "partial_causes", "diversion_unknown")
            ),
            *(
                (40, check)
                for check in (
                    "calendar_mismatch",
                    "cancelled_but_flown",
                    "same_airport",
                )
            ),
        ],
    ),
    "star_key_audit": Example(
        raw=[
            make_flight(),
            make_flight_on(
                "soon", OriginCityName="Renamed", DepDelayMinutes=1, **NO_CAUSES
            ),
        ],
        expected=[
            ("ID_Tiempo", 1, 0, 1, 0, 1),
            ("ID_Aerolinea", 0, 0, 2, 0, 2),
            ("ID_Aeropuerto_Origen", 0, 0, 0, 2, 4),
            ("ID_Aeropuerto_Destino", 0, 2, 0, 0, 0),
            ("ID_Retraso", 1, 1, 0, 0, 0),
            ("ID_Cancelacion", 2, 0, 0, 0, 0),
            ("ID_Desviacion", 2, 0, 0, 0, 0),
        ],
    ),
    "aircraft_turnarounds": Example(
        raw=[
            make_flight(CRSDepTime=600, DestAirportID=9),
            make_flight(CRSDepTime=600, ArrTime=2350, ArrDelayMinutes=8),
            make_flight(
                CRSDepTime=700,
                OriginAirportID=2,
                DestAirportID=3,
                DepTime=20,
                DepDelayMinutes=5,
                ArrTime=975,
            ),
            make_flight(CRSDepTime=800, OriginAirportID=3),
            make_flight(CRSDepTime=900, OriginAirportID=9),
        ],
        expected=[(30, 20, "QA-1", 2, 8, 5, 30), (40, 30, "QA-1", 3, 0, 0, None)],
    ),
    "preview_fact_flights": Example(
        raw=[
            make_flight(src_order=-9, TaxiIn=-1),
            *(
                make_flight(src_order=-minutes, DepDelayMinutes=minutes)
                for minutes in (0, 1, 15, 16)
            ),
            *(make_flight(Distance=miles) for miles in (1, 2)),
        ],
        columns="ID_Vuelo, Distancia, RetrasoFlag, ID_Retraso",
        expected=[
            (1, 500, 1, 1),
            (2, 500, 0, 2),
            (3, 500, 0, 3),
            (4, 500, 0, None),
            (5, 1, 0, None),
        ],
    ),
    "flight_version_history": Example(
        raw=[make_flight(TaxiIn=1), make_flight(Distance=None)],
        feed=[
            make_message(1, Distance=math.nan),
            *[make_message(2, Dest="CCC", Distance=None, DayOfWeek=2)] * 2,
            make_message(3),
        ],
        columns="version_no, message_id, known_from, known_to, changed_columns",
        expected=[
            (1, None, None, FEED_START, None),
            (2, 2, FEED_START, FEED_START, "DayOfWeek,Dest"),
            (3, 3, FEED_START, None, "DayOfWeek,Dest,Distance"),
        ],
    ),
    "warehouse_delay_cube": Example(
        raw=[
            scored(20),
            scored(40) | {"DestAirportID": 1, "OriginCityName": "Renamed"},
            make_flight_on("soon", OriginState=None),
        ],
        where="rolled_up IN (0, 15)",
        expected=[
            (0, "QA", "SA", "Invierno", "Retraso Moderado", 2, 0, 1, 30),
            (0, "QA", None, None, None, 1, 0, 0, None),
            (15, None, None, None, None, 3, 0, 1, 30),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected example's rows. Jobs mostly wait on such small inputs, so run them concurrently."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_example(name, data_dir):
        example = EXAMPLES[name]
        files, lines = [], []
        for file_id, (header, *data_lines) in enumerate(example.files, 1):
            files.append(
                {
                    "file_id": file_id,
                    "file_name": f"{file_id}.csv",
                    "header_line": header,
                }
            )
            for line in data_lines:
                lines.append(
                    {
                        "line_id": len(lines),
                        "file_id": file_id,
                        "line_bytes": line.encode("latin-1"),
                    }
                )
        tables = {
            "flights_raw": example.raw,
            "flight_feed": example.feed,
            "flight_files": files,
            "flight_lines": lines,
        }
        for table_name, rows in tables.items():
            write_table(data_dir, table_name, rows)
        rows = (
            JOBS[name](spark, str(data_dir))
            .filter(example.where)
            .selectExpr(*example.columns.split(","))
        )
        return [tuple(row.values()) for row in rows.toArrow().to_pylist()]

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_example, name, tmp_path_factory.mktemp(name))
            for name in job_names
        }


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert Counter(results[name].result()) == Counter(EXAMPLES[name].expected)
