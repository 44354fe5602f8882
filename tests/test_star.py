"""Tests for the star schema against hand-computed results."""

from datetime import date

import pytest

from flightmart.operators import numbering
from flightmart.warehouse import cube, dimensions, facts
from flightmart.warehouse.cleaning import load_cleaned
from flightmart.warehouse.history import (
    airport_attribute_history,
    with_airport_versions,
)
from flightmart.warehouse.star import (
    build_star,
    conformed_fact_flights,
    joinable_fact_flights,
)
from tests.builders import NO_CAUSES, make_cleaned_df, make_flight, values
from tests.compare import assert_same_rows, with_read_counter

EDGE_DELAYS = (0, 1, 15, 16, 60, 61)


def test_delay_thresholds_are_exclusive(spark):
    flights = make_cleaned_df(
        spark, *(make_flight(DepDelayMinutes=delay) for delay in EDGE_DELAYS)
    )
    fact_df = facts.fact_flights(flights).orderBy("ID_Vuelo")
    assert values(fact_df, "RetrasoFlag", "ID_Retraso") == [
        (0, None),
        (0, 2),
        (0, 3),
        (1, 4),
        (1, 5),
        (1, 6),
    ]
    measures = (
        "Retrasos_Severos",
        "Retrasos_Promedio_Salida",
        "Retrasos_Promedio_Total",
        "Retrasos_Clima",
    )
    assert values(facts.fact_airport_daily(flights), *measures) == [(1, 25.5, 12.75, 0)]


def test_undated_flight_is_kept_in_flight_fact_but_excluded_from_daily_fact(spark):
    flights = make_cleaned_df(spark, make_flight(), make_flight(FlightDate="soon"))
    assert facts.fact_flights(flights).count() == 2
    assert values(facts.fact_airport_daily(flights), "Vuelos_Atendidos") == [1]


def test_calendar_attributes(spark):
    days = (
        "soon",
        "2020-02-29",
        "2020-03-01",
        "2020-06-01",
        "2020-09-01",
        "2020-12-01",
    )
    calendar = dimensions.dim_date(
        make_cleaned_df(spark, *(make_flight(FlightDate=day) for day in days))
    )
    assert values(
        calendar.orderBy("ID_Tiempo"), "Estación", "DíaDeLaSemana", "Trimestre"
    ) == [
        ("Otoño", None, None),
        ("Invierno", 6, 1),
        ("Primavera", 7, 1),
        ("Verano", 1, 2),
        ("Otoño", 2, 3),
        ("Invierno", 2, 4),
    ]


def test_dimension_rows_with_same_natural_key_share_measures(spark):
    changed_flight = make_flight(
        DOT_ID_Reporting_Airline=None, OriginCityName="New City", DepDelayMinutes=20
    )
    flights = make_cleaned_df(spark, make_flight(), changed_flight)
    airlines = dimensions.dim_airline(flights).orderBy("ID_Aerolinea")
    assert values(airlines, "DOT_ID", "Tiempo_Promedio_Retraso") == [
        (19000, 5),
        (None, 5),
    ]
    airports = dimensions.dim_airport(flights).orderBy("ID_Aeropuerto")
    assert values(airports, "Ciudad", "Cantidad_Vuelos_Diarios") == [
        ("City A", 2),
        ("New City", 2),
    ]


def test_cancellation_codes_are_numbered_by_first_appearance(spark):
    flights = make_cleaned_df(
        spark,
        *(
            make_flight(CancellationCode=code)
            for code in ("B", "D", "B", "Un", "Z", None)
        ),
    )
    assert values(
        dimensions.dim_cancellation(flights),
        "CancellationCode",
        "ID_Cancelacion",
        "Razón_Cancelacion",
    ) == [
        ("B", 1, "Condiciones climáticas"),
        ("D", 2, "Otros"),
        ("Un", 3, "Desconocido"),
        ("Z", 4, "Indefinido"),
    ]


def test_dim_diversion_requires_diversion_airport(spark):
    diverted = make_flight(Diverted=1, CRSArrTime=1150, ArrTime=1210)
    flights = make_cleaned_df(spark, diverted, diverted | {"Div1AirportID": 7})
    assert values(
        dimensions.dim_diversion(flights), "ID_Desviacion", "Retraso_Desviacion"
    ) == [(1, 60)]


def test_total_delay_excludes_late_aircraft_delay(spark):
    causes = {
        "CarrierDelay": 5,
        "WeatherDelay": 4,
        "NASDelay": 3,
        "SecurityDelay": 2,
        "LateAircraftDelay": 16,
    }
    delayed = make_flight(DepDelayMinutes=20, ArrDelayMinutes=30, **causes)
    flights = make_cleaned_df(spark, delayed, delayed | {"LateAircraftDelay": None})
    assert values(dimensions.dim_delay(flights), "Retraso_TotalMinutos") == [64]


def test_delay_categories(spark):
    flights = make_cleaned_df(
        spark,
        *(make_flight(DepDelayMinutes=delay, **NO_CAUSES) for delay in EDGE_DELAYS),
    )
    categories = values(
        dimensions.dim_delay(flights).orderBy("ID_Retraso"), "Retraso_Categoria"
    )
    assert categories == [
        "Sin Retraso",
        *["Retraso Leve"] * 2,
        *["Retraso Moderado"] * 2,
        "Retraso Severo",
    ]


def test_conformed_foreign_keys_resolve_to_source_values(spark, awkward_dir):
    flights = load_cleaned(spark, awkward_dir)
    airports = dimensions.dim_airport(flights).withColumnRenamed(
        "ID_Aeropuerto", "ID_Aeropuerto_Origen"
    )
    joined_df = (
        conformed_fact_flights(flights)
        .join(airports, "ID_Aeropuerto_Origen")
        .join(dimensions.dim_airline(flights), "ID_Aerolinea")
        .selectExpr(
            "ID_Vuelo",
            "Codigo_Aeropuerto AS ID_Aeropuerto_Origen",
            "Codigo_IATA AS ID_Aerolinea",
        )
    )
    assert_same_rows(joined_df, facts.fact_flights(flights).select(joined_df.columns))


def test_warehouse_load_scans_flights_once_plus_once_per_large_table(spark, tmp_path):
    diverted = make_flight(
        Diverted=1, Div1AirportID=7, CancellationCode="A", **NO_CAUSES
    )
    rows_read = spark.sparkContext.accumulator(0)
    cube.load_warehouse(
        with_read_counter(make_cleaned_df(spark, diverted), rows_read),
        cube.parquet_warehouse(str(tmp_path)),
    )
    assert rows_read.value == 5


def assert_loaded_tables_match_standalone_builds(flights, warehouse_dir):
    warehouse = cube.parquet_warehouse(str(warehouse_dir))
    cube.load_warehouse(flights, warehouse)
    for name, expected_df in (
        build_star(flights) | {"fact_vuelos": joinable_fact_flights(flights)}
    ).items():
        assert_same_rows(warehouse(name).read(flights.sparkSession), expected_df)


@pytest.mark.parametrize("folder", ["awkward_dir", "empty_dir"])
def test_shared_scan_matches_standalone_builds(spark, request, tmp_path, folder):
    assert_loaded_tables_match_standalone_builds(
        load_cleaned(spark, request.getfixturevalue(folder)), tmp_path
    )


def test_shared_scan_preserves_null_members_duplicates_and_order_across_blocks(
    spark, tmp_path, monkeypatch
):
    attributes = (
        *dimensions.AIRLINE_ATTRIBUTES.values(),
        *dimensions.AIRPORT_ATTRIBUTES.values(),
    )
    missing_attributes = dict.fromkeys(attributes) | {
        "Reporting_Airline": "",
        "Origin": "",
        "FlightDate": "soon",
    }
    diverted = make_flight(Diverted=1, Div1AirportID=7, CancellationCode="A")
    variants = [
        make_flight(**missing_attributes),
        diverted,
        make_flight(DepDelayMinutes=20.5, **NO_CAUSES),
        diverted | NO_CAUSES,
    ]
    records = [
        record | {"src_order": 3000 * (4 - index)}
        for index, record in enumerate(variants * 2)
    ]
    monkeypatch.setattr(numbering, "ONE_TASK_BLOCKS", 2)
    assert_loaded_tables_match_standalone_builds(
        make_cleaned_df(spark, *records, *records[:4]), tmp_path
    )


def test_airport_history_ignores_minority_name_and_adds_version_when_name_reverts(
    spark,
):
    names_by_day = {
        1: ["Old", "Old", "Typo"],
        3: ["Old"],
        5: ["Old", "New"],
        9: ["Old"],
    }
    records = [
        make_flight(FlightDate=f"2020-01-0{day}", OriginCityName=name)
        for day, names in names_by_day.items()
        for name in names
    ]
    versions = airport_attribute_history(make_cleaned_df(spark, *records)).orderBy(
        "version_no"
    )
    assert values(versions, "OriginCityName", "valid_from", "valid_to") == [
        ("Old", date(2020, 1, 1), date(2020, 1, 5)),
        ("New", date(2020, 1, 5), date(2020, 1, 9)),
        ("Old", date(2020, 1, 9), None),
    ]


def test_arrivals_get_effective_airport_version_on_days_without_departures(spark):
    departures = [
        make_flight(FlightDate="2020-01-02"),
        make_flight(FlightDate="2020-01-05", OriginCityName="New"),
    ]
    arrivals = [
        make_flight(FlightDate=f"2020-01-0{day}", OriginAirportID=7, DestAirportID=1)
        for day in (1, 4, 5, 9)
    ]
    flights = make_cleaned_df(spark, *departures, *arrivals)
    versioned_df = with_airport_versions(
        flights, airport_attribute_history(flights)
    ).orderBy("src_order")
    assert values(versioned_df.filter("DestAirportID = 1"), "dest_version") == [
        None,
        1,
        2,
        2,
    ]
