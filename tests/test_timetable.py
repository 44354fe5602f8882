"""Tests for flight times, connections and aircraft rotations against hand-computed results."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from flightmart.analytics import rotations, timetable
from flightmart.definitions import load_sql_definition
from flightmart.warehouse.cleaning import clean_records, load_cleaned
from tests.builders import make_cleaned_df, make_flight, make_raw_df, values
from tests.compare import assert_same_rows, run_sql


def test_local_times_cross_midnight_and_time_zones(spark):
    eastbound = make_flight(
        CRSDepTime=2350, DepTime=20, DepDelayMinutes=30, ArrTime=250
    )
    delayed_over_24h = make_flight(
        CRSDepTime=2400, DepTime=100, DepDelayMinutes=1500, ArrTime=2330
    )
    times_df = timetable.flight_local_times(
        make_cleaned_df(spark, eastbound, delayed_over_24h)
    )
    assert values(
        times_df,
        "scheduled_departure",
        "actual_departure",
        "actual_arrival",
        "zone_shift_minutes",
    ) == [
        (
            datetime(2020, 1, 6, 23, 50),
            datetime(2020, 1, 7, 0, 20),
            datetime(2020, 1, 7, 2, 50),
            60,
        ),
        (
            datetime(2020, 1, 7),
            datetime(2020, 1, 8, 1),
            datetime(2020, 1, 7, 23, 30),
            -180,
        ),
    ]


def test_invalid_input_yields_null_derived_columns(spark):
    records = [
        make_flight(DepTime=975),
        make_flight(DepTime=1e30),
        make_flight(DepDelayMinutes=float("inf")),
    ]
    times_df = timetable.flight_local_times(make_cleaned_df(spark, *records))
    assert (
        values(times_df, "actual_departure", "actual_arrival", "zone_shift_minutes")
        == [(None, None, None)] * 3
    )


def test_congestion_window_spans_midnight(spark):
    records = [
        make_flight(CRSDepTime=2350),
        *(make_flight(FlightDate="2020-01-07", CRSDepTime=hhmm) for hhmm in (5, 6)),
    ]
    congestion_df = timetable.taxi_out_by_congestion(make_cleaned_df(spark, *records))
    assert sorted(values(congestion_df, "nearby_departures", "flights")) == [
        (1, 2),
        (2, 1),
    ]


def test_connection_window_bounds_are_inclusive(spark):
    departure_times = (1144, 1145, 1146, 1400, 1401)
    outbound = [
        make_flight(OriginAirportID=2, DestAirportID=3, CRSDepTime=hhmm)
        for hhmm in departure_times
    ]
    connections_df = timetable.missed_connections(
        make_cleaned_df(spark, make_flight(ArrDelayMinutes=16), *outbound)
    )
    assert values(connections_df, "airport_id", "connections", "missed") == [(2, 3, 1)]


def test_counts_billions_of_connections_without_materialising_pairs(spark):
    pair_df = make_cleaned_df(
        spark,
        make_flight(ArrDelayMinutes=90),
        make_flight(OriginAirportID=2, DestAirportID=3, CRSDepTime=1200),
    )
    replicated_df = pair_df.withColumn("copy", F.expr("explode(sequence(1, 100000))"))
    assert values(
        timetable.missed_connections(replicated_df), "connections", "missed"
    ) == [(10**10, 10**10)]


@pytest.fixture(params=["quiet", "crowded"])
def any_traffic(request, monkeypatch):
    """Run the test with the default row threshold, then with every hub treated as a hot key."""
    if request.param == "crowded":
        monkeypatch.setattr(timetable, "TASK_ROWS", 0)


def test_connections_match_sql_definition(spark, data_dir, any_traffic):
    connections_df = timetable.missed_connections(load_cleaned(spark, data_dir))
    assert_same_rows(
        connections_df, run_sql(load_sql_definition("missed_connections"), data_dir)
    )


def test_connections_include_duplicates_and_exclude_missing_airports_or_times(
    spark, any_traffic
):
    inbound = make_flight(ArrDelayMinutes=30.5)
    outbound = make_flight(OriginAirportID=2, DestAirportID=3, CRSDepTime=1200)
    arrivals = [inbound, inbound, inbound | {"ArrDelayMinutes": float("inf")}]
    departures = [outbound, outbound | {"DepDelayMinutes": 0.5}]
    missing_airport = [
        inbound | {"DestAirportID": None},
        outbound | {"OriginAirportID": None},
    ]
    invalid_time = [
        inbound | {"CRSArrTime": None},
        outbound | {"CRSArrTime": 975},
        outbound | {"FlightDate": "soon"},
    ]
    connections_df = timetable.missed_connections(
        make_cleaned_df(spark, *arrivals, *departures, *missing_airport, *invalid_time)
    )
    assert values(connections_df, "airport_id", "connections", "missed") == [(2, 6, 4)]


def test_knock_on_delay_chain_ends_at_on_time_arrival(spark):
    delays = [(40, 0), (30, 30), (0, 20), (25, 5), (10, 10)]
    legs = [
        make_flight(CRSDepTime=100 * leg, OriginAirportID=leg, DestAirportID=leg + 1)
        | {"ArrDelayMinutes": arrival_delay, "LateAircraftDelay": late_aircraft_delay}
        for leg, (arrival_delay, late_aircraft_delay) in enumerate(delays)
    ]
    superseded = legs[1] | {"DestAirportID": 99}
    chains_df = rotations.knock_on_delay_chains(
        clean_records(make_raw_df(spark, superseded, *legs))
    )
    assert sorted(
        values(chains_df, "root_airport_id", "affected_legs", "knock_on_minutes")
    ) == [(0, 2, 50), (3, 1, 10)]


def test_peak_window_can_span_hour_boundary(spark):
    flights_df = make_cleaned_df(
        spark,
        *(make_flight(CRSDepTime=hhmm) for hhmm in (800, 850, 905, 905, 949, 950))
    )
    peaks_df = timetable.airport_peak_hours(flights_df)
    assert values(peaks_df, "peak_start", "peak_departures") == [
        (datetime(2020, 1, 6, 8, 50), 4)
    ]


def test_route_zone_shift_uses_most_frequent_value(spark):
    flights_df = make_cleaned_df(
        spark,
        make_flight(ArrTime=1000),
        make_flight(ArrTime=1000),
        make_flight(),
        make_flight(ArrTime=975),
    )
    shifts_df = timetable.route_zone_shifts(flights_df)
    assert values(
        shifts_df, "zone_shift_minutes", "flights", "disagreeing_flights"
    ) == [(-60, 3, 1)]


def test_utilisation_deduplicates_legs_and_counts_idle_days_across_months(spark):
    cleaned_df = clean_records(
        make_raw_df(
            spark, make_flight(), make_flight(), make_flight(FlightDate="2020-02-01")
        )
    )
    monthly_df = rotations.aircraft_utilisation(cleaned_df).orderBy("month_start")
    assert values(monthly_df, "legs", "block_hours", "longest_idle_days") == [
        (1, 1.5, 0),
        (1, 1.5, 25),
    ]
