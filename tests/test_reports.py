"""Tests for report rounding, tie-breaking and row order against hand-computed results."""

from flightmart.plans.loading import load_flights
from flightmart.reports import standard
from flightmart.reports.airlines import adjusted_airline_delays
from flightmart.reports.airports import unusual_airport_days
from flightmart.reports.routes import route_turnover
from flightmart.reports.runner import STANDARD_REPORTS, run_reports, run_sql
from flightmart.sources.tables import read_raw_flights
from flightmart.sources.targets import ParquetTable
from tests.builders import make_cleaned_df, make_flight, values


def test_top_airlines_uses_share_of_all_flights_and_breaks_ties_by_code(spark):
    flights = make_cleaned_df(
        spark, *(make_flight(Reporting_Airline=code) for code in "aFEDCB")
    )
    assert values(standard.top_airlines(flights), "aerolinea", "porcentaje") == [
        (code, 16.67) for code in "BCDEF"
    ]


def test_reports_round_half_away_from_zero(spark):
    flights = make_cleaned_df(
        spark,
        make_flight(ArrDelayMinutes=201, CRSElapsedTime=291),
        *[make_flight()] * 199,
    )
    assert values(standard.airport_delays(flights), "retraso_promedio") == [1.01]
    assert values(standard.route_overruns(flights), "diferencia") == [-1.01]


def test_overrun_is_computed_before_rounding(spark):
    durations = [(90, 90), (91, 90), (91, 91)]
    flights = make_cleaned_df(
        spark,
        *(
            make_flight(ActualElapsedTime=actual, CRSElapsedTime=scheduled)
            for actual, scheduled in durations
        ),
    )
    report = standard.route_overruns(flights)
    assert values(report, "tiempo_real", "tiempo_planificado", "diferencia") == [
        (90.67, 90.33, 0.33)
    ]


def test_hours_are_sorted_with_invalid_times_last(spark):
    flights = make_cleaned_df(
        spark,
        *(make_flight(DepTime=dep_time) for dep_time in (975, 2400, 2359, 5, 59.9, -1)),
    )
    assert values(standard.delays_by_hour(flights), "hora", "cantidad_vuelos") == [
        (0, 2),
        (23, 1),
        (None, 1),
    ]


def test_cancellations_exclude_rows_rejected_by_cleaning(spark):
    flights = make_cleaned_df(
        spark,
        make_flight(),
        make_flight(Cancelled=1),
        make_flight(Cancelled=1, DepTime=None),
    )
    assert values(
        standard.airline_cancellations(flights),
        "vuelos_cancelados",
        "porcentaje_cancelado",
    ) == [(1, 50)]


def test_day_exactly_at_iqr_threshold_is_not_an_outlier(spark):
    # The quartiles are 0.1 and 0.3. In double precision, 0.3 + 3 * (0.3 - 0.1) is slightly below 0.9.
    delays = (0.1, 0.1, 0.2, 0.2, 0.3, 0.3, 0.9, 0.91)
    records = [
        make_flight(FlightDate=f"2020-01-0{day}", DepDelayMinutes=delay)
        for day, delay in enumerate(delays, 1)
    ]
    assert values(
        unusual_airport_days(make_cleaned_df(spark, *records)), "mean_delay"
    ) == [0.91]


def test_runner_returns_and_exports_complete_reports_in_order(
    spark, awkward_dir, tmp_path
):
    table = ParquetTable(f"{tmp_path}/vuelos")
    load_flights(read_raw_flights(spark, awkward_dir), table, "replace")

    results = run_reports(spark, table, f"{tmp_path}/reports")

    assert list(results) == [report.title for report in STANDARD_REPORTS]
    for report in STANDARD_REPORTS:
        expected_df = report.build(table.read(spark))
        exported_df = spark.read.csv(
            f"{tmp_path}/reports/{report.name}.csv", expected_df.schema, header=True
        )
        assert (
            results[report.title].collect()
            == exported_df.collect()
            == expected_df.collect()
        )


def test_ad_hoc_sql_exposes_table_as_vuelos(spark, tmp_path):
    table = ParquetTable(f"{tmp_path}/vuelos")
    table.write(make_cleaned_df(spark, make_flight(), make_flight()), "replace")
    assert (
        run_sql(spark, table, "SELECT sum(DuracionVuelo) FROM vuelos").first()[0] == 340
    )


def test_adjusted_airline_delays_control_for_airport_congestion(spark):
    congested_flights = [make_flight(DepDelayMinutes=40)] * 3 + [
        make_flight(Reporting_Airline="ZB", DepDelayMinutes=50)
    ]
    sole_carrier_flights = [make_flight(Reporting_Airline="ZB", OriginAirportID=5)] * 4
    report = adjusted_airline_delays(
        make_cleaned_df(spark, *congested_flights, *sole_carrier_flights)
    ).orderBy("airline")
    assert values(report, "flights", "compared", "excess_delay") == [
        (3, 3, -10),
        (5, 1, 10),
    ]


def test_route_inactive_for_one_quarter_counts_as_closed_then_opened(spark):
    flights = make_cleaned_df(
        spark,
        *(
            make_flight(FlightDate=day)
            for day in ("2020-01-06", "2020-04-01", "2020-10-01")
        ),
    )
    turnover = route_turnover(flights).orderBy("quarter_start")
    assert values(turnover, "kept", "opened", "closed") == [
        (1, 0, 0),
        (0, 0, 1),
        (0, 1, 0),
    ]
