import math
from datetime import date

from flightmart.quality.records import cleaning_rejects
from flightmart.warehouse.cleaning import DEFAULT_RULES, CleaningRules, clean_flights
from tests.builders import make_cleaned_df, make_flight, make_raw_df, values


def test_drops_records_with_missing_required_values(spark):
    records = [make_flight(**{column: None}) for column in DEFAULT_RULES.required] + [
        make_flight(DepTime=math.nan)
    ]
    assert make_cleaned_df(spark, *records).isEmpty()


def test_drops_records_with_missing_or_negative_measures(spark):
    records = [
        make_flight(**{column: value})
        for column in DEFAULT_RULES.non_negative
        for value in (-1, None, math.nan, 0)
    ]
    assert values(make_cleaned_df(spark, *records), "src_order") == [
        40,
        80,
        120,
        160,
        200,
        240,
    ]


def test_invalid_date_becomes_null_without_dropping_row(spark):
    date_strings = [
        "2020-02-29",
        "2021-02-29",
        "2020-1-6",
        "2020-01-06 10:00",
        "2020-01-06\n",
        "0000-01-01",
        "soon",
        "",
    ]
    flights_df = make_cleaned_df(
        spark, *(make_flight(FlightDate=date_string) for date_string in date_strings)
    )
    assert values(flights_df, "FlightDate") == [date(2020, 2, 29)] + [None] * 7


def test_duration_subtracts_hhmm_times_as_plain_numbers(spark):
    flights_df = make_cleaned_df(
        spark, make_flight(), make_flight(DepTime=2330, ArrTime=100)
    )
    assert values(flights_df, "DuracionVuelo") == [170, -2230]


def test_major_delay_is_strictly_over_fifteen_minutes(spark):
    flights_df = make_cleaned_df(
        spark, make_flight(DepDelayMinutes=15), make_flight(DepDelayMinutes=15.5)
    )
    assert values(flights_df, "RetrasoImportante") == [0, 1]


def test_preserves_strings_and_duplicates_and_converts_nan_to_null(spark):
    record = make_flight(Reporting_Airline="qa ", Origin="", Distance=math.nan)
    flights_df = make_cleaned_df(spark, record, record)
    assert (
        values(flights_df, "Reporting_Airline", "Origin", "Distance")
        == [("qa ", "", None)] * 2
    )


def test_skips_rules_for_missing_columns(spark):
    flights_df = clean_flights(
        make_raw_df(spark, make_flight(TaxiIn=None)).drop("TaxiIn", "ArrTime")
    )
    assert flights_df.count() == 1
    assert "DuracionVuelo" not in flights_df.columns


def test_custom_rules_keep_cancellations_and_override_date_format(spark):
    raw_df = make_raw_df(
        spark,
        make_flight(
            FlightDate="06.01.2020", Cancelled=1, DepTime=None, DepDelayMinutes=None
        ),
    )
    rules = CleaningRules(
        required=["FlightDate"], non_negative=[], day_format="dd.MM.yyyy"
    )
    assert values(clean_flights(raw_df, rules), "FlightDate", "RetrasoImportante") == [
        (date(2020, 1, 6), 0)
    ]


def test_rejects_report_first_failed_rule(spark):
    raw_df = make_raw_df(
        spark,
        make_flight(),
        make_flight(Dest=None, TaxiIn=-1),
        make_flight(TaxiOut=-1),
        make_flight(TaxiOut=math.nan),
    )
    assert values(
        cleaning_rejects(raw_df), "src_order", "failed_column", "reason", "failed_rules"
    ) == [
        (20, "Dest", "missing", 2),
        (30, "TaxiOut", "negative", 1),
        (40, "TaxiOut", "missing", 1),
    ]
