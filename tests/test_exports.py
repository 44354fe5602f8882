import csv
import gzip

import pytest
from py4j.protocol import Py4JJavaError

from flightmart.plans.exports import (
    CLEANED_EXPORT,
    describe_exports,
    export_cleaned,
    export_star,
)
from flightmart.sources.csv_export import read_export, verify_export
from flightmart.warehouse.star import build_star
from tests.builders import NO_CAUSES, make_cleaned_df, make_flight, values
from tests.compare import assert_same_rows

EDGE_CASE_TEXTS = [
    "a,b",
    '"',
    'say "hi"',
    "back\\",
    '\\"',
    " padded ",
    "two\nlines",
    "two\r\nlines",
    "\r",
    "#1",
    "東京 🛫",
]


def test_export_round_trips_values_and_overwrites_previous_export(spark, tmp_path):
    flights_df = make_cleaned_df(
        spark,
        *(
            make_flight(OriginCityName=text, Distance=0.1 + 0.2)
            for text in EDGE_CASE_TEXTS
        ),
    )
    export_cleaned(flights_df, str(tmp_path))
    assert_same_rows(export_cleaned(flights_df, str(tmp_path)), flights_df)


def test_export_is_readable_by_standard_csv_parser(spark, tmp_path):
    export_cleaned(
        make_cleaned_df(
            spark, *(make_flight(OriginCityName=text) for text in EDGE_CASE_TEXTS)
        ),
        str(tmp_path),
    )
    rows = []
    for part_path in (tmp_path / CLEANED_EXPORT).glob("*.csv.gz"):
        with gzip.open(part_path, "rt", encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file)
    assert sorted(row["OriginCityName"] for row in rows) == sorted(EDGE_CASE_TEXTS)
    assert {(row["FlightDate"], row["CarrierDelay"]) for row in rows} == {
        ("2020-01-06", "")
    }


def test_null_marker_strings_are_read_back_as_null(spark, tmp_path):
    flights_df = make_cleaned_df(
        spark, *(make_flight(Origin=text) for text in ("", "NA", "None", "na"))
    )
    assert values(
        export_cleaned(flights_df, str(tmp_path)).orderBy("src_order"), "Origin"
    ) == [None, None, None, "na"]


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    export_cleaned(make_cleaned_df(spark, make_flight()), str(tmp_path))
    dtypes = dict(read_export(spark, f"{tmp_path}/{CLEANED_EXPORT}").dtypes)
    assert [
        dtypes[column] for column in ("Year", "FlightDate", "Origin", "DepTime")
    ] == ["int", "date", "string", "double"]


# Synthetic, deliberately corrupted exports.
@pytest.mark.parametrize("content", ["id\n1\nx\n", "id\n1,2\n", "other\n1\n"])
def test_verification_fails_on_corrupt_export(spark, tmp_path, content):
    (tmp_path / "part.csv").write_text(content)
    with pytest.raises(Py4JJavaError, match="FAILED_READ_FILE"):
        verify_export(spark, str(tmp_path), spark.range(1).schema)


def test_verification_fails_on_missing_export(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        verify_export(spark, f"{tmp_path}/absent", spark.range(1).schema)


def test_export_skips_empty_tables_and_clears_stale_rows(spark, tmp_path):
    export_star(
        make_cleaned_df(spark, make_flight(CancellationCode="A"), make_flight()),
        str(tmp_path),
    )

    summary_df = describe_exports(
        export_star(make_cleaned_df(spark, make_flight()), str(tmp_path))
    )

    skipped_tables = values(summary_df.filter("NOT exported"), "table_name")
    assert set(skipped_tables) == {"dim_cancelacion", "dim_desviaciones", "dim_retraso"}
    assert values(summary_df.filter("exported"), "row_count") == [1] * 5
    assert not (tmp_path / "dim_retraso.csv").exists()
    assert read_export(spark, f"{tmp_path}/dim_cancelacion.csv").isEmpty()


def test_export_star_matches_build_star_for_null_dates_and_duplicates(spark, tmp_path):
    undated_flight = make_flight(
        src_order=1,
        FlightDate="soon",
        DOT_ID_Reporting_Airline=None,
        OriginState=None,
        **NO_CAUSES,
    )
    diverted_flight = undated_flight | {
        "src_order": 9000,
        "Diverted": 1,
        "Div1AirportID": 7,
        "CancellationCode": "A",
    }
    flights_df = make_cleaned_df(spark, undated_flight, undated_flight, diverted_flight)

    exports = export_star(flights_df, str(tmp_path))
    expected_tables = build_star(flights_df)

    assert [export.name for export in exports if export.path is None] == [
        "fact_operaciones_aeropuertos"
    ]
    for export in exports:
        assert_same_rows(export.rows, expected_tables[export.name])
