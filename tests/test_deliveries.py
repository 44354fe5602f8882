"""Test reading CSV deliveries. All malformed lines are synthetic."""

import gzip
import random

import pytest

from flightmart.plans.ingest import (
    clean_flight_files,
    read_flight_csv,
    read_multiline_records,
)
from flightmart.schema import FLIGHT_COLUMNS
from flightmart.sources.csv_export import read_export
from flightmart.sources.deliveries import BadRecordError, parse_deliveries, read_lines
from tests.builders import make_flight, values, write_csv

HEADER = ("Cancelled", "OriginCityName", "DepTime", "Year")


def read_deliveries(spark, input_dir):
    return parse_deliveries(read_lines(spark, str(input_dir)))


def test_parses_quoted_numeric_and_null_fields(spark, tmp_path):
    expected = {
        '0.00,"San José, CA",0930,2020.0': (0, "San José, CA", 930, 2020),
        '"1","say ""hi""","1e3",+2020': (1, 'say "hi"', 1000, 2020),
        '0, 5"" wide\\ ,NA,2.02E3': (0, ' 5"" wide\\ ', None, 2020),
        '0,"None","",2020': (0, None, None, 2020),
        "-0,na,nan,2020": (0, "na", None, 2020),
        f'0,"{"é," * 20_000}",.5,2020': (0, "é," * 20_000, 0.5, 2020),
    }
    write_csv(tmp_path / "flights.csv", *expected, header=HEADER, line_end="\r\n")
    assert values(
        read_deliveries(spark, tmp_path).good_records().orderBy("src_order"), *HEADER
    ) == list(expected.values())


def test_bad_records_include_line_number_reason_and_raw_text(spark, tmp_path):
    expected = {
        '0,"cut off': ("malformed", None),
        '0,City,930,2020,"': ("malformed", None),
        '0,"City"x,930,2020': ("malformed", None),
        "0,City,930": ("malformed", None),
        "0,City,930,2020,": ("malformed", None),
        " ": ("malformed", None),
        ",".join(HEADER): ("bad_number", "Cancelled"),
        "128,City,930,2020": ("bad_number", "Cancelled"),
        "0,Cañón, 930,2020.5": ("bad_number", "DepTime"),
        "0,City,930d,2020": ("bad_number", "DepTime"),
        "0,City,Infinity,2020": ("bad_number", "DepTime"),
        "0,City,1e999,2020": ("bad_number", "DepTime"),
        ",City,930,2020.5": ("bad_number", "Year"),
        "NA,City,930,": ("missing_integer", "Cancelled"),
    }
    write_csv(tmp_path / "flights.csv", "", *expected, header=HEADER)

    deliveries = read_deliveries(spark, tmp_path)

    bad_records = values(
        deliveries.bad_records().orderBy("line_number"),
        "line_number",
        "record_text",
        "reason",
        "bad_column",
    )
    assert bad_records == [
        (line_number, text, *error)
        for line_number, (text, error) in enumerate(expected.items(), 3)
    ]
    assert deliveries.good_records().isEmpty()


def test_parses_each_file_with_its_own_header(spark, tmp_path):
    write_csv(tmp_path / "a.csv", make_flight(), header=("", *reversed(FLIGHT_COLUMNS)))
    write_csv(
        tmp_path / "b.csv", "2021,XYZ,not read", header=('"Year"', "Origin", "Year")
    )
    (tmp_path / "c.csv.gz").write_bytes(gzip.compress("Dest\nÑ".encode("latin-1")))
    records_df = read_deliveries(spark, tmp_path).good_records().orderBy("src_order")
    assert values(records_df, "Year", "Origin", "Dest") == [
        (2020, "AAA", "BBB"),
        (2021, "XYZ", None),
        (None, None, "Ñ"),
    ]


def test_preserves_source_order_across_splits_part_files_and_deliveries(
    spark, settings, tmp_path
):
    files = (
        "file_id=9/z.csv",
        "file_id=10/part-0.csv",
        "file_id=10/part-1.csv",
        "a loose file.csv",
    )
    for file_index, name in enumerate(files):
        write_csv(
            tmp_path / name,
            *map(str, range(file_index * 1000, file_index * 1000 + 1000)),
            header=["Year"],
        )

    with settings(
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 1,
        }
    ):
        lines_df = read_lines(spark, str(tmp_path))
        assert lines_df.select("path", "split_start").distinct().count() > 10
        records_df = parse_deliveries(lines_df).records.orderBy("src_order")

    assert values(records_df, "Year", "line_number") == [
        (i, i % 1000 + 2) for i in range(4000)
    ]
    assert values(records_df, "file_id")[:3000] == [9] * 1000 + [10] * 2000


def test_bad_records_are_quarantined_or_raise_in_strict_mode(spark, tmp_path):
    write_csv(
        tmp_path / "in" / "flights.csv", make_flight(), make_flight(DepTime="soon")
    )

    assert read_flight_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 1
    with pytest.raises(
        BadRecordError, match="flights.csv, line 3: bad_number in column DepTime"
    ):
        read_flight_csv(spark, f"{tmp_path}/in", f"{tmp_path}/out", strict=True)
    assert values(spark.read.parquet(f"{tmp_path}/out/quarantine"), "line_number") == [
        3
    ]


def test_cleaning_skips_rules_per_file_and_exports_extra_columns(spark, tmp_path):
    partial_header = [
        column
        for column in FLIGHT_COLUMNS
        if column not in ("ArrTime", "DepDelayMinutes")
    ]
    write_csv(
        tmp_path / "in" / "file_id=1" / "a.csv", make_flight(), header=partial_header
    )
    flight_with_extras = make_flight(Remarks=" gate 1, then 2 ", year="leap")
    header = ("Unnamed: 0", *FLIGHT_COLUMNS, "Remarks", "year")
    write_csv(
        tmp_path / "in" / "file_id=2" / "b.csv",
        flight_with_extras,
        make_flight(ArrTime=None),
        header=header,
    )

    flights_df = clean_flight_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").orderBy(
        "file_id"
    )

    assert values(flights_df, "file_id", "DuracionVuelo", "RetrasoImportante") == [
        (1, None, None),
        (2, 170, 0),
    ]
    export_df = read_export(spark, f"{tmp_path}/out/airline_cleaned.csv.gz").orderBy(
        "file_id"
    )
    assert export_df.columns == [
        "file_id",
        *FLIGHT_COLUMNS,
        "Remarks",
        "year_",
        "DuracionVuelo",
        "RetrasoImportante",
    ]
    assert values(export_df, "Remarks", "year_") == [
        (None, None),
        (" gate 1, then 2 ", "leap"),
    ]


def test_headerless_files_add_no_columns_and_output_has_no_staging_files(
    spark, tmp_path
):
    write_csv(tmp_path / "in" / "headed.csv", "AAA,late", header=("Origin", "2020"))
    write_csv(tmp_path / "in" / "headless.csv", "2020,CCC", header=("2019", "BBB"))
    assert clean_flight_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").count() == 2
    assert read_export(spark, f"{tmp_path}/out/airline_cleaned.csv.gz").columns[
        38:-2
    ] == ["2020"]
    assert sorted(path.name for path in (tmp_path / "out").iterdir()) == [
        "airline_cleaned.csv.gz",
        "quarantine",
    ]


def test_parses_multiline_records_across_split_boundaries(spark, settings, tmp_path):
    rng = random.Random(1)
    cities = [
        "x" + "".join(rng.choices('ab,"\n\n', k=rng.choice((0, 3, 8, 300))))
        for _ in range(150)
    ]
    quoted_cities = ('"' + city.replace('"', '""') + '"' for city in cities)
    records = [f'5" wide,{city},{i}' for i, city in enumerate(quoted_cities)]
    write_csv(
        tmp_path / "in" / "a.csv",
        *records,
        'x,"never closed',
        header=("Remarks", "OriginCityName", "Year"),
    )

    with settings(
        {
            "spark.sql.files.maxPartitionBytes": 1000,
            "spark.sql.files.openCostInBytes": 1,
        }
    ):
        parsed_df = read_multiline_records(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    expected = [(i + 1, i, city, city.count("\n")) for i, city in enumerate(cities)]
    assert (
        sorted(values(parsed_df, "record_no", "Year", "OriginCityName", "line_breaks"))
        == expected
    )
    assert values(spark.read.parquet(f"{tmp_path}/out/quarantine"), "record_text") == [
        'x,"never closed'
    ]
