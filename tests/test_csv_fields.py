"""Test the CSV field parser against Python's csv module. All malformed lines are synthetic."""

import csv
import subprocess
import sys
from itertools import product

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from flightmart.functions import csv_fields
from flightmart.functions.csv_fields import classify_fields, split_fields, parse_record
from tests.builders import values


def parse_csv_line_strict(line):
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return None


@pytest.mark.parametrize("large_types", [False, True])
def test_parser_matches_stdlib_on_all_short_quote_and_comma_combinations(
    spark, settings, large_types
):
    lines = [
        "".join(characters)
        for length in range(1, 9)
        for characters in product('",é', repeat=length)
    ]
    lines_df = spark.createDataFrame(pa.table({"line": lines})).withColumns(
        {"width": F.lit(2), "places": F.lit([1, 0])}
    )
    record_col = parse_record(
        "line",
        "width",
        "places",
        {"second": "string", "first": "string"},
        always_filled=(),
    )

    with settings({"spark.sql.execution.arrow.useLargeVarTypes": large_types}):
        results = lines_df.select("line", split_fields("line"), record_col).collect()

    assert len(results) == len(lines)
    for line, fields, parsed in results:
        expected = parse_csv_line_strict(line)
        assert expected is None or fields == expected
        if expected and len(expected) == 2:
            assert (parsed.first, parsed.second, parsed.reason) == (
                *(field or None for field in expected),
                None,
            )
        else:
            assert parsed.reason == "malformed"


def test_integer_parsing_enforces_type_bounds(spark):
    limits = {"tinyint": 2**7, "smallint": 2**15, "int": 2**31}
    for data_type, limit in limits.items():
        lines = [
            str(number) for number in (-limit - 1, -limit, limit - 1, limit, 2**64)
        ]
        lines_df = spark.createDataFrame(pa.table({"line": lines})).withColumns(
            {"width": F.lit(1), "places": F.lit([0])}
        )
        parsed_df = lines_df.select(
            parse_record(
                "line", "width", "places", {"number": data_type}, always_filled=()
            ).alias("record")
        )
        rejected = (None, "bad_number")
        assert values(parsed_df, "record.number", "record.reason") == [
            rejected,
            (-limit, None),
            (limit - 1, None),
            rejected,
            rejected,
        ]


def test_classify_fields_infers_field_types(spark):
    expected = {
        csv_fields.WHOLE_NUMBER: [
            "+1",
            '"7"',
            str(-(2**63)),
            str(2**63 - 1),
            "0" * 90 + "7",
        ],
        csv_fields.MISSING: ["", '""', '"NA"', "nan"],
        csv_fields.OTHER_NUMBER: [str(2**63), "9" * 90, "1.0", "1e3", "1e999"],
        csv_fields.TEXT: ["2020-01-06", " 1", "inf", "-", "²"],
    }
    lines_df = spark.createDataFrame(
        pa.table({"line": [",".join(fields) for fields in expected.values()]})
    )
    field_types = values(lines_df.withColumn("kinds", classify_fields("line")), "kinds")
    assert field_types == [
        [field_type] * len(fields) for field_type, fields in expected.items()
    ]


def test_batch_parser_unpickles_without_package_installed():
    script = "import pickle, sys; sys.modules['flightmart'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(csv_fields._parse_records_batch),
        check=True,
    )
