"""Builders for small test datasets. All flights, airports, carriers and corrupt lines are synthetic."""

import math
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from flightmart.schema import (
    NON_NULL_COLUMNS,
    CAUSE_COLUMNS,
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHT_TYPES,
)
from flightmart.warehouse.cleaning import clean_flights

_ARROW_TYPES = {
    "tinyint": pa.int8(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
}
_FLIGHT_FIELDS = [(name, _ARROW_TYPES[dtype]) for name, dtype in FLIGHT_TYPES.items()]
SCHEMAS = {
    "flights_raw": pa.schema([("src_order", pa.int64()), *_FLIGHT_FIELDS]),
    "flight_feed": pa.schema(
        [
            ("message_id", pa.int64()),
            ("sent_at", pa.timestamp("us", "UTC")),
            *_FLIGHT_FIELDS,
        ]
    ),
    "flight_files": pa.schema(
        [
            ("file_id", pa.int64()),
            ("file_name", pa.string()),
            ("header_line", pa.string()),
        ]
    ),
    "flight_lines": pa.schema(
        [("line_id", pa.int64()), ("file_id", pa.int64()), ("line_bytes", pa.binary())]
    ),
}

FEED_START = datetime(2020, 1, 6, tzinfo=UTC)
NO_CAUSES = dict.fromkeys(CAUSE_COLUMNS, 0.0)

# An on-time Monday flight from 09:30 to 11:00.
_DEFAULT_FLIGHT = dict.fromkeys(FLIGHT_COLUMNS) | {
    "Year": 2020,
    "Quarter": 1,
    "Month": 1,
    "DayofMonth": 6,
    "DayOfWeek": 1,
    "FlightDate": "2020-01-06",
    "Reporting_Airline": "QA",
    "DOT_ID_Reporting_Airline": 19000,
    "Tail_Number": "QA-1",
    "Flight_Number_Reporting_Airline": 1,
    "OriginAirportID": 1,
    "Origin": "AAA",
    "OriginCityName": "City A",
    "OriginState": "SA",
    "OriginWac": 10,
    "DestAirportID": 2,
    "Dest": "BBB",
    "CRSDepTime": 930,
    "DepTime": 930.0,
    "DepDelayMinutes": 0.0,
    "TaxiOut": 10.0,
    "TaxiIn": 5.0,
    "CRSArrTime": 1100,
    "ArrTime": 1100.0,
    "ArrDelayMinutes": 0.0,
    "Cancelled": 0,
    "Diverted": 0,
    "CRSElapsedTime": 90.0,
    "ActualElapsedTime": 90.0,
    "Distance": 500.0,
}


def make_flight(**overrides: object) -> dict:
    """Return the default flight record with the given column overrides."""
    return _DEFAULT_FLIGHT | overrides


def make_message(message_id: int, minute: float = 0, **overrides: object) -> dict:
    """Return a feed message based on the default flight, sent ``minute`` minutes after ``FEED_START``."""
    return make_flight(
        message_id=message_id,
        sent_at=FEED_START + timedelta(minutes=minute),
        **overrides,
    )


def _table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    ordered = [
        {"src_order": 10 * position} | dict(row) for position, row in enumerate(rows, 1)
    ]
    return pa.Table.from_pylist(ordered, SCHEMAS[name])


def make_raw_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of raw flights, with ``src_order`` defaulting to the argument order."""
    return spark.createDataFrame(_table("flights_raw", rows))


def make_cleaned_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of cleaned flights from raw records."""
    return clean_flights(make_raw_df(spark, *rows))


def make_feed_df(spark: SparkSession, *rows: Mapping) -> DataFrame:
    """Create a DataFrame of feed messages."""
    return spark.createDataFrame(_table("flight_feed", rows))


def write_table(data_dir: Path, name: str, rows: Iterable[Mapping]) -> str:
    """Append rows to a table in ``data_dir`` as a new Parquet file, and return ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and then rename it, so that a streaming reader never sees a partial file.
    part_path = table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
    pq.write_table(_table(name, rows), table_dir / ".draft")
    (table_dir / ".draft").rename(part_path)
    return str(data_dir)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the given columns as tuples, or as scalars for a single column."""
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in df.select(*columns).collect()
    ]


def to_csv_line(record: Mapping, header: Sequence[str] = FLIGHT_COLUMNS) -> str:
    """Format a record as a CSV line."""

    def format_field(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if "," in text or text.startswith('"')
            else text
        )

    return ",".join(format_field(record.get(name)) for name in header)


def write_csv(
    path: Path,
    *records: Mapping | str,
    header: Sequence[str] = FLIGHT_COLUMNS,
    line_end: str = "\n",
) -> None:
    """Write a Latin-1 CSV file. String records are written verbatim."""
    lines = [
        ",".join(header),
        *(
            record if isinstance(record, str) else to_csv_line(record, header)
            for record in records
        ),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode("latin-1"))


_NON_STANDARD_DATES = ("2020-1-6", "06.01.2020", "2020-01-06 ", "2020-01-06T10:00")
_BAD_DATES = ("2020-02-30", *_NON_STANDARD_DATES, "0000-01-01", "2020", "soon", "")
_EDGE_CASE_DATES = (
    "2019-01-06",
    "2019-12-31",
    "2020-02-29",
    "2020-07-04",
    "2019-10-01",
    "1969-12-31",
    "1500-03-01",
)
_EDGE_CASE_TEXTS = (
    'San José, "SC"',
    " padded ",
    "back\\slash",
    "NA",
    "",
    "x" * 300,
    '"',
    "#hash",
    "it's",
)
_EDGE_CASE_TIMES = (0, 5, 2359, 2400, 975, 2530, -1)
_MINUTES = (0, 0, 0, 0, 1, 15, 16, 29.5, 45, 60, 61, 130, 720, 1500)


def make_edge_case_flight(rng: random.Random) -> dict:
    """Generate a flight with edge-case values, using few days, carriers and airports to force key collisions."""

    def random_hhmm() -> int:
        return (
            rng.choice(_EDGE_CASE_TIMES)
            if rng.random() < 0.15
            else rng.randrange(24) * 100 + rng.randrange(0, 60, 5)
        )

    def maybe_replace(
        default: object, alternatives: Sequence, probability: float = 0.1
    ) -> object:
        return rng.choice(alternatives) if rng.random() < probability else default

    origin = maybe_replace(1, range(-1, 7), 0.6)
    dest = maybe_replace(1, range(-1, 9), 0.7)
    day = date(2020, 1, 6) + timedelta(maybe_replace(0, range(-8, 9), 0.6))
    record = make_flight(
        FlightDate=maybe_replace(
            maybe_replace(str(day), _EDGE_CASE_DATES), _BAD_DATES, 0.05
        ),
        Reporting_Airline=maybe_replace(
            "QA", ("ZB", "ZB", "XC", "qa", "QA ", "ÑA", "NA", ""), 0.5
        ),
        DOT_ID_Reporting_Airline=maybe_replace(19000, (19001,)),
        Tail_Number=rng.choice(("QA-1", "QA-2", "")),
        Flight_Number_Reporting_Airline=rng.randrange(6),
        OriginAirportID=origin,
        Origin=maybe_replace(f"A{origin}", ("a1", "A1 ")),
        OriginCityName=maybe_replace(f"City {origin}", _EDGE_CASE_TEXTS, 0.3),
        DestAirportID=dest,
        Dest=f"A{dest}",
        CRSDepTime=random_hhmm(),
        DepTime=random_hhmm() + maybe_replace(0.0, (0.5,), 0.03),
        CRSArrTime=random_hhmm(),
        ArrTime=float(random_hhmm()),
        DepDelayMinutes=float(rng.choice(_MINUTES)),
        ArrDelayMinutes=float(rng.choice(_MINUTES)),
        TaxiOut=float(rng.randrange(30)),
        CRSElapsedTime=float(rng.randrange(80, 100)),
        ActualElapsedTime=rng.randrange(160, 200) / 2,
        Cancelled=maybe_replace(0, (1, 1, 2)),
        CancellationCode=maybe_replace(None, ("A", "B", "C", "D", "Un", "b", ""), 0.2),
        Diverted=maybe_replace(0, (1,), 0.2),
        Div1AirportID=maybe_replace(None, (3, 4), 0.6),
    )
    if rng.random() < 0.7:
        record |= {
            cause: float(maybe_replace(0, (-6, 5, 15, 46), 0.4))
            for cause in CAUSE_COLUMNS
        }
    for name, dtype in FLIGHT_TYPES.items():
        if name not in NON_NULL_COLUMNS:
            record[name] = maybe_replace(
                record[name],
                (None, math.nan, -3.0, -0.0) if dtype == "double" else (None,),
                0.02,
            )
    return record


_OUT_OF_RANGE_NUMBERS = ("1e999", "1.5", "40000", "3000000000")
_BAD_NUMBERS = (
    "x",
    " 1",
    "1 ",
    "1d",
    "0x10",
    "Infinity",
    *_OUT_OF_RANGE_NUMBERS,
    "--1",
    "1,5",
    "",
    "NA",
)
_EDGE_CASE_NUMBERS = ("1.00", "01", "+1", "1e0", "-0", "1.", ".0")


def _make_edge_case_line(rng: random.Random, header: Sequence[str]) -> str:
    remarks = ('a "b", c', '5" wide', "é" * 20_000, 12)
    record = make_edge_case_flight(rng) | {
        "": 7,
        "Unnamed: 0": 7,
        "Remarks": rng.choice(remarks),
    }
    if rng.random() < 0.4:
        record[rng.choice(header)] = rng.choice(_BAD_NUMBERS + _EDGE_CASE_NUMBERS)
    line = to_csv_line(record, header)
    malformed_lines = (
        "",
        " ",
        line[: rng.randrange(len(line) + 1)],
        line + line,
        line + ',"',
        ",".join(header),
    )
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def write_edge_case_tables(data_dir: Path, seed: int = 1) -> str:
    """Write input tables containing duplicates, ties, nulls, NaNs, sparse IDs and malformed lines."""
    rng = random.Random(seed)
    raw = [make_edge_case_flight(rng) for _ in range(1200)]
    raw += [
        *rng.choices(raw, k=60),
        make_flight(OriginCityName="two\r\nlines"),
        make_flight(OriginCityName="東京 🛫\n"),
    ]
    positions = rng.sample([*range(-300, 700), *range(2**33, 2**62, 2**52)], len(raw))
    raw = [record | {"src_order": position} for record, position in zip(raw, positions)]

    feed = []
    for message_id in rng.sample(range(-50, 5000), 500):
        key_overrides = (
            {name: rng.choice(raw[:40])[name] for name in FLIGHT_KEY}
            if rng.random() < 0.3
            else {}
        )
        minute = rng.choice(
            (0, 0, 60, 120.001, 30 * rng.randrange(200), rng.uniform(0, 6000))
        )
        feed.append(
            make_message(
                message_id, minute, **make_edge_case_flight(rng) | key_overrides
            )
        )
    for message_id, record in enumerate(raw[:80], 6000):
        feed.append(
            make_message(message_id, **{name: record[name] for name in FLIGHT_COLUMNS})
        )
    feed += rng.choices(feed, k=60)

    headers = [
        ("", *FLIGHT_COLUMNS),
        ("Unnamed: 0", *rng.sample(FLIGHT_COLUMNS, len(FLIGHT_COLUMNS)), "Remarks"),
        (*FLIGHT_COLUMNS, "Year", "year", "Remarks", "Remarks", "Odd `name`.x"),
        [
            name
            for name in FLIGHT_COLUMNS
            if name not in ("DepDelayMinutes", "Reporting_Airline", "Cancelled")
        ],
        [
            name
            for name in FLIGHT_COLUMNS
            if name not in ("ArrTime", "FlightDate", "OriginAirportID")
        ],
        ("Origin", "Dest"),
        FLIGHT_COLUMNS[5:],
    ]
    file_ids = (-4, 0, 9, 10, 11, 12, 2**40)
    files = [
        {
            "file_id": file_id,
            "file_name": "same name.csv",
            "header_line": ",".join(header),
        }
        for file_id, header in zip(file_ids, headers)
    ]
    lines = []
    for line_id in rng.sample(positions, 500):
        # Leave the last file empty and give its lines a file_id that is missing from the files table.
        file_id, header = rng.choice(list(zip((*file_ids[:-1], 99), headers)))
        line_bytes = _make_edge_case_line(rng, header).encode("latin-1")
        lines.append({"line_id": line_id, "file_id": file_id, "line_bytes": line_bytes})

    for name, rows in zip(SCHEMAS, (raw, feed, files, lines)):
        for part in range(3):
            write_table(data_dir, name, rows[part::3])
    return str(data_dir)


def write_empty_tables(data_dir: Path) -> str:
    """Write every input table with no rows."""
    for name in SCHEMAS:
        write_table(data_dir, name, [])
    return str(data_dir)
