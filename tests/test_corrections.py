"""Test applying the correction feed to stored tables: incremental batches, idempotency and failure recovery."""

import math
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from flightmart.definitions import load_sql_definition
from flightmart.operators import joins
from flightmart.sources import filesystem
from flightmart.sources.patched import PatchedTable
from flightmart.sources.tables import flight_feed, read_raw_flights
from flightmart.warehouse import corrections, jobs
from flightmart.warehouse.cleaning import clean_flights
from flightmart.warehouse.corrections import CurrentAirportDays, CurrentFlights
from flightmart.warehouse.extension import FlightFact
from flightmart.warehouse.versions import build_flight_versions, get_flights_as_of
from tests.builders import (
    FEED_START,
    make_feed_df,
    make_flight,
    make_message,
    make_raw_df,
    values,
)
from tests.compare import assert_same_rows, get_physical_plan, run_sql
from tests.faults import Stop, inject_failure


def test_stale_message_does_not_restore_deleted_flight(spark, tmp_path):
    flights = CurrentFlights(spark, str(tmp_path))
    flights.load(make_raw_df(spark, make_flight()))
    flights.apply(
        make_feed_df(spark, make_message(1, minute=10, Cancelled=1, DepTime=None))
    )
    flights.apply(make_feed_df(spark, make_message(2, minute=5)))
    assert flights.read().isEmpty()


def test_records_with_null_keys_are_quarantined_once(spark, tmp_path):
    flights = CurrentFlights(spark, str(tmp_path))
    flights.load(make_raw_df(spark, make_flight(FlightDate="soon")))
    for _ in range(2):
        flights.apply(
            make_feed_df(spark, *[make_message(7, Reporting_Airline=None)] * 2)
        )
    assert values(
        flights.unkeyed.read().orderBy("message_id"), "src_order", "message_id"
    ) == [(10, None), (None, 7)]


def test_correction_rewrites_only_affected_date(spark, tmp_path):
    flights = CurrentFlights(spark, str(tmp_path))
    flights.load(
        make_raw_df(
            spark, *(make_flight(FlightDate=f"2020-01-0{day}") for day in range(1, 10))
        )
    )
    base_dirs = set(flights.latest.folders_in_use())

    flights.apply(make_feed_df(spark, make_message(1, DepDelayMinutes=30)))

    (new_dir,) = set(flights.latest.folders_in_use()) - base_dirs
    assert values(spark.read.parquet(new_dir), "DepDelayMinutes") == [30]
    assert flights.read().count() == 9


def test_sparse_corrections_avoid_write_amplification(
    spark, settings, sample_dir, tmp_path
):
    flights = CurrentFlights(spark, str(tmp_path))
    feed_df = flight_feed(spark, sample_dir)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        flights.load(read_raw_flights(spark, sample_dir))
    (base_dir,) = flights.latest.folders_in_use()
    by_file = spark.read.parquet(base_dir).groupBy("_metadata.file_path")
    date_spans = values(
        by_file.agg(F.expr("datediff(max(FlightDate), min(FlightDate)) AS days")),
        "days",
    )
    assert len(date_spans) == 8
    assert max(date_spans) < sum(date_spans) / 4

    flights.apply(feed_df)

    (new_dir,) = set(flights.latest.folders_in_use()) - {base_dir}
    assert (
        spark.read.parquet(new_dir).count()
        < feed_df.count()
        < spark.read.parquet(base_dir).count() / 4
    )


def test_patches_are_compacted_after_reaching_threshold(spark, tmp_path):
    def make_df(numbers, text):
        return spark.sql(
            f"SELECT DATE '2020-01-06' AS day, explode(array({numbers})) AS number, '{text}' AS text"
        )

    table = PatchedTable(spark, str(tmp_path), "day", ["day", "number"])
    table.overwrite(make_df("NULL, 1, 2, 3, 4, 5, 6", "first"))
    table.merge(make_df("int(NULL)", "second"), stale=make_df("NULL, 1", ""))
    assert len(table.folders_in_use()) == 2
    expected = dict.fromkeys(range(2, 7), "first") | {None: "second"}
    assert sorted(values(table.read(), "number", "text"), key=str) == sorted(
        expected.items(), key=str
    )

    table.merge(make_df("1", "third"))
    (compacted_dir,) = table.folders_in_use()
    assert spark.read.parquet(compacted_dir).count() == 7
    assert dict(values(table.read(), "number", "text")) == expected | {1: "third"}


def test_last_id_does_not_scan_table(spark, tmp_path):
    FlightFact(spark, str(tmp_path)).load(
        make_raw_df(spark, make_flight(), make_flight())
    )
    table = FlightFact(spark, str(tmp_path)).table
    with inject_failure(table, "read"):
        assert table.last_id() == 2


def test_get_flights_as_of_returns_point_in_time_snapshot(spark):
    feed_df = make_feed_df(
        spark,
        make_message(1, minute=10, TaxiIn=6),
        make_message(2, minute=20, OriginAirportID=9),
    )
    history_df = build_flight_versions(make_raw_df(spark, make_flight()), feed_df)
    snapshots = [
        get_flights_as_of(history_df, F.lit(FEED_START + timedelta(minutes=minute)))
        for minute in (9, 10, 20)
    ]
    assert [
        sorted(values(clean_flights(snapshot_df), "TaxiIn"))
        for snapshot_df in snapshots
    ] == [[5], [6], [5, 6]]


def test_version_history_can_exceed_block_size(spark):
    feed_df = make_feed_df(
        spark, *(make_message(i, TaxiIn=i // 2) for i in range(10_000))
    )
    history = values(
        build_flight_versions(make_raw_df(spark), feed_df),
        "version_no",
        "message_id",
        "changed_columns",
    )
    assert sorted(history) == [
        (1, 0, None),
        *((i + 1, 2 * i, "TaxiIn") for i in range(1, 5000)),
    ]


def test_short_histories_use_one_shuffle_and_one_scan_per_table(spark, awkward_dir):
    plan = get_physical_plan(
        build_flight_versions(
            read_raw_flights(spark, awkward_dir), flight_feed(spark, awkward_dir)
        )
    )
    assert (
        plan.count("FileScan parquet"),
        plan.count("Exchange hashpartitioning"),
        plan.count("Sort ["),
    ) == (2, 1, 1)


def test_long_and_short_histories_are_versioned_consistently(spark):
    raw_df = make_raw_df(
        spark,
        *(
            make_flight(OriginAirportID=airport_id, TaxiIn=taxi_in)
            for airport_id in (1, 2)
            for taxi_in in (7, 8)
        ),
    )
    messages = [
        make_message(i, OriginAirportID=1, TaxiIn=8 + i // 4999) for i in range(5000)
    ]
    messages += [
        make_message(5000 + taxi_in, OriginAirportID=2, TaxiIn=taxi_in)
        for taxi_in in (9, 8, 9)
    ]
    history = values(
        build_flight_versions(raw_df, make_feed_df(spark, *messages)),
        "OriginAirportID",
        "version_no",
        "message_id",
    )
    assert sorted(history) == [(1, 1, None), (1, 2, 4999), (2, 1, None), (2, 2, 5009)]


def test_airport_day_is_deleted_when_no_flights_remain(spark, tmp_path):
    airport_days = CurrentAirportDays(spark, str(tmp_path))
    airport_days.load(make_raw_df(spark, make_flight(), make_flight(OriginAirportID=5)))
    airport_days.apply(
        make_feed_df(
            spark, make_message(1, DepTime=None), make_message(2, OriginAirportID=6)
        )
    )
    assert sorted(values(airport_days.read(), "ID_Aeropuerto", "refreshed")) == [
        (5, False),
        (6, True),
    ]


def test_overlapping_batches_with_retry_match_single_run(spark, awkward_dir, tmp_path):
    airport_days = CurrentAirportDays(spark, str(tmp_path))
    feed_df = flight_feed(spark, awkward_dir)
    airport_days.load(read_raw_flights(spark, awkward_dir))
    airport_days.apply(feed_df.filter("message_id > 2000"))

    before = airport_days.read().toArrow()
    with inject_failure(corrections, "refresh_groups"), pytest.raises(Stop):
        airport_days.apply(feed_df.filter("message_id < 3000"))
    assert_same_rows(airport_days.read(), before)

    airport_days.apply(feed_df.filter("message_id < 3000"))
    assert_same_rows(
        airport_days.read(),
        run_sql(load_sql_definition("refresh_airport_daily"), awkward_dir),
    )


def test_failed_merge_leaves_table_unchanged_and_can_be_retried(
    spark, awkward_dir, tmp_path
):
    flights = CurrentFlights(spark, str(tmp_path))
    feed_df = flight_feed(spark, awkward_dir)
    flights.load(read_raw_flights(spark, awkward_dir))
    flights.apply(feed_df.filter("message_id > 2000"))

    before = flights.read().toArrow()
    with inject_failure(flights.latest, "replace_days"), pytest.raises(Stop):
        flights.apply(feed_df.filter("message_id < 3000"))
    assert_same_rows(flights.read(), before)

    flights.apply(feed_df.filter("message_id < 3000"))
    assert_same_rows(
        flights.read(),
        run_sql(load_sql_definition("upsert_flight_corrections"), awkward_dir),
    )


def test_fact_ids_stay_contiguous_after_failure_and_replay(spark, tmp_path):
    fact = FlightFact(spark, str(tmp_path))
    fact.load(make_raw_df(spark, make_flight(), make_flight(FlightDate="soon")))
    feed_df = make_feed_df(
        spark,
        make_message(1),
        make_message(2, minute=9, OriginAirportID=8),
        make_message(3, minute=1, OriginAirportID=9),
    )

    with inject_failure(filesystem, "publish_text"), pytest.raises(Stop):
        fact.apply(feed_df)
    assert fact.apply(feed_df).count() == 2
    assert fact.apply(feed_df).isEmpty()
    assert sorted(values(fact.read(), "ID_Vuelo", "ID_Aeropuerto_Origen")) == [
        (1, 1),
        (2, 1),
        (3, 9),
        (4, 8),
    ]


@pytest.mark.parametrize(
    "job",
    [
        jobs.upsert_flight_corrections,
        jobs.refresh_airport_daily,
        jobs.extend_dim_airport,
    ],
)
def test_applying_feed_is_idempotent(spark, awkward_dir, tmp_path, job):
    first_result = job(spark, awkward_dir, str(tmp_path)).toArrow()
    assert_same_rows(job(spark, awkward_dir, str(tmp_path)), first_result)


@pytest.mark.parametrize(
    "job", [jobs.upsert_flight_corrections, jobs.refresh_airport_daily]
)
def test_result_is_unchanged_when_feed_exceeds_broadcast_limit(
    spark, settings, awkward_dir, monkeypatch, job
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 0)
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_same_rows(
            job(spark, awkward_dir),
            run_sql(load_sql_definition(job.__name__), awkward_dir),
        )


@pytest.mark.parametrize(
    ("stored", "sent", "updated"),
    [
        ({"CarrierDelay": 5}, {"WeatherDelay": 5}, [1]),
        ({"CancellationCode": None}, {"CancellationCode": ""}, [1]),
        (
            {"Origin": "AB", "OriginCityName": "C"},
            {"Origin": "A", "OriginCityName": "BC"},
            [1],
        ),
        ({"Distance": None, "TaxiIn": 0.0}, {"Distance": math.nan, "TaxiIn": -0.0}, []),
    ],
)
def test_only_changed_values_count_as_updates(spark, stored, sent, updated):
    raw_df = make_raw_df(spark, make_flight(**stored))
    feed_df = make_feed_df(spark, make_message(1, **sent))
    assert (
        values(corrections.restated_airline_months(raw_df, feed_df), "updated")
        == updated
    )
