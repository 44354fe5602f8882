"""Tests for incremental stream processing and recovery from mid-batch failures."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from flightmart.definitions import load_sql_definition
from flightmart.sources import filesystem
from flightmart.sources.deliveries import stream_lines
from flightmart.sources.tables import read_flight_feed_stream
from flightmart.streaming import jobs, summaries
from flightmart.streaming.landing import LandedFlights
from flightmart.streaming.messages import CleanMessages, FlightStatus
from flightmart.streaming.summaries import (
    AirlineReport,
    AirportDays,
    FeedHealth,
    SevereDelayBursts,
    chain_bursts,
)
from tests.builders import (
    make_feed_df,
    make_flight,
    make_message,
    values,
    write_csv,
    write_table,
)
from tests.compare import assert_same_rows, run_sql
from tests.faults import inject_failure


@pytest.mark.parametrize(
    ("kind", "name", "commits_per_batch"),
    [
        (CleanMessages, "stream_clean_flights", 1),
        (FlightStatus, "stream_latest_flight_state", 1),
        (AirportDays, "stream_airport_daily", 2),
        (FeedHealth, "stream_feed_health", 2),
        (AirlineReport, "stream_airline_report", 3),
        (SevereDelayBursts, "stream_severe_delay_bursts", 3),
    ],
)
def test_stream_recovers_from_second_batch_failure_with_exactly_once_results(
    spark, awkward_dir, tmp_path, kind, name, commits_per_batch
):
    feed_df = read_flight_feed_stream(spark, awkward_dir, files_per_batch=1)
    last_commit = 2 * commits_per_batch
    with inject_failure(filesystem, "publish_text", last_commit), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        kind(spark, str(tmp_path)).catch_up(feed_df)
    assert_same_rows(
        kind(spark, str(tmp_path)).catch_up(feed_df),
        run_sql(load_sql_definition(name), awkward_dir),
    )


def test_late_message_merges_two_bursts(spark, tmp_path):
    def ingest_and_get_burst_sizes(*minutes):
        messages = [
            make_message(int(minute), minute, DepDelayMinutes=61) for minute in minutes
        ]
        data_dir = write_table(tmp_path / "data", "flight_feed", messages)
        bursts_df = jobs.stream_severe_delay_bursts(spark, data_dir, f"{tmp_path}/out")
        return values(bursts_df.orderBy("first_sent_at"), "messages")

    assert ingest_and_get_burst_sizes(0, 120, 180.001) == [1, 1, 1]
    assert ingest_and_get_burst_sizes(60, 0) == [3, 1]


def test_batch_recomputes_only_affected_bursts(spark, tmp_path, monkeypatch):
    def make_delays_df(*pairs):
        messages = (
            make_message(minute, minute, OriginAirportID=airport, DepDelayMinutes=61)
            for airport, minute in pairs
        )
        return make_feed_df(spark, *messages)

    def spy_chain_bursts(hourly_df):
        captured_rows.extend(values(hourly_df, "airport_id", "messages"))
        return chain_bursts(hourly_df)

    bursts = SevereDelayBursts(spark, str(tmp_path))
    captured_rows = []
    bursts.update(make_delays_df((1, 0), (1, 1400), (1, 1401), (1, 1450), (2, 1460)), 0)
    monkeypatch.setattr(summaries, "chain_bursts", spy_chain_bursts)
    bursts.update(make_delays_df((1, 1510)), 1)

    assert sorted(captured_rows) == [(1, 1), (1, 1), (1, 2)]
    assert sorted(values(bursts.read(), "airport_id", "messages")) == [
        (1, 1),
        (1, 4),
        (2, 1),
    ]


def test_each_landing_file_is_loaded_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    table = LandedFlights(spark, f"{tmp_path}/out")
    lines_df = stream_lines(spark, str(landing_dir), files_per_batch=1)
    assert table.catch_up(lines_df).isEmpty()

    # The truncated line is synthetic test data.
    write_csv(landing_dir / "first.csv", make_flight(), make_flight(), "cut,off")
    with inject_failure(filesystem, "publish_text", 2), pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        table.catch_up(lines_df)
    write_csv(
        landing_dir / "second.csv", "XYZ,2020-01-07", header=("Origin", "FlightDate")
    )

    assert sorted(values(table.catch_up(lines_df), "Origin")) == ["AAA", "AAA", "XYZ"]
    assert values(table.quarantine.read(), "line_number", "record_text") == [
        (4, "cut,off")
    ]


def backdate(path):
    os.utime(path, (time.time() - 366 * 86_400,) * 2)


@pytest.mark.parametrize(
    ("job", "flights"),
    [
        (jobs.stream_clean_flights, "count(*)"),
        (jobs.stream_latest_flight_state, "count(*)"),
        (jobs.stream_airport_daily, "sum(Vuelos_Atendidos)"),
        (jobs.stream_airline_report, "sum(total_vuelos)"),
        (jobs.stream_severe_delay_bursts, "sum(messages)"),
        (jobs.stream_feed_health, "sum(deliveries)"),
    ],
)
def test_backdated_feed_file_is_read_exactly_once(spark, tmp_path, job, flights):
    data_dir = write_table(
        tmp_path / "data", "flight_feed", [make_message(1, DepDelayMinutes=61)]
    )
    job(spark, data_dir, f"{tmp_path}/out")
    write_table(
        tmp_path / "data",
        "flight_feed",
        [make_message(2, OriginAirportID=7, DepDelayMinutes=61)],
    )
    backdate(tmp_path / "data" / "flight_feed.parquet" / "part-1.parquet")
    for _ in range(2):
        assert (
            job(spark, data_dir, f"{tmp_path}/out").selectExpr(flights).first()[0] == 2
        )


def test_backdated_landing_file_is_loaded_exactly_once(spark, tmp_path):
    write_csv(tmp_path / "landing" / "new.csv", make_flight())
    table = LandedFlights(spark, f"{tmp_path}/out")
    lines_df = stream_lines(spark, f"{tmp_path}/landing", 10)
    table.catch_up(lines_df)
    write_csv(tmp_path / "landing" / "backfill.csv", make_flight(), make_flight())
    backdate(tmp_path / "landing" / "backfill.csv")
    assert [table.catch_up(lines_df).count() for _ in range(2)] == [3, 3]


def test_running_stream_processes_new_files(spark, tmp_path):
    data_dir = write_table(
        tmp_path / "data", "flight_feed", [make_message(1, ArrTime=None)]
    )
    status = FlightStatus(spark, f"{tmp_path}/out")
    query = status.follow(
        read_flight_feed_stream(spark, data_dir), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        assert values(status.read(), "status") == ["departed"]
        write_table(tmp_path / "data", "flight_feed", [make_message(2, minute=90)])
        query.processAllAvailable()
        assert values(status.read(), "status") == ["arrived"]
    finally:
        query.stop()
