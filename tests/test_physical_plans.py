"""Tests for physical plan properties that affect job scalability."""

import math
import re

import pytest
from pyspark.sql import functions as F

from flightmart.analytics.timetable import missed_connections
from flightmart.catalog import JOBS
from flightmart.operators import joins, numbering, partitions
from flightmart.operators.latest import get_latest_per_key
from flightmart.quality.records import cleaning_rejects, repeated_flights
from flightmart.reports.routes import route_time_percentiles
from flightmart.schema import FLIGHT_COLUMNS, FLIGHT_KEY, MESSAGE_ORDER
from flightmart.sources import deliveries, multiline
from flightmart.sources.csv_records import parse_archived_lines
from flightmart.sources.deliveries import (
    find_header_candidates,
    parse_deliveries,
    read_lines,
)
from flightmart.sources.tables import (
    flight_feed,
    flight_files,
    flight_lines,
    read_raw_flights,
    store,
)
from flightmart.warehouse.cleaning import clean_flights, load_cleaned
from flightmart.warehouse.corrections import keyed_records
from flightmart.warehouse.facts import fact_flights
from flightmart.workspace import checkpoint
from tests.builders import make_cleaned_df, make_flight, values, write_csv
from tests.compare import get_physical_plan


def count_parquet_scans(plan):
    return plan.count("FileScan parquet")


def test_cleaning_does_not_shuffle(spark, sample_dir):
    assert "Exchange" not in get_physical_plan(load_cleaned(spark, sample_dir))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir):
    plan = get_physical_plan(JOBS["airport_delays"](spark, sample_dir), "formatted")
    assert "GreaterThanOrEqual(TaxiIn,0.0)" in re.search(r"PushedFilters: .*", plan)[0]
    assert re.search(r"ReadSchema: (.*)", plan)[1].count(":") == 13


def test_fact_flights_shuffles_once_by_block(spark, sample_dir):
    plan = get_physical_plan(fact_flights(load_cleaned(spark, sample_dir)))
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["_block0"]


@pytest.mark.parametrize(
    "name",
    [
        "route_overruns",
        "airline_calendar_rollup",
        "airline_monthly_scorecard",
        "airport_two_way_traffic",
        "airport_rolling_delays",
        "airport_disruption_spells",
        "unusual_airport_days",
        "repeated_flights",
        "taxi_out_by_congestion",
        "aircraft_turnarounds",
        "knock_on_delay_chains",
        "approx_distinct_traffic",
        "fit_delay_carryover",
    ],
)
def test_flights_are_scanned_once_and_preaggregated_before_shuffle(
    spark, sample_dir, name
):
    plan = get_physical_plan(JOBS[name](spark, sample_dir))
    assert count_parquet_scans(plan) == 1
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_movements_are_shuffled_once_per_count_before_replication_to_cells(
    spark, sample_dir
):
    plan = get_physical_plan(JOBS["missed_connections"](spark, sample_dir))
    last_partition_keys = re.findall(
        r"Exchange hashpartitioning\(.*?(\w+)#\w+, \d+\)", plan
    )
    assert sorted(last_partition_keys) == ["_block", "airline", "airline", "stretch"]


def test_both_connection_counts_scale_partitions_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(partitions, "TASK_ROWS", 2)
    plan = get_physical_plan(
        missed_connections(make_cleaned_df(spark, *[make_flight()] * 50))
    )
    assert re.findall(r"(?:_block|stretch)#\w+, (\d+)\), REPARTITION", plan) == [
        "50",
        "50",
    ]


def test_skewed_hub_movements_are_preaggregated_before_shuffle(spark):
    skewed_df = make_cleaned_df(spark, make_flight(ArrDelayMinutes=90)).withColumn(
        "copy", F.expr("explode(sequence(1, 100000))")
    )
    plan_fragments = get_physical_plan(missed_connections(skewed_df)).split(
        "Scan ExistingRDD"
    )
    map_stages = [
        fragment.rpartition("Exchange")[2]
        for fragment in plan_fragments
        if "Exchange" in fragment
    ]
    assert ["partial_" in stage for stage in map_stages] == [True, True]


def test_skewed_route_with_distinct_durations_is_ranked_across_tasks(
    spark, settings, sample_dir, monkeypatch
):
    hot_key_condition = "pmod(xxhash64(src_order), 3) = 0"
    overrides = {
        "Origin": f"if({hot_key_condition}, 'HOT', Origin)",
        "Dest": f"if({hot_key_condition}, 'HOT', Dest)",
    }
    overrides["ActualElapsedTime"] = "90 + abs(xxhash64(src_order, 1)) / 1e19"
    flights = load_cleaned(spark, sample_dir).withColumns(
        {name: F.expr(value) for name, value in overrides.items()}
    )
    checkpoints = []

    def checkpoint_spy(df):
        checkpoints.append((get_physical_plan(df), checkpoint(df)))
        return checkpoints[-1][1]

    monkeypatch.setattr(numbering, "checkpoint", checkpoint_spy)
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        route = route_time_percentiles(flights).filter("Origin = 'HOT'").first()

    durations = sorted(values(flights.filter("Origin = 'HOT'"), "ActualElapsedTime"))
    assert route[2:6] == (
        len(durations),
        *(
            durations[math.ceil(len(durations) * percentile / 100) - 1]
            for percentile in (50, 80, 95)
        ),
    )
    ((plan, checkpointed_df),) = checkpoints
    assert (
        max(
            values(
                checkpointed_df.filter("Origin = 'HOT'").groupBy("_slice").count(),
                "count",
            )
        )
        < len(durations) / 2
    )
    assert count_parquet_scans(plan) == 1
    assert "partial_" in plan.rpartition("Exchange")[2]
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_row_numbering_scales_partitions_with_input_size(spark, settings):
    with settings({"spark.sql.shuffle.partitions": 2}):
        numbered_df = numbering.add_row_numbers_by_position(
            spark.range(6 * partitions.TASK_ROWS), "id", "number"
        )
        rows_per_task = values(
            numbered_df.filter("number = id + 1")
            .groupBy(F.spark_partition_id())
            .count(),
            "count",
        )
    assert sum(rows_per_task) == 6 * partitions.TASK_ROWS
    assert max(rows_per_task) < 2 * partitions.TASK_ROWS


def test_multiline_records_in_one_split_are_assembled_across_tasks(
    spark, tmp_path, monkeypatch
):
    records = [f'"a\nb\nc",{index}' for index in range(15_000)]
    write_csv(tmp_path / "flights.csv", *records, header=["Origin", "Year"])
    rows_per_task = []

    def store_spy(df, *args):
        stored_df = store(df, *args)
        rows_per_task.extend(
            values(stored_df.groupBy(F.input_file_name()).count(), "count")
        )
        return stored_df

    monkeypatch.setattr(partitions, "TASK_ROWS", 2000)
    monkeypatch.setattr(multiline, "store", store_spy)
    assembled_df = multiline.assemble_records(read_lines(spark, str(tmp_path)))
    assert values(assembled_df, "record_text") == ["Origin,Year", *records]
    assert max(rows_per_task) < 0.7 * sum(rows_per_task)


def test_delay_chains_filter_legs_before_aggregation(spark, awkward_dir):
    plan = get_physical_plan(JOBS["knock_on_delay_chains"](spark, awkward_dir))
    assert re.search(
        r"(?s)partial_min_by.*Filter \(inherits\S* OR ", plan.partition("Window")[0]
    )


def test_headers_are_found_without_sorting_lines(spark, tmp_path):
    write_csv(
        tmp_path / "flights.csv", *(make_flight(Distance=miles) for miles in range(100))
    )
    candidates = find_header_candidates(read_lines(spark, str(tmp_path)))
    assert "Sort" not in get_physical_plan(candidates)
    assert candidates.count() == 2


def test_parsing_many_files_with_few_layouts_does_not_shuffle_lines(
    spark, settings, tmp_path, monkeypatch
):
    for index in range(120):
        write_csv(
            tmp_path / f"{index}.csv", make_flight(), header=FLIGHT_COLUMNS[index % 2 :]
        )
    plans = []

    def store_spy(df, *args):
        plans.append(get_physical_plan(df, "formatted"))
        return store(df, *args)

    # Broadcasting a full column layout per file would take 20 times this limit.
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 4000)
    monkeypatch.setattr(deliveries, "store", store_spy)
    with settings({"spark.sql.autoBroadcastJoinThreshold": -1}):
        records = parse_deliveries(read_lines(spark, str(tmp_path))).records
        plans.append(get_physical_plan(records, "formatted"))
    assert records.count() == 120
    assert not any(
        re.search(r"\) Exchange\nInput .*record_text", plan) for plan in plans
    )


def test_flight_versions_are_partially_deduplicated_before_shuffle(spark, sample_dir):
    plan = get_physical_plan(
        get_latest_per_key(flight_feed(spark, sample_dir), FLIGHT_KEY, MESSAGE_ORDER)
    )
    assert re.search("WindowGroupLimit.*Partial", plan.rpartition("Exchange")[2])


def test_lines_are_parsed_once_when_result_is_filtered(spark, sample_dir):
    records = parse_archived_lines(
        flight_files(spark, sample_dir), flight_lines(spark, sample_dir)
    )
    plan = get_physical_plan(records.filter("reason IS NULL AND DepTime > 0"))
    assert plan.count("read_records(") == 1
    assert "hashpartitioning" not in plan


@pytest.mark.parametrize(
    "step", [clean_flights, cleaning_rejects, keyed_records, repeated_flights]
)
def test_wide_row_codegen_stays_below_jit_method_size_limit(
    spark, settings, sample_dir, step
):
    with settings({"spark.sql.adaptive.enabled": False}):
        generated_code = get_physical_plan(
            step(read_raw_flights(spark, sample_dir)), "codegen"
        )
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code))) < 8000
