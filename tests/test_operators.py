"""Tests for the generic operators against brute-force reference results."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from flightmart.operators import joins, numbering
from flightmart.operators.numbering import (
    add_row_numbers_by_position,
    add_row_numbers_by_order,
)
from flightmart.operators.ranges import count_pairs_below, sum_in_range
from tests.builders import values
from tests.compare import get_physical_plan

POSITIONS = sorted(
    {-(2**63), 2**63 - 1, *range(-5000, 9000, 7), *(2**power for power in range(63))}
)


@pytest.fixture
def shuffled(spark):
    return spark.createDataFrame(
        pa.table({"position": random.Random(1).sample(POSITIONS, len(POSITIONS))})
    )


@pytest.mark.parametrize("partitions", [1, 17])
def test_row_numbers_follow_position_regardless_of_partitioning(shuffled, partitions):
    numbered_df = add_row_numbers_by_position(
        shuffled.repartition(partitions), "position", "number"
    )
    assert sorted(values(numbered_df, "number", "position")) == list(
        enumerate(POSITIONS, 1)
    )


def test_row_numbering_recurses_above_block_limit(shuffled, monkeypatch):
    monkeypatch.setattr(numbering, "ONE_TASK_BLOCKS", 1)
    counters = {"number": F.lit(True), "even_number": F.expr("position % 2 = 0")}
    numbered_df = add_row_numbers_by_position(
        shuffled.withColumn("side", F.expr("position < 0")),
        "position",
        counters,
        ["side"],
    )

    counts, expected = Counter(), []
    for position in POSITIONS:
        is_negative = position < 0
        is_even = position % 2 == 0
        counts.update([is_negative, (is_negative, is_even)])
        expected.append(
            (
                position,
                counts[is_negative],
                counts[is_negative, True] if is_even else None,
            )
        )
    assert sorted(values(numbered_df, "position", "number", "even_number")) == expected


def test_ordered_row_numbers_are_contiguous_across_partitions(shuffled, settings):
    with settings({"spark.sql.adaptive.coalescePartitions.enabled": False}):
        numbered_df = add_row_numbers_by_order(
            shuffled.withColumn("tie", F.lit(0)),
            ["tie", "position"],
            "number",
            after=2**40,
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert sorted(values(numbered_df, "number", "position")) == list(
        enumerate(POSITIONS, 2**40 + 1)
    )


def test_broadcast_join_is_used_only_within_size_limit(spark, monkeypatch):
    def build_join():
        return spark.range(1000).join(joins.broadcast_if_small(spark.range(100)), "id")

    assert "BroadcastHashJoin" in get_physical_plan(build_join())
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
    assert "Broadcast" not in get_physical_plan(build_join())
    assert build_join().count() == 100


@pytest.mark.parametrize("reach", [(-3, 3), (4, 25), (-25, -4)])
def test_range_sums_span_block_boundaries(spark, reach):
    rng = random.Random(2)
    amounts = {
        (rng.randrange(2), rng.randrange(-60, 60)): rng.randrange(9) for _ in range(150)
    }
    rows = [(*key, amount) for key, amount in amounts.items()]
    df = spark.createDataFrame(rows, "site int, time long, amount long")

    range_sums = sum_in_range(
        df, ["site"], "time", "amount", reach, "total", block_length=10
    )

    assert sorted(values(range_sums, "site", "time", "total")) == [
        (
            site,
            time,
            sum(
                amounts.get((site, time + offset), 0)
                for offset in range(reach[0], reach[1] + 1)
            ),
        )
        for site, time in sorted(amounts)
    ]


@pytest.mark.parametrize("cell_length", [1, 5])
def test_count_pairs_below_matches_brute_force(spark, cell_length):
    rng = random.Random(3)
    points = [
        (rng.randrange(2), rng.randrange(-30, 30), rng.randrange(20) / 2)
        for _ in range(300)
    ]
    probes = [
        (site, start, start + rng.randrange(25), level)
        for site, start, level in rng.sample(points, 100)
    ]

    pair_counts = count_pairs_below(
        spark.createDataFrame(points, "site int, time long, level double"),
        spark.createDataFrame(probes, "site int, first long, last long, level double"),
        ["site"],
        cell_length,
    )

    assert dict(pair_counts.collect()) == Counter(
        site
        for site, start, end, threshold in probes
        for point_site, time, level in points
        if point_site == site and start <= time <= end and level < threshold
    )
