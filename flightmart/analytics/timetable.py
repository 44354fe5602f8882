"""Timetable analytics: local timestamps, congestion and connections."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from flightmart.functions.clocks import (
    MINUTES_PER_DAY,
    clock_to_instant,
    nearest_instant,
    to_local_timestamp,
)
from flightmart.functions.numbers import sum_or_zero
from flightmart.operators.partitions import TASK_ROWS
from flightmart.operators.ranges import BLOCK_LENGTH, count_pairs_below, sum_in_range
from flightmart.workspace import checkpoint

_HUB_KEYS = ("airport_id", "airline")


def flight_local_times(
    flights: DataFrame, keep: Sequence[str] = ("src_order",)
) -> DataFrame:
    """Return the ``keep`` columns followed by each flight's HHMM times as local timestamps.

    HHMM values have no date, so each actual time resolves to the matching instant nearest its expected time.
    The time zone shift is local arrival minus local departure minus elapsed time.
    """
    return (
        flights.withColumn("scheduled", clock_to_instant("FlightDate", "CRSDepTime"))
        .withColumn(
            "departed",
            nearest_instant("DepTime", F.expr("scheduled + DepDelayMinutes")),
        )
        .withColumn(
            "arrived",
            nearest_instant("ArrTime", F.expr("departed + ActualElapsedTime")),
        )
        .select(
            *keep,
            to_local_timestamp("scheduled").alias("scheduled_departure"),
            to_local_timestamp("departed").alias("actual_departure"),
            to_local_timestamp("arrived").alias("actual_arrival"),
            F.expr("arrived - departed - ActualElapsedTime AS zone_shift_minutes"),
        )
    )


def route_zone_shifts(flights: DataFrame) -> DataFrame:
    """Return the most common time zone shift per route, breaking ties by the smallest value.

    The source data has no time zones. A flight that differs from its route's shift has an incorrect HHMM or elapsed
    time, or flew while only one of the two airports observed daylight saving time.
    """
    route_keys = ("OriginAirportID", "DestAirportID")
    most_common_shift = F.min_by(
        "zone_shift_minutes", F.struct(-F.col("flights"), "zone_shift_minutes")
    )
    return (
        flight_local_times(flights, keep=route_keys)
        .groupBy(*route_keys, "zone_shift_minutes")
        .agg(F.count("zone_shift_minutes").alias("flights"))
        .filter("flights > 0")
        .groupBy(*route_keys)
        .agg(
            most_common_shift.alias("zone_shift_minutes"),
            F.sum("flights").alias("flights"),
            (F.sum("flights") - F.max("flights")).alias("disagreeing_flights"),
        )
    )


def _aggregate_departures_by_minute(
    flights: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Count ``flights`` per airport and scheduled departure minute (``moment``), and compute any ``extra_aggs``."""
    return (
        flights.withColumn("moment", clock_to_instant("FlightDate", "CRSDepTime"))
        .groupBy(F.col("OriginAirportID").alias("airport_id"), "moment")
        .agg(F.count("moment").alias("flights"), *extra_aggs)
        .filter("flights > 0")
    )


def airport_peak_hours(flights: DataFrame, minutes: int = 60) -> DataFrame:
    """Find the sliding window of ``minutes`` with the most scheduled departures per airport and month (first on ties).

    Capacity planning uses this peak, which fixed hourly buckets understate when it crosses an hour boundary.
    """
    window_counts = sum_in_range(
        _aggregate_departures_by_minute(flights),
        ["airport_id"],
        "moment",
        "flights",
        (0, minutes - 1),
        "total",
    )
    month_start = F.trunc(
        F.date_from_unix_date(F.floor(F.col("moment") / MINUTES_PER_DAY)), "month"
    )
    return (
        window_counts.groupBy("airport_id", month_start.alias("month_start"), "total")
        .agg(F.min("moment").alias("moment"))
        .groupBy("airport_id", "month_start")
        .agg(
            F.max_by(to_local_timestamp("moment"), "total").alias("peak_start"),
            F.max("total").alias("peak_departures"),
        )
    )


def taxi_out_by_congestion(flights: DataFrame, within_minutes: int = 15) -> DataFrame:
    """Compute mean taxi-out and delay by airport and number of other departures scheduled within ``within_minutes``.

    Flights are pre-aggregated per airport and minute, so the cost does not grow with congestion.
    """
    minute_totals = _aggregate_departures_by_minute(
        flights,
        F.sum("TaxiOut").alias("taxi_out"),
        F.sum("DepDelayMinutes").alias("delay"),
    )
    return (
        sum_in_range(
            minute_totals,
            ["airport_id"],
            "moment",
            "flights",
            (-within_minutes, within_minutes),
            "around",
        )
        .groupBy("airport_id", F.expr("around - 1 AS nearby_departures"))
        .agg(
            F.sum("flights").alias("flights"),
            F.expr("sum(taxi_out) / sum(flights) AS mean_taxi_out"),
            F.expr("sum(delay) / sum(flights) AS mean_dep_delay"),
        )
    )


def missed_connections(
    flights: DataFrame,
    layover_range: tuple[int, int] = (45, 180),
    transfer_minutes: int = 30,
) -> DataFrame:
    """Count scheduled connections per airport and carrier, and those that delays cut to under ``transfer_minutes``.

    A connection is a same-carrier arrival and departure whose scheduled gap is within ``layover_range``. The number of
    pairs is quadratic in a hub's traffic, so they are counted with running sums and never materialised.
    """
    overnight_offset = F.expr(f"if(CRSArrTime < CRSDepTime, {MINUTES_PER_DAY}, 0)")
    movements = checkpoint(
        flights.withColumns(
            {
                "leaves": clock_to_instant("FlightDate", "CRSDepTime"),
                "lands": clock_to_instant("FlightDate", "CRSArrTime")
                + overnight_offset,
            }
        )
        .selectExpr(
            "Reporting_Airline AS airline",
            """stack(2, true, OriginAirportID, if(lands IS NULL, NULL, leaves), DepDelayMinutes,
                        false, DestAirportID, if(leaves IS NULL, NULL, lands), ArrDelayMinutes)
               AS (departs, airport_id, time, delay)""",
        )
        .filter("time IS NOT NULL")
    )
    stats = _collect_traffic_stats(movements, layover_range, transfer_minutes)
    return (
        _count_scheduled_connections(movements, layover_range, stats)
        .join(
            _count_missed_connections(
                movements, layover_range, transfer_minutes, stats
            ),
            list(_HUB_KEYS),
        )
        .filter("connections > 0")
    )


def _time_bucket_size(layover_range: tuple[int, int]) -> int:
    return isqrt(layover_range[1] - layover_range[0]) + 1


def _is_late_arrival(layover_range: tuple[int, int], transfer_minutes: int) -> Column:
    """Return a predicate for arrivals whose delay plus transfer time exceeds the minimum layover."""
    return F.expr(f"NOT departs AND delay + {transfer_minutes} > {layover_range[0]}")


def _collect_traffic_stats(
    movements: DataFrame, layover_range: tuple[int, int], transfer_minutes: int
) -> Row:
    """Collect counts of ``movements``, ``departures`` and ``late_arrivals``, plus a ``crowded`` flag for hub skew.

    A carrier rarely has two movements at an airport in the same minute, so pre-aggregating adds a shuffle for little
    gain. It only pays off for a skewed hub, where a single time block could exceed the per-task row budget.
    """
    block_counts = movements.groupBy(
        *_HUB_KEYS, F.floor(F.col("time") / BLOCK_LENGTH)
    ).agg(
        F.count("*").alias("movements"),
        F.count_if("departs").alias("departures"),
        F.count_if(_is_late_arrival(layover_range, transfer_minutes)).alias(
            "late_arrivals"
        ),
    )
    return block_counts.agg(
        *(
            sum_or_zero(name).alias(name)
            for name in ("movements", "departures", "late_arrivals")
        ),
        (
            F.count_if(
                F.col("movements") * _time_bucket_size(layover_range) > TASK_ROWS
            )
            > 0
        ).alias("crowded"),
    ).first()


def _count_scheduled_connections(
    movements: DataFrame, layover_range: tuple[int, int], stats: Row
) -> DataFrame:
    if stats.crowded:
        counts = movements.groupBy(*_HUB_KEYS, "time").agg(
            F.count_if("departs").alias("departures"),
            F.expr("count_if(NOT departs) AS arrivals"),
        )
        arrivals = F.col("arrivals")
    else:
        counts = movements.selectExpr(*_HUB_KEYS, "time", "int(departs) AS departures")
        arrivals = 1 - F.col("departures")
    onward_counts = sum_in_range(
        counts,
        _HUB_KEYS,
        "time",
        "departures",
        layover_range,
        "onward",
        n_rows=stats.movements,
    )
    return onward_counts.groupBy(*_HUB_KEYS).agg(
        F.sum(arrivals * F.col("onward")).alias("connections")
    )


def _count_missed_connections(
    movements: DataFrame,
    layover_range: tuple[int, int],
    transfer_minutes: int,
    stats: Row,
) -> DataFrame:
    """Count departures scheduled within an arrival's layover range that leave before its passengers can transfer."""
    min_layover, max_layover = layover_range
    departures = movements.filter("departs").selectExpr(
        *_HUB_KEYS, "time", "time + delay AS level"
    )
    # Delays are non-negative, so only departures scheduled before the transfer completes can be missed.
    late_arrivals = movements.filter(
        _is_late_arrival(layover_range, transfer_minutes)
    ).selectExpr(
        *_HUB_KEYS,
        f"time + {min_layover} AS first",
        f"time + floor(least({max_layover}, delay + {transfer_minutes})) AS last",
        f"time + delay + {transfer_minutes} AS level",
    )
    row_counts = (stats.departures, stats.late_arrivals)
    pair_counts = count_pairs_below(
        departures,
        late_arrivals,
        _HUB_KEYS,
        _time_bucket_size(layover_range),
        row_counts,
        stats.crowded,
    )
    return pair_counts.withColumnRenamed("pairs", "missed")
