"""Aircraft rotation analytics: turnarounds, knock-on delays and utilisation.

Inputs are cleaned records with ``FlightDate`` still a string, so legs with the same unparseable date group together.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightmart.functions.calendar import parse_date
from flightmart.functions.clocks import minute_of_day, minutes_forward

_AIRCRAFT_DAY_KEYS = ("Tail_Number", "FlightDate")
_LEG_COLUMNS = (
    "OriginAirportID",
    "DestAirportID",
    "DepTime",
    "ArrTime",
    "DepDelayMinutes",
    "ArrDelayMinutes",
    "LateAircraftDelay",
    "ActualElapsedTime",
)

# Columns lagged from the previous leg, as output name -> source column.
_INBOUND_COLUMNS = {
    "inbound_src_order": "src_order",
    "inbound_airport_id": "DestAirportID",
    "inbound_delay": "ArrDelayMinutes",
    "inbound_clock": "ArrTime",
}


def _rotation_window() -> WindowSpec:
    return Window.partitionBy(*_AIRCRAFT_DAY_KEYS).orderBy("CRSDepTime")


def _deduplicate_legs(records: DataFrame) -> DataFrame:
    """Deduplicate each aircraft's legs, keeping the last record in source order.

    This limits skew: each aircraft-day has at most one row per scheduled departure time, even if a placeholder tail
    number accounts for a third of the table.
    """
    return (
        records.filter("Tail_Number IS NOT NULL")
        .groupBy(*_AIRCRAFT_DAY_KEYS, "CRSDepTime")
        .agg(
            F.max("src_order").alias("src_order"),
            *(F.max_by(name, "src_order").alias(name) for name in _LEG_COLUMNS)
        )
    )


def _legs_with_inbound(records: DataFrame) -> DataFrame:
    """Return deduplicated legs with columns from the aircraft's previous leg that day."""
    window = _rotation_window()
    inbound_cols = {
        name: F.lag(source_col).over(window)
        for name, source_col in _INBOUND_COLUMNS.items()
    }
    return _deduplicate_legs(records).withColumns(inbound_cols)


def aircraft_turnarounds(records: DataFrame) -> DataFrame:
    """Return legs that depart from the previous leg's destination, with ground time and inbound and outbound delays."""
    ground_minutes = minutes_forward(
        minute_of_day("inbound_clock"), minute_of_day("DepTime")
    )
    return (
        _legs_with_inbound(records)
        .filter("inbound_airport_id = OriginAirportID")
        .select(
            "src_order",
            "inbound_src_order",
            "Tail_Number",
            F.col("OriginAirportID").alias("airport_id"),
            "inbound_delay",
            F.col("DepDelayMinutes").alias("outbound_delay"),
            ground_minutes.alias("ground_minutes"),
        )
    )


def knock_on_delay_chains(records: DataFrame) -> DataFrame:
    """Return the root flight of each late-aircraft delay chain, with its affected leg count and knock-on minutes.

    A leg can only inherit delay from the previous leg, so this is a gaps-and-islands problem. A running count of
    non-inheriting legs assigns IDs to chains of any length without iteration. Most legs belong to no chain and are
    filtered out before the aggregation.
    """
    inherits_delay = F.expr(
        "(LateAircraftDelay > 0 AND inbound_delay > 0 AND inbound_airport_id = OriginAirportID) IS TRUE"
    )
    return (
        _legs_with_inbound(records)
        .withColumn("inherits", inherits_delay)
        .withColumn("chain", F.count_if(~F.col("inherits")).over(_rotation_window()))
        .withColumn(
            "passes_on", F.lead("inherits", default=False).over(_rotation_window())
        )
        .filter("inherits OR passes_on")
        .groupBy(*_AIRCRAFT_DAY_KEYS, "chain")
        .agg(
            F.min_by("src_order", "CRSDepTime").alias("root_src_order"),
            F.min_by("OriginAirportID", "CRSDepTime").alias("root_airport_id"),
            F.min_by("ArrDelayMinutes", "CRSDepTime").alias("root_delay"),
            F.count_if("inherits").alias("affected_legs"),
            F.expr(
                "sum(LateAircraftDelay) FILTER (WHERE inherits) AS knock_on_minutes"
            ),
        )
        .filter("affected_legs > 0")
        .select(
            "root_src_order",
            "Tail_Number",
            "root_airport_id",
            "root_delay",
            "affected_legs",
            "knock_on_minutes",
        )
    )


def aircraft_utilisation(records: DataFrame) -> DataFrame:
    """Compute monthly utilisation per aircraft: legs, block (gate-to-gate) hours and longest idle period.

    ``longest_idle_days`` is the longest run of days without a leg before any active day in the month, so it can extend
    into earlier months. Duplicate legs are counted once.
    """
    daily_totals = (
        _deduplicate_legs(records)
        .groupBy("Tail_Number", parse_date("FlightDate").alias("day"))
        .agg(F.count("*").alias("legs"), F.sum("ActualElapsedTime").alias("minutes"))
        .filter("day IS NOT NULL")
    )
    previous_day = F.lag("day").over(Window.partitionBy("Tail_Number").orderBy("day"))
    return (
        daily_totals.withColumn(
            "idle_days", F.coalesce(F.datediff("day", previous_day) - 1, F.lit(0))
        )
        .groupBy("Tail_Number", F.trunc("day", "month").alias("month_start"))
        .agg(
            F.sum("legs").alias("legs"),
            F.count("*").alias("active_days"),
            (F.sum("minutes") / 60).alias("block_hours"),
            (F.avg("minutes") / 60).alias("hours_per_active_day"),
            F.max("idle_days").alias("longest_idle_days"),
        )
    )
