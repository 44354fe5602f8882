"""Carrier reports. Flights are aggregated first, so window functions run only on aggregated rows."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import delays
from flightmart.functions.calendar import season
from flightmart.functions.numbers import percentage
from flightmart.schema import CAUSE_COLUMNS
from flightmart.warehouse.cleaning import filter_valid_dates
from flightmart.warehouse.corrections import keyed_records

_ROLLUP_LEVELS = ["month", "quarter", "year", "airline", "total"]


def airline_calendar_rollup(flights: DataFrame) -> DataFrame:
    """Aggregate flights, delays and routes by carrier and month, with subtotals and a grand total.

    The rollup replicates each input row once per level, so flights are pre-aggregated by route and month.
    """
    route_months = (
        filter_valid_dates(flights)
        .groupBy(
            F.col("Reporting_Airline").alias("airline"),
            F.trunc("FlightDate", "month").alias("month_start"),
            "OriginAirportID",
            "DestAirportID",
        )
        .agg(
            F.count("*").alias("flights"),
            F.count_if(delays.is_major_delay()).alias("major_delays"),
            F.count_if(delays.is_severe_delay()).alias("severe_delays"),
            F.sum("DepDelayMinutes").alias("dep_delay"),
            F.sum("ArrDelayMinutes").alias("arr_delay"),
        )
        .withColumns(
            {
                f"flight_{part}": F.expr(f"{part}(month_start)")
                for part in ("year", "quarter", "month")
            }
        )
    )
    totals = route_months.rollup(
        "airline", "flight_year", "flight_quarter", "flight_month"
    ).agg(
        F.get(F.lit(_ROLLUP_LEVELS), F.bit_count(F.grouping_id())).alias("level"),
        F.sum("flights").alias("flights"),
        F.sum("major_delays").alias("major_delays"),
        F.sum("severe_delays").alias("severe_delays"),
        F.expr("count(DISTINCT OriginAirportID, DestAirportID) AS routes"),
        F.expr("sum(dep_delay) / sum(flights) AS mean_dep_delay"),
        F.expr("sum(arr_delay) / sum(flights) AS mean_arr_delay"),
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def airline_monthly_scorecard(flights: DataFrame) -> DataFrame:
    """Return each carrier's monthly on-time rate, rank and traffic share, with its prior-month and prior-year rates."""
    monthly_stats = (
        filter_valid_dates(flights)
        .groupBy(
            F.col("Reporting_Airline").alias("airline"),
            F.trunc("FlightDate", "month").alias("month_start"),
        )
        .agg(
            F.count("*").alias("flights"),
            F.count_if(~delays.is_major_delay()).alias("on_time"),
        )
        .withColumn("on_time_pct", percentage(F.col("on_time"), F.col("flights")))
    )
    month_window = Window.partitionBy("month_start")
    airline_window = Window.partitionBy("airline").orderBy(
        F.expr("year(month_start) * 12 + month(month_start)")
    )
    # With billions of flights, doubles could produce false ties; 25 decimal places keep the ratios distinct.
    on_time_ratio = F.expr(
        "CAST(on_time AS decimal(38, 25)) / CAST(flights AS decimal(13, 0))"
    )
    return monthly_stats.select(
        "airline",
        "month_start",
        "flights",
        percentage(F.col("flights"), F.sum("flights").over(month_window)).alias(
            "traffic_pct"
        ),
        "on_time_pct",
        F.rank().over(month_window.orderBy(on_time_ratio.desc())).alias("on_time_rank"),
        F.max("on_time_pct")
        .over(airline_window.rangeBetween(-1, -1))
        .alias("previous_month_pct"),
        F.max("on_time_pct")
        .over(airline_window.rangeBetween(-12, -12))
        .alias("previous_year_pct"),
    )


def delay_cause_shares(flights: DataFrame) -> DataFrame:
    """Break down each carrier's delay minutes by cause, using only flights that report all five causes."""
    totals = (
        flights.filter(delays.has_all_delay_causes())
        .groupBy(F.col("Reporting_Airline").alias("airline"))
        .agg(
            *(
                F.expr(f"count_if({cause} > 0) AS {cause}_flights")
                for cause in CAUSE_COLUMNS
            ),
            *(delays.sum_cause_minutes(cause) for cause in CAUSE_COLUMNS),
        )
    )
    stack_args = ", ".join(
        f"'{cause}', {cause}_flights, {cause}" for cause in CAUSE_COLUMNS
    )
    return totals.selectExpr(
        "airline",
        f"stack({len(CAUSE_COLUMNS)}, {stack_args}) AS (cause, affected_flights, delay_minutes)",
        f"{' + '.join(CAUSE_COLUMNS)} AS all_minutes",
    ).selectExpr(
        "* EXCEPT (all_minutes)", "try_divide(delay_minutes, all_minutes) AS share"
    )


def cancellation_reasons_by_season(raw: DataFrame) -> DataFrame:
    """Count cancellations by carrier, season and reason. Uses raw records because cleaning drops most cancellations."""
    reason = F.when(
        delays.is_cancelled(), delays.cancellation_reason("CancellationCode")
    )
    return (
        keyed_records(raw)
        .withColumns(
            {
                "airline": F.col("Reporting_Airline"),
                "season": season("FlightDate"),
                "reason": reason,
            }
        )
        .groupBy("airline", "season", "reason")
        .agg(F.count("*").alias("flights"))
        .withColumn(
            "scheduled_flights",
            F.sum("flights").over(Window.partitionBy("airline", "season")),
        )
        .filter("reason IS NOT NULL")
        .withColumnRenamed("flights", "cancelled_flights")
        .withColumn(
            "cancelled_pct",
            percentage(F.col("cancelled_flights"), F.col("scheduled_flights")),
        )
    )


def adjusted_airline_delays(flights: DataFrame) -> DataFrame:
    """Compare each carrier's departure delay with that of other carriers at the same airports on the same days.

    An unadjusted ranking penalises carriers for congested hubs and bad weather. ``excess_delay`` controls for both.
    A flight counts as ``compared`` only if another carrier departed from the same airport that day.
    """
    airport_day_window = Window.partitionBy("OriginAirportID", "FlightDate")
    peer_totals = {
        name: F.sum(name).over(airport_day_window) - F.col(name)
        for name in ("flights", "delay")
    }
    return (
        filter_valid_dates(flights)
        .groupBy(
            F.col("Reporting_Airline").alias("airline"), "OriginAirportID", "FlightDate"
        )
        .agg(F.count("*").alias("flights"), F.sum("DepDelayMinutes").alias("delay"))
        .withColumn(
            "peer_delay", F.try_divide(peer_totals["delay"], peer_totals["flights"])
        )
        .withColumn("compared", F.nvl2("peer_delay", "flights", F.lit(0)))
        .groupBy("airline")
        .agg(
            F.sum("flights").alias("flights"),
            F.sum("compared").alias("compared"),
            F.expr(
                "try_divide(sum(delay) FILTER (WHERE compared > 0), sum(compared))"
            ).alias("mean_delay"),
            F.expr("try_divide(sum(peer_delay * compared), sum(compared))").alias(
                "peer_delay"
            ),
        )
        .withColumn("excess_delay", F.col("mean_delay") - F.col("peer_delay"))
    )
