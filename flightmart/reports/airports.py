"""Airport reports.

Time series are pre-aggregated to one row per airport and day. Window partitions are therefore bounded by the number
of days, so even a hub with a third of all flights causes no skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.functions import delays
from flightmart.functions.calendar import iso_weekday
from flightmart.functions.clocks import minute_of_day, signed_minute_diff
from flightmart.functions.numbers import round_half_up, sum_or_zero
from flightmart.warehouse.cleaning import filter_valid_dates

_CATEGORY_COLUMNS = {
    "no_delay": delays.NO_DELAY,
    "light": delays.LIGHT_DELAY,
    "moderate": delays.MODERATE_DELAY,
    "severe": delays.SEVERE_DELAY,
}


def aggregate_airport_days(flights: DataFrame, *measures: Column) -> DataFrame:
    """Aggregate the ``flights`` count and any additional measures by origin ``airport_id`` and ``flight_day``."""
    return (
        filter_valid_dates(flights)
        .groupBy(
            F.col("OriginAirportID").alias("airport_id"),
            F.col("FlightDate").alias("flight_day"),
        )
        .agg(F.count("*").alias("flights"), *measures)
    )


def delay_category_mix(flights: DataFrame) -> DataFrame:
    """Count flights by airport, weekday and delay category. Flights missing any delay cause are ``uncategorised``."""
    category = F.when(
        delays.has_all_delay_causes(), delays.delay_category(delays.total_delay())
    )
    return (
        filter_valid_dates(flights)
        .withColumn("category", category)
        .groupBy(
            F.col("OriginAirportID").alias("airport_id"),
            iso_weekday("FlightDate").alias("weekday"),
        )
        .agg(
            F.count("*").alias("flights"),
            *(
                F.expr(f"count_if(category = '{label}') AS {name}")
                for name, label in _CATEGORY_COLUMNS.items()
            ),
            F.expr("count_if(category IS NULL) AS uncategorised"),
        )
    )


def airport_two_way_traffic(flights: DataFrame) -> DataFrame:
    """Aggregate daily departures and arrivals per airport, attributing arrival delay and taxi-in to the destination."""
    movements = filter_valid_dates(flights).selectExpr(
        "FlightDate AS flight_day",
        """stack(2, OriginAirportID, true, DepDelayMinutes, TaxiOut,
                    DestAirportID, false, ArrDelayMinutes, TaxiIn) AS (airport_id, departs, delay, taxi)""",
    )
    return movements.groupBy("airport_id", "flight_day").agg(
        F.count_if("departs").alias("departures"),
        F.expr("count_if(NOT departs) AS arrivals"),
        F.expr("avg(delay) FILTER (WHERE departs) AS mean_dep_delay"),
        F.expr("avg(taxi) FILTER (WHERE departs) AS mean_taxi_out"),
        F.expr("avg(delay) FILTER (WHERE NOT departs) AS mean_arr_delay"),
        F.expr("avg(taxi) FILTER (WHERE NOT departs) AS mean_taxi_in"),
    )


def airport_rolling_delays(
    flights: DataFrame, window_sizes: Sequence[int] = (7, 28)
) -> DataFrame:
    """Compute rolling flight counts and mean departure delays per airport. ``window_sizes`` are in calendar days."""
    day_window = Window.partitionBy("airport_id").orderBy(F.unix_date("flight_day"))
    counts, means = {}, {}
    for days in window_sizes:
        rolling_window = day_window.rangeBetween(1 - days, 0)
        counts[f"flights_{days}d"] = F.sum("flights").over(rolling_window)
        means[f"mean_delay_{days}d"] = F.sum("delay").over(rolling_window) / F.sum(
            "flights"
        ).over(rolling_window)
    return (
        aggregate_airport_days(flights, F.sum("DepDelayMinutes").alias("delay"))
        .withColumns(counts | means)
        .drop("delay")
    )


def airport_disruption_spells(flights: DataFrame, min_days: int = 2) -> DataFrame:
    """Find streaks of consecutive days on which an airport's mean departure delay exceeded 15 minutes."""
    disrupted_days = aggregate_airport_days(
        flights,
        F.count_if(delays.is_severe_delay()).alias("severe_delays"),
        F.sum("DepDelayMinutes").alias("delay_minutes"),
        sum_or_zero("WeatherDelay").alias("weather_minutes"),
    ).filter(f"delay_minutes / flights > {delays.MAJOR_DELAY_MINUTES}")

    # Gaps and islands: the date minus the row number is constant within a streak, so it identifies the streak.
    streak_id = F.unix_date("flight_day") - F.row_number().over(
        Window.partitionBy("airport_id").orderBy("flight_day")
    )
    sum_columns = ("flights", "severe_delays", "delay_minutes", "weather_minutes")
    return (
        disrupted_days.withColumn("spell", streak_id)
        .groupBy("airport_id", "spell")
        .agg(
            F.min("flight_day").alias("first_day"),
            F.max("flight_day").alias("last_day"),
            F.expr("int(count(*)) AS spell_days"),
            *(F.sum(name).alias(name) for name in sum_columns),
        )
        .filter(f"spell_days >= {min_days}")
        .drop("spell")
    )


def unusual_airport_days(flights: DataFrame, iqr_multiplier: int = 3) -> DataFrame:
    """Find days whose mean departure delay is more than ``iqr_multiplier`` IQRs above the airport's upper quartile."""
    delay_window = Window.partitionBy("airport_id").orderBy("mean_delay")
    full_window = delay_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def quartile(number: int) -> Column:
        return F.max(
            F.expr(f"if(place = ceil(days * {number} / 4), mean_delay, NULL)")
        ).over(full_window)

    # Compare in whole hundredths so that floating-point error cannot flag a day that is exactly on the threshold.
    mean_delay, q1, q3 = (
        f"rint({name} * 100)"
        for name in ("mean_delay", "lower_quartile", "upper_quartile")
    )
    return (
        aggregate_airport_days(
            flights, round_half_up(F.avg("DepDelayMinutes")).alias("mean_delay")
        )
        .withColumns(
            {
                "place": F.row_number().over(delay_window),
                "days": F.count("*").over(full_window),
            }
        )
        .withColumns({"lower_quartile": quartile(1), "upper_quartile": quartile(3)})
        .filter(f"{mean_delay} > {q3} + {iqr_multiplier} * ({q3} - {q1})")
        .drop("place", "days")
    )


def diversion_airports(raw: DataFrame) -> DataFrame:
    """Count diversions by destination and diversion airport, with the mean delay from scheduled to actual arrival.

    Uses raw records because cleaning drops most diversions.
    """
    minutes_late = signed_minute_diff(
        minute_of_day("CRSArrTime"), minute_of_day("ArrTime")
    )
    diversions = (
        raw.filter(delays.is_diverted())
        .groupBy(
            F.col("DestAirportID").alias("dest_airport_id"),
            F.col("Div1AirportID").alias("diversion_airport_id"),
        )
        .agg(
            F.count("*").alias("diversions"),
            F.count(minutes_late).alias("timed_diversions"),
            F.avg(minutes_late).alias("mean_minutes_late"),
        )
    )
    share = F.col("diversions") / F.sum("diversions").over(
        Window.partitionBy("dest_airport_id")
    )
    return diversions.select(
        "dest_airport_id",
        "diversion_airport_id",
        "diversions",
        share.alias("share"),
        "timed_diversions",
        "mean_minutes_late",
    )
