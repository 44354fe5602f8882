"""Forecast daily departures per airport.

Recent counts at small airports are noisy, so each component is estimated from the most reliable data available:
the level from the last four weeks of network-wide traffic, weekly seasonality from the full network history, and
the airport's traffic share from its own history, exponentially weighted towards recent days.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.reports.airports import aggregate_airport_days
from flightmart.workspace import checkpoint_and_measure

_LEVEL_DAYS = 28
_SHARE_HALF_LIFE_DAYS = 56


def forecast_traffic(history: DataFrame, first_day: date, days: int) -> DataFrame:
    """Return ``forecast_flights`` per airport for ``days`` days from ``first_day``, given daily counts ``history``."""
    start = f"DATE '{first_day}'"
    history_with_age = history.selectExpr(
        "*", f"datediff({start}, flight_day) AS age"
    ).filter("age > 0")
    weighted_sum = F.expr(
        f"sum(flights * pow(0.5, age / {_SHARE_HALF_LIFE_DAYS})) AS weighted"
    )

    recent_sum = F.expr(f"sum(if(age <= {_LEVEL_DAYS}, flights, 0)) AS recent")
    network_stats = history_with_age.agg(
        F.expr("coalesce(max(age), 1) AS span"), recent_sum, weighted_sum
    ).first()
    level = (network_stats.recent or 0) / min(network_stats.span, _LEVEL_DAYS)
    seasonality = F.get(
        F.lit(_weekday_factors(history_with_age, network_stats.span)),
        F.weekday("flight_day"),
    )
    share = F.col("weighted") / (network_stats.weighted or 1)
    return (
        history_with_age.groupBy("airport_id")
        .agg(weighted_sum)
        .withColumn(
            "flight_day", F.expr(f"explode(sequence({start}, {start} + {days - 1}))")
        )
        .select(
            "airport_id",
            "flight_day",
            (level * seasonality * share).alias("forecast_flights"),
        )
    )


def _weekday_factors(history_with_age: DataFrame, span_days: int) -> list[float]:
    """Return each weekday's traffic relative to the daily average, Monday first, using only complete weeks."""
    complete_weeks = history_with_age.filter(f"age <= {span_days - span_days % 7}")
    counts = dict(
        complete_weeks.groupBy(F.weekday("flight_day")).agg(F.sum("flights")).collect()
    )
    return [
        7 * counts.get(weekday, 0) / sum(counts.values()) if counts else 1.0
        for weekday in range(7)
    ]


def backtest_traffic_forecast(flights: DataFrame, days: int = 28) -> DataFrame:
    """Hold out the last ``days`` days, forecast them from earlier data, and return forecast and actual counts."""
    daily_counts, metrics = checkpoint_and_measure(
        aggregate_airport_days(flights), last_day=F.max("flight_day").cast("string")
    )
    last_day = (
        date.fromisoformat(metrics["last_day"]) if metrics["last_day"] else date.max
    )
    return (
        forecast_traffic(daily_counts, last_day - timedelta(days - 1), days)
        .join(daily_counts, ["airport_id", "flight_day"], "left")
        .selectExpr(
            "airport_id",
            "flight_day",
            "coalesce(flights, 0) AS actual_flights",
            "forecast_flights",
        )
    )
