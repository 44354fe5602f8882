"""Thresholds and labels for delays and cancellations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from flightmart.schema import CAUSE_COLUMNS

# Exclusive lower bounds for major and severe delays.
MAJOR_DELAY_MINUTES = 15
SEVERE_DELAY_MINUTES = 60

# Delay category labels, in order of increasing severity.
NO_DELAY = "Sin Retraso"
LIGHT_DELAY = "Retraso Leve"
MODERATE_DELAY = "Retraso Moderado"
SEVERE_DELAY = "Retraso Severo"

# Labels by cancellation code, and the fallback for unrecognised codes.
CANCELLATION_REASONS = {
    "A": "Problemas con la aerolínea",
    "B": "Condiciones climáticas",
    "C": "Problemas del sistema nacional de aviación",
    "D": "Otros",
    "Un": "Desconocido",
}
UNDEFINED_REASON = "Indefinido"


def is_major_delay() -> Column:
    """Return whether the flight departed more than 15 minutes late."""
    return F.expr(f"DepDelayMinutes > {MAJOR_DELAY_MINUTES}")


def is_severe_delay() -> Column:
    """Return whether the flight departed more than an hour late."""
    return F.expr(f"DepDelayMinutes > {SEVERE_DELAY_MINUTES}")


def is_cancelled() -> Column:
    """Return whether the flight was cancelled."""
    return F.expr("Cancelled = 1")


def is_diverted() -> Column:
    """Return whether the flight was diverted."""
    return F.expr("Diverted = 1")


def has_all_delay_causes() -> Column:
    """Return whether all five delay cause columns are non-null."""
    return F.expr(" AND ".join(f"{cause} IS NOT NULL" for cause in CAUSE_COLUMNS))


def sum_cause_minutes(cause: str) -> Column:
    """Sum the delay minutes in a cause column, keeping its name. Negative values are invalid and count as 0."""
    return F.expr(f"sum(if({cause} > 0, {cause}, 0)) AS {cause}")


def total_delay() -> Column:
    """Compute the warehouse's delay score: departure and arrival delay plus every cause except late aircraft.

    The causes break down the arrival delay, so they are double-counted. This is a severity score, not elapsed time.
    """
    return F.expr(
        "DepDelayMinutes + ArrDelayMinutes + CarrierDelay + WeatherDelay + NASDelay + SecurityDelay"
    )


def delay_category(total: Column) -> Column:
    """Map a total delay to its category label. Only 0 maps to ``NO_DELAY``; negative totals map to ``LIGHT_DELAY``."""
    return (
        F.when(total == 0, NO_DELAY)
        .when(total > SEVERE_DELAY_MINUTES, SEVERE_DELAY)
        .when(total > MAJOR_DELAY_MINUTES, MODERATE_DELAY)
        .when(total.isNotNull(), LIGHT_DELAY)
    )


def cancellation_reason(code: Column | str) -> Column:
    """Map a cancellation code to its label, using ``UNDEFINED_REASON`` for null or unrecognised codes."""
    labels = F.map_from_arrays(
        F.lit(list(CANCELLATION_REASONS)), F.lit(list(CANCELLATION_REASONS.values()))
    )
    return F.coalesce(F.try_element_at(labels, code), F.lit(UNDEFINED_REASON))
