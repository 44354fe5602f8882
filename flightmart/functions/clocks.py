"""Arithmetic on local HHMM times, where 930 is 09:30 and 2400 is midnight at the end of the day.

Instants are represented as wall-clock minutes since 1970-01-01 00:00, independent of time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440
_MINUTES_PER_HALF_DAY = MINUTES_PER_DAY // 2

# Supported range of instants: the first minute of year 1 to the last minute of year 9999.
_FIRST_MOMENT = -1_035_593_280
_LAST_MOMENT = 4_223_371_679


def minute_of_day(hhmm_col: str) -> Column:
    """Convert an HHMM time to minutes since midnight (0 to 1440), or null if the value is fractional or invalid."""
    return F.expr(f"""CASE WHEN {hhmm_col} BETWEEN 0 AND 2400 THEN
            CASE WHEN {hhmm_col} = int({hhmm_col}) AND int({hhmm_col}) % 100 < 60
                 THEN int({hhmm_col} / 100) * 60 + int({hhmm_col}) % 100 END END""")


def clock_hour(hhmm_col: str) -> Column:
    """Extract the hour from an HHMM time (0 to 2359), ignoring any fraction. Null if the minutes are 60 or more."""
    return F.expr(
        f"CASE WHEN floor({hhmm_col}) % 100 < 60 THEN try_cast(floor({hhmm_col}) DIV 100 AS int) END"
    )


def clock_to_instant(date_col: str, hhmm_col: str) -> Column:
    """Combine a date and an HHMM time into wall-clock minutes since the epoch."""
    return F.unix_date(date_col).cast("bigint") * MINUTES_PER_DAY + minute_of_day(
        hhmm_col
    )


def nearest_instant(hhmm_col: str, expected: Column) -> Column:
    """Resolve an HHMM time to the matching instant nearest ``expected``, choosing the earlier one on a tie.

    Returns null outside the supported date range, for example after an implausibly long delay.
    """
    minute = minute_of_day(hhmm_col)
    epoch_days = F.ceil((expected - minute - _MINUTES_PER_HALF_DAY) / MINUTES_PER_DAY)
    in_range = expected.between(
        _FIRST_MOMENT + _MINUTES_PER_HALF_DAY, _LAST_MOMENT - _MINUTES_PER_HALF_DAY
    )
    return F.when(in_range, epoch_days * MINUTES_PER_DAY + minute)


def to_local_timestamp(instant_col: str) -> Column:
    """Convert wall-clock minutes since the epoch to a ``TIMESTAMP_NTZ``."""
    return F.expr(
        f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + {instant_col} * INTERVAL '1' MINUTE"
    )


def minutes_forward(start: Column, end: Column) -> Column:
    """Return the forward difference between two minute-of-day values, wrapping at midnight (0 to 1439)."""
    return F.pmod(end - start, F.lit(MINUTES_PER_DAY))


def signed_minute_diff(start: Column, end: Column) -> Column:
    """Return the shortest signed difference between two minute-of-day values (-720 to 719)."""
    return minutes_forward(start, end + _MINUTES_PER_HALF_DAY) - _MINUTES_PER_HALF_DAY
