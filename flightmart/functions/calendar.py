"""Date, weekday and season expressions, all independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Season labels in calendar order, starting with winter (December to February).
SEASONS = ("Invierno", "Primavera", "Verano", "Otoño")

_ISO_DATE_PATTERN = r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"
_MICROS_PER_HOUR = 3_600_000_000


def parse_date(text: Column | str, date_format: str | None = None) -> Column:
    """Parse ``text`` as a date, returning null if invalid. Requires strict yyyy-MM-dd unless a format is given."""
    if date_format is not None:
        return F.try_to_date(text, date_format)
    return F.when(F.rlike(text, F.lit(_ISO_DATE_PATTERN)), F.try_to_date(text))


def iso_weekday(day: Column | str) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(day) + 1


def season(day: Column | str) -> Column:
    """Return a date's northern hemisphere season. Null dates map to autumn, the date dimension's default."""
    index = F.floor(F.month(day) % 12 / 3).cast("int")
    return F.coalesce(F.get(F.lit(list(SEASONS)), index), F.lit(SEASONS[-1]))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(_MICROS_PER_HOUR)))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86_400))
