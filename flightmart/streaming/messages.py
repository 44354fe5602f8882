"""Streaming tables with one row per message or per flight."""

from pyspark.sql import DataFrame

from flightmart.functions.calendar import utc_day
from flightmart.operators.merging import insert_if_absent, upsert_latest
from flightmart.schema import FLIGHT_KEY, MESSAGE_ORDER
from flightmart.streaming.live_table import SENT_DAY_COLUMN, StreamingTable
from flightmart.warehouse.cleaning import clean_flights
from flightmart.warehouse.corrections import keyed_records

_STATUS_EXPR = """CASE WHEN Cancelled = 1 THEN 'cancelled'
                  WHEN Diverted = 1 THEN 'diverted'
                  WHEN ArrTime IS NOT NULL THEN 'arrived'
                  WHEN DepTime IS NOT NULL THEN 'departed'
                  ELSE 'unknown' END AS status"""


class CleanMessages(StreamingTable):
    """Clean messages, deduplicated regardless of how often or how late they are redelivered.

    A redelivery keeps the original timestamp, so deduplication only needs to check messages from the same day.
    """

    day_column = SENT_DAY_COLUMN

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        insert_if_absent(
            self.table,
            clean_flights(batch_df).withColumn(SENT_DAY_COLUMN, utc_day("sent_at")),
            ["message_id"],
        )


class FlightStatus(StreamingTable):
    """The latest reported status of every flight. An older message never overwrites a newer one."""

    day_column = "FlightDate"
    key = FLIGHT_KEY

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        status_updates = keyed_records(batch_df).selectExpr(
            *FLIGHT_KEY,
            "message_id",
            "sent_at",
            "DestAirportID",
            "DepDelayMinutes",
            "ArrDelayMinutes",
            _STATUS_EXPR
        )
        upsert_latest(self.table, status_updates, MESSAGE_ORDER)
