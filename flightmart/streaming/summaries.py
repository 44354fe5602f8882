"""Streaming aggregates of the feed that account for corrections and redeliveries."""

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from flightmart.functions.calendar import parse_date, utc_day, utc_hour
from flightmart.functions.delays import is_severe_delay
from flightmart.operators.joins import broadcast_if_small
from flightmart.operators.latest import get_latest_per_key
from flightmart.operators.merging import refresh_groups
from flightmart.reports.standard import (
    flight_counts,
    with_cancelled_share,
    with_traffic_share,
)
from flightmart.schema import FLIGHT_KEY, MESSAGE_ORDER
from flightmart.sources.versioned import VersionedTable
from flightmart.streaming.live_table import SENT_DAY_COLUMN, StreamingTable
from flightmart.warehouse.cleaning import DEFAULT_RULES
from flightmart.warehouse.corrections import (
    build_airport_day_entries,
    current_airport_days,
    keyed_records,
)
from flightmart.warehouse.facts import AIRPORT_DAY_KEY
from flightmart.workspace import checkpoint, checkpoint_and_measure

LATE_AFTER_DAYS = 2

_SESSION_GAP = "INTERVAL 1 HOUR"


class StreamingSummary(StreamingTable):
    """An aggregate that logs the message fields it needs and recomputes each batch's affected groups from the log.

    The message-level log is append-only; only the small summary table is rewritten.
    """

    # Maps the summary's key columns, including `day_column`, to their names in the log.
    group: Mapping[str, str]

    def __init__(self, spark: SparkSession, folder: str):
        self.key = tuple(self.group)
        super().__init__(spark, folder)
        self.log = VersionedTable(spark, f"{folder}/log", self.group[self.day_column])

    @abstractmethod
    def log_entries(self, batch_df: DataFrame) -> DataFrame:
        """Select the rows and columns of a batch that the summary depends on."""

    @abstractmethod
    def summarise(self, entries: DataFrame) -> DataFrame:
        """Aggregate ``entries`` into summary rows. The input holds all log entries for each group it covers."""

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        entries = self.log_entries(batch_df)
        self.log.append(entries, batch_id)
        refresh_groups(self.table, self.log, entries, self.group, self.summarise)


class AirportDays(StreamingSummary):
    """Daily airport metrics from each flight's latest message, excluding flights whose latest message is not clean."""

    day_column = "ID_Tiempo"
    group = AIRPORT_DAY_KEY

    def log_entries(self, batch_df: DataFrame) -> DataFrame:
        return build_airport_day_entries(batch_df, MESSAGE_ORDER)

    def summarise(self, entries: DataFrame) -> DataFrame:
        return current_airport_days(entries, MESSAGE_ORDER)


class AirlineDays(StreamingSummary):
    """Flight and cancellation counts per carrier and day, from each flight's latest message, clean or not."""

    day_column = "FlightDate"
    group = {name: name for name in ("FlightDate", "Reporting_Airline")}

    def log_entries(self, batch_df: DataFrame) -> DataFrame:
        return keyed_records(batch_df).selectExpr(
            *FLIGHT_KEY, *MESSAGE_ORDER, "Cancelled"
        )

    def summarise(self, entries: DataFrame) -> DataFrame:
        return (
            get_latest_per_key(entries, FLIGHT_KEY, MESSAGE_ORDER)
            .groupBy(*self.group)
            .agg(*flight_counts())
        )


class AirlineReport(StreamingTable):
    """Traffic share and cancellation percentage per carrier, rebuilt from daily totals after each batch."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.days = AirlineDays(spark, f"{folder}/summary")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.update(batch_df, batch_id)
        by_airline = self.days.read().groupBy(
            F.col("Reporting_Airline").alias("aerolinea")
        )
        airline_totals = by_airline.agg(
            *(F.sum(name).alias(name) for name in ("total_vuelos", "vuelos_cancelados"))
        )
        report = with_cancelled_share(with_traffic_share(airline_totals))
        self.table.overwrite(
            report.select(
                "aerolinea",
                "total_vuelos",
                "porcentaje",
                "vuelos_cancelados",
                "porcentaje_cancelado",
            )
        )


class FeedHealth(StreamingSummary):
    """Counts of deliveries, distinct messages, clean messages and late reports per UTC hour and carrier."""

    day_column = SENT_DAY_COLUMN
    group = {name: name for name in (SENT_DAY_COLUMN, "hour_start", "airline")}

    def log_entries(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.select(
            utc_day("sent_at").alias(SENT_DAY_COLUMN),
            utc_hour("sent_at").alias("hour_start"),
            F.col("Reporting_Airline").alias("airline"),
            "message_id",
            DEFAULT_RULES.is_clean(batch_df).alias("is_clean"),
            (
                F.datediff(utc_day("sent_at"), parse_date("FlightDate"))
                >= LATE_AFTER_DAYS
            ).alias("is_late"),
        )

    def summarise(self, entries: DataFrame) -> DataFrame:
        messages = entries.groupBy(*entries.columns).agg(
            F.count("*").alias("deliveries")
        )
        return messages.groupBy(*self.group).agg(
            F.sum("deliveries").alias("deliveries"),
            F.count("*").alias("messages"),
            F.count_if("is_clean").alias("clean_messages"),
            F.count_if("is_late").alias("late_messages"),
        )


class SevereDelayHours(StreamingSummary):
    """Deduplicated reports of departure delays over one hour, aggregated by airport and UTC hour."""

    day_column = SENT_DAY_COLUMN
    group = {name: name for name in (SENT_DAY_COLUMN, "hour_start", "airport_id")}

    def log_entries(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.filter(is_severe_delay() & ~F.isnan("DepDelayMinutes")).select(
            utc_day("sent_at").alias(SENT_DAY_COLUMN),
            utc_hour("sent_at").alias("hour_start"),
            F.col("OriginAirportID").alias("airport_id"),
            *MESSAGE_ORDER,
            "DepDelayMinutes",
        )

    def summarise(self, entries: DataFrame) -> DataFrame:
        return (
            entries.distinct()
            .groupBy(*self.group)
            .agg(
                F.min("sent_at").alias("first_sent_at"),
                F.max("sent_at").alias("last_sent_at"),
                F.count("*").alias("messages"),
                F.max("DepDelayMinutes").alias("max_delay"),
            )
        )


class SevereDelayBursts(StreamingTable):
    """Bursts (sessions) of severe delay reports per airport, with at most one hour between consecutive reports.

    Messages in the same clock hour always share a burst, so only hourly totals are sessionized. Each batch recomputes
    only its own airports, from the earliest burst it can affect. A late message that bridges two bursts merges them.
    """

    day_column = SENT_DAY_COLUMN
    key = (SENT_DAY_COLUMN, "airport_id", "first_sent_at")

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = SevereDelayHours(spark, f"{folder}/summary")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self.hours.update(batch_df, batch_id)
        if not self.table.exists():
            self.table.overwrite(chain_bursts(self.hours.read()))
            return
        reports = self.hours.log_entries(batch_df).selectExpr(
            "airport_id", "sent_at AS since"
        )
        stale = checkpoint(
            _filter_ending_since(
                self.table,
                reports.withColumn("since", F.expr(f"since - {_SESSION_GAP}")),
            )
        )
        hourly_df = _filter_ending_since(
            self.hours.table, reports.union(stale.select("airport_id", "first_sent_at"))
        )
        self.table.merge(chain_bursts(hourly_df), stale)


def _filter_ending_since(table: VersionedTable, cutoffs: DataFrame) -> DataFrame:
    """For each airport in ``cutoffs``, return the hourly totals or bursts ending at or after its earliest ``since``."""
    earliest_cutoffs, metrics = checkpoint_and_measure(
        cutoffs.groupBy("airport_id").agg(F.min("since").alias("since")),
        day=F.min(utc_day("since")).cast("string"),
    )
    recent_df = table.read(table.days_from(metrics["day"]) if metrics["day"] else ())
    return recent_df.join(broadcast_if_small(earliest_cutoffs), "airport_id").filter(
        "last_sent_at >= since"
    )


def chain_bursts(hourly_df: DataFrame) -> DataFrame:
    """Sessionize each airport's hourly totals into bursts, assigning each burst to its UTC end date."""
    airport_window = Window.partitionBy("airport_id").orderBy("hour_start")
    exceeds_gap = F.col("first_sent_at") > F.lag("last_sent_at").over(
        airport_window
    ) + F.expr(_SESSION_GAP)
    return (
        hourly_df.withColumn("after_lull", exceeds_gap)
        .withColumn("burst", F.count_if("after_lull").over(airport_window))
        .groupBy("airport_id", "burst")
        .agg(
            F.min("first_sent_at").alias("first_sent_at"),
            F.max("last_sent_at").alias("last_sent_at"),
            F.sum("messages").alias("messages"),
            F.max("max_delay").alias("max_delay"),
        )
        .drop("burst")
        .withColumn(SENT_DAY_COLUMN, utc_day("last_sent_at"))
    )
