"""Track airport attributes as a Type 2 slowly changing dimension."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import broadcast_if_small
from flightmart.operators.latest import get_latest_per_key
from flightmart.schema import ORIGIN_ATTRIBUTES
from flightmart.warehouse.cleaning import filter_valid_dates
from flightmart.workspace import checkpoint


def airport_attribute_history(flights: DataFrame) -> DataFrame:
    """Build versions of each airport's code, city, state and area, valid from ``valid_from`` until ``valid_to``.

    Each day uses its most frequent attribute combination, so an isolated typo does not create a version. Ties go
    to the last one in source order. Each window partition has at most one row per calendar day.
    """
    attribute_counts = (
        filter_valid_dates(flights)
        .withColumnsRenamed(
            {"OriginAirportID": "airport_id", "FlightDate": "valid_from"}
        )
        .groupBy("airport_id", "valid_from", *ORIGIN_ATTRIBUTES)
        .agg(F.count("*").alias("flights"), F.max("src_order").alias("last_seen"))
    )
    daily_attributes = get_latest_per_key(
        attribute_counts, ["airport_id", "valid_from"], ["flights", "last_seen"]
    )

    airport_window = Window.partitionBy("airport_id").orderBy("valid_from")
    attributes = F.struct(*ORIGIN_ATTRIBUTES)
    is_unchanged = attributes.eqNullSafe(F.lag(attributes).over(airport_window))
    changes = daily_attributes.withColumn("unchanged", is_unchanged).filter(
        "NOT unchanged"
    )
    return changes.select(
        "airport_id",
        F.row_number().over(airport_window).alias("version_no"),
        *ORIGIN_ATTRIBUTES,
        "valid_from",
        F.lead("valid_from").over(airport_window).alias("valid_to"),
    )


def with_airport_versions(flights: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``origin_version`` and ``dest_version`` from ``history`` as of each flight's date.

    A version is null if the flight date is null or precedes the airport's first version. The effective version is
    resolved once per airport and day, which turns the range join into an equi-join.
    """
    airport_days = filter_valid_dates(flights).selectExpr(
        "explode(array(OriginAirportID, DestAirportID)) AS airport_id", "FlightDate"
    )
    version_starts = history.selectExpr(
        "airport_id", "valid_from AS FlightDate", "version_no"
    )
    effective_versions = (
        airport_days.unionByName(version_starts, allowMissingColumns=True)
        .groupBy("airport_id", "FlightDate")
        .agg(F.max("version_no").alias("version_no"))
        .withColumn(
            "version_no",
            F.max("version_no").over(
                Window.partitionBy("airport_id").orderBy("FlightDate")
            ),
        )
    )
    lookup = broadcast_if_small(checkpoint(effective_versions))
    for airport_key, version_column in (
        ("OriginAirportID", "origin_version"),
        ("DestAirportID", "dest_version"),
    ):
        flights = flights.join(
            lookup.toDF(airport_key, "FlightDate", version_column),
            [airport_key, "FlightDate"],
            "left",
        )
    return flights
