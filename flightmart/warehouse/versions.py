"""Flight version history (SCD Type 2), used to reproduce past reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import broadcast_if_small
from flightmart.operators.latest import get_latest_per_key
from flightmart.operators.numbering import BLOCK_BITS, add_row_numbers_by_order
from flightmart.operators.partitions import repartition_by_row_count
from flightmart.schema import (
    FLIGHT_COLUMNS,
    FLIGHT_KEY,
    FLIGHT_VALUE_COLUMNS,
    MESSAGE_ORDER,
)
from flightmart.warehouse.corrections import has_flight_key, keyed_records
from flightmart.workspace import checkpoint

VERSION_COLUMNS = (
    "version_no",
    "message_id",
    "known_from",
    "known_to",
    "changed_columns",
)


def build_flight_versions(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the flight columns and ``VERSION_COLUMNS`` of every version, whether or not it passes cleaning.

    A flight's history is its latest raw record followed by its messages in order. Each record starts a new version
    unless it equals the previous one. A version is valid from its message timestamp until that of the next version;
    a raw version has no lower bound. Records are shuffled once, by flight key. Only skewed keys, with more records
    than fit in a block, use a slower block-based path, so there is no limit on the records per flight.
    """
    n_records = raw.count() + feed.count()
    sources = [
        keyed_records(records).withColumn("flight", F.xxhash64(*FLIGHT_KEY))
        for records in (raw, feed)
    ]
    key_counts = (
        DataFrame.union(*(records.select("flight") for records in sources))
        .groupBy("flight")
        .count()
    )
    skewed_keys = checkpoint(
        key_counts.filter(F.col("count") > 2**BLOCK_BITS).select("flight")
    )
    skew_lookup = broadcast_if_small(skewed_keys)
    regular, skewed = (
        [df.join(skew_lookup, "flight", how).drop("flight") for df in sources]
        for how in ("anti", "semi")
    )
    versions = _build_versions_by_flight(*regular, n_records)
    return (
        versions
        if skewed_keys.isEmpty()
        else versions.union(_build_versions_by_block(*skewed))
    )


def get_unkeyed_records(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the raw records and distinct messages excluded from the history because they lack a carrier or date."""
    return (
        raw.unionByName(feed, allowMissingColumns=True)
        .filter(~has_flight_key())
        .distinct()
    )


def get_flights_as_of(versions: DataFrame, as_of: Column) -> DataFrame:
    """Return the version of each flight that was current at ``as_of``, in the raw format that cleaning expects."""
    has_started = F.isnull("known_from") | (F.col("known_from") <= as_of)
    current = versions.filter(
        has_started & (F.isnull("known_to") | (F.col("known_to") > as_of))
    )
    return current.select(*FLIGHT_COLUMNS).withColumn(
        "FlightDate", F.col("FlightDate").cast("string")
    )


def _build_versions_by_flight(
    raw: DataFrame, feed: DataFrame, n_records: int
) -> DataFrame:
    """Build versions from keyed records with a single sort per flight.

    A redelivered message sorts directly after its duplicate, so it does not start a new version.
    """
    messages = feed.withColumn("is_raw", F.lit(False))
    records = messages.unionByName(
        raw.withColumn("is_raw", F.lit(True)), allowMissingColumns=True
    )
    flight_window = Window.partitionBy(*FLIGHT_KEY).orderBy(
        F.desc("is_raw"), "src_order", *MESSAGE_ORDER, *FLIGHT_VALUE_COLUMNS
    )
    with_previous = (
        repartition_by_row_count(records, n_records, *FLIGHT_KEY)
        .withColumn(
            "is_superseded", F.lead("is_raw", default=False).over(flight_window)
        )
        .filter("NOT is_superseded")
        .withColumn("neighbour", F.lag(F.struct(*FLIGHT_COLUMNS)).over(flight_window))
    )
    return (
        _filter_changed_records(with_previous)
        .withColumns(
            {
                "version_no": F.row_number().over(flight_window),
                "known_to": F.lead("sent_at").over(flight_window),
            }
        )
        .withColumnRenamed("sent_at", "known_from")
        .select(*FLIGHT_COLUMNS, *VERSION_COLUMNS)
    )


def _build_versions_by_block(raw: DataFrame, feed: DataFrame) -> DataFrame:
    """Build versions by sorting keyed records globally and comparing adjacent rows block by block."""
    latest_raw = get_latest_per_key(raw, FLIGHT_KEY, ["src_order"]).drop("src_order")
    records = feed.distinct().unionByName(latest_raw, allowMissingColumns=True)
    records = add_row_numbers_by_order(records, [*FLIGHT_KEY, *MESSAGE_ORDER], "place")
    changed_records = _filter_changed_records(
        _with_adjacent_row(records, FLIGHT_COLUMNS, -1)
    ).withColumnRenamed("place", "record")

    versions = add_row_numbers_by_order(changed_records, ["record"], "place")
    first_positions = checkpoint(
        versions.filter("changed_columns IS NULL").selectExpr(
            *FLIGHT_KEY, "place AS first_place"
        )
    )
    return (
        _with_adjacent_row(versions, [*FLIGHT_KEY, "sent_at"], 1)
        .withColumn("known_to", F.when(_is_same_flight(), F.col("neighbour.sent_at")))
        .join(first_positions, list(FLIGHT_KEY))
        .withColumns(
            {
                "version_no": F.expr("int(place - first_place + 1)"),
                "known_from": F.col("sent_at"),
            }
        )
        .select(*FLIGHT_COLUMNS, *VERSION_COLUMNS)
    )


def _filter_changed_records(records: DataFrame) -> DataFrame:
    """Keep the records that differ from the previous row (``neighbour``) and add their ``changed_columns``."""
    diff_exprs = ", ".join(
        f"if({name} <=> neighbour.{name}, NULL, '{name}')"
        for name in sorted(FLIGHT_VALUE_COLUMNS)
    )
    changed_columns = F.when(_is_same_flight(), F.expr(f"concat_ws(',', {diff_exprs})"))
    return (
        records.withColumn("changed_columns", changed_columns)
        .filter("NOT changed_columns <=> ''")
        .drop("neighbour")
    )


def _with_adjacent_row(df: DataFrame, columns: Sequence[str], offset: int) -> DataFrame:
    """Add the next or previous row as ``neighbour``, ordered by the gapless row number ``place``.

    Boundary rows are replicated into the adjacent block so that the lookup works across blocks.
    """
    row_block, overlap_block = (
        F.shiftright(F.col("place") - shift, BLOCK_BITS) for shift in (0, offset)
    )
    block_window = Window.partitionBy("block").orderBy("place")
    return (
        df.withColumn(
            "block", F.explode(F.array_distinct(F.array(row_block, overlap_block)))
        )
        .withColumn("neighbour", F.lead(F.struct(*columns), offset).over(block_window))
        .filter(F.col("block") == row_block)
        .drop("block")
    )


def _is_same_flight() -> Column:
    return F.expr(" AND ".join(f"{name} <=> neighbour.{name}" for name in FLIGHT_KEY))
