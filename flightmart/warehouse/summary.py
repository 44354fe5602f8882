"""Single-scan aggregation of the cleaned flights into small summaries shared by several star schema tables."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.numbering import BLOCK_COLUMN, BlockSizes, get_block_id
from flightmart.warehouse.dimensions import (
    AIRLINE_ATTRIBUTES,
    AIRPORT_ATTRIBUTES,
    additive_measures,
)
from flightmart.workspace import checkpoint_and_measure

# The flight columns that determine the members of the carrier, airport and cancellation dimensions.
MEMBER_COLUMNS = (
    *AIRLINE_ATTRIBUTES.values(),
    *AIRPORT_ATTRIBUTES.values(),
    "CancellationCode",
)


@dataclass(frozen=True)
class FlightSummary:
    """Checkpointed flight ``totals`` by dimension members, by day and by block, plus row ``counts`` per condition."""

    totals: DataFrame
    n_blocks: int
    counts: Mapping[str, int]

    @classmethod
    def of(
        cls, flights: DataFrame, conditions: Mapping[str, Column]
    ) -> "FlightSummary":
        """Aggregate ``flights`` and count the rows that match each of the named ``conditions``."""
        grouped = flights.withColumn(
            BLOCK_COLUMN, get_block_id("src_order")
        ).groupingSets(
            [MEMBER_COLUMNS, ["FlightDate"], [BLOCK_COLUMN]],
            *MEMBER_COLUMNS,
            "FlightDate",
            BLOCK_COLUMN,
        )
        measures = additive_measures() | {
            name: F.count_if(condition) for name, condition in conditions.items()
        }
        totals, metrics = checkpoint_and_measure(
            grouped.agg(
                (F.grouping("FlightDate") == 0).alias("is_day"),
                (F.grouping(BLOCK_COLUMN) == 0).alias("is_block"),
                F.min("src_order").alias("src_order"),
                *(measure.alias(name) for name, measure in measures.items()),
            ),
            n_blocks=F.count_if("is_block"),
            **{
                name: F.expr(f"coalesce(sum({name}) FILTER (WHERE is_block), 0)")
                for name in conditions
            },
        )
        return cls(
            totals, metrics["n_blocks"], {name: metrics[name] for name in conditions}
        )

    def members(self) -> DataFrame:
        """Return the minimum ``src_order`` and the ``additive_measures`` per combination of ``MEMBER_COLUMNS``."""
        return self.totals.filter("NOT (is_day OR is_block)").select(
            *MEMBER_COLUMNS, "src_order", *additive_measures()
        )

    def days(self) -> DataFrame:
        """Return the distinct ``FlightDate`` values, including null."""
        return self.totals.filter("is_day").select("FlightDate")

    def blocks(self, counters: Mapping[str, str]) -> BlockSizes:
        """Return the block sizes for ``add_row_numbers_by_position``.

        ``counters`` maps each counter to the name of the condition that selects its rows. The least restrictive of
        these conditions must hold for every flight to be numbered.
        """
        sizes = [
            F.col(condition).alias(counter) for counter, condition in counters.items()
        ]
        n_rows = max(self.counts[condition] for condition in counters.values())
        return BlockSizes(
            self.totals.filter("is_block").select(BLOCK_COLUMN, *sizes),
            self.n_blocks,
            n_rows,
        )
