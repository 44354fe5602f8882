"""Consecutive row numbering without collecting a table into a single partition.

Rows are split into ordered ranges. Each range is numbered independently and then offset by the row count of
the preceding ranges.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flightmart.operators.joins import null_safe_join
from flightmart.operators.partitions import repartition_by_row_count
from flightmart.workspace import checkpoint, checkpoint_and_measure

BLOCK_BITS = 12
BLOCK_COLUMN = "_block"
ONE_TASK_BLOCKS = 100_000

# `monotonically_increasing_id` stores the row index in the lower 33 bits and the partition ID in the upper bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class BlockSizes:
    """Checkpointed per-block ``sizes``: ``n_blocks`` rows that summarise the ``n_rows`` rows to be numbered.

    ``sizes`` has any ``within`` columns, ``BLOCK_COLUMN``, and one column per counter with its row count in the block.
    """

    sizes: DataFrame
    n_blocks: int
    n_rows: int


def get_block_id(position: str) -> Column:
    """Return the ID of the block that contains ``position``."""
    return F.shiftright(position, BLOCK_BITS)


def add_row_numbers_by_position(
    rows: DataFrame,
    position: str,
    counters: str | Mapping[str, Column],
    within: Sequence[str] = (),
    blocks: BlockSizes | None = None,
) -> DataFrame:
    """Add 1-based row numbers per ``within`` group, ordered by the unique bigint ``position``.

    ``counters`` is the output column name, or a mapping of column names to conditions. A conditional counter numbers
    only the rows that match its condition and is null elsewhere; all counters share one shuffle. ``within``
    columns must not be null. The input is scanned twice, the first time for the positions and conditions only.
    Pass precomputed ``blocks`` to skip the first scan.
    """
    conditions = {counters: F.lit(True)} if isinstance(counters, str) else counters
    indicators = {
        name: F.when(condition, 1).cast("bigint")
        for name, condition in conditions.items()
    }
    return _compute_prefix_sums(
        rows.withColumns(indicators),
        position,
        list(indicators),
        list(within),
        depth=0,
        blocks=blocks,
    )


def add_exclusive_prefix_sum(
    rows: DataFrame, position: str, value_column: str, name: str
) -> DataFrame:
    """Add the sum of the non-null bigint ``value_column`` over all rows with a smaller unique bigint ``position``."""
    inclusive_sums = _compute_prefix_sums(
        rows.withColumn(name, F.col(value_column)), position, [name], [], depth=0
    )
    return inclusive_sums.withColumn(name, F.col(name) - F.col(value_column))


def _compute_prefix_sums(
    rows: DataFrame,
    position: str,
    columns: list[str],
    within: list[str],
    depth: int,
    blocks: BlockSizes | None = None,
) -> DataFrame:
    """Replace each non-null value in ``columns`` with its inclusive prefix sum, ordered by ``position``.

    Positions are unique, so a block has at most 2^BLOCK_BITS rows. Block offsets are themselves prefix sums over
    the smaller table of block totals, so they are computed recursively until that table is small enough.
    """
    block_column = f"_block{depth}"
    with_block_id = rows.withColumn(block_column, get_block_id(position))
    blocks = blocks or _compute_block_sizes(rows, position, columns, within)
    sizes = blocks.sizes.withColumnRenamed(BLOCK_COLUMN, block_column)
    sizes = sizes.withColumns({f"_own_{name}": F.col(name) for name in columns})
    is_small = blocks.n_blocks <= ONE_TASK_BLOCKS
    # Once all 64 bits are shifted out, each group has at most two blocks, regardless of the number of groups.
    if is_small or BLOCK_BITS * (depth + 1) >= 64:
        prefix_sums = sizes.withColumns(
            {
                name: F.sum(name).over(_cumulative_window(within, block_column))
                for name in columns
            }
        )
    else:
        prefix_sums = _compute_prefix_sums(
            sizes, block_column, columns, within, depth + 1
        )
    offsets = prefix_sums.selectExpr(
        *within,
        block_column,
        *(f"{name} - _own_{name} AS _before_{name}" for name in columns),
    )

    # Offsets too large to broadcast need no extra shuffle: the window uses the same partitioning as the join.
    block_window = _cumulative_window([*within, block_column], position)
    running_totals = {
        name: F.when(
            F.isnotnull(name), F.col(f"_before_{name}") + F.sum(name).over(block_window)
        )
        for name in columns
    }
    repartitioned = repartition_by_row_count(
        with_block_id, blocks.n_rows, *within, block_column
    )
    joined = repartitioned.join(
        offsets.hint("broadcast" if is_small else "shuffle_hash"),
        [*within, block_column],
    )
    return joined.withColumns(running_totals).to(rows.schema.toNullable())


def _compute_block_sizes(
    rows: DataFrame, position: str, columns: list[str], within: list[str]
) -> BlockSizes:
    sums = [F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in columns]
    sizes, metrics = checkpoint_and_measure(
        rows.groupBy(*within, get_block_id(position).alias(BLOCK_COLUMN)).agg(
            F.count("*").alias("_rows"), *sums
        ),
        n_blocks=F.count("*"),
        n_rows=F.expr("coalesce(sum(_rows), 0)"),
    )
    return BlockSizes(sizes.drop("_rows"), **metrics)


def _cumulative_window(partition_by: Sequence[str], order_by: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def add_row_numbers_by_order(
    rows: DataFrame, order_by: Sequence[Column | str], name: str, after: int = 0
) -> DataFrame:
    """Add row numbers starting at ``after + 1``, ordered by ``order_by``, which must not produce ties.

    Spark resamples the range boundaries of a sort on every execution, so the sorted rows are checkpointed before
    partition sizes are counted. This also evaluates the input only once, which suits aggregates. For a full fact
    table, ``add_row_numbers_by_position`` is cheaper because it does not materialise the table.
    """
    sorted_rows = checkpoint(
        rows.orderBy(*order_by).withColumn(name, F.monotonically_increasing_id())
    )
    sizes = dict(sorted_rows.groupBy(F.shiftright(name, _ROW_BITS)).count().collect())
    offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(max(sizes, default=0))),
        initial=after + 1,
    )
    offset_sql = f"array({', '.join(f'{offset}L' for offset in offsets)})[int(shiftright({name}, {_ROW_BITS}))]"
    return sorted_rows.withColumn(
        name, F.expr(f"{offset_sql} + ({name} & {2**_ROW_BITS - 1})")
    )


def add_running_total(
    rows: DataFrame, group: Sequence[str], order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add the running total (``reached``, including ties) and the ``total`` of ``value_column`` per ``group``.

    Rows are range-partitioned into roughly equal partitions regardless of their distribution, so a large group is
    summed by many tasks. The partitions are checkpointed because Spark resamples their boundaries on every execution.
    """
    partitioned = checkpoint(
        rows.repartitionByRange(*group, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    group_window = Window.partitionBy(*group)
    value_sum = F.sum(value_column)
    offsets = partitioned.groupBy(*group, "_slice").agg(
        (F.sum(value_sum).over(group_window.orderBy("_slice")) - value_sum).alias(
            "_before"
        ),
        F.sum(value_sum).over(group_window).alias("total"),
    )
    running_total = F.col("_before") + value_sum.over(
        Window.partitionBy(*group, "_slice").orderBy(*order_by)
    )
    joined = null_safe_join(partitioned, offsets, [*group, "_slice"])
    return joined.withColumn("reached", running_total).drop("_slice", "_before")
