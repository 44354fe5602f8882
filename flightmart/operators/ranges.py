"""Time-range aggregations that avoid materialising the row pairs of a range join."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.partitions import repartition_by_row_count

BLOCK_LENGTH = 10_080


def sum_in_range(
    rows: DataFrame,
    group: Sequence[str],
    time_column: str,
    value_column: str,
    bounds: tuple[int, int],
    name: str,
    block_length: int = BLOCK_LENGTH,
    n_rows: int | None = None,
) -> DataFrame:
    """Add column ``name`` with the per-group rolling sum of ``value_column`` over ``time_column``.

    ``bounds`` are inclusive offsets from each row's time. Times and values must be integers. The timeline is split
    into blocks, and rows near a boundary are replicated to the adjacent block. With one row per group and time, a
    window partition holds at most ``block_length`` rows plus the overlap, regardless of group size. If ``n_rows``
    is given, it determines the number of partitions.
    """
    lower, upper = bounds
    block_window = Window.partitionBy(*group, "_block").orderBy(time_column)

    def get_block_id(offset: int) -> Column:
        return F.floor((F.col(time_column) - offset) / block_length)

    # Spark recomputes a sliding frame for every row, whereas running totals are updated incrementally.
    def get_running_total(offset: int) -> Column:
        return F.coalesce(
            F.sum(value_column).over(
                block_window.rangeBetween(Window.unboundedPreceding, offset)
            ),
            F.lit(0),
        )

    replicated = rows.withColumn(
        "_block",
        F.explode(F.sequence(get_block_id(max(upper, 0)), get_block_id(min(lower, 0)))),
    )
    if n_rows is not None:
        replicated = repartition_by_row_count(replicated, n_rows, *group, "_block")
    return (
        replicated.withColumn(
            name, get_running_total(upper) - get_running_total(lower - 1)
        )
        .filter(F.col("_block") == get_block_id(0))
        .drop("_block")
    )


def count_pairs_below(
    points: DataFrame,
    probes: DataFrame,
    group: Sequence[str],
    bin_size: int,
    row_counts: tuple[int, int] | None = None,
    pre_aggregate: bool = True,
) -> DataFrame:
    """Count, per group, the probe-point ``pairs`` where the point is in the probe's time range and below its level.

    ``points`` has an integer ``time`` and a ``level``. ``probes`` has a ``level`` and a non-empty time range from
    ``first`` to ``last``, inclusive. Pass their ``row_counts`` if already known.

    Time is binned at two resolutions, 1 and ``bin_size``, which should be close to the square root of the range
    length. A point falls in one bin of each size, and a range decomposes into a few bins. Within a bin time can
    be ignored, so a running sum ordered by level counts all pairs in one pass.

    Rows are shuffled in blocks of ``bin_size`` coarse bins before being exploded into their bins. Set ``pre_aggregate``
    if a block may be too large for one task: identical rows are then aggregated first, at the cost of a second shuffle.
    """
    n_points, n_probes = row_counts or (points.count(), probes.count())
    spans = points.selectExpr(
        *group, "time AS first", "time AS last", "level", "true AS is_point"
    ).unionByName(
        probes.selectExpr(*group, "first", "last", "level", "false AS is_point")
    )
    spans = (
        spans.groupBy(spans.columns).count()
        if pre_aggregate
        else spans.withColumn("count", F.lit(1))
    )
    n_exploded = 2 * n_points + bin_size * n_probes
    repartitioned = repartition_by_row_count(
        _split_spans(spans, bin_size**2, "stretch"), n_exploded, *group, "stretch"
    )

    # Null represents the entire coarse bin.
    fine_bins_sql = f"""CASE WHEN is_point THEN array(first, NULL)
                           WHEN last - first + 1 = {bin_size} THEN array(NULL)
                           ELSE sequence(first, last) END"""
    # Sort probes before points of the same level so that only strictly lower points are counted.
    bin_window = Window.partitionBy(
        "long_cell", "short_cell", *group, "stretch"
    ).orderBy("level", "is_point")
    points_below = F.expr("sum(if(is_point, count, 0))").over(
        bin_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        _split_spans(repartitioned, bin_size, "long_cell")
        .withColumn("short_cell", F.explode(F.expr(fine_bins_sql)))
        .withColumn("points_below", points_below)
        .groupBy(*group)
        .agg(
            F.expr(
                "coalesce(sum(count * points_below) FILTER (WHERE NOT is_point), 0) AS pairs"
            )
        )
    )


def _split_spans(spans: DataFrame, bin_size: int, bin_column: str) -> DataFrame:
    """Split each span ``[first, last]`` at multiples of ``bin_size``, and store the bin ID in ``bin_column``."""
    bin_ids = F.sequence(
        F.floor(F.col("first") / bin_size), F.floor(F.col("last") / bin_size)
    )
    bin_start = F.col(bin_column) * bin_size
    return spans.withColumn(bin_column, F.explode(bin_ids)).withColumns(
        {
            "first": F.greatest("first", bin_start),
            "last": F.least("last", bin_start + (bin_size - 1)),
        }
    )
