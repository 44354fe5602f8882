"""Exact percentiles from a histogram."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.operators.numbering import add_running_total


def nearest_rank_percentiles(
    histogram: DataFrame,
    group: Sequence[str],
    value: str,
    count: str,
    percents: Mapping[str, int],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Return each group's values at ranks ``ceil(percent * n / 100)``, plus the aggregates in ``also``.

    ``histogram`` has one row per group and distinct ``value``, with its frequency in ``count``. No task has to hold
    an entire group, even if all its values are distinct.
    """
    percentile_exprs = [
        F.expr(
            f"min(CASE WHEN reached * 100 >= total * {percent} THEN {value} END) AS {name}"
        )
        for name, percent in percents.items()
    ]
    return (
        add_running_total(histogram, group, [value], count)
        .groupBy(*group)
        .agg(F.sum(count).alias(count), *percentile_exprs, *also)
    )
