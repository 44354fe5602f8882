"""Data drift detection that compares each delivery's measures against all earlier deliveries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import broadcast_if_small
from flightmart.operators.numbering import add_running_total
from flightmart.warehouse.cleaning import DEFAULT_RULES
from flightmart.workspace import checkpoint, checkpoint_and_measure

MONITORED_MEASURES = (*DEFAULT_RULES.non_negative, "Distance")

_SERIES_KEY = ["file_id", "column_name"]


def delivery_drift(
    records: DataFrame, measures: Sequence[str] = MONITORED_MEASURES
) -> DataFrame:
    """Compare the distribution and null rate per file and measure against a baseline of all files with a lower ID.

    ``ks_distance`` is the exact Kolmogorov-Smirnov distance between the two, or null if either side has no values.
    """
    unpivoted = records.unpivot("file_id", measures, "column_name", "value")
    histogram = checkpoint(unpivoted.groupBy(*_SERIES_KEY, "value").count())
    file_window = Window.partitionBy("column_name").orderBy("file_id")
    file_counts, metrics = checkpoint_and_measure(
        histogram.groupBy(*_SERIES_KEY)
        .agg(
            F.sum("count").alias("records"),
            F.expr("sum(if(value IS NULL, 0, count)) AS file_values"),
        )
        .withColumns(
            {
                "place": F.row_number().over(file_window) - 1,
                "baseline_records": F.sum("records").over(file_window)
                - F.col("records"),
                "baseline_values": F.sum("file_values").over(file_window)
                - F.col("file_values"),
            }
        ),
        last_place=F.max("place"),
    )
    lookup = broadcast_if_small(file_counts)
    value_counts = histogram.filter("value IS NOT NULL").join(
        lookup.select(*_SERIES_KEY, "place"), _SERIES_KEY
    )
    cumulative = add_running_total(
        _with_baseline(value_counts, metrics["last_place"] or 1),
        _SERIES_KEY,
        ["value"],
        "count",
    )

    # Between a file's values only the baseline CDF increases, so the maximum difference is at or just before a value.
    count_exprs = (
        ("reached", "baseline_reached"),
        ("reached - count", "baseline_reached - baseline_count"),
    )
    cdf_diffs = ", ".join(
        f"abs(({current}) / file_values - try_divide({baseline}, baseline_values))"
        for current, baseline in count_exprs
    )
    distances = (
        cumulative.join(lookup, _SERIES_KEY)
        .groupBy(*_SERIES_KEY)
        .agg(F.expr(f"max(greatest({cdf_diffs})) AS ks_distance"))
    )
    return file_counts.join(distances, _SERIES_KEY, "left").selectExpr(
        *_SERIES_KEY,
        "file_values",
        "baseline_values",
        "(records - file_values) / records AS null_share",
        "try_divide(baseline_records - baseline_values, baseline_records) AS baseline_null_share",
        "ks_distance",
    )


def _with_baseline(value_counts: DataFrame, max_file_index: int) -> DataFrame:
    """For each value in every file after the first, count the values in earlier files that are ``<=`` and ``==`` it.

    Joining each file to all earlier ones would be quadratic. Instead, the files are recursively split in half, and at
    each level the later half looks up counts in the earlier half. Together, those halves cover all earlier files.
    """
    group_keys = ["column_name", "level", "halves"]
    splits = (
        value_counts.withColumn(
            "level", F.explode(F.lit(list(range(max_file_index.bit_length()))))
        )
        .selectExpr(
            "*",
            "shiftright(place, level + 1) AS halves",
            "bit_get(place, level) = 1 AS is_later",
        )
        .withColumn("offered", F.expr("if(is_later, 0, count)"))
    )
    equal_counts = (
        splits.filter("NOT is_later")
        .groupBy(*group_keys, "value")
        .agg(F.sum("count").alias("equal"))
    )
    return (
        add_running_total(splits, group_keys, ["value"], "offered")
        .filter("is_later")
        .join(equal_counts, [*group_keys, "value"], "left")
        .groupBy(*_SERIES_KEY, "value", "count")
        .agg(
            F.sum("reached").alias("baseline_reached"),
            F.expr("coalesce(sum(equal), 0) AS baseline_count"),
        )
    )
