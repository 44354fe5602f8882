"""Deduplicate records by keeping the latest version for each key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by`` descending with nulls last.

    Spark applies a top-1 filter in every task before the shuffle (a partial ``WindowGroupLimit``), so even a skewed
    key with a third of all rows shuffles only one row per task. The key hash is the first sort column because it
    resolves most comparisons without reading the full rows.
    """
    latest_first = Window.partitionBy("_key_hash", *key).orderBy(
        *map(F.desc_nulls_last, order_by)
    )
    return (
        df.withColumn("_key_hash", F.xxhash64(*key))
        .withColumn("_place", F.row_number().over(latest_first))
        .filter("_place = 1")
        .drop("_key_hash", "_place")
    )
