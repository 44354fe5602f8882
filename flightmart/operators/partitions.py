"""Repartitioning that scales the number of partitions with the row count."""

import math

from pyspark.sql import DataFrame

TASK_ROWS = 2**18

_MIN_TASK_ROWS = 2**13


def repartition_by_row_count(rows: DataFrame, n_rows: int, *key: str) -> DataFrame:
    """Repartition about ``n_rows`` rows by an unskewed ``key``, averaging at most ``TASK_ROWS`` rows per task.

    Spark sizes tasks by compressed bytes and caps their number at the session's shuffle partitions, so by default
    the amount of data each task sorts or aggregates would grow with the table.
    """
    parallelism = min(
        rows.sparkSession.sparkContext.defaultParallelism, n_rows // _MIN_TASK_ROWS
    )
    return rows.repartition(max(math.ceil(n_rows / TASK_ROWS), parallelism, 2), *key)
