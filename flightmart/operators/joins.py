"""Helpers for joining a large table to one that is usually, but not always, small enough to broadcast."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightmart.functions.sql_text import sql_name

BROADCAST_LIMIT_BYTES = 64 * 2**20
FEW_ROWS = 2**18


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``rows`` is within the limit. Checkpoint the input first.

    Adaptive query execution would only choose a broadcast after shuffling the large side. Above the limit, a
    sort-merge join is used, so Spark can split skewed partitions.
    """
    ((size,),) = rows.agg(F.sum(_estimate_row_bytes(rows))).collect()
    return broadcast_if_size_fits(rows, size or 0)


def broadcast_if_size_fits(rows: DataFrame, size: int) -> DataFrame:
    """Like ``broadcast_if_small``, but use a known upper bound of ``size`` bytes."""
    return rows.hint("broadcast" if size <= BROADCAST_LIMIT_BYTES else "merge")


def broadcast_if_few_rows(rows: DataFrame) -> DataFrame:
    """Like ``broadcast_if_small``, with the stricter ``is_within_broadcast_limits`` check for broadcast-heavy jobs."""
    return rows.hint("broadcast" if is_within_broadcast_limits(rows) else "merge")


def is_within_broadcast_limits(rows: DataFrame) -> bool:
    """Check both the row count and size limits, since narrow rows take several times more memory in a hash table."""
    ((count, size),) = rows.agg(
        F.count("*"), F.sum(_estimate_row_bytes(rows))
    ).collect()
    return count <= FEW_ROWS and (size or 0) <= BROADCAST_LIMIT_BYTES


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate in-memory row size: 8 bytes per column and for the null bitmap, plus any variable-length data."""
    size_exprs = [f"{8 * (len(rows.columns) + 1)}L"]
    for name, dtype in rows.dtypes:
        if dtype in ("string", "binary"):
            size_exprs.append(f"coalesce(octet_length({sql_name(name)}), 0)")
        elif dtype.startswith(("array", "map", "struct")):
            size_exprs.append(f"coalesce(octet_length(to_json({sql_name(name)})), 0)")
    return F.expr(" + ".join(size_exprs))


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on columns of the same name using null-safe equality, keeping the left side's join keys."""
    right_aliases = {name: f"_right_{name}" for name in on}
    condition = F.expr(
        " AND ".join(f"{name} <=> {alias}" for name, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
