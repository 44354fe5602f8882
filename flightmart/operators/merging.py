"""Idempotent writes to a versioned table. Each reads only the affected day partitions and writes only the changes."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.operators.joins import broadcast_if_small, null_safe_join
from flightmart.operators.latest import get_latest_per_key
from flightmart.sources.patched import PatchedTable
from flightmart.sources.versioned import VersionedTable
from flightmart.workspace import checkpoint


def upsert_latest(
    table: PatchedTable, updates: DataFrame, order_by: Sequence[str]
) -> None:
    """Upsert ``updates`` into ``table``, keeping the latest row per key by the version columns ``order_by``.

    Keys and incoming versions must not contain nulls. Only the key and version columns of existing rows are read,
    and they are not shuffled as long as the incoming keys and versions are small enough to broadcast.
    """
    latest = get_latest_per_key(updates, table.key, order_by)
    if table.exists():
        version = F.struct(*order_by)
        incoming_versions = checkpoint(
            updates.groupBy(*table.key).agg(F.max(version).alias("_offered"))
        )
        existing = table.read(table.days_of(incoming_versions)).filter(
            F.isnotnull(order_by[0])
        )
        up_to_date = existing.join(
            broadcast_if_small(incoming_versions), table.key
        ).filter(version >= F.col("_offered"))
        latest = latest.join(up_to_date, table.key, "left_anti")
    table.merge(latest)


def insert_if_absent(table: VersionedTable, df: DataFrame, key: Sequence[str]) -> None:
    """Append one row for each key not already in the table. Rows that share a key must be exact duplicates."""
    new_rows = df.dropDuplicates(list(key))
    if table.exists():
        new_rows = new_rows.join(
            table.read(table.days_of(df)).select(*key), list(key), "left_anti"
        )
    table.append(new_rows)


def refresh_groups(
    summary: PatchedTable,
    detail: VersionedTable,
    changes: DataFrame,
    key_mapping: Mapping[str, str],
    aggregate: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the ``summary`` groups affected by ``changes`` from ``detail``, leaving other groups unchanged.

    ``key_mapping`` maps the summary's key columns, including the day, to their names in ``detail`` and ``changes``.
    Recomputing rather than applying deltas is idempotent and avoids accumulating rounding error. Groups for which
    ``aggregate`` returns no rows are deleted.
    """
    changed_groups = checkpoint(changes.select(*key_mapping.values()).distinct())
    days = detail.days_of(changed_groups)
    hinted_groups = broadcast_if_small(changed_groups)
    recomputed = aggregate(
        null_safe_join(
            detail.read(days), hinted_groups, list(key_mapping.values()), "left_semi"
        )
    )
    summary.merge(recomputed, stale=changed_groups.toDF(*key_mapping))
