"""A merge-on-read versioned table: row-level changes are appended as patches and resolved at read time."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.joins import broadcast_if_small, null_safe_join
from flightmart.operators.latest import get_latest_per_key
from flightmart.sources.versioned import VersionedTable
from flightmart.workspace import checkpoint

# Compact a day once patches exceed this fraction of its rows. This limits amortized writes to a few rows per change.
MAX_PATCH_SHARE = 0.25


class PatchedTable(VersionedTable):
    """A table with one row per ``key``. The key must include the day column.

    Stored rows have two metadata columns that are hidden from readers: ``patch``, the version that wrote the row
    (0 for base rows), and ``is_removed``, a tombstone flag.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str,
        key: Sequence[str],
        id_column: str | None = None,
    ):
        super().__init__(spark, path, day_column, id_column)
        self.key = list(key)

    def read(
        self, days: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        return self._resolve(super().read(days, version))

    def overwrite(self, rows: DataFrame) -> None:
        super().overwrite(_as_base_rows(rows))

    def merge(self, rows: DataFrame, stale: DataFrame | None = None) -> None:
        """Atomically upsert ``rows`` and delete the keys in ``stale`` that are not in ``rows``."""
        if not self.exists():
            self.overwrite(rows)
            return
        changes = rows.withColumn("is_removed", F.lit(False))
        if stale is not None:
            tombstones = stale.select(*self.key, F.lit(True).alias("is_removed"))
            candidates = changes.unionByName(
                tombstones, allowMissingColumns=True
            ).withColumn("_wins", ~F.col("is_removed"))
            changes = get_latest_per_key(candidates, self.key, ["_wins"]).drop("_wins")
        patches = checkpoint(changes.withColumn("patch", F.lit(self.version() + 1)))
        if not (days := self.days_of(patches)):
            return

        by_day = super().read(days).unionByName(patches).groupBy(self.day_column)
        patch_shares = by_day.agg(F.avg(F.sign("patch")).alias("share"))
        if days_to_compact := self.days_of(
            patch_shares.filter(F.col("share") > MAX_PATCH_SHARE)
        ):
            needs_compaction = F.expr(f"({self._on_days(days_to_compact)}) IS TRUE")
            compacted = self._resolve(
                super()
                .read(days_to_compact)
                .unionByName(patches.filter(needs_compaction))
            )
            patches = _as_base_rows(compacted).unionByName(
                patches.filter(~needs_compaction)
            )
        self.replace_days(patches, days_to_compact)

    def _resolve(self, stored_df: DataFrame) -> DataFrame:
        """Apply patches to the base rows, which avoid a shuffle while the patched keys can be broadcast."""
        patches = stored_df.filter("patch > 0")
        patched_keys = broadcast_if_small(patches.select(*self.key))
        unpatched_df = null_safe_join(
            stored_df.filter("patch = 0"), patched_keys, self.key, "left_anti"
        )
        latest_patches = get_latest_per_key(patches, self.key, ["patch"]).filter(
            "NOT is_removed"
        )
        return unpatched_df.unionByName(latest_patches).drop("patch", "is_removed")


def _as_base_rows(df: DataFrame) -> DataFrame:
    return df.withColumns({"is_removed": F.lit(False), "patch": F.lit(0)})
