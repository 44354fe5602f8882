"""A versioned Parquet table with atomic commits.

An in-place overwrite loses data if the folder is being read or the write fails partway. Instead, each write goes to a
new folder and is committed by a small numbered manifest that maps folders to days. Readers see the previous version
until that manifest exists, and changing a few days does not rewrite any other files.

Only one writer at a time is supported. Files are never deleted: ``folders_in_use`` tells a retention job what to keep.
"""

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flightmart.functions.sql_text import sql_name
from flightmart.sources import filesystem
from flightmart.sources.tables import create_empty_df, require_same_columns

UNDATED = "undated"

# Each micro-batch adds a folder. Small folders are compacted into one when their count exceeds this limit.
MAX_SMALL_FOLDERS = 32
SMALL_FOLDER_BYTES = 2**30

# Spark compiles an IN list of dates into a switch. Much longer lists make the method too large for the JVM to optimise.
_MAX_LISTED_DAYS = 64


@dataclass(frozen=True)
class _Folder:
    """Metadata for the files of one write. Rows for ``days`` are active; rows for ``replaced_days`` are superseded."""

    name: str
    size: int
    days: list[str]
    replaced_days: list[str]
    last_id: int = 0

    def without(self, days: set[str]) -> "_Folder":
        replaced = days.intersection(self.days)
        return replace(
            self,
            days=sorted(set(self.days) - days),
            replaced_days=[*self.replaced_days, *sorted(replaced)],
        )


@dataclass(frozen=True)
class _Version:
    schema: dict
    folders: list[_Folder]
    last_batch_id: int | None


class VersionedTable:
    """A table at ``path`` that supports reading and replacing individual days, based on ``day_column``.

    Days are yyyy-MM-dd strings. Rows with a null date, or all rows if ``day_column`` is None, are ``UNDATED``.
    Each write records the maximum of the optional, monotonically increasing ``id_column``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        day_column: str | None = None,
        id_column: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.day_column = day_column
        self.id_column = id_column
        self._known_versions = 0

    def version(self) -> int:
        """Return the latest version number, or 0 if the table does not exist."""
        # Version numbers are contiguous, so use exponential search instead of listing the directory.
        step = 1
        while step:
            if filesystem.exists(
                self.spark, self._version_file(self._known_versions + step)
            ):
                self._known_versions += step
                step *= 2
            else:
                step //= 2
        return self._known_versions

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.version() > 0

    def last_id(self) -> int:
        """Return the maximum ID in the table, or 0 if there is none. Reads metadata only."""
        return (
            max((folder.last_id for folder in self._load().folders), default=0)
            if self.exists()
            else 0
        )

    def days_from(self, first_day: str) -> set[str]:
        """Return the stored days on or after ``first_day``. Reads metadata only."""
        return {
            day
            for folder in self._load().folders
            for day in folder.days
            if day >= first_day
        } - {UNDATED}

    def days_of(self, rows: DataFrame) -> set[str]:
        """Return the distinct days in ``rows``. Dates have low cardinality, so they are safe to collect."""
        if self.day_column is None:
            return {UNDATED}
        day = F.col(self.day_column)
        days, has_undated = rows.agg(
            F.collect_set(day).cast("array<string>"), F.bool_or(day.isNull())
        ).first()
        return {*days, UNDATED} if has_undated else set(days)

    def read(
        self, days: Collection[str] | None = None, version: int | None = None
    ) -> DataFrame:
        """Read the given ``version`` (the latest by default), optionally filtered to ``days``."""
        manifest = self._load(version)
        if days is None:
            return self._read_folders(manifest.folders, manifest.schema)
        requested_days = set(days)
        folders = [
            folder
            for folder in manifest.folders
            if not requested_days.isdisjoint(folder.days)
        ]
        rows = self._read_folders(folders, manifest.schema)
        if all(requested_days.issuperset(folder.days) for folder in folders):
            return rows
        # The second filter implies the first, but only the first can be pushed down to the Parquet scan.
        return rows.filter(self._near_days(requested_days)).filter(
            self._on_days(requested_days)
        )

    def folders_in_use(self) -> list[str]:
        """Return the latest version's data folders. Any others belong to earlier versions or are orphaned."""
        return [self._data_folder(folder.name) for folder in self._load().folders]

    def overwrite(self, rows: DataFrame) -> None:
        """Replace the table contents with ``rows``. Overwriting a table with its own rows compacts it."""
        self._commit(
            self._by_day(rows),
            replace(
                self._latest(rows), schema=_to_nullable_schema_json(rows), folders=[]
            ),
        )

    def replace_days(self, rows: DataFrame, days: Collection[str]) -> None:
        """Replace all data for ``days`` with ``rows``, which may be derived from this table."""
        manifest = self._latest(rows)
        folders = [folder.without(set(days)) for folder in manifest.folders]
        self._commit(self._by_day(rows), replace(manifest, folders=folders))

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append ``rows``. Streams pass an increasing ``batch_id`` to make replays idempotent."""
        manifest = self._latest(rows)
        if batch_id is None:
            self._commit(rows, manifest)
        elif manifest.last_batch_id is None or batch_id > manifest.last_batch_id:
            self._commit(rows, replace(manifest, last_batch_id=batch_id))

    def add_columns(self, columns: StructType) -> None:
        """Add missing ``columns`` to an existing table without rewriting data. They are null in existing rows."""
        if self.exists():
            current_schema = self.read().schema
            if new_columns := [
                column for column in columns if column.name not in current_schema.names
            ]:
                empty_df = create_empty_df(
                    self.spark, StructType([*current_schema, *new_columns])
                )
                self._commit(
                    empty_df,
                    replace(self._load(), schema=_to_nullable_schema_json(empty_df)),
                )

    def _by_day(self, rows: DataFrame) -> DataFrame:
        """Range-partition so that each file covers a narrow date range and large days span several files."""
        # Exclude floating-point columns from the hash: sums can differ on task retry and change a row's partition.
        hash_columns = [
            sql_name(name)
            for name, dtype in rows.dtypes
            if dtype not in ("float", "double")
        ]
        return (
            rows.repartitionByRange(self.day_column, F.xxhash64(*hash_columns))
            if self.day_column
            else rows
        )

    def _commit(self, rows: DataFrame, base: _Version) -> None:
        """Write ``rows`` to a new folder and commit it on top of ``base`` as the next version."""
        require_same_columns(rows, StructType.fromJson(base.schema), self.path)
        next_version = self._known_versions + 1
        folders = [
            folder
            for folder in (*base.folders, self._write_folder(rows))
            if folder.days
        ]
        manifest_json = json.dumps(asdict(replace(base, folders=folders)))
        filesystem.publish_text(
            self.spark, self._version_file(next_version), manifest_json
        )
        self._known_versions = next_version

        small_folders = [
            folder for folder in folders if folder.size < SMALL_FOLDER_BYTES
        ]
        if len(small_folders) > MAX_SMALL_FOLDERS:
            large_folders = [
                folder for folder in folders if folder.size >= SMALL_FOLDER_BYTES
            ]
            self._commit(
                self._by_day(self._read_folders(small_folders, base.schema)),
                replace(base, folders=large_folders),
            )

    def _write_folder(self, rows: DataFrame) -> _Folder:
        name = f"w{uuid.uuid4().hex}"
        path = self._data_folder(name)
        # Sort by day so that readers can skip data using Parquet min/max statistics.
        (
            rows.sortWithinPartitions(self.day_column) if self.day_column else rows
        ).write.parquet(path)
        written_df = self.spark.read.schema(rows.schema).parquet(path)
        last_id = self.id_column and written_df.agg(F.max(self.id_column)).first()[0]
        return _Folder(
            name,
            filesystem.size(self.spark, path),
            sorted(self.days_of(written_df)),
            [],
            last_id or 0,
        )

    def _read_folders(self, folders: Sequence[_Folder], schema: dict) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, StructType.fromJson(schema))
        reader = self.spark.read.schema(StructType.fromJson(schema)).option(
            "basePath", f"{self.path}/data"
        )
        rows = reader.parquet(*(self._data_folder(folder.name) for folder in folders))
        exclusions = [
            f"WHEN '{folder.name}' THEN ({self._on_days(folder.replaced_days)}) IS NOT TRUE"
            for folder in folders
            if folder.replaced_days
        ]
        if exclusions:
            rows = rows.filter(f"CASE write_id {' '.join(exclusions)} ELSE true END")
        return rows.drop("write_id")

    def _latest(self, rows: DataFrame) -> _Version:
        """Return the latest manifest, or an empty one with the schema of ``rows`` if the table does not exist."""
        return (
            self._load()
            if self.exists()
            else _Version(
                _to_nullable_schema_json(rows), folders=[], last_batch_id=None
            )
        )

    def _load(self, version: int | None = None) -> _Version:
        number = self.version() if version is None else version
        if not number:
            raise FileNotFoundError(f"there is no table at {self.path}")
        manifest = json.loads(
            filesystem.read_text(self.spark, self._version_file(number))
        )
        return _Version(
            manifest["schema"],
            [_Folder(**folder) for folder in manifest["folders"]],
            manifest["last_batch_id"],
        )

    def _version_file(self, number: int) -> str:
        return f"{self.path}/versions/{number:010d}.json"

    def _data_folder(self, name: str) -> str:
        return f"{self.path}/data/write_id={name}"

    def _on_days(self, days: Collection[str]) -> str:
        epoch_days = ", ".join(
            f"unix_date(DATE '{day}')" for day in sorted(days) if day != UNDATED
        )
        # Widen to bigint so that Spark uses a hash set lookup, regardless of the number of days.
        return self._or_undated(
            f"unix_date({self.day_column}) + 0L IN ({epoch_days or 'NULL'})", days
        )

    def _near_days(self, days: Collection[str]) -> str:
        dates = [f"DATE '{day}'" for day in sorted(days) if day != UNDATED] or ["NULL"]
        predicate = (
            f"IN ({', '.join(dates)})"
            if len(dates) <= _MAX_LISTED_DAYS
            else f"BETWEEN {dates[0]} AND {dates[-1]}"
        )
        return self._or_undated(f"{self.day_column} {predicate}", days)

    def _or_undated(self, predicate: str, days: Collection[str]) -> str:
        return (
            f"{predicate} OR {self.day_column} IS NULL"
            if UNDATED in days
            else predicate
        )


def _to_nullable_schema_json(rows: DataFrame) -> dict:
    return rows.schema.toNullable().jsonValue()
