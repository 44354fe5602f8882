"""Helpers for running Python functions over size-bounded Arrow batches on the executors."""

import io
import threading
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.sources import filesystem
from flightmart.workspace import new_scratch_path

# Processing a text takes about 20x its size in memory, so batches are sliced before any processing.
SLICE_BYTES = 2 * 2**20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).parent.parent
_ship_lock = threading.Lock()
_shipped_to: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the Python workers and set a small Arrow batch size unless one is already configured.

    With long texts, Spark's default batch uses hundreds of megabytes of off-heap memory that executors never release.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 2 * SLICE_BYTES)
    _ship_package(spark)


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, unless it was already submitted as an archive."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_to or not _PACKAGE_DIR.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.write(module, module.relative_to(_PACKAGE_DIR.parent))
        archive_path = f"{new_scratch_path(spark)}.zip"
        filesystem.write_bytes_atomically(spark, archive_path, buffer.getvalue())
        sc.addPyFile(filesystem.get_qualified_uri(spark, archive_path))
        _shipped_to.add(sc.applicationId)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. A group is loaded into memory in full, so ``keys`` must bound its size."""
    prepare_workers(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def sanitise_utf8(column: str = "text") -> Column:
    """Make a text column decodable in Python: replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias("text")


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitised ``text``, so other input columns cannot collide with derived ones."""
    return docs.select(F.col("doc_id").cast("bigint"), sanitise_utf8())


def slice_bounds(values: pa.Array) -> Iterator[slice]:
    """Return slices of a string or binary array, each covering at most ``SLICE_BYTES`` excluding its last value."""
    # Workers are reused across jobs and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    byte_offsets = np.cumsum(sizes, dtype=np.int64) - sizes
    slice_starts = np.flatnonzero(np.diff(byte_offsets // SLICE_BYTES, prepend=-1))
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(values)]))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split ``batches`` into smaller batches based on the byte size of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_bounds(batch[column])
    )
