"""Scratch storage shared by all executors.

Checkpoints and intermediate tables are stored in the directory configured by ``spark.checkpoint.dir``,
so they survive the loss of the executor that wrote them.
"""

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from flightmart.sources import filesystem

SHARED_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_setup_lock = threading.Lock()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared directory, setting the checkpoint directory if needed.

    A local session with none configured uses a temporary directory that is deleted on exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_DIR_SETTING, None)
    with _setup_lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _create_local_temp_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def _create_local_temp_dir(master: str) -> str:
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_DIR_SETTING} to a folder that all executors of {master} share"
        )
    temp_dir = tempfile.mkdtemp(prefix="flightmart-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/flightmart-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique directory path for intermediate tables and delete it on exit."""
    scratch_dir = new_scratch_path(spark)
    try:
        yield scratch_dir
    finally:
        fs, path = filesystem.resolve_path(spark, scratch_dir)
        fs.delete(path, True)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark delete shuffle files when a query ends instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and truncate the lineage."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint ``rows`` and evaluate the named aggregates over the checkpoint."""
    checkpointed = checkpoint(rows)
    (metric_values,) = checkpointed.agg(*metrics.values()).collect()
    return checkpointed, dict(zip(metrics, metric_values))
