"""Executor-side file I/O for formats that have no Spark data source.

Locations are fully qualified URIs on any filesystem Arrow supports, such as ``file:``, ``hdfs:``, ``s3a:`` and ``gs:``.
"""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from flightmart.sources import filesystem


def resolve_new_output_dir(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an output directory. It must not exist, to avoid mixing files from two runs."""
    if filesystem.exists(spark, path):
        raise FileExistsError(path)
    return filesystem.get_qualified_uri(spark, path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for reading."""
    fs, path = _resolve(uri)
    return fs.open_input_file(path)


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically via a temporary file. A retried task overwrites the output of its earlier attempt."""
    fs, path = _resolve(uri)
    parent_dir, filename = posixpath.split(path)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}.draft"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


def _resolve(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
