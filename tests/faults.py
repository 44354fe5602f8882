"""Fault injection helpers that simulate a crash at a chosen call or the loss of a node."""

import itertools
from contextlib import AbstractContextManager
from unittest import mock

from pyspark.sql import SparkSession


class Stop(Exception):
    """Raised to simulate a crash."""


def inject_failure(
    target: object, name: str, fail_on_call: int = 1
) -> AbstractContextManager:
    """Patch ``target.name`` so that call number ``fail_on_call`` (1-based) raises ``Stop`` instead of running."""
    original = getattr(target, name)
    call_counter = itertools.count(1)

    def failing_wrapper(*args: object, **kwargs: object) -> object:
        if next(call_counter) == fail_on_call:
            raise Stop(name)
        return original(*args, **kwargs)

    return mock.patch.object(target, name, failing_wrapper)


def lose_shuffle_output(spark: SparkSession) -> None:
    """Unregister all shuffle output, as Spark does when the node that wrote it is lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
