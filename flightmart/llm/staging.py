"""Staging tables and join, sampling and partitioning helpers for multi-step jobs."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.operators.joins import broadcast_if_small
from flightmart.sources.tables import store
from flightmart.workspace import checkpoint, scratch_folder

TILE_KEYS = ("low_block", "high_block")

_BLOOM_FILTER_SLOTS = 2**18

# Writes a DataFrame to the cluster's shared storage, where it survives executor loss, and returns the stored table.
Stage = Callable[[DataFrame], DataFrame]


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that stages large intermediate tables in columnar storage. They are deleted on exit."""
    with scratch_folder(spark) as folder:
        step_counter = itertools.count()
        yield lambda rows: store(rows, f"step-{next(step_counter)}", folder)


def lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a lookup table (one row per join key) for a join whose other side may be skewed.

    The table is broadcast if its measured size is small. Otherwise both sides are plain shuffles, which lets Spark
    split skewed partitions. That would not be possible if this side's plan still ended in an aggregation.
    """
    return broadcast_if_small(checkpoint(rows))


def bloom_prefilter(rows: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the ``rows`` whose 64-bit hash ``key`` is in ``keys_df``, plus false positives, without shuffling them.

    Only a Bloom filter of bounded size is broadcast, so the false positive rate rises with millions of keys.
    """
    slot = F.col(key).bitwiseAND(_BLOOM_FILTER_SLOTS - 1)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright({key}, {shift}) & 63))"
            for shift in (32, 40, 48)
        )
    )
    bloom_filter = keys_df.groupBy(slot.alias("_slot")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = rows.withColumn("_slot", slot).join(F.broadcast(bloom_filter), "_slot")
    return probed.filter(F.col("_bits").bitwiseAND(bitmask) == bitmask).drop(
        "_slot", "_bits"
    )


def bounded_sample(rows: DataFrame, key: str, limit: int, seed: int = 0) -> DataFrame:
    """Return a deterministic uniform sample: the ``limit`` rows with the lowest hash of ``key``."""
    unit_hash = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(2**53)) / 2**53
    # Pre-filter so that each partition does not send `limit` rows to the final merge task.
    fraction = (2 * limit + 100) / max(rows.count(), 1)
    return rows.filter(unit_hash < fraction).orderBy(unit_hash, key).limit(limit)


def replicate_to_tiles(rows: DataFrame, n_blocks: Column) -> DataFrame:
    """Replicate each row to the tiles (``TILE_KEYS``) that pair its ``block`` with each block below ``n_blocks``.

    A group too large for one task is split into blocks, and each task compares one pair of blocks.
    """
    paired = rows.withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
    return paired.withColumns(
        dict(
            zip(
                TILE_KEYS, (F.least("block", "partner"), F.greatest("block", "partner"))
            )
        )
    )
