"""Deterministic stratified sampling with an exact sample size."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightmart.operators.joins import broadcast_if_small, null_safe_join
from flightmart.workspace import checkpoint


def sample_per_group(
    rows: DataFrame, group: str, id_column: str, sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows from each group, or all rows if it has fewer, and add a sampling ``weight``.

    Each row's unique ``id_column`` is hashed with the seed and the smallest hashes are selected, so the sample
    does not depend on the table's physical layout. A first pass builds a log2 histogram of each group's hashes.
    This identifies exactly which buckets contain the sample, so only those rows, about twice the sample size,
    are shuffled and ranked.
    """
    hashed = rows.withColumn(
        "_ticket", F.expr(f"shiftrightunsigned(xxhash64({seed}L, {id_column}), 1)")
    )
    hashed = hashed.withColumn("_magnitude", F.expr("int(log2(_ticket + 1D))"))

    magnitude_window = Window.partitionBy(group).orderBy("_magnitude")
    cutoffs = (
        hashed.groupBy(group, "_magnitude")
        .count()
        .withColumn("_smaller", F.sum("count").over(magnitude_window) - F.col("count"))
        .groupBy(group)
        .agg(
            F.expr(
                f"max(CASE WHEN _smaller < {sample_size} THEN _magnitude END) AS _cutoff"
            ),
            F.expr(f"sum(count) / least(sum(count), {sample_size}) AS weight"),
        )
    )
    return (
        null_safe_join(hashed, broadcast_if_small(checkpoint(cutoffs)), [group])
        .filter("_magnitude <= _cutoff")
        .withColumn(
            "_place",
            F.row_number().over(
                Window.partitionBy(group).orderBy("_ticket", id_column)
            ),
        )
        .filter(f"_place <= {sample_size}")
        .select(*rows.columns, "weight")
    )
