"""Cluster airports by their distribution of delay causes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.functions.delays import sum_cause_minutes
from flightmart.schema import CAUSE_COLUMNS
from flightmart.workspace import checkpoint

SHARE_COLUMNS = (
    "carrier_share",
    "weather_share",
    "nas_share",
    "security_share",
    "late_aircraft_share",
)

# Seeded k-means initialisation depends on row order, so partitioning and sort order are fixed.
_NUM_PARTITIONS = 4
_MAX_KMEANS_ATTEMPTS = 20
_CONVERGENCE_PARAMS = {"tol": 0.0, "maxIter": 10_000}


def delay_cause_shares(flights: DataFrame) -> DataFrame:
    """Compute each cause's share of delay minutes per origin airport, excluding airports with no delay minutes.

    If any causes have infinite totals, those causes get equal shares that sum to 1.
    """
    has_inf = f"greatest({', '.join(CAUSE_COLUMNS)}) = double('inf')"
    # Dividing by eight is exact and prevents overflow when adding five finite sums.
    weights = [
        f"if({has_inf}, double({cause} = double('inf')), {cause} / 8) AS {cause}"
        for cause in CAUSE_COLUMNS
    ]
    total = F.expr(" + ".join(CAUSE_COLUMNS))
    shares = [
        (F.col(cause) / total).alias(share)
        for cause, share in zip(CAUSE_COLUMNS, SHARE_COLUMNS)
    ]
    return (
        flights.groupBy(F.col("OriginAirportID").alias("airport_id"))
        .agg(*(sum_cause_minutes(cause) for cause in CAUSE_COLUMNS))
        .selectExpr("airport_id", *weights)
        .filter(total > 0)
        .select("airport_id", *shares)
    )


def cluster_airports_by_cause(
    flights: DataFrame, clusters: int = 4, seed: int = 42
) -> DataFrame:
    """Cluster airports by delay cause shares with k-means, labelling each cluster with its smallest airport id.

    ``clusters`` is capped at the number of distinct share vectors. Results are deterministic.
    """
    airports = checkpoint(
        delay_cause_shares(flights)
        .repartition(_NUM_PARTITIONS, "airport_id")
        .sortWithinPartitions("airport_id")
    )
    assignments = _assign_clusters(
        airports,
        min(clusters, airports.select(*SHARE_COLUMNS).distinct().count()),
        seed,
    )
    centroids = assignments.groupBy("cluster").agg(
        F.min("airport_id").alias("cluster_id"),
        *(F.expr(f"avg({share}) AS centre_{share}") for share in SHARE_COLUMNS),
    )
    squared_distance = " + ".join(
        f"pow({share} - centre_{share}, 2)" for share in SHARE_COLUMNS
    )
    return assignments.join(centroids, "cluster").selectExpr(
        "airport_id",
        *SHARE_COLUMNS,
        "cluster_id",
        f"sqrt({squared_distance}) AS centre_distance",
    )


def _assign_clusters(airports: DataFrame, clusters: int, seed: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed in the rare case that a cluster is empty."""
    if clusters < 2:
        return airports.withColumn("cluster", F.lit(0))
    points = airports.withColumn("features", array_to_vector(F.array(*SHARE_COLUMNS)))
    for attempt in range(_MAX_KMEANS_ATTEMPTS):
        kmeans = KMeans(
            k=clusters,
            seed=seed + attempt,
            initSteps=2 + attempt,
            predictionCol="cluster",
            **_CONVERGENCE_PARAMS,
        )
        model = kmeans.fit(points)
        if all(model.summary.clusterSizes):
            return model.transform(points)
    raise RuntimeError(
        f"k-means left one of {clusters} clusters empty in each of {_MAX_KMEANS_ATTEMPTS} starts"
    )
