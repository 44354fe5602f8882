"""Build a Spark session with the recommended settings for the jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# These settings do not affect results, so the jobs also run in an externally created session.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Iterative jobs and streams checkpoint often; let Spark remove checkpoints that went out of scope.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A run generates more classes than the default codegen cache holds, and streams reuse them in every micro-batch.
    # Each recompiled class also has to be JIT-compiled again by the JVM.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    # Flight data compresses well, so even a few megabytes are worth splitting across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Adaptive query execution renders the plan after every stage, even if it is never viewed.
    "spark.sql.ui.explainMode": "simple",
    # Recording the Python call site of every column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. With ``spark-submit``, set ``master`` on the command line instead."""
    builder = SparkSession.builder.appName("flightmart").config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
