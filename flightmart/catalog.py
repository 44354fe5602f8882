"""Registry of the jobs that run on a data directory, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from flightmart.analytics import jobs as analytics
from flightmart.models import jobs as models
from flightmart.plans import jobs as plans
from flightmart.quality import jobs as quality
from flightmart.reports import jobs as reports
from flightmart.sources.tables import store
from flightmart.streaming import jobs as streaming
from flightmart.warehouse import jobs as warehouse

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for module in (warehouse, plans, reports, quality, analytics, models, streaming)
    for name, job in vars(module).items()
    if inspect.isfunction(job)
    and job.__module__ == module.__name__
    and not name.startswith("_")
}


def run_job(
    spark: SparkSession, name: str, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run a job by name. Pass ``output_dir`` to jobs that accept it; otherwise write the result there, if set."""
    job = JOBS[name]
    if "output_dir" in inspect.signature(job).parameters:
        return job(spark, data_dir, output_dir)
    result = job(spark, data_dir)
    return store(result, name, output_dir) if output_dir else result
