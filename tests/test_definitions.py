"""Test that every job with an exact result returns the same rows as its reference SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from flightmart.catalog import JOBS
from flightmart.definitions import load_sql_definition
from tests.compare import assert_same_rows, run_sql

# These jobs have no single correct result. They are tested by brute force or on held-out data instead.
JOBS_WITHOUT_EXACT_RESULTS = {
    "airport_network_rank",
    "approx_delay_percentiles",
    "approx_distinct_traffic",
    "approx_busiest_routes",
    "sample_flights_by_airline",
    "predict_major_delay",
    "predict_flight_duration",
    "cluster_airports_by_cause",
    "forecast_airport_traffic",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def results(request, spark):
    """Yield a future of (Spark result, SQL result) per selected job. Jobs mostly wait on small inputs, so run them concurrently."""
    data_dir = request.getfixturevalue(f"{request.param}_dir")
    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job_and_reference_sql(name):
        return JOBS[name](spark, data_dir).toArrow(), run_sql(
            load_sql_definition(name), data_dir
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            name: pool.submit(run_job_and_reference_sql, name)
            for name in dict.fromkeys(selected_jobs)
        }


@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in JOBS_WITHOUT_EXACT_RESULTS]
)
def test_job_matches_sql_definition(results, name):
    assert_same_rows(*results[name].result())
