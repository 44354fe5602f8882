"""Test approximate aggregations and sampling against exact results."""

import numpy as np
import pandas as pd
import pytest

from flightmart.analytics import estimates, jobs
from flightmart.warehouse.cleaning import load_cleaned
from tests.builders import values
from tests.compare import cleaned_flights

parametrize_datasets = pytest.mark.parametrize(
    "data_dir", ["large", "awkward", "empty"], indirect=True
)


@parametrize_datasets
def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    delays_by_airport = (
        cleaned_flights(data_dir).groupby("OriginAirportID").DepDelayMinutes
    )
    estimated = jobs.approx_delay_percentiles(spark, data_dir).collect()

    assert {
        row.airport_id: row.flights for row in estimated
    } == delays_by_airport.size().to_dict()
    for airport_id, count, *percentiles in estimated:
        delays = delays_by_airport.get_group(airport_id)
        tolerance = 0.002 * count + 1
        for quantile, value in zip((0.5, 0.9, 0.99), percentiles):
            min_rank = (delays < value).sum() + 1
            max_rank = (delays <= value).sum()
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


@parametrize_datasets
def test_distinct_counts_are_within_five_percent(spark, data_dir):
    flights_pdf = cleaned_flights(data_dir).dropna(subset="FlightDate")
    months = [str(day)[:7] for day in flights_pdf.FlightDate]
    periods_pdf = pd.concat(
        [flights_pdf.assign(period=months), flights_pdf.assign(period="all")]
    )
    groups = periods_pdf.groupby(["Reporting_Airline", "period"])
    distinct_keys = (
        ["FlightDate", "Flight_Number_Reporting_Airline", "OriginAirportID"],
        ["OriginAirportID", "DestAirportID"],
        ["Tail_Number"],
    )

    estimated = jobs.approx_distinct_traffic(spark, data_dir).collect()

    assert {
        (row.airline, row.period): row.records for row in estimated
    } == groups.size().to_dict()
    for airline, period, _, *approx_counts in estimated:
        group_pdf = groups.get_group((airline, period))
        exact_counts = [
            len(group_pdf[key_columns].dropna().drop_duplicates())
            for key_columns in distinct_keys
        ]
        assert approx_counts == pytest.approx(exact_counts, rel=0.05, abs=2)


@parametrize_datasets
def test_busiest_routes_match_exact_counts(spark, data_dir):
    route_counts = cleaned_flights(data_dir).groupby(["Origin", "Dest"]).size()
    expected = [
        (*route, count, route_counts.sum())
        for route, count in route_counts[
            route_counts > 0.002 * route_counts.sum()
        ].items()
    ]
    assert (
        sorted(map(tuple, jobs.approx_busiest_routes(spark, data_dir).collect()))
        == expected
    )


@parametrize_datasets
def test_samples_have_exact_size_and_are_uniform_over_source_order(spark, data_dir):
    flights_pdf = cleaned_flights(data_dir)
    sample_pdf = jobs.sample_flights_by_airline(spark, data_dir).toArrow().to_pandas()

    assert sample_pdf.src_order.is_unique
    assert len(
        sample_pdf.merge(flights_pdf.rename(columns={"Reporting_Airline": "airline"}))
    ) == len(sample_pdf)
    for airline, airline_pdf in flights_pdf.groupby("Reporting_Airline"):
        airline_sample_pdf = sample_pdf[sample_pdf.airline == airline]
        assert len(airline_sample_pdf) == min(len(airline_pdf), 1000)
        assert airline_sample_pdf.weight.sum() == pytest.approx(len(airline_pdf))
        if len(airline_pdf) > 1000:
            quartiles = np.array_split(np.sort(airline_pdf.src_order), 4)
            assert all(
                0.18 <= airline_sample_pdf.src_order.isin(quartile).mean() <= 0.32
                for quartile in quartiles
            )


def test_sample_depends_on_seed_but_not_partitioning(spark, awkward_dir):
    def get_sampled_ids(df, seed):
        return set(
            values(
                estimates.sample_flights_by_airline(df, size=20, seed=seed), "src_order"
            )
        )

    flights_df = load_cleaned(spark, awkward_dir)
    assert (
        get_sampled_ids(flights_df, 42)
        == get_sampled_ids(flights_df.repartition(13), 42)
        != get_sampled_ids(flights_df, 43)
    )
