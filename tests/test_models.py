"""Tests for the models against simple baselines on held-out days, and on degenerate inputs."""

import math
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from flightmart.models import carryover, clustering, forecast, jobs, schedule
from flightmart.warehouse.cleaning import load_cleaned
from tests.builders import make_cleaned_df, make_flight, values
from tests.compare import assert_same_rows, cleaned_flights


def load_train_test_split(data_dir):
    flights = cleaned_flights(data_dir).dropna(subset="FlightDate")
    days = sorted(set(flights.FlightDate))
    is_test = flights.FlightDate.isin(days[len(days) - math.ceil(len(days) / 5) :])
    return flights[~is_test], flights[is_test].sort_values("src_order")


def compute_roc_auc(labels, scores):
    is_positive = np.asarray(labels) == 1
    ranks = pd.Series(scores).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_delay_model_beats_hourly_baseline_and_scores_match_after_reload(
    spark, sample_dir, tmp_path
):
    train_pdf, test_pdf = load_train_test_split(sample_dir)
    predictions = jobs.predict_major_delay(spark, sample_dir, str(tmp_path)).orderBy(
        "src_order"
    )

    assert values(predictions, "src_order", "label") == list(
        zip(test_pdf.src_order, test_pdf.RetrasoImportante)
    )
    hourly_rates = train_pdf.groupby(
        train_pdf.CRSDepTime // 100
    ).RetrasoImportante.mean()
    baseline = (
        (test_pdf.CRSDepTime // 100)
        .map(hourly_rates)
        .fillna(train_pdf.RetrasoImportante.mean())
    )
    probabilities = values(predictions, "probability")
    assert compute_roc_auc(test_pdf.RetrasoImportante, probabilities) > compute_roc_auc(
        test_pdf.RetrasoImportante, baseline
    )

    # Score with schedule columns only, to rule out data leakage from other columns.
    schedule_columns = (
        "src_order",
        "FlightDate",
        "Reporting_Airline",
        "OriginAirportID",
        "DestAirportID",
        "CRSDepTime",
    )
    schedule_df = schedule.split_by_day(load_cleaned(spark, sample_dir))[1].select(
        *schedule_columns
    )
    rescored_df = schedule.score_major_delay(
        PipelineModel.load(f"{tmp_path}/major_delay_model"), schedule_df
    )
    assert values(rescored_df.orderBy("src_order"), "probability") == probabilities


def test_duration_model_beats_schedule_baseline(spark, sample_dir):
    _, test_pdf = load_train_test_split(sample_dir)
    predictions = (
        jobs.predict_flight_duration(spark, sample_dir)
        .orderBy("src_order")
        .toArrow()
        .to_pandas()
    )
    assert list(predictions.src_order) == list(test_pdf.src_order)
    mae = (
        predictions[["predicted_minutes", "planned_minutes"]]
        .sub(predictions.actual_minutes, axis=0)
        .abs()
        .mean()
    )
    assert mae.predicted_minutes < 0.75 * mae.planned_minutes


@pytest.mark.parametrize("data_dir", ["awkward", "empty"], indirect=True)
def test_edge_case_flights_get_valid_predictions(spark, data_dir):
    _, test_pdf = load_train_test_split(data_dir)
    probabilities = values(jobs.predict_major_delay(spark, data_dir), "probability")
    minutes = values(jobs.predict_flight_duration(spark, data_dir), "predicted_minutes")
    assert len(probabilities) == len(minutes) == len(test_pdf)
    assert all(0 <= probability <= 1 for probability in probabilities)
    assert all(0 <= value < math.inf for value in minutes)


def test_models_trained_on_one_row_score_unseen_flights(spark):
    train_df = make_cleaned_df(spark, make_flight(ActualElapsedTime=80))
    unseen_df = make_cleaned_df(
        spark,
        make_flight(Reporting_Airline="XX", OriginAirportID=77),
        make_flight(CRSElapsedTime=5),
    )
    assert values(
        schedule.score_major_delay(schedule.train_major_delay(train_df), unseen_df),
        "probability",
    ) == [0, 0]
    durations = schedule.score_flight_duration(
        schedule.train_flight_duration(train_df), unseen_df
    )
    assert values(durations, "predicted_minutes") == [80, 0]


@pytest.mark.parametrize(
    "train", [schedule.train_major_delay, schedule.train_flight_duration]
)
def test_training_converges_or_raises_at_iteration_limit(
    spark, awkward_dir, monkeypatch, train
):
    train_df, _ = schedule.split_by_day(load_cleaned(spark, awkward_dir))
    assert 2 < train(train_df).stages[-1].summary.totalIterations < schedule.PASS_LIMIT
    monkeypatch.setattr(schedule, "PASS_LIMIT", 2)
    with pytest.raises(RuntimeError, match="not converged"):
        train(train_df)


def test_duration_model_keeps_large_overruns_and_ignores_infinite_values(spark):
    train_df = make_cleaned_df(
        spark,
        make_flight(ActualElapsedTime=590),
        make_flight(ActualElapsedTime=math.inf),
    )
    predictions = schedule.score_flight_duration(
        schedule.train_flight_duration(train_df), train_df
    )
    assert values(predictions, "predicted_minutes") == [590, 590]


def test_delay_cause_shares_keeps_airports_with_infinite_or_overflowing_delays(spark):
    infinite_delay = make_flight(
        CarrierDelay=math.inf, NASDelay=math.inf, WeatherDelay=9
    )
    overflowing_delay = make_flight(
        OriginAirportID=2, CarrierDelay=1e308, WeatherDelay=1e308
    )
    shares = clustering.delay_cause_shares(
        make_cleaned_df(spark, infinite_delay, overflowing_delay)
    )
    assert sorted(map(tuple, shares.collect())) == [
        (1, 0.5, 0, 0.5, 0, 0),
        (2, 0.5, 0.5, 0, 0, 0),
    ]


def test_weekly_seasonality_uses_all_complete_weeks(spark):
    monday = date(2020, 1, 6)
    day_offsets = spark.sql("SELECT explode(array(6, 700)) AS days")
    history = day_offsets.selectExpr(
        "1 AS airport_id", f"DATE '{monday}' - days AS flight_day", "28 AS flights"
    )
    forecast_df = forecast.forecast_traffic(history, monday, 2).orderBy("flight_day")
    assert values(forecast_df, "forecast_flights") == [3.5, 3.5]


def test_single_day_input_yields_null_probability(spark):
    train_df, test_df = schedule.split_by_day(make_cleaned_df(spark, make_flight()))
    assert values(
        schedule.score_major_delay(schedule.train_major_delay(train_df), test_df),
        "probability",
    ) == [None]


def test_carryover_coefficients_are_exact_or_null_when_rank_deficient(spark):
    def make_carrier_flights(code, taxi_out_fn, arrival_delay_fn, num_flights=30):
        return [
            make_flight(
                Reporting_Airline=code,
                DepDelayMinutes=delay,
                TaxiOut=taxi_out_fn(delay),
                ArrDelayMinutes=arrival_delay_fn(delay),
            )
            for delay in range(num_flights)
        ]

    flights = make_cleaned_df(
        spark,
        *make_carrier_flights(
            "exact",
            lambda delay: delay % 7,
            lambda delay: 3 + 2 * delay + delay % 7 / 2,
        ),
        *make_carrier_flights("collinear", lambda delay: 5 + delay / 10, float),
        *make_carrier_flights("fixed taxi", lambda delay: 0.1, float),
        *make_carrier_flights(
            "fixed arrival", lambda delay: delay % 7, lambda delay: 4
        ),
        *make_carrier_flights("too few", float, float, num_flights=29),
    )
    assert {
        row.airline: row[2:] for row in carryover.fit_delay_carryover(flights).collect()
    } == {
        "exact": pytest.approx((3, 2, 0.5, 1)),
        "collinear": (None,) * 4,
        "fixed taxi": (None,) * 4,
        "fixed arrival": (4, 0, 0, None),
    }


def test_airports_are_assigned_to_nearest_centroid(spark, data_dir):
    causes = (
        cleaned_flights(data_dir)
        .set_index("OriginAirportID")
        .loc[:, "CarrierDelay":"LateAircraftDelay"]
    )
    minutes = causes.clip(lower=0).groupby(level=0).sum()
    expected = minutes.div(minutes.sum(axis=1), axis=0).dropna()

    airports = (
        jobs.cluster_airports_by_cause(spark, data_dir)
        .orderBy("airport_id")
        .toArrow()
        .to_pandas()
    )

    shares = airports[list(clustering.SHARE_COLUMNS)]
    assert list(airports.airport_id) == list(expected.index)
    assert np.allclose(shares, expected)
    centroids = shares.groupby(airports.cluster_id).mean()
    assert len(centroids) == min(4, len(expected))
    assert list(airports.groupby("cluster_id").airport_id.min()) == list(
        centroids.index
    )
    for point, airport in zip(shares.to_numpy(), airports.itertuples()):
        distances = ((centroids - point) ** 2).sum(axis=1) ** 0.5
        assert (
            airport.centre_distance
            == pytest.approx(distances[airport.cluster_id])
            == distances.min()
        )


def test_clusters_are_independent_of_partitioning(spark, sample_dir):
    flights = load_cleaned(spark, sample_dir)
    assert_same_rows(
        *map(clustering.cluster_airports_by_cause, (flights, flights.repartition(11)))
    )


@pytest.mark.parametrize(("mixes", "cluster_ids"), [(1, [0] * 6), (3, [0, 1, 2] * 2)])
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, mixes, cluster_ids):
    records = [
        make_flight(OriginAirportID=airport, CarrierDelay=5, NASDelay=airport % mixes)
        for airport in range(6)
    ]
    clusters = clustering.cluster_airports_by_cause(make_cleaned_df(spark, *records))
    assert values(clusters.orderBy("airport_id"), "cluster_id") == cluster_ids


@pytest.mark.parametrize("data_dir", ["large", "awkward", "empty"], indirect=True)
def test_forecast_covers_all_airport_days_and_beats_recent_mean(spark, data_dir):
    flights = cleaned_flights(data_dir).dropna(subset="FlightDate")
    forecast_start = max(flights.FlightDate, default=date.max) - timedelta(27)
    history = flights[flights.FlightDate < forecast_start]
    actual_counts = flights.groupby(["OriginAirportID", "FlightDate"]).size().to_dict()

    result = jobs.forecast_airport_traffic(spark, data_dir).toArrow().to_pandas()

    airports = sorted(set(history.OriginAirportID))
    keys = [
        (airport, forecast_start + timedelta(day))
        for airport in airports
        for day in range(28)
    ]
    assert sorted(zip(result.airport_id, result.flight_day, result.actual_flights)) == [
        (*key, actual_counts.get(key, 0)) for key in keys
    ]
    assert result.forecast_flights.between(0, math.inf, inclusive="left").all()
    if len(history) >= 100_000:
        recent_mean = (
            history[history.FlightDate >= forecast_start - timedelta(28)]
            .groupby("OriginAirportID")
            .size()
            / 28
        )
        baseline = result.airport_id.map(recent_mean).fillna(0)
        assert ((result.forecast_flights - result.actual_flights) ** 2).mean() < 0.9 * (
            (baseline - result.actual_flights) ** 2
        ).mean()


def test_forecast_has_no_leakage_from_holdout_period(spark, sample_dir):
    flights = load_cleaned(spark, sample_dir)
    original_df = forecast.backtest_traffic_forecast(flights)
    holdout_df = flights.where(
        F.col("FlightDate") >= original_df.agg(F.min("flight_day")).first()[0]
    )
    doubled_df = forecast.backtest_traffic_forecast(flights.union(holdout_df))
    assert_same_rows(
        doubled_df.drop("actual_flights"), original_df.drop("actual_flights")
    )
