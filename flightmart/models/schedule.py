"""Predict delay and flight duration from schedule features known before departure.

All features are categorical, so flights with identical features can be aggregated into one weighted row without
changing the fit. Training scans the flights once, then iterates over a table whose size depends on the number of
feature combinations rather than the number of flights.
"""

import math
import sys
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightmart.warehouse.cleaning import filter_valid_dates
from flightmart.workspace import checkpoint_and_measure

_FEATURES = {
    "hour": "CRSDepTime DIV 100",
    "weekday": "weekday(FlightDate)",
    "month_of_year": "month(FlightDate)",
    "airline": "Reporting_Airline",
    "origin_id": "OriginAirportID",
    "dest_id": "DestAirportID",
    "route": "concat(OriginAirportID, '>', DestAirportID)",
}
_DELAY_FEATURES = ("hour", "weekday", "month_of_year", "airline", "origin_id")
_DURATION_FEATURES = ("hour", "airline", "origin_id", "dest_id", "route")

# Feature hashing needs no vocabulary, so unseen and null values score as the average for that feature.
_HASHED_FEATURES = 2**16

# Total ridge penalty, not per row: it shrinks rare categories' coefficients and matters less as the data grows.
_L2_PENALTY = 20.0

# Training stops when the loss converges. Reaching the iteration limit is treated as an error.
_TOLERANCE = 1e-4
PASS_LIMIT = 2000


def split_by_day(
    flights: DataFrame, test_fraction: float = 0.2
) -> tuple[DataFrame, DataFrame]:
    """Split flights with valid dates into training and test sets.

    The test set covers the latest ``test_fraction`` of days, rounded up.
    """
    flights = filter_valid_dates(flights)
    days = sorted(flights.agg(F.collect_set("FlightDate")).first()[0])
    if not days:
        return flights, flights
    first_test_day = days[-math.ceil(round(len(days) * test_fraction, 9))]
    is_test = F.expr(f"FlightDate >= DATE '{first_test_day}'")
    return flights.filter(~is_test), flights.filter(is_test)


def _with_features(flights: DataFrame) -> DataFrame:
    return flights.selectExpr(
        "*", *(f"{expression} AS {name}" for name, expression in _FEATURES.items())
    )


def _fit_pipeline(
    estimator: LogisticRegression | LinearRegression,
    training: DataFrame,
    features: Sequence[str],
) -> PipelineModel | None:
    training, metrics = checkpoint_and_measure(training, flights=F.sum("flights"))
    if not metrics["flights"]:
        return None
    hasher = FeatureHasher(
        inputCols=list(features),
        categoricalCols=list(features),
        numFeatures=_HASHED_FEATURES,
        outputCol="features",
    )
    estimator.setParams(
        weightCol="flights",
        regParam=_L2_PENALTY / metrics["flights"],
        standardization=False,
    )
    model = estimator.setParams(tol=_TOLERANCE, maxIter=PASS_LIMIT).fit(
        hasher.transform(training)
    )
    if model.summary.totalIterations >= PASS_LIMIT:
        raise RuntimeError(
            f"the regression has not converged after {PASS_LIMIT} passes"
        )
    return PipelineModel([hasher, model])


def train_major_delay(flights: DataFrame) -> PipelineModel | None:
    """Fit a logistic regression for departure delays over 15 minutes. Return None if there are no flights."""
    training = (
        _with_features(flights)
        .groupBy(*_DELAY_FEATURES, F.col("RetrasoImportante").alias("label"))
        .agg(F.count("*").alias("flights"))
    )
    return _fit_pipeline(
        LogisticRegression(family="binomial"), training, _DELAY_FEATURES
    )


def score_major_delay(model: PipelineModel | None, flights: DataFrame) -> DataFrame:
    """Add the ``probability`` of a major delay, or null if ``model`` is None."""
    if model is None:
        return flights.withColumn("probability", F.lit(None).cast("double"))
    scored = model.transform(_with_features(flights))
    return scored.select(
        *flights.columns, vector_to_array("probability")[1].alias("probability")
    )


def train_flight_duration(flights: DataFrame) -> PipelineModel | None:
    """Fit a ridge regression for the overrun: actual minus scheduled duration, in minutes.

    Flights without a finite overrun are excluded. Return None if no flights remain.
    """
    overrun = F.col("ActualElapsedTime") - F.col("CRSElapsedTime")
    training = (
        _with_features(flights.filter(F.abs(overrun) < math.inf))
        .groupBy(*_DURATION_FEATURES)
        .agg(F.count("*").alias("flights"), F.avg(overrun).alias("label"))
    )
    return _fit_pipeline(
        LinearRegression(solver="l-bfgs"), training, _DURATION_FEATURES
    )


def score_flight_duration(model: PipelineModel | None, flights: DataFrame) -> DataFrame:
    """Add gate-to-gate ``predicted_minutes``, clamped to be finite and non-negative, or null if ``model`` is None."""
    if model is None:
        return flights.withColumn("predicted_minutes", F.lit(None).cast("double"))
    minutes_expr = f"least(greatest(CRSElapsedTime + prediction, 0), {sys.float_info.max}) AS predicted_minutes"
    return model.transform(_with_features(flights)).selectExpr(
        *flights.columns, minutes_expr
    )
