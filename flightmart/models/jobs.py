"""Jobs that fit models to the flights in a data directory."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from flightmart.models import carryover, clustering, forecast, schedule
from flightmart.warehouse.cleaning import load_cleaned
from flightmart.workspace import new_scratch_path


def _save_model(
    spark: SparkSession, model: PipelineModel | None, name: str, output_dir: str | None
) -> None:
    if model is not None:
        model.write().overwrite().save(
            f"{output_dir or new_scratch_path(spark)}/{name}"
        )


def predict_major_delay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a major delay classifier on the earlier days, save it, and score the latest 20% of days."""
    training, test = schedule.split_by_day(load_cleaned(spark, data_dir))
    model = schedule.train_major_delay(training)
    _save_model(spark, model, "major_delay_model", output_dir)
    return schedule.score_major_delay(model, test).selectExpr(
        "src_order", "RetrasoImportante AS label", "probability"
    )


def predict_flight_duration(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a gate-to-gate duration model on the earlier days, save it, and score the latest 20% of days."""
    training, test = schedule.split_by_day(load_cleaned(spark, data_dir))
    model = schedule.train_flight_duration(training)
    _save_model(spark, model, "flight_duration_model", output_dir)
    return schedule.score_flight_duration(model, test).selectExpr(
        "src_order",
        "CRSElapsedTime AS planned_minutes",
        "ActualElapsedTime AS actual_minutes",
        "predicted_minutes",
    )


def fit_delay_carryover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress arrival delay on departure delay and taxi-out time for each carrier."""
    return carryover.fit_delay_carryover(load_cleaned(spark, data_dir))


def cluster_airports_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster airports with similar distributions of delay causes."""
    return clustering.cluster_airports_by_cause(load_cleaned(spark, data_dir))


def forecast_airport_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each airport's departure forecast on the last four weeks, using only earlier data."""
    return forecast.backtest_traffic_forecast(load_cleaned(spark, data_dir))
