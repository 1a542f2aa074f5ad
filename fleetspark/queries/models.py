"""Machine learning queries that train each model on an extract's historical data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetspark.plans import training
from fleetspark.queries.common import (
    FORECAST_CUTOFF,
    TRAINING_CUTOFF,
    create_empty_store,
    read,
)


def predict_motor_faults(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF, days: int = 4
) -> DataFrame:
    """Predict the motor fault probability per vehicle for each held-out day."""
    telemetry = read(spark, data_dir, "telemetry")
    return training.train_fault_model(
        telemetry, create_empty_store(spark), cutoff, days
    )


def forecast_cell_demand(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF, days: int = 3
) -> DataFrame:
    """Forecast the ride count per cell for each held-out day."""
    telemetry = read(spark, data_dir, "telemetry")
    return training.forecast_demand(telemetry, create_empty_store(spark), cutoff, days)


def battery_drain_model(
    spark: SparkSession, data_dir: str, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Return the predicted and actual battery drain for each held-out trip."""
    telemetry = read(spark, data_dir, "telemetry")
    return training.train_drain_model(telemetry, create_empty_store(spark), cutoff)


def score_unusual_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily anomaly scores for each vehicle's speed, battery drain and reporting."""
    return training.score_vehicles(
        read(spark, data_dir, "telemetry"), create_empty_store(spark)
    )
