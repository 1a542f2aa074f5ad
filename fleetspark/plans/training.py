"""Jobs that train models on data before a cutoff, save them and evaluate on held-out days."""

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.models import battery_drain, cell_demand, motor_faults, unusual_vehicles
from fleetspark.session import materialize
from fleetspark.sources.store import Store
from fleetspark.sources.tables import TableSpec

FAULT_MODEL = TableSpec("motor_fault_model", "feature string, weight double")
DRAIN_MODEL = TableSpec(
    "battery_drain_model",
    "scooter_id string, trips bigint, wear double, pct_per_km double",
)
BEHAVIOUR_MODEL = TableSpec(
    "behaviour_model", "trait string, centre double, spread double"
)
DEMAND_FORECASTS = TableSpec(
    "demand_forecasts",
    """grid_lat decimal(8,5), grid_lon decimal(8,5), target_date date, actual_rides bigint,
       last_week_rides bigint, predicted_rides double""",
    day="target_date",
)
MODEL_QUALITY = TableSpec(
    "model_quality",
    "model string, cutoff date, metric string, value double",
    key=("model", "cutoff", "metric"),
)


def _write_model_metrics(
    store: Store, model_name: str, cutoff: date, metrics: DataFrame
) -> None:
    run_columns = {"model": F.lit(model_name), "cutoff": F.lit(cutoff)}
    store.table(MODEL_QUALITY).upsert(metrics.withColumns(run_columns))


def load_fault_weights(store: Store) -> dict[str, float]:
    """Load the latest motor fault model's weights, for use with ``motor_faults.predict``."""
    return dict(store.table(FAULT_MODEL).read().collect())


def train_fault_model(
    telemetry: DataFrame,
    store: Store,
    cutoff: date,
    horizon_days: int,
    *,
    training_days: int = 28,
    in_service_days: int = 7,
) -> DataFrame:
    """Train and save the motor fault model, then predict ``horizon_days`` days from ``cutoff``.

    Training examples are the vehicle-days in the last ``training_days`` days on which the vehicle
    had reported within ``in_service_days``. Their features, and all predictions, use the full
    history.
    """
    start_date = cutoff - timedelta(days=training_days)
    end_date = cutoff + timedelta(days=horizon_days - 1)
    examples = materialize(motor_faults.build_examples(telemetry, start_date, end_date))
    weights = motor_faults.fit(examples, cutoff, in_service_days)
    weights_table = pa.table(
        {"feature": list(weights), "weight": list(weights.values())}
    )
    store.table(FAULT_MODEL).replace(store.spark.createDataFrame(weights_table))
    predictions = motor_faults.predict(
        examples.filter(F.col("target_date") >= cutoff), weights
    )
    _write_model_metrics(
        store, "motor_faults", cutoff, motor_faults.evaluate(predictions)
    )
    return predictions


def forecast_demand(
    telemetry: DataFrame, store: Store, cutoff: date, horizon_days: int
) -> DataFrame:
    """Write and return per-cell demand forecasts for ``horizon_days`` days from ``cutoff``."""
    rides = materialize(cell_demand.build_ride_history(telemetry, cutoff))
    forecasts = materialize(
        cell_demand.forecast(rides, cell_demand.fit(rides), cutoff, horizon_days)
    )
    store.table(DEMAND_FORECASTS).replace_days(forecasts)
    _write_model_metrics(store, "cell_demand", cutoff, cell_demand.evaluate(forecasts))
    return forecasts


def train_drain_model(telemetry: DataFrame, store: Store, cutoff: date) -> DataFrame:
    """Train and save the battery drain model, then predict drain for trips from ``cutoff`` on."""
    trips = materialize(battery_drain.trip_battery_drain(telemetry, cutoff))
    model_table = store.table(DRAIN_MODEL)
    model_table.replace(battery_drain.fit(trips.filter("is_training")))
    predictions = battery_drain.predict(
        trips.filter("NOT is_training"), model_table.read()
    )
    _write_model_metrics(
        store,
        "battery_drain",
        cutoff,
        battery_drain.evaluate(predictions, model_table.read()),
    )
    return predictions


def score_vehicles(telemetry: DataFrame, store: Store) -> DataFrame:
    """Fit and save the fleet baseline, then compute an anomaly score for each vehicle-day."""
    features = materialize(unusual_vehicles.daily_vehicle_features(telemetry))
    model_table = store.table(BEHAVIOUR_MODEL)
    model_table.replace(unusual_vehicles.fit(features))
    return unusual_vehicles.score(features, model_table.read())
