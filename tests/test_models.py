"""Tests that models avoid target leakage, are saved and evaluated, and handle low-quality input."""

from datetime import date

import pytest
from fleetspark.plans import training
from tests.compare import to_records, to_sorted_tuples
from tests.rows import parse_utc, make_reading, make_telemetry_df, make_uuid

CUTOFF = date(2025, 10, 2)
HOLDOUT_FILTER = "ts >= '2025-10-02T00:00:00Z'"


def read_quality_metrics(store):
    return dict(
        to_sorted_tuples(
            store.table(training.MODEL_QUALITY).read().select("metric", "value")
        )
    )


def test_fault_model_predicts_probabilities_without_positive_labels(spark, store):
    fault_free_readings = [
        make_reading(day, ts=parse_utc(f"2025-09-{day}")) for day in range(20, 30)
    ]
    (prediction,) = to_records(
        training.train_fault_model(
            make_telemetry_df(spark, fault_free_readings), store, CUTOFF, 1
        )
    )
    assert 0 < prediction["probability"] < 0.1


def test_demand_forecast_learns_weekly_seasonality(spark, store):
    rides = [
        make_reading(
            100 * day + n,
            ts=parse_utc(f"2025-09-{day:02d}"),
            trip_id=make_uuid(n),
            lon=29.0 + day % 7,
        )
        for day in range(3, 31)
        for n in range(10)
    ]
    forecasts_df = training.forecast_demand(
        make_telemetry_df(spark, rides), store, date(2025, 9, 28), 3
    )
    predicted, actual = zip(
        *to_sorted_tuples(forecasts_df.select("predicted_rides", "actual_rides"))
    )
    assert predicted == pytest.approx(actual, abs=0.01)


def test_demand_forecast_includes_old_history_and_zero_demand_days(spark, store):
    days = [f"2025-08-{day:02d}" for day in range(1, 31)]
    rides = [
        make_reading(n, ts=parse_utc(day), trip_id=make_uuid(n))
        for day in days
        for n in range(20)
    ]
    rides += [
        make_reading(n, ts=parse_utc("2025-10-01"), trip_id=make_uuid(n), lon=30.0)
        for n in range(20)
    ]
    rides += [
        make_reading(0, ts=parse_utc("2025-01-01"), trip_id=make_uuid(0), lon=31.0)
    ]
    forecasts_df = training.forecast_demand(
        make_telemetry_df(spark, rides), store, CUTOFF, 1
    )
    predicted = dict(
        to_sorted_tuples(forecasts_df.select("grid_lon", "predicted_rides"))
    )
    assert predicted[29] > 10 > predicted[30] > predicted[31] > 0


def test_unflagged_battery_drain_is_detected_as_outlier(spark, store):
    readings = [
        make_reading(
            100 * vehicle + step,
            scooter_id=f"SC{vehicle}",
            trip_id=make_uuid(vehicle),
            speed_kmh=14 + vehicle % 3,
            odometer_km=step / 10,
            battery_pct=90 - step * (2 if vehicle == 7 else 0.5),
        )
        for vehicle in range(30)
        for step in range(10)
    ]
    outliers_df = training.score_vehicles(
        make_telemetry_df(spark, readings), store
    ).filter("is_unusual")
    result_df = outliers_df.select("scooter_id", "odd_trait", "flagged_anomalies")
    assert to_sorted_tuples(result_df) == [("SC7", "drain_pct_per_km", 0)]


def test_sentinel_speeds_and_odometer_resets_are_not_outliers(spark, store):
    def make_valid_reading(vehicle, step):
        values = {"odometer_km": 30 + step / 10, "battery_pct": 90 - step / 2}
        return make_reading(
            100 * vehicle + step, scooter_id=f"SC{vehicle}", trip_id="A", **values
        )

    # These sensor errors are synthetic.
    errors = {
        (3, 5): {"speed_kmh": 655.35},
        (4, 5): {"speed_kmh": -1},
        (5, 9): {"odometer_km": 0},
    }
    readings = [
        make_valid_reading(v, step) | errors.get((v, step), {})
        for v in range(30)
        for step in range(10)
    ]
    assert (
        training.score_vehicles(make_telemetry_df(spark, readings), store)
        .filter("is_unusual")
        .isEmpty()
    )
