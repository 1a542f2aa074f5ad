"""Predict battery drain per trip.

Drain is proportional to distance, at a rate that varies between vehicles as their batteries wear.
The model is a table of per-vehicle rates, shrunk towards the fleet rate when there are few trips.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.analytics.vehicles import VALID_BATTERY_FILTER
from fleetspark.functions.aggregates import ridden_km
from fleetspark.functions.times import timestamp_literal, start_of_day
from fleetspark.operators.filters import filter_on_trip
from fleetspark.operators.joins import join_lookup
from fleetspark.operators.summaries import TRIP_KEY

MAX_TRIP_KM = 50
# Weight of the fleet-rate prior, as an equivalent number of a vehicle's own trips.
PRIOR_TRIPS = 2
# A trip's drain rate is clipped to within this factor of the fleet rate, in either direction.
# Anything beyond that is a battery swap or a sensor error, not wear.
MAX_WEAR = 2


def trip_battery_drain(telemetry: DataFrame, cutoff: date) -> DataFrame:
    """Compute each trip's distance and battery drain from its valid readings.

    ``is_training`` flags trips whose first valid reading is before ``cutoff``.
    """
    valid_filter = (
        f"odometer_km IS NOT NULL AND anomaly_type IS NULL AND {VALID_BATTERY_FILTER}"
    )
    return (
        filter_on_trip(telemetry)
        .filter(valid_filter)
        .groupBy(*TRIP_KEY)
        .agg(
            ridden_km().try_cast("decimal(10,3)").alias("km"),
            (F.max("battery_pct") - F.min("battery_pct"))
            .cast("decimal(5,2)")
            .alias("drain_pct"),
            (F.min("ts") < timestamp_literal(start_of_day(cutoff))).alias(
                "is_training"
            ),
        )
        .filter(f"km > 0 AND km <= {MAX_TRIP_KM}")
    )


def fit(trips: DataFrame) -> DataFrame:
    """Estimate ``pct_per_km`` and ``wear`` per vehicle, and fleet-wide under a null ``scooter_id``.

    ``wear`` is the ratio of a vehicle's rate to the fleet rate. A value well above 1 means its
    battery is due for replacement.
    """
    fleet = trips.selectExpr(
        "CAST(NULL AS string) AS scooter_id",
        "count(*) AS trips",
        "1D AS wear",
        "CAST(sum(drain_pct) AS double) / sum(km) AS pct_per_km",
    )
    fleet_rate = F.lit(fleet.first().pct_per_km).cast("double")
    expected_drain = F.col("km") * fleet_rate
    clipped_drain = F.least(
        F.greatest("drain_pct", expected_drain / MAX_WEAR), expected_drain * MAX_WEAR
    )
    observed_wear = F.try_divide(
        F.sum(clipped_drain.cast("decimal(18,6)")), F.sum("km") * fleet_rate
    )
    trip_count = F.count("*")
    wear = (trip_count * F.coalesce(observed_wear, F.lit(1.0)) + PRIOR_TRIPS) / (
        trip_count + PRIOR_TRIPS
    )
    vehicles = trips.groupBy("scooter_id").agg(
        trip_count.alias("trips"), wear.alias("wear")
    )
    return vehicles.withColumn("pct_per_km", F.col("wear") * fleet_rate).unionByName(
        fleet
    )


def _fleet_rate(model: DataFrame) -> Column:
    return model.filter("scooter_id IS NULL").select("pct_per_km").scalar()


def predict(trips: DataFrame, model: DataFrame) -> DataFrame:
    """Compute ``predicted_pct`` per trip from distance and vehicle; null for an untrained model."""
    rates = model.selectExpr("scooter_id", "pct_per_km AS own_rate")
    drain = F.col("km") * F.coalesce("own_rate", _fleet_rate(model))
    return (
        join_lookup(trips, rates, ["scooter_id"], "left")
        .withColumn("drain", drain)
        .selectExpr(
            *TRIP_KEY,
            "km",
            "drain_pct",
            "if(drain > 100, 100D, drain) AS predicted_pct",
        )
    )


def evaluate(predictions: DataFrame, model: DataFrame) -> DataFrame:
    """Compute the RMSE of the model and of a baseline that uses only the fleet rate."""
    return (
        predictions.withColumn("baseline_pct", F.col("km") * _fleet_rate(model))
        .selectExpr(
            "count(*) AS rows",
            "sqrt(avg(pow(predicted_pct - drain_pct, 2))) AS rmse",
            "sqrt(avg(pow(baseline_pct - drain_pct, 2))) AS baseline_rmse",
        )
        .unpivot([], None, "metric", "value")
    )
