"""Detect outliers by scoring how far each vehicle's daily behaviour deviates from the fleet norm.

Device-reported anomalies do not contribute to the score, so a high score on a day without any
suggests a fault that the device has not detected.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.analytics.vehicles import VALID_BATTERY_FILTER
from fleetspark.functions.aggregates import count_anomalies, ridden_km
from fleetspark.functions.basic import look_up
from fleetspark.functions.geo import is_located
from fleetspark.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    micros_between,
    utc_date,
)
from fleetspark.models.battery_drain import MAX_TRIP_KM
from fleetspark.operators.quality import MAX_SPEED_KMH

# A day is an outlier if any feature deviates by at least this many standard deviations.
OUTLIER_SCORE_THRESHOLD = 4.0
# The middle 80% of a normal distribution span this many standard deviations.
NORMAL_INTERDECILE_RANGE = 2.563
DELAYED_SECONDS = 5 * MINUTE


class VehicleFeature(NamedTuple):
    """A SQL expression over a vehicle's daily aggregates, and a lower bound on its spread."""

    formula: str
    least_spread: float


# A feature is null when a day has too little data. Shares are smoothed with ten extra valid
# readings so that one bad reading out of three is not flagged as an outlier.
VEHICLE_FEATURES = {
    "riding_speed_kmh": VehicleFeature(
        "if(speeds >= 5, speed_sum / speeds, NULL)", 0.5
    ),
    "drain_pct_per_km": VehicleFeature("if(km >= 0.3, drain / km, NULL)", 0.2),
    "report_gap_seconds": VehicleFeature("if(gaps >= 5, seconds / gaps, NULL)", 1.0),
    "unlocated_share": VehicleFeature("unlocated / (readings + 10)", 0.05),
    "incomplete_share": VehicleFeature("incomplete / (readings + 10)", 0.05),
    "delayed_share": VehicleFeature("delayed / (readings + 10)", 0.1),
}


def daily_vehicle_features(telemetry: DataFrame) -> DataFrame:
    """Compute features per vehicle and UTC day, using only plausible sensor values."""
    speed = F.when(F.col("speed_kmh").between(0, MAX_SPEED_KMH), F.col("speed_kmh"))
    # An odometer that was reset ends below its maximum or starts above its minimum.
    odometer_ts = F.when(F.isnotnull("odometer_km"), F.col("ts"))
    odometer_delta = F.max_by("odometer_km", odometer_ts) - F.min_by(
        "odometer_km", odometer_ts
    )
    is_valid_distance = (odometer_delta == ridden_km()) & (
        odometer_delta <= MAX_TRIP_KM
    )
    battery_pct = F.expr(
        f"if({VALID_BATTERY_FILTER} AND anomaly_type IS NULL, battery_pct, NULL)"
    )
    delay_micros = micros_between("ts", "ingested_at")
    reading_aggs = {
        "readings": F.count("*"),
        "flagged_anomalies": count_anomalies(),
        "unlocated": F.count("*") - F.count_if(is_located()),
        "incomplete": F.expr("count(*) - count(speed_kmh, battery_pct, odometer_km)"),
        "delayed": F.count_if(delay_micros > DELAYED_SECONDS * MICROS_PER_SECOND),
    }
    trip_aggs = {
        "speeds": F.count(speed),
        "speed_sum": F.sum(speed),
        "km": F.when(is_valid_distance, odometer_delta),
        "drain": F.when(is_valid_distance, F.max(battery_pct) - F.min(battery_pct)),
        "gaps": F.count("*") - 1,
        "seconds": F.unix_seconds(F.max("ts")) - F.unix_seconds(F.min("ts")),
    }
    on_trip = F.isnotnull("trip_id")
    aggregates = reading_aggs | {
        name: F.when(on_trip, value) for name, value in trip_aggs.items()
    }
    group_keys = ["scooter_id", "event_date"]
    features = (
        F.expr(feature.formula).cast("double").alias(name)
        for name, feature in VEHICLE_FEATURES.items()
    )
    return (
        telemetry.withColumn("event_date", utc_date("ts"))
        .groupBy(*group_keys, "trip_id")
        .agg(*(value.alias(name) for name, value in aggregates.items()))
        .groupBy(*group_keys)
        .agg(*(F.sum(name).alias(name) for name in aggregates))
        .select(*group_keys, "readings", "flagged_anomalies", *features)
    )


def fit(daily_features: DataFrame) -> DataFrame:
    """Estimate each feature's ``centre`` and ``spread`` from percentiles, for outlier robustness."""
    min_spread = look_up(
        {name: feature.least_spread for name, feature in VEHICLE_FEATURES.items()},
        F.col("trait"),
    )
    spread = F.greatest(
        F.expr(f"(deciles[2] - deciles[0]) / {NORMAL_INTERDECILE_RANGE}"), min_spread
    )
    return (
        daily_features.unpivot([], list(VEHICLE_FEATURES), "trait", "value")
        .filter("value IS NOT NULL")
        .groupBy("trait")
        .agg(F.percentile_approx("value", [0.1, 0.5, 0.9]).alias("deciles"))
        .select("trait", F.expr("deciles[1] AS centre"), spread.alias("spread"))
    )


def score(daily_features: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``score`` (largest absolute z-score), ``odd_trait`` (its feature) and ``is_unusual``."""
    z_scores = [
        F.struct(
            (F.abs(F.col(stats.trait) - stats.centre) / stats.spread).alias("score"),
            F.lit(stats.trait).alias("odd_trait"),
        )
        for stats in model.collect()
    ]
    default_score = F.expr("struct(0D AS score, '' AS odd_trait)")
    return daily_features.withColumn(
        "worst", F.array_max(F.array(default_score, *z_scores))
    ).selectExpr(
        *daily_features.columns,
        "worst.score",
        "if(worst.score > 0, worst.odd_trait, NULL) AS odd_trait",
        f"worst.score >= {OUTLIER_SCORE_THRESHOLD} AS is_unusual",
    )
