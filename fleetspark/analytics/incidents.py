"""Incident analytics: alert locations, pre-fault telemetry and impact on trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.geo import is_located
from fleetspark.functions.text import is_present
from fleetspark.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    exact_seconds,
    micros_between,
)
from fleetspark.operators.grid import CELL, grid_cell_columns, cell_centre_columns
from fleetspark.operators.joins import join_lookup
from fleetspark.operators.ordered import (
    order_within_keys,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from fleetspark.operators.ranking import join_as_of
from fleetspark.operators.routing import route_alerts
from fleetspark.operators.summaries import TRIP_KEY, ride_cells, trip_summaries
from fleetspark.session import materialize

BREAKDOWN_TYPES = ("topple", "motor_fault")
# A ride that ends within this many seconds after an alert counts as cut short by it.
EARLY_END_SECONDS = 60


def locate_unmapped_alerts(alerts: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Enrich alerts that have no location with the vehicle's last known position at alert time."""
    unmapped = alerts.filter("location IS NULL").selectExpr(
        "event_id", "scooter_id", "timestamp AS ts"
    )
    gps_fix = F.struct("event_id", "ts", "lat", "lon")
    gps_fixes = telemetry.filter(is_located()).withColumn("fix", gps_fix)
    distinct_alerts = materialize(unmapped.dropna().distinct())
    return join_as_of(distinct_alerts, gps_fixes, ["scooter_id"], "ts", "fix").select(
        "event_id",
        "scooter_id",
        F.col("ts").alias("alert_ts"),
        F.col("fix.event_id").alias("fix_event_id"),
        F.col("fix.ts").alias("fix_ts"),
        "fix.lat",
        "fix.lon",
        exact_seconds(micros_between("fix.ts", "ts")).alias("fix_age_seconds"),
    )


def pre_fault_telemetry(
    telemetry: DataFrame,
    lookback_seconds: int = 5 * MINUTE,
    fault_types: Sequence[str] = BREAKDOWN_TYPES,
) -> DataFrame:
    """Aggregate each vehicle's readings over the ``lookback_seconds`` before each of its faults.

    A range join or a sliding window frame takes quadratic time on a high-volume vehicle. Instead,
    time is bucketed by the lookback length, so each lookback window spans exactly one bucket
    boundary, the ``pivot``. The result combines two running aggregates that start at the pivot:
    one scanning backwards to the window start and one scanning forwards to the fault.
    """
    bucket_width = lookback_seconds * MICROS_PER_SECOND
    ts_micros = F.unix_micros("ts")
    offset = F.pmod(ts_micros, F.lit(bucket_width))
    bucket_start = ts_micros - offset

    def explode_directions(backward_pivot: Column) -> Column:
        forward = F.struct(bucket_start.alias("pivot"), F.lit(1).alias("direction"))
        backward = F.struct(backward_pivot.alias("pivot"), F.lit(-1).alias("direction"))
        return F.inline(F.array(forward, backward))

    event_keys = ["event_id", "scooter_id", "ts", "anomaly_type"]
    faults = telemetry.filter(F.col("anomaly_type").isin(*fault_types)).select(
        *event_keys, explode_directions(bucket_start), F.lit(True).alias("is_fault")
    )
    readings = telemetry.select(
        *event_keys,
        "speed_kmh",
        "battery_pct",
        explode_directions(bucket_start + bucket_width),
    )
    pivots = materialize(faults.select("scooter_id", "pivot").distinct())
    candidate_readings = join_lookup(readings, pivots, pivots.columns).withColumn(
        "is_fault", F.lit(False)
    )
    events = materialize(
        candidate_readings.unionByName(faults, allowMissingColumns=True)
    )

    # At equal offsets, a fault sorts before readings in the forward scan, excluding its own
    # timestamp, and after them in the backward scan, including the start of the lookback window.
    sort_keys = [
        offset * F.col("direction"),
        F.expr("is_fault = (direction < 0)"),
        "event_id",
    ]
    running_stats = order_within_keys(
        events, ["scooter_id", "pivot", "direction"], sort_keys
    ).scan(
        seen=running_count(~F.col("is_fault")),
        anomalies=running_count(~F.col("is_fault") & is_present("anomaly_type")),
        speeds=running_count(F.isnotnull("speed_kmh")),
        speed_sum=running_sum("speed_kmh"),
        top_speed=running_max("speed_kmh"),
        low_battery=running_min("battery_pct"),
    )
    return (
        running_stats.rows.filter("is_fault")
        .groupBy(*event_keys)
        .agg(
            F.sum("seen").alias("readings"),
            F.sum("anomalies").alias("earlier_anomalies"),
            F.max("top_speed").alias("max_speed_kmh"),
            F.expr("try_divide(double(sum(speed_sum)), sum(speeds)) AS mean_speed_kmh"),
            F.min("low_battery").alias("min_battery_pct"),
        )
    )


def cell_alert_rate(alerts: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Compute distinct in-ride alerts per 100 rides through each cell, by anomaly type."""
    ride_alerts = route_alerts(alerts).filter(
        "event_id IS NOT NULL AND trip_id IS NOT NULL"
    )
    alert_counts = (
        ride_alerts.filter(is_located("location.lat", "location.lon"))
        .groupBy(*grid_cell_columns("location.lat", "location.lon"), "anomaly_type")
        .agg(F.count_distinct("event_id").alias("alerts"))
    )
    ride_counts = (
        ride_cells(telemetry)
        .groupBy(*CELL)
        .agg(F.count_distinct("trip_id").alias("rides"))
    )
    return alert_counts.join(ride_counts, list(CELL), "left").select(
        *cell_centre_columns(),
        "anomaly_type",
        "alerts",
        F.expr("coalesce(rides, 0) AS rides"),
        F.expr("100 * alerts / rides AS alerts_per_100_rides"),
    )


def alert_trip_impact(alerts: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Summarize affected trips per anomaly type: their count, the number cut short and revenue."""
    first_alerts = (
        route_alerts(alerts)
        .filter("timestamp IS NOT NULL")
        .groupBy(*TRIP_KEY, "anomaly_type")
        .agg(F.min("timestamp").alias("hit_at"))
    )
    ended_early = micros_between("hit_at", "ended_at").between(
        0, EARLY_END_SECONDS * MICROS_PER_SECOND
    )
    return (
        first_alerts.join(trip_summaries(telemetry, whole_trips=True), list(TRIP_KEY))
        .groupBy("anomaly_type")
        .agg(
            F.count("*").alias("trips_hit"),
            F.count_if(ended_early).alias("trips_cut_short"),
            F.sum("revenue_tl").cast("decimal(20,2)").alias("revenue_tl"),
        )
    )
