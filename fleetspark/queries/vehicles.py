"""Vehicle-level and alert queries for field crews and maintenance."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetspark.analytics import collection, depots, incidents, sketches, vehicles
from fleetspark.plans import exports
from fleetspark.queries.common import RUN_TIME, create_empty_store, read
from fleetspark.sources.store import Extract


def battery_collection_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List parked vehicles with depleted batteries by grid cell and urgency."""
    return vehicles.battery_collection_list(read(spark, data_dir, "telemetry"))


def plan_collection_rounds(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Group vehicles due for collection into van loads per town, with stops in route order."""
    pickups_df = collection.vehicles_to_collect(read(spark, data_dir, "telemetry"), now)
    return collection.plan_rounds(pickups_df)


def plan_depot_tours(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Plan collection round trips from each vehicle's nearest depot, subject to van capacity."""
    pickups_df = collection.vehicles_to_collect(read(spark, data_dir, "telemetry"), now)
    return depots.plan_tours(pickups_df, read(spark, data_dir, "depots"))


def shared_vehicle_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find IDs used by multiple vehicles at once, which distort all per-vehicle metrics."""
    return vehicles.shared_vehicle_ids(read(spark, data_dir, "telemetry"))


def vehicle_daily_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily ride time and distance per vehicle."""
    return vehicles.daily_utilization(read(spark, data_dir, "telemetry"))


def parking_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's parking sessions with the battery drain per session."""
    return vehicles.parking_sessions(read(spark, data_dir, "telemetry"))


def battery_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance each vehicle travelled per battery cycle."""
    return vehicles.battery_cycles(read(spark, data_dir, "telemetry"))


def downsample_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return five-minute aggregates per vehicle."""
    return exports.write_downsampled(
        read(spark, data_dir, "telemetry"), create_empty_store(spark)
    )


def approx_sensor_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate daily percentiles of riding speed, battery level and ingestion latency."""
    return sketches.sensor_quantiles(read(spark, data_dir, "telemetry"))


def vehicle_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's distance and time between failures and its most common fault code."""
    return vehicles.reliability(read(spark, data_dir, "telemetry"))


def fault_lead_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vehicle's telemetry for the five minutes before a topple or motor fault."""
    return incidents.pre_fault_telemetry(read(spark, data_dir, "telemetry"))


def locate_unmapped_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the last known position for each alert that cannot be plotted on the map."""
    extract = Extract(spark, data_dir)
    return incidents.locate_unmapped_alerts(
        extract.read("alerts"), extract.read("telemetry")
    )


def alert_trip_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize affected and interrupted trips and their revenue by anomaly type."""
    extract = Extract(spark, data_dir)
    return incidents.alert_trip_impact(
        extract.read("alerts"), extract.read("telemetry")
    )
