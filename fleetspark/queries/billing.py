"""Fare and revenue queries that supplement the nightly totals."""

from pyspark.sql import DataFrame, SparkSession

from fleetspark.analytics import billing, revenue
from fleetspark.queries.common import read
from fleetspark.sources.store import Extract


def rebill_whole_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recalculate fares without splitting trips at midnight and compare with the stored fares."""
    extract = Extract(spark, data_dir)
    return billing.recalculate_trip_fares(
        extract.read("telemetry"), extract.read("trips")
    )


def midnight_revenue_leak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and revenue missing from daily totals for trips that cross midnight."""
    return billing.cross_midnight_revenue_leakage(read(spark, data_dir, "telemetry"))


def odometer_glitch_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trips with an odometer reset or jump and compute the overcharge."""
    return billing.odometer_anomaly_refunds(read(spark, data_dir, "telemetry"))


def demand_priced_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each trip using the latest reported demand for its origin cell."""
    extract = Extract(spark, data_dir)
    return billing.demand_priced_fares(
        extract.read("telemetry"), extract.read("daily_hotspots")
    )


def overlapping_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping billed trips per vehicle, indicating double billing or a shared id."""
    return billing.overlapping_trips(read(spark, data_dir, "trips"))


def peak_concurrent_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the peak number of concurrent trips per hour."""
    return billing.peak_concurrent_trips(read(spark, data_dir, "trips"))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trips, distance and revenue by day, week and month, per vehicle and fleet-wide."""
    return revenue.revenue_rollup(read(spark, data_dir, "trips"))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with 7-day and month-to-date totals and the week-over-week change."""
    return revenue.revenue_trend(read(spark, data_dir, "trips"))
