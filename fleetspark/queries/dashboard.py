"""Panel and lookup queries for the alert dashboard."""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from fleetspark.functions.times import utc_date
from fleetspark.operators import dashboard, search
from fleetspark.operators.filters import filter_on_trip, filter_recent, lookup_readings
from fleetspark.plans import reports
from fleetspark.queries.common import DASHBOARD_TIME, create_empty_store, read
from fleetspark.sources.store import Extract

# 15 minutes, 1 hour, 1 day, 7 days and 30 days.
RANGE_MINUTES = (15, 60, 1440, 10080, 43200)


def alert_dashboard_refresh(
    spark: SparkSession, data_dir: str, now: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Write the three panels for the last 15 minutes, and return their labelled counts."""
    store = create_empty_store(spark)
    reports.refresh_dashboard(store, now, source=Extract(spark, data_dir))
    return reports.dashboard_overview(store)


def alert_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all alerts in 30-second buckets."""
    return dashboard.alert_histogram(read(spark, data_dir, "alerts"))


def alert_histogram_auto(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DASHBOARD_TIME,
    range_minutes: Sequence[int] = RANGE_MINUTES,
) -> DataFrame:
    """Build an alert histogram for each dashboard time range, with automatic bucket sizing."""
    return dashboard.range_histograms(
        read(spark, data_dir, "alerts"), now, range_minutes
    )


def top_anomaly_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent anomaly types overall, with their share of alerts."""
    return dashboard.top_anomaly_types(read(spark, data_dir, "alerts"))


def top_anomaly_types_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent anomaly types per day, with their share of alerts."""
    alerts = read(spark, data_dir, "alerts").filter("timestamp IS NOT NULL")
    with_date = alerts.withColumn("alert_date", utc_date("timestamp"))
    return dashboard.top_anomaly_types(with_date, by=["alert_date"])


def alert_map_points(
    spark: SparkSession, data_dir: str, now: datetime = DASHBOARD_TIME
) -> DataFrame:
    """Return alerts from the last seven days within the map viewport, with their tiles."""
    recent = filter_recent(read(spark, data_dir, "alerts"), now, timedelta(days=7))
    return dashboard.alert_map_points(recent, reports.DEFAULT_VIEWPORT)


def alert_tile_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert count and most frequent anomaly type per map tile and zoom level."""
    return dashboard.tile_pyramid(read(spark, data_dir, "alerts"))


def sample_alert_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of ten alerts per cell so that dense maps can be rendered."""
    return dashboard.sample_map(read(spark, data_dir, "alerts"))


def lookup_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest readings for each vehicle, trip, fault code and anomaly type."""
    return search.latest_by_value(read(spark, data_dir, "telemetry"))


def search_fault_codes(
    spark: SparkSession, data_dir: str, family: str = "ERR_5"
) -> DataFrame:
    """Find motor fault alerts with code prefix ``family``, numbered newest first for pagination."""
    return search.search_fault_codes(read(spark, data_dir, "alerts"), family)


def lookup_vehicle_or_trip(
    spark: SparkSession, data_dir: str, vehicles: Sequence[str] = ("SC0007", "SC0000")
) -> DataFrame:
    """Return all readings, newest first, for ``vehicles`` and the first vehicle's latest trip."""
    source = Extract(spark, data_dir)
    latest_reading = lookup_readings(
        filter_on_trip(source.read("telemetry")), 1, scooter_id=vehicles[0]
    )
    lookups = [("scooter_id", vehicle) for vehicle in vehicles]
    lookups += [
        ("trip_id", row.trip_id) for row in latest_reading.select("trip_id").collect()
    ]
    return reduce(
        DataFrame.union,
        (reports.look_up_history(source, *lookup) for lookup in lookups),
    )
