"""Data quality checks and reconciliation between the log and the stores."""

from pyspark.sql import DataFrame, SparkSession

from fleetspark.operators import audit, quality
from fleetspark.plans import reports
from fleetspark.queries.common import create_empty_store, read
from fleetspark.sources.store import Extract


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the system-wide data quality metrics and checks."""
    return reports.write_quality_report(
        create_empty_store(spark), Extract(spark, data_dir)
    )


def ingest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of stored readings with mean and peak ingestion rates."""
    return quality.ingest_volume(read(spark, data_dir, "telemetry"))


def anomaly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the daily and cumulative share of anomalous readings with the target."""
    return quality.anomaly_share(read(spark, data_dir, "telemetry"))


def check_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for nulls in the required fields of incoming, stored and indexed readings."""
    extract = Extract(spark, data_dir)
    tables = {
        "device_readings": extract.read("device_readings"),
        "telemetry": extract.read("telemetry"),
        "alert_docs": extract.read("alerts"),
    }
    return quality.check_completeness(tables)


def check_fault_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report readings with an inconsistent anomaly type and fault code, per anomaly type."""
    return quality.check_fault_consistency(read(spark, data_dir, "telemetry"))


def check_geo_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that GPS loss, a false validity flag and missing coordinates occur together."""
    return quality.check_geo_validity(read(spark, data_dir, "telemetry"))


def late_reading_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report days with late-arriving readings that missed their nightly run."""
    return quality.late_reading_report(read(spark, data_dir, "telemetry"))


def sensor_plausibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readings that conform to the schema but have implausible sensor values."""
    return quality.sensor_plausibility(read(spark, data_dir, "telemetry"))


def reconcile_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing, duplicate and unexpected IDs in the alert store."""
    extract = Extract(spark, data_dir)
    return audit.reconcile_alerts(extract.read("telemetry"), extract.read("alerts"))


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with mismatches between the revenue and trips tables."""
    extract = Extract(spark, data_dir)
    return audit.reconcile_revenue(extract.read("trips"), extract.read("daily_revenue"))


def reconcile_log_with_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count logged readings missing from the telemetry table or alert store, per log file."""
    extract = Extract(spark, data_dir)
    return audit.reconcile_log(
        extract.read("log_lines"), extract.read("telemetry"), extract.read("alerts")
    )


def log_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List JSON fields and types per log file to detect schema drift from firmware changes."""
    return audit.log_schema_drift(read(spark, data_dir, "log_lines"))
