"""Queries that ingest, store and export readings."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark import schemas, settings
from fleetspark.functions.text import is_present
from fleetspark.functions.times import timestamp_literal, start_of_day, report_day
from fleetspark.functions.wire import READING_JSON_TYPES
from fleetspark.operators import decoding, routing, shaping, validation
from fleetspark.plans import alerts, exports, ingest, nightly, storage
from fleetspark.queries.common import (
    FIRST_HOT_DAY,
    RUN_TIME,
    added_readings,
    create_empty_store,
    create_log_folder,
    read,
    create_store_from_extract,
)
from fleetspark.session import scratch_folder
from fleetspark.sources.catalog import publish_tables
from fleetspark.sources.embedded import embedded_database
from fleetspark.sources.jdbc import read_jdbc
from fleetspark.sources.jsonl import read_jsonl, read_log
from fleetspark.sources.store import FLEET_TABLES, TELEMETRY, Extract

# The measure that the catalog client sums for each table.
CATALOG_MEASURES = {
    "telemetry": "speed_kmh",
    "alerts": "NULL",
    "trips": "revenue_tl",
    "daily_hotspots": "total_km",
    "daily_revenue": "total_revenue_tl",
}


def bootstrap_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the five fleet tables, and return their daily row counts."""
    return storage.inventory(create_store_from_extract(spark, data_dir, *FLEET_TABLES))


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest pending device readings and return the telemetry table with new rows flagged."""
    extract = Extract(spark, data_dir)
    store = create_store_from_extract(spark, data_dir, "telemetry")
    snapshot = store.table(TELEMETRY)
    ingest.ingest_readings(
        extract.location("device_readings"), store, f"{store.path}/log"
    )
    existing_df = snapshot.read().drop("ingested_at").withColumn("is_new", F.lit(False))
    return existing_df.unionByName(
        added_readings(store, snapshot).withColumn("is_new", F.lit(True))
    )


def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid device readings and return one row per constraint violation."""
    store = create_empty_store(spark)
    ingest.quarantine_readings(read(spark, data_dir, "device_readings"), store)
    rejected_df = store.table(ingest.REJECTED_READINGS).read()
    return rejected_df.select(
        "arrival_id", F.explode("violations").alias("column_name", "reason")
    )


def normalize_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize valid readings for the log: round values and null out coordinates on GPS loss."""
    valid_df = validation.accepted(
        validation.validate_rows(read(spark, data_dir, "device_readings"))
    )
    return shaping.normalize_readings(valid_df).drop("location")


def route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route alerts in batch mode: split polled log chunks into lines and filter for anomalies."""
    lines_df = decoding.possible_alerts(
        decoding.split_lines(read(spark, data_dir, "log_chunks"))
    )
    anomalies_df = routing.route_alerts(
        decoding.extract_json_fields(decoding.parse_lines(lines_df))
    )
    return anomalies_df.selectExpr(
        "chunk_id", "line_no", *decoding.ROUTING_FIELDS, "raw_line AS body"
    )


def write_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first alert per event ID for the dashboard and return the flattened documents."""
    store = create_empty_store(spark)
    alerts.write_alerts(read(spark, data_dir, "log_lines"), store)
    return _flatten_documents(store.read("alerts"))


def parse_reading_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log files into typed readings and flag malformed lines."""
    return read_jsonl(spark, create_log_folder(spark, data_dir)).selectExpr(
        "file_name",
        "raw_line",
        "violations IS NULL AS parsed",
        "event_id",
        "scooter_id",
        "timestamp AS ts",
        "lat",
        "lon",
        "location.lat AS location_lat",
        "location.lon AS location_lon",
        "speed_kmh",
        "battery_pct",
        "odometer_km",
        "trip_id",
        "gps_valid",
        "fault_code",
        "anomaly_type",
    )


def replay_log_to_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log into the telemetry table and return the recovered readings."""
    store = create_store_from_extract(spark, data_dir, "telemetry")
    snapshot = store.table(TELEMETRY)
    ingest.replay_log(create_log_folder(spark, data_dir), store)
    return added_readings(store, snapshot)


def export_telemetry_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all readings as JSON Lines, then read back each line with selected parsed fields."""
    export_dir = scratch_folder(spark, "export")
    exports.export_jsonl(read(spark, data_dir, "telemetry"), export_dir)
    export_schema = schemas.READING.replace("timestamp timestamp", "timestamp string")
    lines_df = read_log(spark, export_dir).withColumn(
        "reading", F.from_json("raw_line", export_schema)
    )
    null_count_expr = " + ".join(
        f"int(reading.{name} IS NULL)" for name in READING_JSON_TYPES
    )
    return lines_df.selectExpr(
        "reading.event_id",
        "raw_line AS json_line",
        "reading.timestamp AS timestamp_text",
        "reading.location.lat AS location_lat",
        "reading.location.lon AS location_lon",
        "reading.odometer_km",
        "reading.anomaly_type",
        f"{null_count_expr} AS null_fields",
    )


def index_telemetry_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the telemetry and alert indexes, and return all documents with flattened columns."""
    store = create_empty_store(spark)
    exports.index_documents(read(spark, data_dir, "telemetry"), store)
    documents_df = store.table(exports.TELEMETRY_INDEX).read()
    return _flatten_documents(documents_df).withColumn(
        "is_alert", is_present("anomaly_type")
    )


def _flatten_documents(documents: DataFrame) -> DataFrame:
    return documents.selectExpr(
        "event_id",
        "scooter_id",
        "timestamp AS doc_time",
        "location.lat AS location_lat",
        "location.lon AS location_lon",
        "* EXCEPT (event_id, scooter_id, timestamp, location)",
    )


def load_database_table(
    spark: SparkSession, data_dir: str, table: str = "telemetry"
) -> DataFrame:
    """Append non-anomalous readings to a database table and read it back over JDBC.

    Uses the configured database. A local session without one falls back to an embedded database.
    """
    database = settings.database(spark) or embedded_database(
        spark, scratch_folder(spark, "database"), table
    )
    records_df = shaping.to_log_records(read(spark, data_dir, "telemetry"))
    exports.load_database(records_df, database, table)
    return read_jdbc(database, table).drop("ingested_at")


def deliver_alerts_http(spark: SparkSession, data_dir: str) -> DataFrame:
    """POST logged alerts to the configured search service and return each delivery status.

    If no service is configured, nothing is sent and all alerts remain pending.
    """
    lines_df = read(spark, data_dir, "log_lines")
    return alerts.deliver_alerts(
        lines_df, create_empty_store(spark), settings.search_service(spark)
    )


def archive_cold_telemetry(
    spark: SparkSession, data_dir: str, before: date = FIRST_HOT_DAY
) -> DataFrame:
    """Archive old readings to cold storage and return a daily inventory of both tiers."""
    store = create_store_from_extract(spark, data_dir, "telemetry")
    archive = create_empty_store(spark)
    storage.archive_telemetry(store, archive, before)
    return storage.tier_inventory(store, archive)


def repair_alert_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the alert store and return each document with its origin."""
    return alerts.repair_alerts(
        create_empty_store(spark), Extract(spark, data_dir)
    ).selectExpr(
        "event_id",
        "scooter_id",
        "timestamp AS ts",
        "anomaly_type",
        "fault_code",
        "origin",
        "copies_before",
    )


def publish_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the five tables in the catalog and return daily totals read by a second session.

    Totals are captured before and after appending the last day's readings and restating revenue.
    """
    store = create_store_from_extract(
        spark, data_dir, *FLEET_TABLES.keys() - {"telemetry"}
    )
    database = f"fleet_{uuid.uuid4().hex}"
    client_session = spark.newSession()
    totals_dir = scratch_folder(spark, "catalog-views")

    def capture_totals(stage: str) -> None:
        queries = (
            f"""SELECT '{stage}' AS stage, '{name}' AS table_name, row_date, count(*) AS row_count,
                       CAST(sum({measure}) AS decimal(24,3)) AS value_sum
                FROM {database}.{name} GROUP BY row_date"""
            for name, measure in CATALOG_MEASURES.items()
        )
        client_session.sql(" UNION ALL ".join(queries)).write.parquet(
            totals_dir, "append"
        )

    readings_df = read(spark, data_dir, "telemetry")
    is_before_cutoff = (
        F.col("ingested_at") < timestamp_literal(start_of_day(report_day(RUN_TIME)))
    ).eqNullSafe(True)
    store.table(TELEMETRY).append(readings_df.filter(is_before_cutoff))
    publish_tables(store, database)
    capture_totals("before")
    store.table(TELEMETRY).append(readings_df.filter(~is_before_cutoff))
    nightly.restate_revenue(store, RUN_TIME)
    capture_totals("after")
    return spark.read.parquet(totals_dir)
