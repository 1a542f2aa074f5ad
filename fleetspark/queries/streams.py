"""Queries that replay an extract through the streaming jobs in batches, restarting after each."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetspark.functions.basic import nulls_last
from fleetspark.operators.joins import join_lookup
from fleetspark.queries.common import (
    RUN_TIME,
    added_readings,
    create_empty_store,
    read,
    create_store_from_extract,
)
from fleetspark.sources.rehearsal import FakeSearchService
from fleetspark.sources.store import TELEMETRY, Store
from fleetspark.sources.tables import TableSpec
from fleetspark.streaming import billing, counters, delivery, fleet, incidents, intake
from fleetspark.streaming.replay import Feed, replay
from fleetspark.streaming.runtime import Run


def _telemetry_feed(spark: SparkSession, data_dir: str, *columns: str) -> Feed:
    ingestion_order = [*nulls_last("ingested_at"), "ts"]
    return Feed(read(spark, data_dir, "telemetry"), ingestion_order, columns or ["*"])


def _alerts_feed(spark: SparkSession, data_dir: str) -> Feed:
    return Feed(read(spark, data_dir, "alerts"), ["timestamp", "event_id"])


def _log_lines_feed(spark: SparkSession, data_dir: str, as_text: bool = False) -> Feed:
    return Feed(
        read(spark, data_dir, "log_lines"), ["file_name", "line_no"], as_text=as_text
    )


def _run_config(store: Store) -> Run:
    return Run(f"{store.path}/checkpoint")


def _replay_and_read_table(
    spark: SparkSession,
    job: Callable[..., StreamingQuery],
    result: TableSpec,
    *feeds: Feed,
) -> DataFrame:
    """Replay the feeds through a job on an empty store and return the ``result`` table."""
    store = create_empty_store(spark)
    replay(
        lambda: job(*(feed.stream() for feed in feeds), store, _run_config(store)),
        *feeds,
    )
    return store.table(result).read()


def stream_ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream device readings into the log and the telemetry table, and return the new rows."""
    store = create_store_from_extract(spark, data_dir, "telemetry")
    snapshot = store.table(TELEMETRY)
    feed = Feed(read(spark, data_dir, "device_readings"), ["arrival_id"])
    log_dir = f"{store.path}/log"
    replay(
        lambda: intake.stream_ingest(feed.stream(), store, _run_config(store), log_dir),
        feed,
    )
    return added_readings(store, snapshot)


def stream_route_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the polled log chunks and return the routed alert lines."""
    store = create_empty_store(spark)
    feed = Feed(read(spark, data_dir, "log_chunks"), ["chunk_id"])
    replay(
        lambda: intake.stream_alerts(
            feed.inbox, store, _run_config(store), polled=True
        ),
        feed,
    )
    return store.table(intake.ROUTED_ALERTS).read()


def stream_route_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each log record to the alert store or telemetry table and return its destination."""
    feed = _log_lines_feed(spark, data_dir, as_text=True)
    return _replay_and_read_table(
        spark, intake.stream_by_rules, intake.ROUTED_RECORDS, feed
    )


def stream_unique_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate alert lines by event ID, keeping the first occurrence."""
    feed = _log_lines_feed(spark, data_dir)
    return _replay_and_read_table(
        spark, intake.stream_unique_alerts, intake.UNIQUE_ALERTS, feed
    )


def stream_alert_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed alerts per 30-second window."""
    feed = _alerts_feed(spark, data_dir)
    return _replay_and_read_table(
        spark, counters.stream_alert_histogram, counters.ALERT_HISTOGRAM, feed
    )


def stream_anomaly_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the top anomaly types per 15-minute window."""
    feed = _alerts_feed(spark, data_dir)
    return _replay_and_read_table(
        spark, counters.stream_anomaly_mix, counters.ANOMALY_MIX, feed
    )


def stream_anomaly_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the hourly anomaly rate, dropping readings that arrive more than two hours late."""
    feed = _telemetry_feed(spark, data_dir, "ts", "anomaly_type")
    return _replay_and_read_table(
        spark, counters.stream_anomaly_rate, counters.ANOMALY_RATE, feed
    )


def stream_vehicle_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each vehicle's latest position, battery level, trip and anomaly."""
    feed = _telemetry_feed(spark, data_dir)
    return _replay_and_read_table(
        spark, counters.stream_vehicle_state, counters.VEHICLE_STATE, feed
    )


def stream_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trip counts and kilometres by hour and grid cell."""
    feed = _telemetry_feed(spark, data_dir, "trip_id", "ts", "lat", "lon", "speed_kmh")
    return _replay_and_read_table(
        spark, counters.stream_hotspots, counters.HOURLY_HOTSPOTS, feed
    )


def approx_frequent_fault_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent fault codes in the alert stream using bounded memory."""
    job = counters.stream_frequent_fault_codes
    feed = _alerts_feed(spark, data_dir)
    return _replay_and_read_table(spark, job, counters.FREQUENT_FAULT_CODES, feed)


def stream_trip_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each trip's running fare and completion status."""
    feed = _telemetry_feed(
        spark, data_dir, "trip_id", "scooter_id", "ts", "odometer_km"
    )
    trips_df = _replay_and_read_table(
        spark, billing.stream_trip_billing, billing.TRIP_BILLING, feed
    )
    return trips_df.drop("completed_at")


def stream_alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed alerts into episodes by vehicle and alert type."""
    feed = _alerts_feed(spark, data_dir)
    episodes_df = _replay_and_read_table(
        spark, incidents.stream_alert_episodes, incidents.ALERT_EPISODES, feed
    )
    return episodes_df.drop("own_events", "filed_under")


def stream_undelivered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored anomalies whose alerts were never delivered to the dashboard."""
    job = incidents.stream_undelivered_alerts
    readings_feed = _telemetry_feed(
        spark, data_dir, "event_id", "scooter_id", "ts", "anomaly_type"
    )
    feeds = readings_feed, _alerts_feed(spark, data_dir)
    return _replay_and_read_table(spark, job, incidents.UNDELIVERED_ALERTS, *feeds)


def stream_silent_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect telemetry gaps where a vehicle stopped reporting mid-trip."""
    feed = _telemetry_feed(spark, data_dir, "event_id", "scooter_id", "ts", "trip_id")
    return _replay_and_read_table(
        spark, incidents.stream_silent_vehicles, incidents.SILENCES, feed
    )


def stream_deliver_alerts(
    spark: SparkSession, data_dir: str, max_body_bytes: int = 500
) -> DataFrame:
    """Simulate streaming alert delivery through an outage and return each delivery status.

    A fake service is down until the first restart, after which it rejects only oversized bodies.
    ``service_copies`` counts the documents with the alert's body that the service accepted.
    """
    store = create_empty_store(spark)
    feed = Feed(read(spark, data_dir, "log_chunks"), ["chunk_id"])
    service = FakeSearchService(spark, f"{store.path}/stand-in", max_body_bytes)
    for batch_index in range(feed.deliveries):
        feed.deliver(batch_index)
        endpoint = service.endpoint(is_up=batch_index > 0)
        query = delivery.stream_deliveries(
            feed.inbox, store, _run_config(store), endpoint, polled=True
        )
        query.awaitTermination()
    deliveries_df = store.table(delivery.ALERT_DELIVERIES).read()
    body_counts_df = service.accepted().groupBy("body").count()
    return join_lookup(deliveries_df, body_counts_df, ["body"], "left").selectExpr(
        *delivery.ALERT_COLUMNS,
        "status",
        "http_status",
        "coalesce(count, 0) AS service_copies",
    )


def run_fleet_session(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = RUN_TIME + timedelta(days=1),
) -> DataFrame:
    """Store, log, index and bill device readings, and return daily row counts for each output."""
    store = create_store_from_extract(spark, data_dir, "telemetry")
    feed = Feed(read(spark, data_dir, "device_readings"), ["arrival_id"])
    pipeline_args = feed.inbox, store, f"{store.path}/log", f"{store.path}/positions"
    for batch_index in range(feed.deliveries - 1):
        feed.deliver(batch_index)
        fleet.ingest_readings(*pipeline_args)
    feed.deliver(feed.deliveries - 1)
    return fleet.run_fleet(*pipeline_args, run_time)
