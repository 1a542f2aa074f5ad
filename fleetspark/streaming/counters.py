"""Stateful streaming aggregations for counts and vehicle state. Only updated rows are written."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.analytics.sketches import frequent_fault_codes
from fleetspark.analytics.vehicles import vehicle_state
from fleetspark.functions.aggregates import count_anomalies
from fleetspark.functions.billing import speed_to_km
from fleetspark.operators.dashboard import alert_histogram, rank_types
from fleetspark.operators.grid import CELL, cell_centre_columns
from fleetspark.operators.quality import TARGET_ANOMALY_PCT
from fleetspark.operators.summaries import ride_cells
from fleetspark.session import materialize
from fleetspark.sources.store import Store
from fleetspark.sources.tables import Batch, TableSpec
from fleetspark.streaming.runtime import Run

ALERT_HISTOGRAM = TableSpec(
    "alert_histogram",
    "bucket_start timestamp, alerts bigint",
    key=("bucket_start",),
    day="bucket_start",
)
ANOMALY_MIX = TableSpec(
    "anomaly_mix",
    """window_start timestamp, type_rank int, anomaly_type string, alerts bigint,
       share_pct decimal(5,2)""",
    key=("window_start", "type_rank"),
    day="window_start",
)
ANOMALY_RATE = TableSpec(
    "anomaly_rate",
    "hour_start timestamp, readings bigint, anomalies bigint, above_target boolean",
    key=("hour_start",),
)
HOURLY_HOTSPOTS = TableSpec(
    "hourly_hotspots",
    """hour_start timestamp, grid_lat decimal(8,5), grid_lon decimal(8,5), ride_count bigint,
       total_km decimal(12,3)""",
    key=("hour_start", "grid_lat", "grid_lon"),
    day="hour_start",
)
VEHICLE_STATE = TableSpec(
    "vehicle_state",
    """scooter_id string, readings bigint, last_seen timestamp, trip_id string,
       battery_pct decimal(5,2), lat double, lon double, fix_ts timestamp,
       last_anomaly_type string, last_anomaly_ts timestamp""",
    key=("scooter_id",),
    buckets=32,
)
FREQUENT_FAULT_CODES = TableSpec(
    "frequent_fault_codes",
    "fault_code string, estimated_alerts bigint, total_alerts bigint",
)


def _apply_watermark(
    df: DataFrame, timestamp_col: str, watermark: str | None
) -> DataFrame:
    """Apply the watermark, if any. Without one, all late rows count and state is never evicted."""
    return df.withWatermark(timestamp_col, watermark) if watermark else df


def stream_alert_histogram(
    alerts: DataFrame,
    store: Store,
    run: Run,
    interval_seconds: int = 30,
    watermark: str | None = None,
) -> StreamingQuery:
    """Maintain alert counts per time bucket. A ``watermark`` bounds state but drops late alerts."""
    counts = alert_histogram(
        _apply_watermark(alerts, "timestamp", watermark), interval_seconds
    )
    return run.upsert(counts, store, ALERT_HISTOGRAM)


def stream_anomaly_mix(
    alerts: DataFrame, store: Store, run: Run, watermark: str | None = None
) -> StreamingQuery:
    """Maintain the top anomaly types per 15-minute window, sliding every minute."""
    counts = (
        _apply_watermark(alerts, "timestamp", watermark)
        .filter("anomaly_type IS NOT NULL")
        .groupBy(F.window("timestamp", "15 minutes", "1 minute"), "anomaly_type")
        .agg(F.count("*").alias("alerts"))
        .selectExpr("window.start AS window_start", "anomaly_type", "alerts")
    )

    def write_batch(updates: DataFrame, _: Batch) -> None:
        # Counts never decrease, so only the previous top types and updated types need ranking.
        table = store.table(ANOMALY_MIX)
        updates = materialize(updates)
        previous_top = table.read(table.days_of(updates)).join(
            updates, "window_start", "left_semi"
        )
        candidates = (
            previous_top.select(*updates.columns)
            .unionByName(updates)
            .groupBy("window_start", "anomaly_type")
            .agg(F.max("alerts").alias("alerts"))
        )
        table.upsert(rank_types(candidates, ["window_start"]))

    return run.start(counts, write_batch)


def stream_anomaly_rate(
    telemetry: DataFrame, store: Store, run: Run, watermark: str = "2 hours"
) -> StreamingQuery:
    """Maintain the hourly anomaly rate. Windows older than the watermark are final."""
    hourly_counts = (
        telemetry.withWatermark("ts", watermark)
        .groupBy(F.window("ts", "1 hour"))
        .agg(F.count("*").alias("readings"), count_anomalies().alias("anomalies"))
        .selectExpr(
            "window.start AS hour_start",
            "readings",
            "anomalies",
            f"100 * anomalies > {TARGET_ANOMALY_PCT} * readings AS above_target",
        )
    )
    return run.upsert(hourly_counts, store, ANOMALY_RATE)


def stream_hotspots(
    telemetry: DataFrame, store: Store, run: Run, watermark: str | None = None
) -> StreamingQuery:
    """Maintain the exact distinct ride count and total kilometres per hour and grid cell.

    Streaming does not support distinct counts. A set of trips would grow without bound in a hot
    cell, and ``dropDuplicates`` would shuffle every reading. Instead, each (hour, cell, trip) gets
    one small state row and increments the stored count in the micro-batch where it first appears.
    Speeds are summed under a null ``trip_id``.
    """
    cell_visits = (
        ride_cells(_apply_watermark(telemetry, "ts", watermark))
        .withColumn("trip_id", F.expr("explode(array(trip_id, NULL))"))
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(F.window("ts", "1 hour"), *CELL, "trip_id")
        .agg(
            F.expr("min(batch_time) = max(batch_time) AS is_new"),
            F.sum("speed_kmh").alias("sum"),
        )
        .select(
            F.col("window.start").alias("hour_start"),
            *cell_centre_columns(),
            "trip_id",
            "is_new",
            "sum",
        )
    )

    def write_batch(updates: DataFrame, batch: Batch) -> None:
        table = store.table(HOURLY_HOTSPOTS)
        key = list(HOURLY_HOTSPOTS.key)
        cells = updates.groupBy(*key).agg(
            F.expr("count(trip_id) FILTER (WHERE is_new) AS new_rides"),
            speed_to_km(F.expr("max(sum) FILTER (WHERE trip_id IS NULL)")).alias(
                "total_km"
            ),
        )
        cells = materialize(cells)
        joined = (
            table.read(table.days_of(cells)).drop("total_km").join(cells, key, "right")
        )
        ride_count = F.expr("coalesce(ride_count, 0) + new_rides")
        table.upsert(joined.withColumn("ride_count", ride_count), batch=batch)

    return run.start(cell_visits, write_batch)


def stream_vehicle_state(
    telemetry: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Maintain each vehicle's latest position, battery level, trip and anomaly."""
    return run.upsert(vehicle_state(telemetry), store, VEHICLE_STATE)


def stream_frequent_fault_codes(
    alerts: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Maintain the table of frequent fault codes using fixed-size state."""

    def write_batch(fault_codes: DataFrame, _: Batch) -> None:
        store.table(FREQUENT_FAULT_CODES).replace(fault_codes)

    return run.start(frequent_fault_codes(alerts), write_batch, "complete")
