"""Streaming incident tables for field crews: alert episodes, undelivered alerts, silent vehicles.

Arbitrarily late data can retract a row from these tables. Spark's session windows and stream-stream
outer joins can only append rows once the watermark has passed, so these jobs rewrite the affected
partitions instead.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.functions.times import (
    DAY,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    micros_between,
    utc_date,
)
from fleetspark.operators.routing import route_alerts
from fleetspark.operators.runs import label_runs
from fleetspark.session import materialize
from fleetspark.sources.store import Store
from fleetspark.sources.tables import UNDATED, Batch, Table, TableSpec
from fleetspark.streaming.runtime import Run

EPISODE_GAP_SECONDS = 5 * MINUTE
EPISODE_KEY = ("scooter_id", "anomaly_type")
SILENCE_SECONDS = 120

# Partitioned by end date, with episodes longer than a day in UNDATED, so that an alert can only
# affect a few partitions. ``own_events`` counts the event ids first seen in the episode.
ALERT_EPISODES = TableSpec(
    "alert_episodes",
    """scooter_id string, anomaly_type string, first_at timestamp, last_at timestamp,
       documents bigint, distinct_events bigint, own_events bigint, filed_under date""",
    key=(*EPISODE_KEY, "first_at"),
    day="filed_under",
)
# Rare event ids that count towards an episode but whose first-seen bucket (``home``) is outside it.
EPISODE_SHARED_EVENTS = TableSpec(
    "episode_guests",
    """scooter_id string, anomaly_type string, first_at timestamp, event_id string, home timestamp,
       filed_under date""",
    key=(*EPISODE_KEY, "first_at", "event_id"),
    day="filed_under",
)
UNDELIVERED_ALERTS = TableSpec(
    "undelivered_alerts",
    "event_id string, scooter_id string, ts timestamp, anomaly_type string",
    key=("event_id",),
    day="ts",
)
# Each vehicle's runs of continuous reporting, with the last reading and the start of the next run.
# Runs are split at midnight, so those adjacent to a reading are in the partition for its own day
# or for the vehicle's next two active days. A vehicle's latest run is in UNDATED.
REPORTING_RUNS = TableSpec(
    "reporting_runs",
    """scooter_id string, first_at timestamp, last_at timestamp, event_id string, trip_id string,
       resumed_at timestamp""",
    key=("scooter_id", "first_at"),
    day="resumed_at",
)
SILENCES = TableSpec(
    "silences",
    """event_id string, scooter_id string, trip_id string, silent_from timestamp,
       resumed_at timestamp""",
    key=("event_id",),
    day="resumed_at",
)


def _collect_days(df: DataFrame, dates: Column) -> list[str]:
    """Collect the distinct days in the ``dates`` array column, plus UNDATED."""
    days = (
        df.select(F.explode(dates.cast("array<string>")))
        .agg(F.collect_set("col"))
        .first()[0]
    )
    return [*days, UNDATED]


def stream_alert_episodes(alerts: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Sessionize alerts into a table of episodes. A late alert may extend an episode or merge two.

    New alerts are merged into the stored bounds and counts, so earlier alerts are never reread. To
    count each event id once per episode, the state tracks the time bucket it was first seen in.
    """
    key = list(EPISODE_KEY)
    event_key = [*EPISODE_KEY, "event_id"]
    documents = (
        route_alerts(alerts)
        .filter("scooter_id IS NOT NULL AND timestamp IS NOT NULL")
        .select(
            *event_key,
            "timestamp",
            bucket_start("timestamp", EPISODE_GAP_SECONDS).alias("bucket"),
        )
    )
    first_seen = (
        documents.filter("event_id IS NOT NULL")
        .withColumn("batch_time", F.current_timestamp())
        .groupBy(*event_key)
        .agg(
            F.expr("min(struct(batch_time, bucket)) AS first"),
            F.expr("max(batch_time) AS latest"),
        )
        .selectExpr(
            *event_key, "first.bucket AS home", "first.batch_time = latest AS is_new"
        )
    )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        batch_df = materialize(batch_df)
        episodes = store.table(ALERT_EPISODES)
        if episodes.has(batch):
            return
        event_spans = (
            batch_df.filter("home IS NULL")
            .groupBy(*event_key, "bucket")
            .agg(
                F.min("timestamp").alias("first_at"),
                F.max("timestamp").alias("last_at"),
                F.count("*").alias("documents"),
            )
            .join(
                batch_df.filter("home IS NOT NULL").select(
                    *event_key, "home", "is_new"
                ),
                event_key,
                "left",
            )
        )
        gap = F.lit(timedelta(seconds=EPISODE_GAP_SECONDS))
        min_date, max_date = (
            utc_date(F.col("timestamp") + sign * gap) for sign in (-1, 1)
        )
        days = _collect_days(
            batch_df, F.array(min_date, max_date, F.date_add(max_date, 1))
        )
        existing = episodes.read(days).join(batch_df, key, "left_semi")
        episodes.exchange(
            existing,
            _update_episodes(
                existing, event_spans, store.table(EPISODE_SHARED_EVENTS), days
            ),
            batch,
        )

    return run.start(
        documents.unionByName(first_seen, allowMissingColumns=True), write_batch
    )


def _update_episodes(
    existing: DataFrame, event_spans: DataFrame, shared_table: Table, days: list[str]
) -> DataFrame:
    """Return existing episodes merged with new event spans, and update the shared events table."""
    key = list(EPISODE_KEY)
    episode_id_cols = [*EPISODE_KEY, "first_at"]
    aggs = {
        "first_at": F.min("first_at"),
        "last_at": F.max("last_at"),
        "documents": F.sum("documents"),
        "own_events": F.sum("own_events"),
    }
    start_bucket = bucket_start("first_at", EPISODE_GAP_SECONDS)
    spans = (
        event_spans.withColumn(
            "own_events", F.expr("int((is_new AND bucket = home) IS TRUE)")
        )
        .groupBy(*key, "bucket")
        .agg(*(agg.alias(name) for name, agg in aggs.items()))
        .unionByName(existing.select(*key, start_bucket.alias("bucket"), *aggs))
    )
    episode_window = Window.partitionBy(*key, "run_start")
    within_one_day = micros_between("first_at", "last_at") <= DAY * MICROS_PER_SECOND
    episodes_by_bucket = materialize(
        label_runs(spans, key, EPISODE_GAP_SECONDS)
        .select(
            *key,
            "bucket",
            *(agg.over(episode_window).alias(name) for name, agg in aggs.items()),
        )
        .distinct()
        .withColumn("filed_under", F.when(within_one_day, utc_date("last_at")))
    )

    shared_cols = [*key, "bucket", "event_id", "home"]
    existing_shared = (
        shared_table.read(days)
        .join(episodes_by_bucket, key, "left_semi")
        .withColumn("bucket", start_bucket)
    )
    updated_shared = materialize(
        event_spans.filter("bucket != home")
        .select(*shared_cols)
        .union(existing_shared.select(*shared_cols))
        .join(episodes_by_bucket, [*key, "bucket"])
        .filter(~F.col("home").between(start_bucket, F.col("last_at")))
        .select(*episode_id_cols, "event_id", "home", "filed_under")
        .distinct()
    )
    shared_table.exchange(existing_shared, updated_shared)
    return (
        episodes_by_bucket.filter(F.col("bucket") == start_bucket)
        .join(updated_shared.groupBy(*episode_id_cols).count(), episode_id_cols, "left")
        .withColumn("distinct_events", F.expr("own_events + coalesce(count, 0)"))
    )


def stream_undelivered_alerts(
    telemetry: DataFrame, alerts: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Maintain a table of anomalies with no document matching their event id within one second.

    State is keyed by event id and epoch second. Each document is exploded into its own second and
    the two adjacent ones. Only the nearest document on each side is needed to determine a match.
    """
    anomalies = route_alerts(telemetry).selectExpr(
        "event_id",
        "unix_seconds(ts) AS second",
        "struct(scooter_id, ts, anomaly_type) AS anomaly",
    )
    documents = (
        alerts.filter("event_id IS NOT NULL AND timestamp IS NOT NULL")
        .selectExpr("event_id", "timestamp", "explode(array(-1, 0, 1)) AS shift")
        .withColumn("second", F.expr("unix_seconds(timestamp) + shift"))
    )
    min_gap_micros = F.least(
        *(
            F.abs(micros_between("anomaly.ts", column))
            for column in ("last_before", "first_after")
        )
    )
    delivery_status = (
        anomalies.unionByName(documents, allowMissingColumns=True)
        .groupBy("event_id", "second")
        .agg(
            F.max("anomaly").alias("anomaly"),
            F.expr("max(if(shift >= 0, timestamp, NULL)) AS last_before"),
            F.expr("min(if(shift < 0, timestamp, NULL)) AS first_after"),
        )
        .filter("anomaly IS NOT NULL")
        .select(
            "event_id",
            "anomaly.*",
            (min_gap_micros <= MICROS_PER_SECOND).alias("delivered"),
        )
    )

    def write_batch(updates: DataFrame, _: Batch) -> None:
        table = store.table(UNDELIVERED_ALERTS)
        updates = materialize(updates)
        existing = table.read(table.days_of(updates)).join(
            updates, "event_id", "left_semi"
        )
        table.exchange(existing, updates.filter("delivered IS NOT TRUE"))

    return run.start(delivery_status, write_batch)


def _merge_spans(spans: DataFrame, group_col: str, *extra_aggs: Column) -> DataFrame:
    """Merge spans by vehicle and ``group_col``, keeping the last reading and any ``extra_aggs``."""
    first_at = F.min("first_at").alias("first_at")
    last_reading = F.max(F.struct("last_at", "event_id", "trip_id")).alias("last")
    merged = spans.groupBy("scooter_id", group_col).agg(
        first_at, last_reading, *extra_aggs
    )
    return merged.select("*", "last.*").drop(group_col, "last")


def _update_runs(existing: DataFrame, spans: DataFrame) -> DataFrame:
    """Merge new spans into adjacent stored runs, which may be a subset of a vehicle's runs."""
    combined = existing.unionByName(spans, allowMissingColumns=True).withColumn(
        "day", utc_date("first_at")
    )
    labelled = label_runs(combined, ["scooter_id", "day"], SILENCE_SECONDS)
    merged = _merge_spans(
        labelled, "run_start", F.max("resumed_at").alias("resumed_at")
    )
    # The next run is either in this DataFrame or already referenced by a stored ``resumed_at``.
    vehicle_window = Window.partitionBy("scooter_id").orderBy("first_at")
    stored_resume = F.max("resumed_at").over(vehicle_window)
    resumed_at = F.least(
        F.lead("first_at").over(vehicle_window),
        F.when(stored_resume > F.col("last_at"), stored_resume),
    )
    return merged.withColumn("resumed_at", resumed_at)


def stream_silent_vehicles(
    telemetry: DataFrame, store: Store, run: Run
) -> StreamingQuery:
    """Maintain a table of reporting gaps that follow a reading taken during a trip.

    Open gaps are measured against the latest event time across the fleet. The state tracks each
    vehicle's active days, so a reading needs at most three day partitions however late it is.
    """
    readings = telemetry.select(
        "scooter_id",
        bucket_start("ts", SILENCE_SECONDS).alias("bucket"),
        F.col("ts").alias("first_at"),
        F.col("ts").alias("last_at"),
        "event_id",
        "trip_id",
    )
    active_days = telemetry.groupBy("scooter_id").agg(
        F.collect_set(utc_date("ts")).alias("active")
    )

    def write_batch(batch_df: DataFrame, _: Batch) -> None:
        runs = store.table(REPORTING_RUNS)
        silences = store.table(SILENCES)
        batch_df = materialize(
            _merge_spans(batch_df, "bucket", F.max("active").alias("active"))
        )
        vehicles = batch_df.groupBy("scooter_id").agg(
            F.collect_set(utc_date("first_at")).alias("touched"),
            F.max("active").alias("active"),
        )
        next_days_sql = "slice(sort_array(filter(active, other -> other > day)), 1, 2)"
        days = _collect_days(
            vehicles,
            F.expr(f"touched || flatten(transform(touched, day -> {next_days_sql}))"),
        )

        existing = runs.read(days).join(vehicles, "scooter_id", "left_semi")
        runs.exchange(
            existing,
            _update_runs(existing, batch_df.filter("active IS NULL").drop("active")),
        )

        max_event_time = runs.read([UNDATED]).agg(F.max("last_at")).scalar()
        gap_micros = micros_between("last_at", F.coalesce("resumed_at", max_event_time))
        trip_gaps = runs.read(days).filter(
            F.isnotnull("trip_id") & (gap_micros > SILENCE_SECONDS * MICROS_PER_SECOND)
        )
        silences.exchange(
            silences.read(days), trip_gaps.withColumnRenamed("last_at", "silent_from")
        )

    return run.start(
        readings.unionByName(active_days, allowMissingColumns=True), write_batch
    )
