"""End-to-end pipeline, from ingesting readings to daily billing and alert reconciliation."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark import schemas
from fleetspark.functions.times import utc_date
from fleetspark.operators.audit import reconcile_alerts
from fleetspark.plans.nightly import run_daily_summary
from fleetspark.sources.files import Folder
from fleetspark.sources.jsonl import stream_folder, read_jsonl
from fleetspark.sources.store import TELEMETRY, Store
from fleetspark.sources.tables import TableSpec
from fleetspark.streaming.intake import stream_alerts, stream_ingest
from fleetspark.streaming.runtime import Run

ALERT_MISMATCHES = TableSpec(
    "alert_mismatches", "event_id string, status string, documents bigint"
)
FIRST_VERSION = "first-telemetry-version"


def ingest_readings(
    input_path: str, store: Store, log_folder: str, checkpoint_path: str
) -> DataFrame:
    """Write new readings to the store and the log, then index the log's alert lines.

    Resumes from the checkpoints in ``checkpoint_path`` and returns all readings stored since the
    first call with that path.
    """
    spark = store.spark
    checkpoints = Folder(spark, checkpoint_path)
    if not checkpoints.has(FIRST_VERSION):
        store.create_tables()
        Folder(spark, log_folder).make("")
        checkpoints.write_text(FIRST_VERSION, str(store.table(TELEMETRY).version))
    readings = stream_folder(spark, input_path, schemas.DEVICE_READINGS)
    stream_ingest(
        readings, store, Run(checkpoints / "ingest"), log_folder
    ).awaitTermination()
    stream_alerts(
        log_folder, store, Run(checkpoints / "alerts"), keyed=False
    ).awaitTermination()
    return store.table(TELEMETRY).appended_since(
        int(checkpoints.read_text(FIRST_VERSION))
    )


def run_fleet(
    input_path: str,
    store: Store,
    log_folder: str,
    checkpoint_path: str,
    run_time: datetime,
) -> DataFrame:
    """Ingest new readings, run the nightly job and reconcile alerts against anomalies.

    Returns the ``logged``, ``inserted`` and ``indexed`` row counts and billing totals for each day
    in the log, read back from the log and tables. An interrupted run is safe to rerun.
    """
    ingested = ingest_readings(input_path, store, log_folder, checkpoint_path)
    run_daily_summary(store, run_time)
    store.table(ALERT_MISMATCHES).replace(
        reconcile_alerts(ingested, store.read("alerts"))
    )

    def count_by_day(df: DataFrame, timestamp_col: str, alias: str) -> DataFrame:
        return df.groupBy(utc_date(timestamp_col).alias("event_date")).agg(
            F.count("*").alias(alias)
        )

    daily_revenue = store.read("daily_revenue").selectExpr(
        "report_date AS event_date",
        "bigint(total_trips) AS total_trips",
        "CAST(total_revenue_tl AS decimal(20,2)) AS revenue_tl",
    )
    return (
        count_by_day(read_jsonl(store.spark, log_folder), "timestamp", "logged")
        .join(count_by_day(ingested, "ts", "inserted"), "event_date", "left")
        .join(
            count_by_day(store.read("alerts"), "timestamp", "indexed"),
            "event_date",
            "left",
        )
        .fillna(0, ["inserted", "indexed"])
        .join(daily_revenue, "event_date", "left")
    )
