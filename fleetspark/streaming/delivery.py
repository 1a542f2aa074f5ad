"""Streaming delivery of alerts from the log to the search service."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.session import materialize
from fleetspark.sources.jsonl import MAX_BATCH_BYTES, number_lines
from fleetspark.sources.search_service import SearchService, post_documents
from fleetspark.sources.store import Store
from fleetspark.sources.tables import UNDATED, Batch, TableSpec
from fleetspark.streaming.intake import (
    UNREADABLE_LINES,
    stream_alert_and_unreadable_lines,
    split_alert_and_unreadable_lines,
)
from fleetspark.streaming.runtime import Run

ALERT_COLUMNS = ("chunk_id", "line_no", "body")
# Partitioned by delivery or rejection date, so all pending alerts are in the UNDATED partition.
ALERT_DELIVERIES = TableSpec(
    "alert_deliveries",
    """chunk_id bigint, line_no int, body string, status string, http_status int, error string,
       settled_at timestamp""",
    day="settled_at",
)
UNPOSTABLE_LINES = TableSpec("unpostable_lines", UNREADABLE_LINES.schema)
STATUS_EXPR = """
    CASE WHEN delivered THEN 'delivered'
         WHEN http_status < 500 AND http_status != 429 THEN 'rejected'
         ELSE 'pending'
    END"""


def stream_deliveries(
    log_folder: str,
    store: Store,
    run: Run,
    service: SearchService,
    polled: bool = False,
    max_bytes: int = MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Tail the log, post each alert line unchanged and record its delivery status.

    Alerts that fail during an outage stay pending in the store, and are retried on startup and in
    every later micro-batch. The document id is a hash of the line's position and text, so duplicate
    log lines are posted separately, while a replayed micro-batch overwrites its own documents.
    """
    deliveries = store.table(ALERT_DELIVERIES)

    def read_pending() -> DataFrame:
        return deliveries.read([UNDATED]).select(*ALERT_COLUMNS)

    def deliver_alerts(alerts: DataFrame, batch: Batch | None = None) -> None:
        documents = alerts.withColumn(
            "document_id", F.sha2(F.concat_ws(":", *ALERT_COLUMNS), 256)
        )
        results = materialize(post_documents(documents, service)).withColumn(
            "status", F.expr(STATUS_EXPR)
        )
        settled_at = F.when(F.col("status") != "pending", F.current_timestamp())
        deliveries.replace(
            results.withColumn("settled_at", settled_at), [UNDATED], batch
        )

    def write_batch(batch_df: DataFrame, batch: Batch) -> None:
        alerts, unreadable = split_alert_and_unreadable_lines(
            number_lines(materialize(batch_df))
        )
        store.table(UNPOSTABLE_LINES).append(unreadable, batch)
        if not deliveries.has(batch):
            deliver_alerts(alerts.select(*ALERT_COLUMNS).union(read_pending()), batch)

    if UNDATED in deliveries.days():
        deliver_alerts(read_pending())
    return run.start(
        stream_alert_and_unreadable_lines(store.spark, log_folder, polled, max_bytes),
        write_batch,
        "append",
    )
