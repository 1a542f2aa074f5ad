"""Streaming ingestion of device readings and log records into the store."""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark import schemas
from fleetspark.functions.basic import evaluate_once
from fleetspark.functions.text import is_present
from fleetspark.functions.wire import parse_json_object
from fleetspark.operators import decoding, routing
from fleetspark.operators.merge import first_per_key
from fleetspark.operators.shaping import (
    lower_ids,
    to_search_documents,
    to_telemetry_rows,
)
from fleetspark.operators.validation import accepted, validate_rows
from fleetspark.plans.alerts import parse_alert_lines, store_alerts, decode_alerts
from fleetspark.plans.ingest import (
    Insert,
    check_log_records,
    dual_write,
    store_log_records,
)
from fleetspark.session import materialize, run_concurrently
from fleetspark.sources import jsonl
from fleetspark.sources.store import ALERTS, TELEMETRY, Store
from fleetspark.sources.tables import Batch, TableSpec
from fleetspark.streaming.keyed import start_insert_stream
from fleetspark.streaming.runtime import Run

log = logging.getLogger(__name__)

ROUTED_ALERTS = TableSpec(
    "routed_alerts",
    """chunk_id bigint, line_no int, event_id string, fault_code string, anomaly_type string,
       body string""",
)
UNREADABLE_LINES = TableSpec(
    "unreadable_lines",
    "chunk_id bigint, file_name string, line_no int, raw_line string",
)
ROUTED_RECORDS = TableSpec(
    "routed_records", "route string, mime_type string, event_id string, body string"
)
FAULT_ALERTS = TableSpec(
    "fault_alerts",
    "event_id string, fault_code string, anomaly_type string, mime_type string, body string",
)
UNIQUE_ALERTS = TableSpec(
    "unique_alerts",
    "event_id string, file_name string, line_no bigint, anomaly_type string, body string",
    key=("event_id",),
)
ALERTS_WITHOUT_ID = TableSpec(
    "alerts_without_id",
    "file_name string, line_no bigint, anomaly_type string, body string",
    key=("file_name", "body"),
)


def logged_telemetry(spark: SparkSession, log_folder: str) -> DataFrame:
    """Stream valid readings from the log as telemetry rows, deduplicated by event ID."""
    valid_df = accepted(check_log_records(jsonl.stream_jsonl(spark, log_folder)))
    return to_telemetry_rows(valid_df).dropDuplicates(["event_id"])


def logged_alerts(spark: SparkSession, log_folder: str) -> DataFrame:
    """Stream alerts from the log as search documents, deduplicated by event ID."""
    valid_df = accepted(parse_alert_lines(jsonl.stream_log(spark, log_folder)))
    return to_search_documents(valid_df).dropDuplicates(["event_id"])


def stream_alert_and_unreadable_lines(
    spark: SparkSession, log_folder: str, polled: bool, max_bytes: int
) -> DataFrame:
    """Stream alert and unreadable lines from the log for ``split_alert_and_unreadable_lines``.

    The folder contains JSON Lines files or, if ``polled`` is set, Parquet files of chunks that a
    collector read while tailing the log.
    """
    if polled:
        chunks = jsonl.stream_folder(spark, log_folder, schemas.LOG_CHUNKS, max_bytes)
        lines = decoding.split_lines(chunks)
    else:
        lines = jsonl.stream_log_blocks(spark, log_folder, max_bytes)
    parsed_df = lines.withColumn("record", evaluate_once(parse_json_object("raw_line")))
    is_alert_or_unreadable = is_present("raw_line") & (
        ~F.col("is_object") | is_present("anomaly_type")
    )
    filtered_df = jsonl.filter_lines(
        decoding.extract_json_fields(parsed_df), is_alert_or_unreadable
    )
    is_alert = F.isnotnull("raw_line") & F.col("is_object")
    return filtered_df.select(
        *lines.columns,
        F.when(is_alert, F.col("record")).alias("record"),
        F.when(is_alert, F.struct(*decoding.ROUTING_FIELDS)).alias("as_routed"),
    )


def split_alert_and_unreadable_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split numbered log lines into routed alerts and unreadable lines."""
    alerts_df = lines.filter("as_routed IS NOT NULL")
    routed_df = alerts_df.selectExpr(
        "chunk_id", "line_no", "as_routed.*", "raw_line AS body"
    )
    return routed_df, lines.filter("as_routed IS NULL")


def stream_ingest(
    readings: DataFrame, store: Store, run: Run, log_folder: str
) -> StreamingQuery:
    """Write incoming device readings to both the log and the telemetry table.

    Duplicates of stored readings are logged but not inserted, regardless of their arrival time or
    event date.
    """

    def write_batch(batch_df: DataFrame, batch: Batch, insert: Insert) -> None:
        dual_write(batch_df, store, log_folder, batch, insert=insert)

    validated_df = validate_rows(readings)
    candidates_by_table = {store.table(TELEMETRY): lower_ids(accepted(validated_df))}
    return start_insert_stream(run, validated_df, candidates_by_table, write_batch)


def stream_alerts(
    log_folder: str,
    store: Store,
    run: Run,
    polled: bool = False,
    keyed: bool = True,
    max_bytes: int = jsonl.MAX_BATCH_BYTES,
) -> StreamingQuery:
    """Tail the log and forward each line with an anomaly, unchanged, to the alert store.

    Lines that are not JSON objects are quarantined. Alerts are also written as typed documents to
    the dashboard's table. See ``stream_alert_and_unreadable_lines`` for ``polled``, and
    ``store_alerts`` for ``keyed``.
    """

    def write_batch(
        batch_df: DataFrame, batch: Batch, insert: Insert | None = None
    ) -> None:
        batch_df = jsonl.number_lines(batch_df)
        alerts_df, unreadable_df = split_alert_and_unreadable_lines(batch_df)
        run_concurrently(
            store.spark,
            lambda: store.table(ROUTED_ALERTS).append(alerts_df, batch),
            lambda: store.table(UNREADABLE_LINES).append(unreadable_df, batch),
            lambda: store_alerts(
                batch_df.filter("as_routed IS NOT NULL"), store, batch, insert, keyed
            ),
        )

    lines = decode_alerts(
        stream_alert_and_unreadable_lines(store.spark, log_folder, polled, max_bytes)
    )
    if keyed:
        return start_insert_stream(
            run, lines, {store.table(ALERTS): accepted(lines)}, write_batch
        )
    return run.start(
        lines,
        lambda batch_df, batch: write_batch(materialize(batch_df), batch),
        "append",
    )


def stream_by_rules(
    lines: DataFrame, store: Store, run: Run, rules: Mapping[str, Column] | None = None
) -> StreamingQuery:
    """Route log lines by named rules over ``event_id``, ``fault_code`` and ``anomaly_type``.

    Every routed line is recorded with its route. Lines routed to 'alerts' are also written
    unchanged to an alert store. Lines routed to 'telemetry' are mapped to the telemetry table by
    field name, and rejected records are quarantined.
    """
    records_df = decoding.extract_json_fields(decoding.parse_lines(lines)).filter(
        "is_object"
    )
    routed_df = routing.route_by_rules(records_df, rules or routing.fault_rules())
    tagged_df = routing.tag_records(
        routed_df, {"mime_type": "application/json"}, routing.ALERT_ROUTE
    )
    # Decoding overwrites the routing fields with typed values, so keep the originals in a struct.
    as_routed = F.struct(
        "route", "mime_type", *decoding.ROUTING_FIELDS, F.expr("raw_line AS body")
    )
    annotated_df = tagged_df.withColumns(
        {"as_routed": as_routed, "lacking": decoding.missing_fields()}
    )

    def write_batch(batch_df: DataFrame, batch: Batch, insert: Insert) -> None:
        audit_df = batch_df.select("as_routed.*")
        alerts_df = audit_df.filter(F.col("route") == routing.ALERT_ROUTE)
        telemetry_df = batch_df.filter(F.col("route") == routing.TELEMETRY_ROUTE).drop(
            "as_routed"
        )
        run_concurrently(
            store.spark,
            lambda: store.table(ROUTED_RECORDS).append(audit_df, batch),
            lambda: store.table(FAULT_ALERTS).append(alerts_df, batch),
            lambda: _warn_missing_columns(telemetry_df),
            lambda: store_log_records(telemetry_df, store, batch, insert=insert),
        )

    validated_df = check_log_records(decoding.decode_readings(annotated_df))
    candidates_df = accepted(validated_df).filter(
        F.col("route") == routing.TELEMETRY_ROUTE
    )
    return start_insert_stream(
        run, validated_df, {store.table(TELEMETRY): candidates_df}, write_batch
    )


def _warn_missing_columns(records_df: DataFrame) -> None:
    """Log a warning for each reading field that has a table column but is missing from records."""
    missing_df = records_df.select(F.explode("lacking").alias("field")).filter(
        "field != 'location'"
    )
    for field, count in missing_df.groupBy("field").count().collect():
        log.warning(
            "%d records for the telemetry table lack the column %s", count, field
        )


def stream_unique_alerts(lines: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Store the first alert per event ID, given lines ordered by file name and line number."""

    def extract_alerts(lines_df: DataFrame) -> DataFrame:
        records_df = decoding.parse_lines(
            decoding.possible_alerts(lines_df)
        ).withColumns(
            {
                "event_id": F.lower(decoding.string_field("event_id")),
                "anomaly_type": decoding.string_field("anomaly_type"),
                "body": F.col("raw_line"),
            }
        )
        return routing.route_alerts(records_df).drop("record")

    def write_batch(
        batch_df: DataFrame, _: Batch, insert_with_id: Insert, insert_without_id: Insert
    ) -> None:
        alerts_df = extract_alerts(jsonl.number_lines(batch_df))
        order_by = ["file_name", "line_no"]
        run_concurrently(
            store.spark,
            lambda: insert_with_id(
                first_per_key(alerts_df.filter(has_id), UNIQUE_ALERTS.key, order_by)
            ),
            lambda: insert_without_id(
                first_per_key(
                    alerts_df.filter(~has_id), ALERTS_WITHOUT_ID.key, order_by
                )
            ),
        )

    has_id = is_present("event_id")
    candidates_df = extract_alerts(lines)
    candidates_by_table = {
        store.table(UNIQUE_ALERTS): candidates_df.filter(has_id),
        store.table(ALERTS_WITHOUT_ID): candidates_df.filter(~has_id),
    }
    return start_insert_stream(
        run,
        jsonl.filter_lines(lines, decoding.may_be_alert()),
        candidates_by_table,
        write_batch,
    )
