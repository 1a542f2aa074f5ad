"""Jobs that write and repair the alerts table and deliver alerts to a search service."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark import schemas
from fleetspark.functions.text import is_present
from fleetspark.operators import decoding
from fleetspark.operators.audit import get_expected_alerts, find_surplus_alerts
from fleetspark.operators.merge import first_per_key
from fleetspark.operators.routing import route_alerts
from fleetspark.operators.shaping import to_search_documents
from fleetspark.operators.validation import accepted, rejected
from fleetspark.plans.ingest import VIOLATIONS, Insert, batch_of
from fleetspark.session import materialize, run_concurrently
from fleetspark.sources.search_service import (
    RESULT_SCHEMA,
    SearchService,
    post_documents,
)
from fleetspark.sources.store import ALERTS, Source, Store
from fleetspark.sources.tables import Batch, TableSpec

log = logging.getLogger(__name__)

REJECTED_ALERTS = TableSpec("rejected_alerts", f"{schemas.LOG_LINES}, {VIOLATIONS}")
REMOVED_ALERTS = TableSpec(
    "removed_alerts", f"{schemas.SEARCH_DOCUMENTS}, copies bigint, reason string"
)

POST_SCHEMA = "document_id string, event_id string, anomaly_type string, body string"
DELIVERED_ALERTS = TableSpec("delivered_alerts", f"{POST_SCHEMA}, {RESULT_SCHEMA}")
WAITING_ALERTS = TableSpec("waiting_alerts", f"{POST_SCHEMA}, {RESULT_SCHEMA}")


def decode_alerts(parsed: DataFrame) -> DataFrame:
    """Decode parsed alert lines, recording type errors or a missing event id in ``violations``."""
    id_violation = F.when(
        ~is_present("event_id"), F.create_map(F.lit("event_id"), F.lit("missing"))
    )
    decoded = decoding.decode_readings(parsed).drop("record")
    return decoded.withColumns(
        {
            "event_id": F.lower("event_id"),
            "violations": F.coalesce("violations", id_violation),
        }
    )


def parse_alert_lines(lines: DataFrame) -> DataFrame:
    """Extract alerts from log lines and decode them into typed columns."""
    parsed = decoding.parse_lines(decoding.possible_alerts(lines))
    return decode_alerts(route_alerts(decoding.extract_json_fields(parsed)))


def write_alerts(lines: DataFrame, store: Store) -> None:
    """Ingest alerts from numbered log lines into the table that the dashboard reads.

    Every alert line is stored, dropped as a duplicate, or quarantined with its violations.
    Deduplication keeps the first line per event id, and the write is idempotent.
    """
    validated = materialize(parse_alert_lines(lines))
    store_alerts(
        validated, store, batch_of(validated.select("file_name", "line_no", "raw_line"))
    )


def store_alerts(
    validated: DataFrame,
    store: Store,
    batch: Batch,
    insert: Insert | None = None,
    deduplicate: bool = True,
) -> None:
    """Write valid alerts, optionally deduplicated by event id, and quarantine invalid ones."""

    def write_accepted() -> None:
        if deduplicate:
            order_by = [
                "chunk_id" if "polled_at" in validated.columns else "file_name",
                "line_no",
            ]
            deduplicated = first_per_key(accepted(validated), ["event_id"], order_by)
            (insert or store.table(ALERTS).insert_new)(
                to_search_documents(deduplicated)
            )
        else:
            store.table(ALERTS).append(to_search_documents(accepted(validated)), batch)

    quarantine = store.table(REJECTED_ALERTS)
    run_concurrently(
        store.spark,
        write_accepted,
        lambda: quarantine.append(rejected(validated), batch),
    )


def repair_alerts(store: Store, source: Source | None = None) -> DataFrame:
    """Rewrite the alerts table to hold each alert exactly once, and quarantine the removed rows.

    Returns the repaired table's documents with their ``origin`` and ``copies_before``.
    """
    source = source or store
    table = store.table(ALERTS)
    alerts = source.read("alerts")
    expected = materialize(get_expected_alerts(source.read("telemetry"), alerts))
    # Key the batch on the table version so retrying an interrupted repair quarantines rows once.
    repair_batch = Batch("repair", table.version)
    store.table(REMOVED_ALERTS).append(
        find_surplus_alerts(alerts, expected), repair_batch
    )
    retained = expected.filter("document IS NOT NULL")
    repaired = retained.select("document.*", "origin", "copies_before")
    table.replace(repaired)
    return repaired


def deliver_alerts(
    lines: DataFrame, store: Store, service: SearchService | None
) -> DataFrame:
    """Post the raw alert lines to the search service and return the delivery result of each.

    Failed posts are queued in the store and retried on the next run; without a service, all are
    queued. The document id is a content hash, so a replayed line is delivered only once.
    """
    delivered = store.table(DELIVERED_ALERTS)
    retry_queue = store.table(WAITING_ALERTS)
    parsed = decoding.parse_lines(decoding.possible_alerts(lines))
    alerts = route_alerts(decoding.extract_json_fields(parsed)).selectExpr(
        "sha2(raw_line, 256) AS document_id",
        "event_id",
        "anomaly_type",
        "raw_line AS body",
    )
    pending = (
        alerts.unionByName(retry_queue.read().select(*alerts.columns))
        .distinct()
        .join(delivered.read(), "document_id", "left_anti")
    )
    if service is None:
        log.warning(
            "no search service is configured, so alerts are kept and not posted"
        )
        results = pending.select(
            "*",
            F.lit(False).alias("delivered"),
            F.lit(None).cast("int").alias("http_status"),
            F.lit(0).alias("attempts"),
            F.lit("not tried: no search service is configured").alias("error"),
        )
    else:
        results = post_documents(pending, service)
    results = materialize(results)
    delivered.append(results.filter("delivered"))
    retry_queue.replace(results.filter("NOT delivered"))
    return results
