"""Tests for the output of the ingest, archive, repair and report jobs, including after a restart."""

from datetime import date

import pytest

from fleetspark import schemas
from fleetspark.operators.audit import reconcile_alerts
from fleetspark.plans import alerts, reports
from fleetspark.sources.jsonl import read_jsonl
from fleetspark.sources.store import ALERTS, TELEMETRY
from tests.compare import to_sorted_tuples
from tests.failures import dying_at
from tests.rows import (
    parse_utc,
    make_df,
    make_log_line,
    make_reading,
    make_telemetry_df,
    make_uuid,
)


def test_every_alert_line_is_stored_deduplicated_or_quarantined(spark, store):
    # The third line's speed is deliberately invalid.
    overrides = [
        {},
        {"event_id": make_uuid(1).upper(), "speed_kmh": 3},
        {"speed_kmh": "fast"},
        {"event_id": None},
    ]
    raw_lines = [
        make_log_line(make_reading(1, anomaly_type="topple") | override)
        for override in overrides
    ]
    numbered_lines = enumerate(
        [*raw_lines, raw_lines[0], make_log_line(make_reading(2))]
    )
    lines_df = make_df(
        spark, schemas.LOG_LINES, [("log", *line) for line in numbered_lines]
    )
    for _ in range(2):
        alerts.write_alerts(lines_df, store)
    assert to_sorted_tuples(store.read("alerts").select("event_id", "speed_kmh")) == [
        (make_uuid(1), 10)
    ]
    rejected = store.read("rejected_alerts").select("line_no", "violations").collect()
    assert sorted(rejected) == [
        (2, {"speed_kmh": "wrong_kind"}),
        (3, {"event_id": "missing"}),
    ]


def test_repair_accounts_for_every_document_and_is_idempotent(spark, store):
    topples = [make_reading(i, anomaly_type="topple") for i in range(3)]
    store.table(TELEMETRY).append(
        make_telemetry_df(spark, [*topples[:2], make_reading(5)])
    )
    indexed_alert = topples[0] | {"location": {"lat": 41.05, "lon": 29.0}}
    documents = [indexed_alert] * 3 + [
        indexed_alert | {"scooter_id": "other"},
        topples[2],
        make_reading(5),
        {},
    ]
    store.table(ALERTS).append(make_df(spark, schemas.SEARCH_DOCUMENTS, documents))
    with dying_at("/alerts/"):
        alerts.repair_alerts(store)
    alerts.repair_alerts(store)
    repaired = to_sorted_tuples(store.read("alerts"))
    alerts.repair_alerts(store)

    assert to_sorted_tuples(store.read("alerts")) == repaired
    discrepancies_df = reconcile_alerts(store.read("telemetry"), store.read("alerts"))
    assert to_sorted_tuples(discrepancies_df) == [(make_uuid(2), "unknown", 1)]
    removed_df = store.table(alerts.REMOVED_ALERTS).read().select("reason", "copies")
    expected_reasons = [
        ("copy", 2),
        ("no_event_id", 1),
        ("not_anomalous", 1),
        ("superseded", 1),
    ]
    assert to_sorted_tuples(removed_df) == expected_reasons


def test_dashboard_time_range_spans_midnight(spark, store):
    alert_fields = {"location": {"lat": 41.06, "lon": 29.0}, "anomaly_type": "topple"}
    timestamps = [
        "2025-10-04 23:49:59.999",
        "2025-10-04 23:50",
        "2025-10-05 00:05",
        "2025-10-05 00:06",
    ]
    documents = [
        make_reading(i, ts=parse_utc(ts), **alert_fields)
        for i, ts in enumerate(timestamps)
    ]
    store.table(ALERTS).append(make_df(spark, schemas.SEARCH_DOCUMENTS, documents))
    reports.refresh_dashboard(store, parse_utc("2025-10-05 00:05"))
    points_df = store.read("panel_map_points").select(
        "event_id", "anomaly_type", "tile_x", "tile_y"
    )
    assert to_sorted_tuples(points_df) == [
        (make_uuid(i), "topple", 2377, 1534) for i in (1, 2)
    ]
