"""End-to-end tests for streaming delivery, the catalog, a database and the full fleet pipeline."""

from datetime import date

from fleetspark import schemas
from fleetspark.sources.catalog import publish_tables
from fleetspark.sources.rehearsal import FakeSearchService
from fleetspark.sources.store import FLEET_TABLES, TELEMETRY, TRIPS
from fleetspark.streaming import delivery, fleet
from fleetspark.streaming.runtime import Run
from tests.compare import assert_same_rows, to_sorted_tuples
from tests.failures import dying_at
from tests.rows import (
    parse_utc,
    make_df,
    make_log_line,
    make_reading,
    make_telemetry_df,
    make_uuid,
)

NIGHTLY_RUN_TIME = parse_utc("2025-10-06 02:00")


def test_alert_delivery_recovers_from_outage_and_crash(spark, store, tmp_path):
    log_dir = tmp_path / "log"
    service = FakeSearchService(spark, str(tmp_path / "service"), 500)
    valid_line, oversized_line = (
        make_log_line(make_reading(1, anomaly_type=anomaly))
        for anomaly in ("topple", "x" * 500)
    )

    def run_delivery(is_up):
        config = Run(str(tmp_path / "position"))
        delivery.stream_deliveries(
            str(log_dir), store, config, service.endpoint(is_up)
        ).awaitTermination()
        return to_sorted_tuples(
            store.read("alert_deliveries").select("line_no", "status", "http_status")
        )

    log_dir.mkdir()
    # The second line is intentionally malformed.
    (log_dir / "1.jsonl").write_text(f"{valid_line}\nmodem down\n{oversized_line}")
    assert run_delivery(is_up=False) == [(1, "pending", None), (3, "pending", None)]
    assert run_delivery(is_up=True) == [(1, "delivered", 201), (3, "rejected", 413)]
    (log_dir / "2.jsonl").write_text(valid_line)
    with dying_at("/alert_deliveries/"):
        run_delivery(is_up=True)
    assert run_delivery(is_up=True) == [(1, "delivered", 201)] * 2 + [
        (3, "rejected", 413)
    ]
    assert to_sorted_tuples(service.accepted().select("body")) == [(valid_line,)] * 2
    assert to_sorted_tuples(store.read("unpostable_lines").select("raw_line")) == [
        ("modem down",)
    ]


def test_new_session_reads_only_published_rows(spark, store):
    client_session = spark.newSession()
    publish_tables(store, "fleet")
    for name, spec in FLEET_TABLES.items():
        expected_types = schemas.column_types(spec.schema) | {"row_date": "date"}
        assert dict(client_session.table(f"fleet.{name}").dtypes) == expected_types

    store.table(TELEMETRY).append(
        make_telemetry_df(
            spark, [make_reading(1), make_reading(2, ts=parse_utc("2025-01-01"))]
        )
    )
    store.table(TELEMETRY).upsert(
        make_telemetry_df(spark, [make_reading(1, speed_kmh=3)])
    )
    with dying_at("/telemetry/"):
        store.table(TELEMETRY).append(make_telemetry_df(spark, [make_reading(3)]))
    speed_query = "SELECT speed_kmh FROM fleet.telemetry"
    assert_same_rows(client_session.sql(speed_query), [(3,), (10,)])
    publish_tables(store, "fleet")
    assert_same_rows(
        client_session.sql(f"{speed_query} WHERE row_date = '2025-10-05'"), [(3,)]
    )


def test_fleet_run_resumes_without_data_loss_or_double_counting(spark, store, tmp_path):
    trip_fields = {"trip_id": make_uuid(1), "anomaly_type": "topple"}
    rows = [
        make_reading(1, **trip_fields),
        make_reading(2, odometer_km=102, **trip_fields),
        make_reading(3, scooter_id=None),
    ]
    rows.append(rows[0] | {"arrival_id": 4})
    input_dir, log_dir, checkpoint_dir = (
        str(tmp_path / name) for name in ("inbox", "log", "positions")
    )
    make_df(spark, schemas.DEVICE_READINGS, rows).write.parquet(input_dir)
    with dying_at("/routed_alerts/", after_write=True):
        fleet.run_fleet(input_dir, store, log_dir, checkpoint_dir, NIGHTLY_RUN_TIME)
    daily_summary_df = fleet.run_fleet(
        input_dir, store, log_dir, checkpoint_dir, NIGHTLY_RUN_TIME
    )
    assert to_sorted_tuples(daily_summary_df) == [(date(2025, 10, 5), 3, 2, 3, 1, 12)]
    assert to_sorted_tuples(store.read("alert_mismatches")) == [
        (make_uuid(1), "duplicated", 2)
    ]
