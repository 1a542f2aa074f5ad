"""Tests that streaming results match batch results regardless of arrival order or crashes."""

import random
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from fleetspark import schemas
from fleetspark.analytics.sketches import MAX_TRACKED_CODES
from fleetspark.queries import sql
from fleetspark.sources.jsonl import stream_folder, read_jsonl
from fleetspark.sources.store import FLEET_TABLES, TELEMETRY, Store
from fleetspark.sources.tables import UNDATED, Table
from fleetspark.streaming import billing, counters, incidents, intake
from fleetspark.streaming.replay import Feed, replay
from fleetspark.streaming.runtime import Run
from tests.compare import assert_same_rows, run_sql, to_sorted_tuples
from tests.failures import dying_at
from tests.rows import (
    NOON,
    after_noon,
    parse_utc,
    make_df,
    make_log_line,
    make_reading,
    make_telemetry_df,
    make_uuid,
    write_extract,
)

# (job, input tables, output table, table whose write is followed by an injected crash)
ORDER_INDEPENDENT_JOBS = [
    (counters.stream_alert_histogram, ["alerts"], "alert_histogram", None),
    (counters.stream_anomaly_mix, ["alerts"], "anomaly_mix", None),
    (counters.stream_hotspots, ["telemetry"], "hourly_hotspots", None),
    (counters.stream_vehicle_state, ["telemetry"], "vehicle_state", None),
    (billing.stream_trip_billing, ["telemetry"], "trip_billing", None),
    (
        incidents.stream_undelivered_alerts,
        ["telemetry", "alerts"],
        "undelivered_alerts",
        None,
    ),
    (incidents.stream_alert_episodes, ["alerts"], "alert_episodes", None),
    (incidents.stream_silent_vehicles, ["telemetry"], "silences", "reporting_runs"),
]


@pytest.fixture
def run(tmp_path) -> Run:
    return Run(str(tmp_path / "checkpoint"))


@pytest.fixture
def step(spark, store, run, tmp_path):
    """Provide a helper that appends input rows, runs a job and returns the terminated query."""

    def run_batch(job, schema, rows, **options):
        input_dir = str(tmp_path / "inbox")
        make_df(spark, schema, rows).coalesce(1).write.mode("append").parquet(input_dir)
        query = job(stream_folder(spark, input_dir, schema), store, run, **options)
        query.awaitTermination()
        return query

    return run_batch


@pytest.fixture
def opened(monkeypatch) -> set[str]:
    """Record the partitions scanned across all tables."""
    scanned_partitions = set()
    original_scan = Table._scan

    def record_scan(table, folders):
        scanned_partitions.update(folder.rpartition("=")[2] for folder in folders)
        return original_scan(table, folders)

    monkeypatch.setattr(Table, "_scan", record_scan)
    return scanned_partitions


def test_stateless_batches_are_written_with_adaptive_execution(step):
    aqe_settings = []

    def job(stream_df, _, run_config):
        def write_batch(batch_df, _):
            aqe_settings.append(
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled")
            )

        return run_config.start(stream_df, write_batch, "append")

    step(job, schemas.TELEMETRY, [make_reading(1)])
    assert aqe_settings == [
        "true"
    ], "without it, one task would write all of a day's rows"


def test_later_batches_deduplicate_without_scanning_table(
    spark, store, step, opened, tmp_path
):
    def ingest(*event_numbers):
        redated_readings = [
            make_reading(i, ts=parse_utc("2026-01-01")) for i in event_numbers
        ]
        step(
            intake.stream_ingest,
            schemas.DEVICE_READINGS,
            redated_readings,
            log_folder=f"{tmp_path}/log",
        )

    store.table(TELEMETRY).append(
        make_telemetry_df(spark, [make_reading(1), make_reading(2)])
    )
    ingest(1, 3)
    opened.clear()
    ingest(2, 3, 4)
    assert not opened

    with dying_at("/telemetry/"):
        ingest(5, 6)
    store.table(TELEMETRY).append(
        make_telemetry_df(spark, [make_reading(5), make_reading(7)])
    )
    ingest(7, 8)
    assert to_sorted_tuples(store.read("telemetry").select("event_id")) == [
        (make_uuid(n),) for n in range(1, 9)
    ]


def test_feed_preserves_order_and_limits_batch_size(spark, run):
    batches = []
    feed = Feed(
        spark.range(24, numPartitions=1).selectExpr("id * 7 % 24 AS id"),
        ["id"],
        max_bytes=1500,
    )

    def write_batch(batch_df, _):
        batches.append(sorted(row.id for row in batch_df.collect()))

    replay(lambda: run.start(feed.stream(), write_batch, "append"), feed)
    assert sum(batches, []) == list(range(24)) and max(map(len, batches)) <= 4


def test_state_store_uses_rocksdb_in_default_session(spark, run, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "inbox"))
    counts_df = (
        stream_folder(spark.newSession(), str(tmp_path / "inbox"), "id long")
        .groupBy()
        .count()
    )
    query = run.start(counts_df, lambda batch_df, _: batch_df.collect())
    query.awaitTermination()
    assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics


def test_line_numbers_are_correct_across_file_splits(spark, run, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "5000")
    store = Store(session, str(tmp_path / "store"))
    lines = [
        make_log_line(make_reading(n, anomaly_type=None if n % 9 else "topple"))
        for n in range(1, 101)
    ]
    (tmp_path / "log").mkdir()
    (tmp_path / "log" / "big.jsonl").write_text("\n".join(["", *lines[1:]]))
    intake.stream_alerts(str(tmp_path / "log"), store, run).awaitTermination()
    routed_df = store.read("routed_alerts").select("line_no", "event_id")
    assert_same_rows(routed_df, [(n, make_uuid(n)) for n in range(9, 101, 9)])


def test_alert_stream_resumes_in_bounded_batches(store, run, tmp_path):
    log_dir = tmp_path / "log"
    log_dir.mkdir()
    alerts = [make_log_line(make_reading(i, anomaly_type="topple")) for i in range(3)]
    for i, line in enumerate(alerts):
        # Each file starts with a synthetic malformed line.
        (log_dir / f"{i}.jsonl").write_text(
            f"modem down\r\n \n{line}\r\n{make_log_line(make_reading(9))}"
        )
    with dying_at("/routed_alerts/", after_write=True):
        intake.stream_alerts(str(log_dir), store, run, max_bytes=1).awaitTermination()
    query = intake.stream_alerts(
        str(log_dir), store, Run(run.checkpoint, "1 second"), max_bytes=1
    )
    query.processAllAvailable()
    query.stop()

    assert query.lastProgress.batchId >= 2
    routed_df = store.read("routed_alerts").select("line_no", "body")
    assert to_sorted_tuples(routed_df) == [(3, line) for line in alerts]
    assert (
        to_sorted_tuples(store.read("unreadable_lines").select("raw_line"))
        == [("modem down",)] * 3
    )


def test_reprocessing_file_does_not_duplicate_alerts(store, step):
    alerts = [
        make_reading(1, anomaly_type="topple"),
        make_reading(2, anomaly_type="topple", event_id=None),
    ]
    for _ in range(2):
        lines = [
            ("log.jsonl", line_no, make_log_line(alert))
            for line_no, alert in enumerate(alerts)
        ]
        step(intake.stream_unique_alerts, schemas.LOG_LINES, lines)
    assert to_sorted_tuples(
        store.table(intake.UNIQUE_ALERTS).read().select("line_no")
    ) == [(0,)]
    assert to_sorted_tuples(
        store.table(intake.ALERTS_WITHOUT_ID).read().select("line_no")
    ) == [(1,)]


def test_reporting_gap_is_detected_shortened_and_retracted(store, step):
    def ingest_and_read_gaps(*readings):
        step(incidents.stream_silent_vehicles, schemas.TELEMETRY, readings)
        return to_sorted_tuples(
            store.table(incidents.SILENCES).read().select("silent_from", "resumed_at")
        )

    assert (
        ingest_and_read_gaps(
            make_reading(0, trip_id="A"), make_reading(120, scooter_id="other")
        )
        == []
    )
    assert ingest_and_read_gaps(make_reading(121, scooter_id="other")) == [(NOON, None)]
    assert ingest_and_read_gaps(make_reading(90_000)) == [(NOON, after_noon(90_000))]
    assert ingest_and_read_gaps(make_reading(200)) == [(NOON, after_noon(200))]
    assert ingest_and_read_gaps(make_reading(100)) == []


def test_late_alert_merges_two_episodes(store, step):
    def ingest_and_read_episodes(*seconds):
        alerts = [
            make_reading(second, anomaly_type="topple", event_id="same")
            for second in seconds
        ]
        step(incidents.stream_alert_episodes, schemas.SEARCH_DOCUMENTS, alerts)
        return [
            row[2:6]
            for row in to_sorted_tuples(store.table(incidents.ALERT_EPISODES).read())
        ]

    assert len(ingest_and_read_episodes(0, 600)) == 2
    with dying_at("/episode_guests/", after_write=True):
        ingest_and_read_episodes(300)
    assert ingest_and_read_episodes() == [(NOON, after_noon(600), 3, 1)]


def test_extending_long_episode_does_not_scan_earlier_alerts(store, step, opened):
    alerts = [make_reading(240 * n, anomaly_type="topple") for n in range(2_001)]
    alerts += [make_reading(86_400 * day, anomaly_type="gps_loss") for day in range(4)]
    step(
        incidents.stream_alert_episodes,
        schemas.SEARCH_DOCUMENTS,
        alerts[:2_000] + alerts[2_001:],
    )
    opened.clear()
    step(incidents.stream_alert_episodes, schemas.SEARCH_DOCUMENTS, alerts[1_999:2_001])
    assert opened == {UNDATED}
    long_episode_df = store.read("alert_episodes").filter("anomaly_type = 'topple'")
    assert [row[2:6] for row in to_sorted_tuples(long_episode_df)] == [
        (NOON, after_noon(480_000), 2_002, 2_001)
    ]


def test_clock_reset_scans_only_next_active_day_partitions(store, step, opened):
    daily_readings = [make_reading(86_400 * day, trip_id="A") for day in range(10)]
    step(incidents.stream_silent_vehicles, schemas.TELEMETRY, daily_readings)
    opened.clear()
    step(
        incidents.stream_silent_vehicles,
        schemas.TELEMETRY,
        [make_reading(1, ts=parse_utc("2025-01-01"), trip_id="A")],
    )
    assert opened == {"2025-10-05", "2025-10-06", UNDATED}
    gaps = to_sorted_tuples(store.read("silences").select("silent_from", "resumed_at"))
    assert len(gaps) == 10 and gaps[0] == (parse_utc("2025-01-01"), NOON)


@pytest.mark.parametrize(
    ("job", "name", "output"),
    [
        (incidents.stream_silent_vehicles, "telemetry", "silences"),
        (incidents.stream_alert_episodes, "alerts", "alert_episodes"),
    ],
)
def test_micro_batches_spanning_few_partitions_match_batch_result(
    store, step, tmp_path, job, name, output
):
    rng = random.Random(5)
    batches = [
        [
            make_reading(
                20 * batch_index + row_index,
                scooter_id=f"SC{rng.randrange(8)}",
                ts=after_noon(86_400 * day + 43_200 + rng.randrange(-700, 700)),
                trip_id=rng.choice(["A", "A", None]),
                anomaly_type="topple",
            )
            for row_index in range(12)
        ]
        for batch_index, day in enumerate([10, 30, 0, 20, 10, 0, 30])
    ]
    if name == "alerts":
        batches = [
            [row | {"event_id": rng.choice("ab")} for row in rows] for rows in batches
        ]
    for rows in batches:
        step(job, FLEET_TABLES[name].schema, rows)
    extract = write_extract(tmp_path / "all", **{name: sum(batches, [])})
    expected = run_sql(sql.load_statements()[job.__name__], extract)
    assert_same_rows(store.read(output).select(*expected.column_names), expected)


def test_single_vehicle_update_rewrites_one_bucket(store, step, opened):
    readings = [make_reading(i, scooter_id=f"SC{i}") for i in range(100)]
    step(counters.stream_vehicle_state, schemas.TELEMETRY, readings)
    step(
        counters.stream_vehicle_state,
        schemas.TELEMETRY,
        [make_reading(200, scooter_id="SC7")],
    )
    (bucket,) = opened
    assert store.read("vehicle_state", [bucket]).count() < 10
    assert store.read("vehicle_state").agg(F.count("*"), F.sum("readings")).first() == (
        100,
        101,
    )


def test_late_reading_reopens_completed_trip(store, step):
    def ingest_and_read_billing(*readings):
        step(billing.stream_trip_billing, schemas.TELEMETRY, readings)
        return to_sorted_tuples(
            store.table(billing.TRIP_BILLING).read().select("revenue_tl", "completed")
        )

    assert ingest_and_read_billing(make_reading(0, trip_id="A")) == [(5, False)]
    assert ingest_and_read_billing(make_reading(1)) == [(5, True)]
    assert ingest_and_read_billing(
        make_reading(200_000, trip_id="A", odometer_km=102)
    ) == [(12, False)]


def test_closed_windows_are_evicted_from_state_and_ignore_late_data(store, step):
    step(
        counters.stream_anomaly_rate,
        schemas.TELEMETRY,
        [make_reading(0), make_reading(1), make_reading(36_000)],
    )
    query = step(
        counters.stream_anomaly_rate,
        schemas.TELEMETRY,
        [make_reading(2), make_reading(36_001)],
    )
    hourly_counts_df = (
        store.table(counters.ANOMALY_RATE).read().select("hour_start", "readings")
    )
    assert to_sorted_tuples(hourly_counts_df) == [
        (NOON, 2),
        (NOON + timedelta(hours=10), 2),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 1


def test_watermark_bounds_hotspot_state(store, step):
    for seconds in ((0, 1, 36_000), (2, 36_001)):
        readings = [
            make_reading(second, trip_id="A", speed_kmh=3.6) for second in seconds
        ]
        query = step(
            counters.stream_hotspots, schemas.TELEMETRY, readings, watermark="1 hour"
        )
    hotspots_df = store.read("hourly_hotspots").selectExpr(
        "ride_count", "string(total_km)"
    )
    assert to_sorted_tuples(hotspots_df) == [(1, "0.002")] * 2
    # Only the open hourly window's cell and its single ride remain in state.
    assert (
        sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
        == 2
    )


def test_frequent_codes_are_found_when_cardinality_exceeds_sketch_capacity(
    spark, store, run
):
    codes = [f"rare{i}" for i in range(20 * MAX_TRACKED_CODES)]
    codes += ["common"] * 9_000 + ["borderline"] * 701 + ["scarce"] * 340
    random.Random(4).shuffle(codes)
    feed = Feed(
        make_df(spark, "place int, fault_code string", enumerate(codes)), ["place"]
    )
    replay(
        lambda: counters.stream_frequent_fault_codes(feed.stream(), store, run), feed
    )
    frequent_codes = to_sorted_tuples(store.table(counters.FREQUENT_FAULT_CODES).read())
    assert [code for code, *_ in frequent_codes] == ["borderline", "common"]
    for code, estimate, total in frequent_codes:
        assert (
            total == len(codes)
            and abs(estimate - Counter(codes)[code]) <= 0.005 * total
        )
