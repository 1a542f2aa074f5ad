"""Test reports on small datasets against manually calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from fleetspark.queries import billing, quality, vehicles
from tests.compare import assert_same_rows
from tests.rows import (
    NOON,
    after_noon,
    parse_utc,
    make_reading,
    make_uuid,
    write_extract,
)

SUNDAY = date(2025, 10, 5)
MONDAY = date(2025, 10, 6)


@pytest.fixture
def report(spark, tmp_path):
    return lambda query, **tables: query(
        spark, write_extract(tmp_path / "extract", **tables)
    )


def make_trip(trip_number, started_at, **overrides):
    return {
        "trip_id": make_uuid(trip_number),
        "scooter_id": "SC1",
        "started_at": started_at,
    } | overrides


def test_ingest_volume(report):
    rows = [
        make_reading(0),
        make_reading(59, scooter_id="SC2"),
        make_reading(90),
        make_reading(91, ingested_at=None),
    ]
    assert_same_rows(
        report(quality.ingest_volume, telemetry=rows),
        [
            (SUNDAY, 3, 2, NOON, after_noon(90), 2.0, 2),
            (None, 1, 1, None, None, None, None),
        ],
    )


def test_anomaly_share(report):
    anomaly_types = {0: "topple", 1: " ", 2: None, 86_400: None}
    rows = [
        make_reading(second, anomaly_type=anomaly)
        for second, anomaly in anomaly_types.items()
    ]
    one_third_pct = Decimal("33.33")
    assert_same_rows(
        report(quality.anomaly_share, telemetry=rows),
        [
            (SUNDAY, 3, 1, one_third_pct, Decimal("29.33"), one_third_pct),
            (MONDAY, 1, 0, 0, -4, 25),
        ],
    )


def test_completeness(report):
    result_df = report(
        quality.check_completeness,
        telemetry=[make_reading(1, speed_kmh=None), make_reading(2, scooter_id="")],
        alerts=[make_reading(1, ts=None)] * 2,
    )
    expected_failures = [
        ("telemetry", "speed_kmh", 2, 1, False),
        ("alert_docs", "ts", 2, 2, False),
    ]
    assert_same_rows(result_df.filter("NOT passed"), expected_failures)
    assert result_df.count() == 15


def test_fault_consistency(report):
    pairs = [
        ("topple", None),
        ("topple", None),
        ("topple", ""),
        (None, "ERR_100"),
        ("jam", "E"),
    ]
    rows = [
        make_reading(n, anomaly_type=anomaly, fault_code=code)
        for n, (anomaly, code) in enumerate(pairs)
    ]
    assert_same_rows(
        report(quality.check_fault_consistency, telemetry=rows),
        [
            ("topple", 3, 2, 1, make_uuid(0)),
            (None, 1, 1, 1, make_uuid(3)),
            ("jam", 1, 0, 0, None),
        ],
    )


def test_geo_validity(report):
    gps_loss = {"anomaly_type": "gps_loss", "gps_valid": False, "lat": None}
    rows = [
        make_reading(1),
        make_reading(2, lon=None, **gps_loss),
        make_reading(3, **gps_loss),
        make_reading(4, lat=91.0),
    ]
    assert_same_rows(
        report(quality.check_geo_validity, telemetry=rows),
        [
            (False, "true", "valid", 1, 1, True),
            (True, "false", "none", 1, 1, True),
            (True, "false", "half", 1, 1, False),
            (False, "true", "out_of_range", 1, 1, False),
        ],
    )


def test_battery_cycle_starts_on_swap_but_not_on_transient_drop(report):
    battery_levels = [80, 1, 60, 79, 40, 255, 60]
    rows = [
        make_reading(n, battery_pct=pct, odometer_km=100 + n, trip_id="A")
        for n, pct in enumerate(battery_levels)
    ]
    rows[1]["anomaly_type"] = "critical_battery"
    assert_same_rows(
        report(vehicles.battery_cycles, telemetry=rows).drop("scooter_id"),
        [
            (1, NOON, after_noon(4), 80, 40, 1, 4, 0.1),
            (2, after_noon(6), after_noon(6), 60, 60, 1, 0, None),
        ],
    )


def test_faults_within_ten_minutes_count_as_one_breakdown(report):
    fault_codes = {0: "B", 600: "B", 3_600: "A", 10_800: "A"}
    rows = [
        make_reading(second, anomaly_type="motor_fault", fault_code=code)
        for second, code in fault_codes.items()
    ]
    rows += [
        make_reading(1, trip_id="T"),
        make_reading(2, trip_id="T", odometer_km=106),
    ]
    assert_same_rows(
        report(
            vehicles.vehicle_reliability,
            telemetry=[*rows, make_reading(3, scooter_id="SC2")],
        ),
        [("SC0001", 6, 4, 3, 2.0, 1.5, "A"), ("SC2", 0, 0, 0, None, None, None)],
    )


def test_shared_vehicle_ids_flags_conflicting_locations_but_not_single_gps_outlier(
    report,
):
    latitudes = {"shared": [41.0, 41.0, 42.0, 42.0], "stray": [41.0, 41.0, 41.0, 42.0]}
    rows = [
        make_reading(n, scooter_id=scooter_id, lat=lat)
        for scooter_id in latitudes
        for n, lat in enumerate(latitudes[scooter_id])
    ]
    assert_same_rows(
        report(vehicles.shared_vehicle_ids, telemetry=rows), [("shared", 1, NOON, NOON)]
    )


def test_revenue_trend_across_date_gap_and_month_boundary(report):
    trips = [
        make_trip(1, parse_utc("2025-09-28"), revenue_tl=10),
        make_trip(2, parse_utc("2025-09-30"), revenue_tl=5, scooter_id="SC2"),
        make_trip(3, NOON, revenue_tl=15),
    ]
    result_df = report(billing.revenue_trend, trips=trips)
    assert result_df.count() == 8
    assert_same_rows(
        result_df.filter("day(report_date) IN (30, 4, 5)"),
        [
            (date(2025, 9, 30), 5, 15, 2, 15, None),
            (date(2025, 10, 4), 0, 15, 2, 0, None),
            (SUNDAY, 15, 20, 2, 15, 0.5),
        ],
    )


def test_back_to_back_trips_are_not_concurrent(report):
    intervals = [(-60, 20), (10, 30), (20, 40), (25, 26), (25, 25)]
    trips = [
        make_trip(n, after_noon(start), ended_at=after_noon(end))
        for n, (start, end) in enumerate(intervals)
    ]
    assert_same_rows(
        report(billing.peak_concurrent_trips, trips=trips),
        [(after_noon(-3_600), 1, 1, after_noon(-60)), (NOON, 3, 3, after_noon(25))],
    )


def test_odometer_reset_is_refunded(report):
    rows = [
        make_reading(60 * n, trip_id="A", odometer_km=km)
        for n, km in enumerate([100, 101, 0, 1])
    ]
    assert_same_rows(
        report(
            billing.odometer_glitch_refunds,
            telemetry=[*rows, make_reading(1, trip_id="B")],
        ),
        [("A", "SC0001", 1, 101, 2, Decimal("346.50"))],
    )


def test_revenue_is_reconciled_per_day(report):
    trips = [
        make_trip(day, parse_utc(f"2025-10-0{day}"), distance_km=2, revenue_tl=12)
        for day in (1, 2, 3)
    ]
    booked_revenue = [(1, 12), (2, 11), (4, 12)]
    daily_revenue = [
        {
            "report_date": date(2025, 10, day),
            "total_trips": 1,
            "total_km": 2,
            "total_revenue_tl": revenue_tl,
        }
        for day, revenue_tl in booked_revenue
    ]
    result_df = report(
        quality.reconcile_revenue, trips=trips, daily_revenue=daily_revenue
    )
    assert_same_rows(
        result_df.selectExpr("day(report_date)", "status", "booked_tl", "billed_tl"),
        [(2, "differs", 11, 12), (3, "missing", None, 12), (4, "no_trips", 12, None)],
    )
