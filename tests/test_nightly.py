"""Tests for daily summaries against hand-computed results, and for job failure recovery."""

from datetime import date
from decimal import Decimal

import pytest

from fleetspark.operators import summaries
from fleetspark.sources.store import TELEMETRY, Store
from tests.compare import to_sorted_tuples
from tests.rows import parse_utc, make_reading, make_telemetry_df

FIELDS = ("scooter_id", "ts", "lat", "lon", "speed_kmh", "odometer_km", "trip_id")
RIDE_READINGS = [
    ("V1", parse_utc("2024-03-01 10:00:00"), 41.05, 29.0175, 18, 100, "A"),
    ("V1", parse_utc("2024-03-01 10:01:30.3"), 41.051, 29.019, 18, 100.59, "A"),
    ("V2", parse_utc("2024-03-01 11:00:00"), 41.05, 29.02, 7.2, 7, "B"),
    ("V3", parse_utc("2024-03-01 12:00:00"), 41.06, 28.99, 0, None, "C"),
    ("V3", parse_utc("2024-03-01 12:00:30"), None, None, 12, None, "C"),
    ("V4", parse_utc("2024-03-01 12:00:29"), 41.07, 28.98, 0, 55, None),
    ("V5", parse_utc("2024-03-01 23:58:00"), 41.04, 29.0, 18, 10, "D"),
    ("V5", parse_utc("2024-03-01 23:59:30"), 41.04, 29.0, 18, 10.6, "D"),
    ("V5", parse_utc("2024-03-02 00:00:00"), 41.04, 29.0, 18, 11, "D"),
    ("V5", parse_utc("2024-03-02 00:02:00"), 41.04, 29.0, 18, 11.4, "D"),
    ("V6", parse_utc("2024-03-01 08:00:00"), None, None, 5, 1, "shared"),
    ("V7", parse_utc("2024-03-01 08:00:00"), None, None, 5, 1, "shared"),
    ("V8", parse_utc("2024-03-01 08:00:00"), None, None, 5, 0, "wild"),
    ("V8", parse_utc("2024-03-01 08:00:01"), None, None, 5, 9_000_000, "wild"),
]
FIRST, SECOND = date(2024, 3, 1), date(2024, 3, 2)
NIGHTLY_RUN_TIMES = [parse_utc("2024-03-02 02:00"), parse_utc("2024-03-03 02:00")]


def to_decimals(*values):
    return tuple(value and Decimal(value) for value in values)


@pytest.fixture
def store(store: Store) -> Store:
    rows = (
        make_reading(i, **dict(zip(FIELDS, values)))
        for i, values in enumerate(RIDE_READINGS)
    )
    store.table(TELEMETRY).append(make_telemetry_df(store.spark, rows))
    return store


def test_whole_trip_summaries_span_midnight(store):
    trips_df = summaries.trip_summaries(
        store.read("telemetry"), FIRST, whole_trips=True
    )
    measures_df = trips_df.filter("trip_id = 'D'").select(*summaries.TRIP_MEASURES)
    assert to_sorted_tuples(measures_df) == [to_decimals("1.400", "4.00", "9.90")]
