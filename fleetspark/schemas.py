"""Explicit schema definitions. This package never infers a schema from data."""

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

# A single vehicle reading, with fields in the same order as in the JSON Lines log.
READING = """
    event_id string, scooter_id string, timestamp timestamp, lat double, lon double,
    location struct<lat: double, lon: double>,
    speed_kmh double, battery_pct double, odometer_km double,
    trip_id string, gps_valid boolean, fault_code string, anomaly_type string
"""

# Raw device readings: unrounded and numbered in arrival order.
DEVICE_READINGS = """
    arrival_id bigint, event_id string, scooter_id string, timestamp timestamp,
    lat double, lon double, speed_kmh double, battery_pct double, odometer_km double,
    trip_id string, gps_valid boolean, fault_code string, anomaly_type string
"""

TELEMETRY = """
    event_id string, scooter_id string, ts timestamp, lat double, lon double,
    speed_kmh decimal(6,2), battery_pct decimal(5,2), odometer_km decimal(10,3),
    trip_id string, gps_valid boolean, fault_code string, anomaly_type string,
    ingested_at timestamp
"""

SEARCH_DOCUMENTS = """
    event_id string, scooter_id string, timestamp timestamp,
    location struct<lat: double, lon: double>, lat double, lon double,
    speed_kmh float, battery_pct float, odometer_km float,
    trip_id string, gps_valid boolean, fault_code string, anomaly_type string
"""

TRIPS = """
    trip_id string, scooter_id string, started_at timestamp, ended_at timestamp,
    distance_km decimal(10,3), duration_min decimal(8,2), revenue_tl decimal(8,2),
    created_at timestamp
"""

DAILY_HOTSPOTS = """
    report_date date, grid_lat decimal(8,5), grid_lon decimal(8,5),
    ride_count int, total_km decimal(12,3)
"""

DAILY_REVENUE = """
    report_date date, total_trips int, total_km decimal(12,3), total_revenue_tl decimal(12,2),
    avg_trip_km decimal(8,3), created_at timestamp
"""

# Depots where collection routes start and end. Capacity is measured in vehicles per van.
DEPOTS = "depot_id bigint, lat double, lon double, van_capacity int"

LOG_LINES = "file_name string, line_no bigint, raw_line string"

# The text read in a single poll while tailing the log.
LOG_CHUNKS = "chunk_id bigint, file_name string, polled_at timestamp, chunk_text string"


@cache
def column_types(schema: str) -> dict[str, str]:
    """Map each column name to its SQL type, in schema order."""
    return {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(schema)
    }


def conform_to_schema(df: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name and cast them to the declared types."""
    types = column_types(schema)
    return df.selectExpr(
        *(f"CAST(`{name}` AS {types[name]}) AS `{name}`" for name in types)
    )
