"""Helpers for building small test tables. All IDs, locations and timestamps are synthetic."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetspark import schemas
from fleetspark.sources.store import EXTRACT_FILES

NOON = datetime(2025, 10, 5, 12, tzinfo=UTC)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def after_noon(seconds: float) -> datetime:
    return NOON + timedelta(seconds=seconds)


def make_uuid(number: int) -> str:
    return f"{number:08x}-0000-4000-8000-00000000abcd"


def make_arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table. Missing columns are null, and decimal columns accept ints or floats."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    decimal_cols = [
        field.name for field in arrow_schema if pa.types.is_decimal(field.type)
    ]

    def cast_decimals(row: dict) -> dict:
        return row | {
            name: Decimal(str(row[name]))
            for name in decimal_cols
            if row.get(name) is not None
        }

    return pa.Table.from_pylist([cast_decimals(row) for row in rows], arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Build a DataFrame from dictionaries, or from tuples in schema order."""
    columns = schemas.column_types(schema)
    records = (
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    )
    return spark.createDataFrame(make_arrow_table(schema, records))


def make_reading(number: int, **overrides: object) -> dict:
    """Build a valid reading compatible with every reading schema, applying any field overrides."""
    ts = overrides.get("ts", after_noon(number))
    return {
        "arrival_id": number,
        "event_id": make_uuid(number),
        "scooter_id": "SC0001",
        "ts": ts,
        "timestamp": ts,
        "lat": 41.05,
        "lon": 29.0,
        "speed_kmh": 10.0,
        "battery_pct": 50.0,
        "odometer_km": 100.0,
        "gps_valid": True,
        "ingested_at": ts,
    } | overrides


def make_telemetry_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    return make_df(spark, schemas.TELEMETRY, rows)


def make_log_line(row: dict, exclude: Iterable[str] = ()) -> str:
    """Serialise a reading as a JSON log line."""
    columns = [
        name for name in schemas.column_types(schemas.READING) if name not in exclude
    ]
    return json.dumps(
        {name: row.get(name) for name in columns}, default=datetime.isoformat
    )


def write_extract(folder: Path, **tables: Iterable[dict]) -> str:
    """Write an extract as Parquet files and return its path. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, (file_name, schema) in EXTRACT_FILES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            folder / f"{file_name}.parquet",
        )
    return str(folder)
