"""Row filters that compare plain columns with literals to allow Parquet predicate pushdown."""

import operator
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from fleetspark.functions.geo import is_located
from fleetspark.functions.times import timestamp_literal, start_of_day, utc_date


class BoundingBox(NamedTuple):
    """A latitude/longitude rectangle in degrees, with inclusive bounds."""

    min_lat: float
    min_lon: float
    max_lat: float
    max_lon: float


def filter_days(df: DataFrame, days: Iterable[date], column: str = "ts") -> DataFrame:
    """Return the rows whose date or timestamp ``column`` falls on one of the given UTC days."""
    days = sorted(set(days))
    value = F.col(column)
    if not days or df.schema[column].dataType == DateType():
        return df.filter(value.isin(days))
    end = days[-1] + timedelta(days=1)
    in_range = df.filter(
        (value >= timestamp_literal(start_of_day(days[0])))
        & (value < timestamp_literal(start_of_day(end)))
    )
    return (
        in_range
        if (end - days[0]).days == len(days)
        else in_range.filter(utc_date(value).isin(days))
    )


def filter_day(df: DataFrame, day: date | None, column: str = "ts") -> DataFrame:
    """Return the rows in one UTC day, [00:00, 24:00), or all rows if ``day`` is None."""
    return df if day is None else filter_days(df, [day], column)


def filter_on_trip(readings: DataFrame, located: bool = False) -> DataFrame:
    """Return the readings taken during a trip, optionally only those with a valid position."""
    trip_readings = readings.filter("trip_id IS NOT NULL")
    return trip_readings.filter(is_located()) if located else trip_readings


def filter_recent(
    df: DataFrame, now: datetime, lookback: timedelta, column: str = "timestamp"
) -> DataFrame:
    """Return the rows between ``now - lookback`` and ``now``, inclusive."""
    return df.filter(
        F.col(column).between(timestamp_literal(now - lookback), timestamp_literal(now))
    )


def filter_bbox(
    df: DataFrame, box: BoundingBox, lat: str = "lat", lon: str = "lon"
) -> DataFrame:
    """Return the rows inside a bounding box. Rows with null coordinates are dropped."""
    return df.filter(
        F.col(lat).between(box.min_lat, box.max_lat)
        & F.col(lon).between(box.min_lon, box.max_lon)
    )


def lookup_readings(
    telemetry: DataFrame, limit: int | None = None, **filters: str
) -> DataFrame:
    """Return the readings that match the given column values, newest first.

    For example ``lookup_readings(telemetry, limit=20, scooter_id="SC0007")``.
    """
    predicates = (F.col(name) == value for name, value in filters.items())
    matches = telemetry.filter(reduce(operator.and_, predicates, F.lit(True)))
    newest_first = matches.orderBy(F.desc("ts"), "event_id")
    return newest_first if limit is None else newest_first.limit(limit)
