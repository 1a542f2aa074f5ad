"""Aggregate expressions over readings. All use map-side partial aggregation in constant space."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.functions.billing import odometer_distance
from fleetspark.functions.text import is_present

# Order readings by timestamp, with the event id as a tiebreaker.
READING_ORDER = ("ts", "event_id")


def _reading_struct(fields: tuple[str, ...], where: Column | None) -> Column:
    reading = F.struct(*READING_ORDER, *fields)
    return reading if where is None else F.when(where, reading)


def earliest(*fields: str, where: Column | None = None) -> Column:
    """Return ``ts``, ``event_id`` and ``fields`` of the earliest reading matching ``where``."""
    return F.min(_reading_struct(fields, where))


def latest(*fields: str, where: Column | None = None) -> Column:
    """Return ``ts``, ``event_id`` and ``fields`` of the latest reading matching ``where``."""
    return F.max(_reading_struct(fields, where))


def latest_value(field: str) -> Column:
    """Return the latest non-null value of ``field``."""
    return latest(field, where=F.isnotnull(field))[field]


def ridden_km() -> Column:
    """Return the maximum minus the minimum odometer value, or null if there are no values."""
    return odometer_distance(F.min("odometer_km"), F.max("odometer_km"))


def count_anomalies() -> Column:
    """Count the readings that have an anomaly type."""
    return F.count_if(is_present("anomaly_type"))
