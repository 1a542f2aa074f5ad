"""Column expressions that use only built-in Spark functions."""

from fleetspark.functions.billing import (
    duration_minutes,
    fare,
    odometer_distance,
    speed_to_km,
)
from fleetspark.functions.geo import geo_point, is_located, map_tile, snap_to_grid
from fleetspark.functions.text import is_present
from fleetspark.functions.times import report_day, utc_date
from fleetspark.functions.wire import encode_reading

__all__ = [
    "duration_minutes",
    "encode_reading",
    "fare",
    "geo_point",
    "is_located",
    "is_present",
    "map_tile",
    "odometer_distance",
    "report_day",
    "snap_to_grid",
    "speed_to_km",
    "utc_date",
]
