"""Geospatial expressions for coordinates, grid cells, distances and map tiles."""

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetspark.functions.basic import ColumnOrName, column

# Grid cell sizes in degrees, for hotspots and for approximating towns.
CELL_DEG = 0.005
TOWN_DEG = 0.25

EARTH_RADIUS_KM = 6371.0

GPS_TOLERANCE_METRES = 100
MAX_METRES_PER_SECOND = 20


def is_located(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that latitude and longitude are in range. Never true for null or NaN."""
    return column(lat).between(-90, 90) & column(lon).between(-180, 180)


def is_finite(value: ColumnOrName) -> Column:
    """Check that a value is neither NaN nor infinite. Return null for null input."""
    return F.abs(value) < math.inf


def geo_point(lat: ColumnOrName, lon: ColumnOrName, is_valid: Column) -> Column:
    """Return a ``{lat, lon}`` struct where ``is_valid`` is true, otherwise null."""
    return F.when(
        is_valid, F.struct(column(lat).alias("lat"), column(lon).alias("lon"))
    )


def grid_index(coordinate: ColumnOrName, cell_deg: float = CELL_DEG) -> Column:
    """Return a coordinate's signed cell index, rounding its decimal value half away from zero.

    Floating-point division would put 29.0175 in the lower cell. Comparing against the double
    nearest the cell boundary matches decimal arithmetic without casting each row to decimal.
    """
    cell_size = Fraction(str(cell_deg))
    abs_coord = F.abs(coordinate)
    lower = F.floor(abs_coord * float(1 / cell_size)).cast("double")
    boundary = (lower + 0.5) * cell_size.numerator / cell_size.denominator
    return (
        F.signum(coordinate) * (lower + (abs_coord >= boundary).cast("int"))
    ).try_cast("int")


def grid_degrees(index: ColumnOrName, cell_deg: float = CELL_DEG) -> Column:
    """Convert a cell index to the cell's centre in degrees."""
    return (column(index) * F.lit(Decimal(str(cell_deg)))).try_cast("decimal(8,5)")


def snap_to_grid(coordinate: ColumnOrName, cell_deg: float = CELL_DEG) -> Column:
    """Round a coordinate to the nearest multiple of ``cell_deg``, half away from zero."""
    return grid_degrees(grid_index(coordinate, cell_deg), cell_deg)


def great_circle_km(start: Column, end: Column) -> Column:
    """Compute the haversine distance between two structs with ``lat`` and ``lon`` fields."""
    lat_a = F.radians(start["lat"])
    lat_b = F.radians(end["lat"])
    sin_dlat = F.sin((lat_b - lat_a) / 2)
    sin_dlon = F.sin(F.radians(end["lon"] - start["lon"]) / 2)
    half_chord = F.sqrt(
        sin_dlat * sin_dlat + F.cos(lat_a) * F.cos(lat_b) * sin_dlon * sin_dlon
    )
    # For antipodal points, rounding error can push the half chord above 1.
    return F.nanvl(F.asin(half_chord), F.lit(math.pi / 2)) * (2 * EARTH_RADIUS_KM)


def max_travel_metres(seconds: Column) -> Column:
    """Return the maximum plausible distance between a vehicle's readings, including GPS noise."""
    return GPS_TOLERANCE_METRES + MAX_METRES_PER_SECOND * seconds


def map_tile(lat: ColumnOrName, lon: ColumnOrName, zoom: int) -> tuple[Column, Column]:
    """Return a point's Web Mercator ``tile_x`` and ``tile_y``, with a north-west origin."""
    x = (column(lon) + 180) / 360
    y = (1 - F.asinh(F.tan(F.radians(lat))) / math.pi) / 2
    return (
        F.floor(x * 2**zoom).cast("int").alias("tile_x"),
        F.floor(y * 2**zoom).cast("int").alias("tile_y"),
    )
