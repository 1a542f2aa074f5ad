"""Route planning for collecting vehicles with a depleted battery or a recent fault."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.analytics.incidents import BREAKDOWN_TYPES
from fleetspark.analytics.vehicles import LOW_BATTERY_PCT, parked_vehicles
from fleetspark.functions.geo import TOWN_DEG, great_circle_km
from fleetspark.functions.times import timestamp_literal
from fleetspark.operators.grid import grid_cell_columns, cell_centre_columns
from fleetspark.operators.ordered import order_within_keys, row_number, partition_sum
from fleetspark.schemas import conform_to_schema
from fleetspark.session import materialize

VAN_CAPACITY = 15
RECENT_FAULT_WINDOW = timedelta(hours=24)
# The Hilbert curve that orders a town's stops covers a 1024 x 1024 grid of roughly 25 m cells.
HILBERT_CURVE_BITS = 10

TOWN_KEYS = ["town_y", "town_x"]
STOPS_SCHEMA = """
    town_lat decimal(5,2), town_lon decimal(5,2), round_no int, stop_no int, scooter_id string,
    reason string, battery_pct decimal(5,2), lat double, lon double, leg_km double, round_km double
"""


def vehicles_to_collect(telemetry: DataFrame, now: datetime) -> DataFrame:
    """Return the vehicles parked as of ``now`` that need collection, with the ``reason``."""
    breakdown_type = F.when(
        F.col("anomaly_type").isin(*BREAKDOWN_TYPES), F.col("anomaly_type")
    )
    history = telemetry.where(F.col("ts") <= timestamp_literal(now)).withColumn(
        "anomaly_type", breakdown_type
    )
    has_recent_fault = F.col("last_anomaly_ts") >= timestamp_literal(
        now - RECENT_FAULT_WINDOW
    )
    reason = F.when(has_recent_fault, F.col("last_anomaly_type")).when(
        F.col("battery_pct") < LOW_BATTERY_PCT, "depleted_battery"
    )
    vehicles = (
        parked_vehicles(history)
        .withColumn("reason", reason)
        .where("reason IS NOT NULL")
    )
    return vehicles.select("scooter_id", "reason", "battery_pct", "lat", "lon")


def plan_rounds(vehicles: DataFrame, capacity: int = VAN_CAPACITY) -> DataFrame:
    """Split each town's vehicles into the fewest van loads and order the stops of each round.

    Splitting the stops evenly along a Hilbert curve preserves spatial locality within a round.
    Vehicles without a known position are listed under a null town.
    """
    stops = materialize(
        vehicles.select("*", *grid_cell_columns(size=TOWN_DEG, name="town"))
    )
    hilbert_ordered = order_within_keys(
        stops, TOWN_KEYS, [_hilbert_index(), "scooter_id"]
    )
    numbered = hilbert_ordered.scan(
        place=row_number(), size=partition_sum(F.lit(1))
    ).rows
    round_no = F.expr(f"(place - 1) * ceil(size / {capacity}) div size + 1 AS round_no")

    @F.pandas_udf("array<int>")
    def assign_stop_numbers(lat: pd.Series, lon: pd.Series) -> pd.Series:
        return pd.Series(
            [np.argsort(two_opt_path(*coords)) + 1 for coords in zip(lat, lon)]
        )

    ordered_stops = (
        numbered.groupBy(*TOWN_KEYS, round_no)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", *vehicles.columns))).alias(
                "stop"
            )
        )
        .withColumn("stop_no", assign_stop_numbers("stop.lat", "stop.lon"))
        .select(*TOWN_KEYS, "round_no", F.inline(F.arrays_zip("stop", "stop_no")))
    )
    round_window = Window.partitionBy(*TOWN_KEYS, "round_no")
    previous_stop = F.coalesce(
        F.lag("stop").over(round_window.orderBy("stop_no")), "stop"
    )
    legs = ordered_stops.withColumn("last_stop", previous_stop).withColumn(
        "leg_km", great_circle_km(F.col("last_stop"), F.col("stop"))
    )
    round_km = F.sum("leg_km").over(round_window).alias("round_km")
    plan = legs.select(
        "*", "stop.*", *cell_centre_columns("town", TOWN_DEG, "town"), round_km
    )
    return conform_to_schema(plan, STOPS_SCHEMA)


def _hilbert_index() -> Column:
    """Return the Hilbert curve index of a position within its town."""
    max_coord = 2**HILBERT_CURVE_BITS - 1
    y, x = (
        f"CAST(({axis} / {TOWN_DEG} - {town_key} + 0.5) * {max_coord} AS int)"
        for axis, town_key in zip(("lat", "lon"), TOWN_KEYS)
    )
    quadrant_sizes = ", ".join(
        str(2**bit) for bit in reversed(range(HILBERT_CURVE_BITS))
    )
    # Each step finds the quadrant, then rotates and reflects the point into that quadrant's frame.
    return F.expr(f"""
        aggregate(
            array({quadrant_sizes}),
            struct({x} AS x, {y} AS y, 0 AS d),
            (p, h) -> CASE
                WHEN p.x < h AND p.y < h THEN struct(p.y AS x, p.x AS y, 4 * p.d AS d)
                WHEN p.x < h THEN struct(p.x AS x, p.y - h AS y, 4 * p.d + 1 AS d)
                WHEN p.y >= h THEN struct(p.x - h AS x, p.y - h AS y, 4 * p.d + 2 AS d)
                ELSE struct(h - 1 - p.y AS x, 2 * h - 1 - p.x AS y, 4 * p.d + 3 AS d)
            END,
            p -> p.d
        )""")


def two_opt_path(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Return the stop order of an open path that is locally optimal under 2-opt."""
    # A dummy start node at zero distance from every stop turns the open path into a closed tour.
    return short_tour(np.pad(flat_distances(lat, lon), (1, 0)))


def flat_distances(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    """Return the planar distance matrix of nearby points in degrees of latitude; 0 where unknown."""
    lat = np.asarray(lat, float)
    lon = np.asarray(lon, float)
    points = lon * np.cos(np.radians(lat.mean())) + 1j * lat
    return np.nan_to_num(np.abs(points[:, None] - points))


def short_tour(apart: np.ndarray) -> np.ndarray:
    """Find a closed tour from the first node by running 2-opt on the distance matrix ``apart``.

    Return the visit order of the remaining nodes, reindexed from 0.
    """
    tour = np.arange(len(apart))
    while True:
        successors = np.roll(tour, -1)
        leg_lengths = apart[tour, successors]
        gains = (
            leg_lengths[:, None]
            + leg_lengths
            - apart[np.ix_(tour, tour)]
            - apart[np.ix_(successors, successors)]
        )
        gains = np.triu(gains, 1)
        i, j = np.unravel_index(gains.argmax(), gains.shape)
        if gains[i, j] < 1e-12:
            return tour[1:] - 1
        tour[i + 1 : j + 1] = tour[j:i:-1].copy()
