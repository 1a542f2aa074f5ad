"""Capacity-constrained collection tours that start and end at a depot."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.analytics.collection import TOWN_KEYS, flat_distances, short_tour
from fleetspark.functions.geo import TOWN_DEG, great_circle_km, is_located
from fleetspark.operators.grid import grid_cell_columns
from fleetspark.operators.joins import join_lookup
from fleetspark.operators.ordered import order_within_keys, row_number, partition_sum
from fleetspark.schemas import conform_to_schema
from fleetspark.session import materialize

# Maximum stops per tour, regardless of van capacity. Any excess goes into additional tours.
MAX_STOPS_PER_SHIFT = 100

TOURS_SCHEMA = """
    depot_id bigint, tour_no int, stop_no int, scooter_id string, reason string,
    battery_pct decimal(5,2), lat double, lon double, leg_km double, tour_km double
"""


def with_nearest_depot(vehicles: DataFrame, depots: DataFrame) -> DataFrame:
    """Add the nearest ``depot`` in the vehicle's town cell or its eight neighbours, or null if none.

    Depots without valid coordinates or a positive van capacity are ignored, and ties go to the
    smaller id. Depots are collected into one array per cell, so the join never duplicates vehicles.
    """
    valid_depots = depots.where(is_located() & (F.col("van_capacity") > 0))
    depot_struct = F.struct("depot_id", "lat", "lon", "van_capacity").alias("site")
    coverage = valid_depots.select(
        depot_struct, *grid_cell_columns(size=TOWN_DEG, name="town")
    )
    for axis in TOWN_KEYS:
        coverage = coverage.withColumn(
            axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1))
        )
    depots_by_town = coverage.groupBy(*TOWN_KEYS).agg(
        F.collect_list("site").alias("sites")
    )

    def key_by_distance(depot: Column) -> Column:
        return F.struct(
            great_circle_km(F.struct("lat", "lon"), depot), depot.alias("depot")
        )

    vehicles_with_town = vehicles.select(
        "*", *grid_cell_columns(size=TOWN_DEG, name="town")
    )
    nearest = F.array_min(F.transform("sites", key_by_distance))["depot"].alias("depot")
    return join_lookup(vehicles_with_town, depots_by_town, TOWN_KEYS, "left").select(
        *vehicles.columns, nearest
    )


def plan_tours(
    vehicles: DataFrame, depots: DataFrame, shift_stops: int = MAX_STOPS_PER_SHIFT
) -> DataFrame:
    """Split each depot's nearest vehicles into the fewest feasible tours and order the stops.

    An angular sweep splits a depot's vehicles evenly into sectors, and 2-opt orders each sector.
    ``leg_km`` is the great-circle distance from the previous stop (the depot for the first stop),
    and ``tour_km`` includes the return leg. Vehicles without a position or a nearby depot are
    listed with a null tour.
    """
    stops = materialize(
        with_nearest_depot(vehicles, depots).select("*", "depot.depot_id")
    )
    polar_angle = F.expr("atan2(lat - depot.lat, lon - depot.lon)")
    angle_ordered = order_within_keys(
        stops.where("depot_id IS NOT NULL"), ["depot_id"], [polar_angle, "scooter_id"]
    )
    numbered = angle_ordered.scan(place=row_number(), size=partition_sum(F.lit(1))).rows
    tour_count_expr = f"ceil(size / least(depot.van_capacity, {shift_stops}))"
    tour_no = F.expr(f"(place - 1) * {tour_count_expr} div size + 1 AS tour_no")

    @F.pandas_udf("array<int>")
    def assign_stop_numbers(lat: pd.Series, lon: pd.Series) -> pd.Series:
        visit_orders = map(short_tour, map(flat_distances, lat, lon))
        return pd.Series([np.argsort(order) + 1 for order in visit_orders])

    coord_arrays = (
        F.array_prepend(f"stop.{axis}", F.col(f"depot.{axis}"))
        for axis in ("lat", "lon")
    )
    ordered_stops = (
        numbered.groupBy("depot", tour_no)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", *vehicles.columns))).alias(
                "stop"
            )
        )
        .withColumn("stop_no", assign_stop_numbers(*coord_arrays))
        .select("depot", "tour_no", F.inline(F.arrays_zip("stop", "stop_no")))
    )
    tour_window = Window.partitionBy("depot", "tour_no")
    depot_km = great_circle_km(F.col("stop"), F.col("depot"))
    leg_km = F.coalesce(great_circle_km(F.col("last_stop"), F.col("stop")), depot_km)
    tour_km = F.sum("leg_km").over(tour_window) + F.max_by(depot_km, "stop_no").over(
        tour_window
    )
    planned = (
        ordered_stops.withColumn(
            "last_stop", F.lag("stop").over(tour_window.orderBy("stop_no"))
        )
        .withColumn("leg_km", leg_km)
        .withColumn("tour_km", tour_km)
        .select("depot.depot_id", "tour_no", "stop_no", "stop.*", "leg_km", "tour_km")
    )
    unassigned = stops.where("depot_id IS NULL")
    return conform_to_schema(
        planned.unionByName(unassigned, allowMissingColumns=True), TOURS_SCHEMA
    )
