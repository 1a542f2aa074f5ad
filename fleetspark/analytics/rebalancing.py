"""Rebalance parked vehicles to match pickup demand while minimizing the distance moved."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.analytics.routes import trip_endpoints
from fleetspark.analytics.vehicles import parked_vehicles
from fleetspark.functions.geo import (
    CELL_DEG,
    EARTH_RADIUS_KM,
    TOWN_DEG,
    grid_index,
    is_located,
)
from fleetspark.operators.grid import CELL, grid_cell_columns, cell_centre_columns

TOWN_KEYS = ("town_y", "town_x")
MOVES_SCHEMA = (
    "from_y int, from_x int, to_y int, to_x int, vehicles long, distance_km double"
)


def cell_surpluses(telemetry: DataFrame) -> DataFrame:
    """Compute each cell's surplus of parked vehicles relative to its share of the town's pickups.

    Shares are rounded with the largest remainder method. A town has a fixed number of cells, which
    bounds the size of the window partitions here and of each task's input in ``plan_moves``.
    """
    parked = (
        parked_vehicles(telemetry)
        .filter(is_located())
        .select(*grid_cell_columns(), F.lit(0))
    )
    pickups = trip_endpoints(telemetry).select(
        *grid_cell_columns("first.lat", "first.lon"), F.lit(1)
    )
    town_window = Window.partitionBy(*TOWN_KEYS)
    return (
        parked.union(pickups)
        .toDF(*CELL, "is_pickup")
        .groupBy(*CELL)
        .agg(
            F.expr("sum(1 - is_pickup) AS standing"),
            F.expr("sum(is_pickup) AS pickups"),
        )
        .withColumns(
            {
                name: grid_index(axis, round(TOWN_DEG / CELL_DEG))
                for name, axis in zip(TOWN_KEYS, CELL)
            }
        )
        .withColumns(
            {
                "fleet": F.sum("standing").over(town_window),
                "demand": F.sum("pickups").over(town_window),
            }
        )
        .filter("demand > 0")
        .withColumn("share", F.expr("fleet * pickups div demand"))
        .withColumn("left_over", F.col("fleet") - F.sum("share").over(town_window))
        .withColumn("remainder", F.expr("fleet * pickups % demand"))
        .withColumn(
            "place",
            F.row_number().over(town_window.orderBy(F.desc("remainder"), *CELL)),
        )
        .selectExpr(
            *TOWN_KEYS, *CELL, "standing - share - int(place <= left_over) AS surplus"
        )
        .filter("surplus != 0")
    )


def plan_moves(surpluses: DataFrame) -> DataFrame:
    """Plan the moves that balance all cells within each town, minimizing vehicle-kilometres."""
    moves = surpluses.groupBy(*TOWN_KEYS).applyInArrow(_plan_town_moves, MOVES_SCHEMA)
    return moves.select(
        *cell_centre_columns("from", name="from"),
        *cell_centre_columns("to", name="to"),
        "vehicles",
        "distance_km",
    )


def solve_min_cost_transport(
    cost: np.ndarray, supply: np.ndarray, demand: np.ndarray
) -> np.ndarray:
    """Return the minimum-cost flow from each source to each target, by successive shortest paths.

    Each source ships to the nearest target with unmet demand, rerouting flow from earlier sources
    if necessary. Node potentials on the targets keep the reduced costs non-negative.
    """
    flow = np.zeros(cost.shape, np.int64)
    potential = np.zeros(len(demand))
    demand = demand.copy()
    for source, remaining in enumerate(supply):
        while remaining:
            distance = cost[source] - potential
            visited = np.zeros(len(demand), bool)
            prev_source = np.full(len(demand), source)
            prev_target = {source: None}
            while not demand[target := np.where(visited, np.inf, distance).argmin()]:
                visited[target] = True
                for other in sorted(
                    set(np.flatnonzero(flow[:, target]).tolist()) - prev_target.keys()
                ):
                    prev_target[other] = target
                    new_distance = cost[other] - potential
                    new_distance += distance[target] - new_distance[target]
                    is_shorter = ~visited & (new_distance < distance)
                    distance[is_shorter], prev_source[is_shorter] = (
                        new_distance[is_shorter],
                        other,
                    )
            potential[visited] += distance[visited] - distance[target]

            path = [target]
            while prev_source[path[-1]] != source:
                path.append(prev_target[prev_source[path[-1]]])
            reverse_edges = prev_source[path[:-1]], path[1:]
            amount = flow[reverse_edges].min(initial=min(remaining, demand[target]))
            flow[reverse_edges] -= amount
            flow[prev_source[path], path] += amount
            remaining, demand[target] = remaining - amount, demand[target] - amount
    return flow


def _plan_town_moves(cells: pa.Table) -> pa.Table:
    cells = cells.sort_by([(axis, "ascending") for axis in CELL])
    y, x, surplus = (cells[name].to_numpy() for name in (*CELL, "surplus"))
    source, target = np.ix_(surplus > 0, surplus < 0)
    lat = np.radians(y * CELL_DEG)
    lon = np.radians(x * CELL_DEG)
    sin_half_dlat = np.sin((lat[target] - lat[source]) / 2)
    sin_half_dlon = np.sin((lon[target] - lon[source]) / 2)
    half_chord = np.sqrt(
        sin_half_dlat**2 + np.cos(lat[source]) * np.cos(lat[target]) * sin_half_dlon**2
    )
    km = 2 * EARTH_RADIUS_KM * np.arcsin(half_chord)
    flow = solve_min_cost_transport(km, surplus[surplus > 0], -surplus[surplus < 0])
    source, target = (
        indices[flow > 0] for indices in np.broadcast_arrays(source, target)
    )
    columns = [y[source], x[source], y[target], x[target], flow[flow > 0], km[flow > 0]]
    return pa.table(columns, [column.split()[0] for column in MOVES_SCHEMA.split(",")])
