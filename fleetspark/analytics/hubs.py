"""Parking and charging hub placement using k-means on drop-offs, for all towns in parallel.

The data is skewed: one town can hold a third of all drop-offs, so a town's drop-offs are never
collected into a single task. Hubs are initialized from drop-offs pre-aggregated on a fine grid,
whose row count is bounded by the town's area. Lloyd's algorithm then runs on the exact positions,
as joins and aggregations, until convergence. With this initialization it takes an iteration or two.
"""

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.analytics.routes import trip_endpoints
from fleetspark.functions.geo import TOWN_DEG
from fleetspark.operators.grid import grid_cell_columns, cell_centre_columns
from fleetspark.operators.joins import join_lookup
from fleetspark.schemas import conform_to_schema
from fleetspark.session import materialize

HUBS_PER_TOWN = 8
SEED_GRID_DEG = 0.0005
# A hub has converged once it is within this distance, in degrees, of its drop-offs' centroid.
CONVERGENCE_TOLERANCE_DEG = 0.00009
SEEDING_TRIALS = 4
SEEDING_MAX_ITERATIONS = 100

TOWN_KEYS = ["town_y", "town_x"]
HUBS_SCHEMA = """
    town_lat decimal(5,2), town_lon decimal(5,2), hub_no int, hub_lat double, hub_lon double,
    dropoffs bigint, town_dropoffs bigint
"""


def parking_hubs(telemetry: DataFrame, hubs_per_town: int = HUBS_PER_TOWN) -> DataFrame:
    """Return each town's hubs with their assigned drop-off counts. The result is deterministic."""
    dropoff_points = materialize(
        trip_endpoints(telemetry)
        .select("last.lat", "last.lon")
        .groupBy(*grid_cell_columns(size=TOWN_DEG, name="town"), "lat", "lon")
        .agg(F.count("*").alias("dropoffs"))
    )
    hubs = _initialize_hubs(dropoff_points, hubs_per_town)
    converged = []
    while True:
        clusters = materialize(_assign_clusters(dropoff_points, hubs, hubs_per_town))
        converged.append(clusters.where("is_settled"))
        unconverged = clusters.where("NOT is_settled")
        if unconverged.isEmpty():
            break
        hubs = _update_hubs(unconverged)

    town_window = Window.partitionBy(*TOWN_KEYS)
    final_hubs = reduce(DataFrame.unionByName, converged).select(
        *cell_centre_columns("town", TOWN_DEG, "town"),
        F.row_number().over(town_window.orderBy("hub")).alias("hub_no"),
        F.col("hub.lat").alias("hub_lat"),
        F.col("hub.lon").alias("hub_lon"),
        "dropoffs",
        F.sum("dropoffs").over(town_window).alias("town_dropoffs"),
    )
    return conform_to_schema(final_hubs, HUBS_SCHEMA)


def _planar_distance(start: Column, end: Column) -> Column:
    """Return the planar distance in degrees, scaling longitude for the town centre's latitude."""
    lon_scale = F.cos(F.radians(F.col("town_y") * TOWN_DEG))
    return F.hypot(end["lat"] - start["lat"], (end["lon"] - start["lon"]) * lon_scale)


def _centroid() -> Column:
    """Return the centroid of a group's drop-offs. Decimal sums make it independent of row order."""
    mean_exprs = (
        f"CAST(sum(CAST({axis} AS decimal(15,12)) * dropoffs) AS double) / sum(dropoffs) AS {axis}"
        for axis in ("lat", "lon")
    )
    return F.expr(f"struct({', '.join(mean_exprs)})")


def _initialize_hubs(dropoff_points: DataFrame, hubs_per_town: int) -> DataFrame:
    def seed_town_hubs(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["lat", "lon"])
        town = cells[TOWN_KEYS].iloc[0]
        lon_scale = np.cos(np.radians(town["town_y"] * TOWN_DEG))
        points = cells["lon"].to_numpy() * lon_scale + 1j * cells["lat"].to_numpy()
        hubs = weighted_k_means(points, cells["dropoffs"].to_numpy(), hubs_per_town)
        return pd.DataFrame({**town, "lat": hubs.imag, "lon": hubs.real / lon_scale})

    return (
        dropoff_points.groupBy(
            *TOWN_KEYS, *grid_cell_columns(size=SEED_GRID_DEG, name="patch")
        )
        .agg(_centroid().alias("mean"), F.sum("dropoffs").alias("dropoffs"))
        .select(*TOWN_KEYS, "mean.*", "dropoffs")
        .groupBy(*TOWN_KEYS)
        .applyInPandas(seed_town_hubs, "town_y int, town_x int, lat double, lon double")
        .select(*TOWN_KEYS, F.struct("lat", "lon").alias("hub"))
    )


def _assign_clusters(
    dropoff_points: DataFrame, hubs: DataFrame, hubs_per_town: int
) -> DataFrame:
    """Assign each point to its nearest hub and return statistics for the non-empty clusters."""
    point = F.struct("lat", "lon")

    def key_by_distance(hub: Column) -> Column:
        return F.struct(_planar_distance(point, hub).alias("away"), hub.alias("hub"))

    candidate_hubs = materialize(
        hubs.groupBy(*TOWN_KEYS).agg(F.collect_list("hub").alias("hubs"))
    )
    nearest = F.array_min(F.transform("hubs", key_by_distance))
    clusters = (
        join_lookup(dropoff_points, candidate_hubs, TOWN_KEYS)
        .withColumn("nearest", nearest)
        .groupBy(*TOWN_KEYS, F.col("nearest.hub").alias("hub"))
        .agg(
            F.count("*").alias("spots"),
            _centroid().alias("mean"),
            F.sum("dropoffs").alias("dropoffs"),
            F.max(F.struct("nearest.away", point.alias("spot"))).alias("farthest"),
        )
    )
    town_window = Window.partitionBy(*TOWN_KEYS)
    missing_hub_count = F.least(
        F.lit(hubs_per_town), F.sum("spots").over(town_window)
    ) - F.count("*").over(town_window)
    within_tolerance = (
        F.max(_planar_distance(F.col("hub"), F.col("mean"))).over(town_window)
        <= CONVERGENCE_TOLERANCE_DEG
    )
    return clusters.withColumns(
        {
            "lacking": missing_hub_count,
            "is_settled": (missing_hub_count == 0) & within_tolerance,
        }
    )


def _update_hubs(clusters: DataFrame) -> DataFrame:
    """Move hubs to their centroids or, if a town has too few, add hubs at its farthest points."""
    existing_hubs = clusters.select(
        *TOWN_KEYS, F.expr("if(lacking = 0, mean, hub) AS hub")
    )
    distance_rank = F.row_number().over(
        Window.partitionBy(*TOWN_KEYS).orderBy(F.desc("farthest"))
    )
    new_hubs = (
        clusters.where("spots > 1")
        .withColumn("place", distance_rank)
        .where("place <= lacking")
    )
    return existing_hubs.unionByName(
        new_hubs.select(*TOWN_KEYS, F.col("farthest.spot").alias("hub"))
    )


def weighted_k_means(points: np.ndarray, weights: np.ndarray, k: int) -> np.ndarray:
    """Return up to ``k`` centroids of complex-plane points from the best of several k-means++ runs."""
    rng = np.random.default_rng(0)

    def compute_distances(centroids: np.ndarray) -> np.ndarray:
        return np.abs(points[:, None] - centroids)

    def compute_costs(centroids: np.ndarray) -> np.ndarray:
        return weights * compute_distances(centroids).min(axis=1) ** 2

    def run_trial() -> np.ndarray:
        centroids = np.empty(0, complex)
        sampling_weights = weights
        while len(centroids) < k and sampling_weights.any():
            centroids = np.append(
                centroids,
                rng.choice(points, p=sampling_weights / sampling_weights.sum()),
            )
            sampling_weights = compute_costs(centroids)
        for _ in range(SEEDING_MAX_ITERATIONS):
            _, labels = np.unique(
                compute_distances(centroids).argmin(axis=1), return_inverse=True
            )
            x, y = (
                np.bincount(labels, weights * coords)
                for coords in (points.real, points.imag)
            )
            centroids, previous_centroids = (x + 1j * y) / np.bincount(
                labels, weights
            ), centroids
            if np.array_equal(centroids, previous_centroids):
                break
        return centroids

    return min(
        (run_trial() for _ in range(SEEDING_TRIALS)),
        key=lambda centroids: compute_costs(centroids).sum(),
    )
