"""Geospatial queries: routes, trip flows, hotspots, parking and incident locations."""

from pyspark.sql import DataFrame, SparkSession

from fleetspark.analytics import (
    flows,
    hubs,
    incidents,
    places,
    rebalancing,
    routes,
    sketches,
)
from fleetspark.plans import exports
from fleetspark.queries.common import create_empty_store, read
from fleetspark.sources.store import Extract


def fill_gps_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate vehicle positions where the GPS fix was lost during a trip."""
    return routes.fill_gps_gaps(read(spark, data_dir, "telemetry"))


def trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each trip's route, and compare its length with the odometer distance."""
    telemetry = read(spark, data_dir, "telemetry")
    return routes.route_lengths(
        exports.write_routes(telemetry, create_empty_store(spark)), telemetry
    )


def simplify_trip_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each route to the points needed to render it."""
    return routes.simplify_routes(
        routes.route_points(read(spark, data_dir, "telemetry"))
    )


def origin_destination_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trip count, median duration and reverse flow per origin-destination cell pair."""
    return flows.origin_destination_flows(read(spark, data_dir, "telemetry"))


def cell_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest travel time from the towns' busiest cells to every other cell."""
    return flows.cell_travel_times(read(spark, data_dir, "telemetry"))


def fleet_drift_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cells by PageRank over the observed trip flows to show where vehicles accumulate."""
    return flows.cell_pagerank(read(spark, data_dir, "telemetry"))


def top_hotspots_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten busiest cells per day, with their previous day's rank."""
    return places.top_hotspots_daily(read(spark, data_dir, "telemetry"))


def hotspot_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each day's adjacent busy cells into zones and count distinct rides per zone."""
    return places.hotspot_zones(read(spark, data_dir, "telemetry"))


def approx_hotspot_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches per cell, and estimate rides and vehicles for any period from them."""
    daily_sketches = exports.write_ride_sketches(
        read(spark, data_dir, "telemetry"), create_empty_store(spark)
    )
    return sketches.estimate_rides(daily_sketches)


def cell_supply_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pick-ups, drop-offs and parked vehicles per cell and hour."""
    return places.cell_supply_demand(read(spark, data_dir, "telemetry"))


def cell_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize alert counts by ride traffic to distinguish hazardous cells from busy ones."""
    extract = Extract(spark, data_dir)
    return incidents.cell_alert_rate(extract.read("alerts"), extract.read("telemetry"))


def topple_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the street segments where topple events cluster."""
    return places.topple_clusters(read(spark, data_dir, "telemetry"))


def parking_hubs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate up to eight parking hubs per town at the centroids of drop-off clusters."""
    return hubs.parking_hubs(read(spark, data_dir, "telemetry"))


def plan_rebalancing_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan how many parked vehicles to move between each town's cells to match supply to demand."""
    return rebalancing.plan_moves(
        rebalancing.cell_surpluses(read(spark, data_dir, "telemetry"))
    )
