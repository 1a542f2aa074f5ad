"""Spatial analytics: hotspot cells and zones, supply and demand, and topple clusters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.analytics.routes import trip_endpoints
from fleetspark.functions.geo import is_located
from fleetspark.functions.times import HOUR, bucket_start, utc_date
from fleetspark.operators.grid import (
    CELL,
    cell_from_id,
    grid_cell_columns,
    cell_centre_columns,
    label_connected_areas,
    join_neighbours,
)
from fleetspark.operators.joins import join_lookup
from fleetspark.operators.ordered import order_within_keys, row_number
from fleetspark.operators.ranking import top_per_key
from fleetspark.operators.summaries import ride_cells
from fleetspark.schemas import conform_to_schema
from fleetspark.session import materialize

DAY_CELL_KEYS = ["report_date", *CELL]

# Cells are adjacent if they share an edge or a corner, i.e. their squared grid distance is <= 2.
ADJACENCY_THRESHOLD = 2

# Topples are snapped to a roughly 10 m grid. A core cell has enough topples within a few cells.
SPOT_DEG = 0.0001
DBSCAN_NEIGHBOUR_THRESHOLD = 4
MIN_CORE_TOPPLES = 5

TOPPLE_SPOTS_SCHEMA = """
    spot_lat decimal(7,4), spot_lon decimal(7,4), topples bigint, is_core boolean,
    cluster_lat decimal(7,4), cluster_lon decimal(7,4)
"""


def daily_rides(telemetry: DataFrame) -> DataFrame:
    """Count distinct rides per day and cell as ``ride_count``."""
    by_day_cell = ride_cells(telemetry).groupBy(*DAY_CELL_KEYS)
    return by_day_cell.agg(F.count_distinct("trip_id").alias("ride_count"))


def top_hotspots_daily(telemetry: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's ``n`` busiest cells, with their ride count and rank on the previous day."""
    cells = materialize(daily_rides(telemetry))
    sort_keys = [-F.col("ride_count"), *CELL]
    ranked = (
        order_within_keys(cells, ["report_date"], sort_keys)
        .scan(place=row_number())
        .rows
    )
    previous_day = ranked.selectExpr(
        "report_date + 1 AS report_date", *CELL, "ride_count AS rides", "place"
    )
    top_cells = top_per_key(cells, ["report_date"], sort_keys, n, "cell_rank")
    return top_cells.join(previous_day, DAY_CELL_KEYS, "left").select(
        "report_date",
        "cell_rank",
        *cell_centre_columns(),
        "ride_count",
        F.zeroifnull("rides").alias("previous_ride_count"),
        F.col("place").cast("int").alias("previous_rank"),
    )


def cell_supply_demand(telemetry: DataFrame) -> DataFrame:
    """Count pick-ups, drop-offs and parked vehicles per cell and hour, with day-to-date net inflow."""
    cell_hour_keys = [
        *grid_cell_columns(),
        bucket_start("ts", HOUR).alias("hour_start"),
    ]
    endpoints = (
        trip_endpoints(telemetry)
        .selectExpr("stack(2, 'pickup', first, 'dropoff', last) AS (kind, reading)")
        .select("kind", "reading.*")
        .select(*cell_hour_keys, "kind")
    )
    parked = telemetry.filter(F.isnull("trip_id") & is_located()).select(
        *cell_hour_keys, "scooter_id"
    )
    hourly_counts = (
        endpoints.unionByName(parked.distinct(), allowMissingColumns=True)
        .groupBy(*CELL, "hour_start")
        .agg(
            F.expr("count_if(kind = 'pickup') AS pickups"),
            F.expr("count_if(kind = 'dropoff') AS dropoffs"),
            F.count("scooter_id").alias("parked_vehicles"),
        )
    )
    day_window = Window.partitionBy(*CELL, utc_date("hour_start")).orderBy("hour_start")
    net_inflow = (
        F.sum(F.expr("dropoffs - pickups")).over(day_window).alias("net_inflow")
    )
    count_columns = ("pickups", "dropoffs", "parked_vehicles")
    return hourly_counts.select(
        *cell_centre_columns(), "hour_start", *count_columns, net_inflow
    )


def hotspot_zones(telemetry: DataFrame) -> DataFrame:
    """Merge adjacent cells with at least the day's mean ride count into daily zones.

    A ride through several cells of a zone counts once in ``zone_rides``.
    """
    visits = materialize(
        ride_cells(telemetry).select(*DAY_CELL_KEYS, "trip_id").distinct()
    )
    cells = materialize(
        visits.groupBy(*DAY_CELL_KEYS).agg(F.count("*").alias("ride_count"))
    )
    daily_thresholds = cells.groupBy("report_date").agg(
        F.ceil(F.avg("ride_count")).alias("enough")
    )
    hotspots = (
        join_lookup(cells, daily_thresholds, ["report_date"])
        .filter("ride_count >= enough")
        .drop("enough")
    )
    zoned_cells = materialize(
        label_connected_areas(hotspots, ADJACENCY_THRESHOLD, ["report_date"])
    )

    zone_keys = ["report_date", "area"]
    zone_sizes = zoned_cells.groupBy(*zone_keys).agg(F.count("*").alias("zone_cells"))
    zone_rides = join_lookup(visits, zoned_cells, DAY_CELL_KEYS).groupBy(*zone_keys)
    zone_rides = zone_rides.agg(F.count_distinct("trip_id").alias("zone_rides"))
    return (
        join_lookup(
            zoned_cells, materialize(zone_sizes.join(zone_rides, zone_keys)), zone_keys
        )
        .select("*", *cell_from_id("area", "zone"))
        .select(
            "report_date",
            *cell_centre_columns(),
            "ride_count",
            *cell_centre_columns("zone", name="zone"),
            "zone_cells",
            "zone_rides",
        )
    )


def topple_clusters(
    telemetry: DataFrame,
    radius: int = DBSCAN_NEIGHBOUR_THRESHOLD,
    min_core_topples: int = MIN_CORE_TOPPLES,
) -> DataFrame:
    """Cluster the grid cells where vehicles toppled using DBSCAN.

    A cluster is labelled by its core cell with the lowest id. Non-core cells take the lowest label
    among their core neighbours, or remain unlabelled as noise if they have none.
    """
    topples = telemetry.filter((F.col("anomaly_type") == "topple") & is_located())
    cells = topples.groupBy(*grid_cell_columns(size=SPOT_DEG)).agg(
        F.count("*").alias("topples")
    )
    cells = materialize(
        join_neighbours(cells, cells, radius**2)
        .groupBy(*cells.columns)
        .agg((F.sum("near.topples") >= min_core_topples).alias("is_core"))
    )
    core_cells = label_connected_areas(cells.filter("is_core").select(*CELL), radius**2)
    core_neighbours = join_neighbours(cells, core_cells, radius**2)
    labels = core_neighbours.groupBy(*CELL).agg(F.min("near.area").alias("area"))
    labelled = cells.join(labels, list(CELL), "left").select(
        "*", *cell_from_id("area", "cluster")
    )
    centres = [
        *cell_centre_columns("cell", SPOT_DEG, "spot"),
        *cell_centre_columns("cluster", SPOT_DEG, "cluster"),
    ]
    return conform_to_schema(labelled.select("*", *centres), TOPPLE_SPOTS_SCHEMA)
