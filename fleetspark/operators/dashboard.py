"""Alert dashboard queries: timeline, anomaly types and map."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.basic import percentage
from fleetspark.functions.geo import is_located, map_tile
from fleetspark.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    timestamp_literal,
    micros_between,
)
from fleetspark.operators.filters import BoundingBox, filter_bbox, filter_recent
from fleetspark.operators.grid import CELL, grid_cell_columns, cell_centre_columns
from fleetspark.operators.ranking import top_per_key

# Supported timeline bucket widths in seconds, and the target maximum number of buckets.
INTERVALS = (1, 5, 10, 30, 60, 300, 600, 1800, 3600, 10800, 43200, 86400)
MAX_BUCKETS = 50

TOP_TYPES = 5
DEFAULT_ZOOM = 12
MAX_ZOOM = 24
MERCATOR_MAX_LAT = 85.05


def choose_bucket_interval(span: timedelta) -> int:
    """Return the smallest bucket width in seconds that covers ``span`` in ``MAX_BUCKETS`` buckets.

    Falls back to the largest supported width.
    """
    candidates = (
        width for width in INTERVALS if width * MAX_BUCKETS >= span.total_seconds()
    )
    return next(candidates, INTERVALS[-1])


def alert_histogram(alerts: DataFrame, interval_seconds: int = 30) -> DataFrame:
    """Count alerts per epoch-aligned time bucket, omitting empty buckets. Supports streaming."""
    return (
        alerts.groupBy(F.window("timestamp", f"{interval_seconds} seconds"))
        .agg(F.count("*").alias("alerts"))
        .selectExpr("window.start AS bucket_start", "alerts")
    )


def range_histograms(
    alerts: DataFrame, now: datetime, range_minutes: Sequence[int]
) -> DataFrame:
    """Build histograms for several trailing ranges in one scan, each with its own bucket width."""
    widths = {
        minutes: choose_bucket_interval(timedelta(minutes=minutes))
        for minutes in range_minutes
    }
    ranges = F.map_from_arrays(F.lit(list(widths)), F.lit(list(widths.values())))
    age_micros = micros_between("timestamp", timestamp_literal(now))
    return (
        filter_recent(alerts, now, timedelta(minutes=max(range_minutes)))
        .select(
            "timestamp", F.explode(ranges).alias("range_minutes", "interval_seconds")
        )
        .filter(
            age_micros
            <= F.col("range_minutes").cast("bigint") * MINUTE * MICROS_PER_SECOND
        )
        .withColumn(
            "bucket_start", bucket_start("timestamp", F.col("interval_seconds"))
        )
        .groupBy("range_minutes", "bucket_start", "interval_seconds")
        .agg(F.count("*").alias("alerts"))
    )


def rank_types(
    counts: DataFrame, by: Sequence[str] = (), n: int = TOP_TYPES
) -> DataFrame:
    """Return each group's top ``n`` types by ``alerts``, with their share of the top-n total."""
    top = top_per_key(counts, by, [F.desc("alerts"), "anomaly_type"], n, "type_rank")
    share = percentage("alerts", F.sum("alerts").over(Window.partitionBy(*by)))
    return top.select(
        *by, "type_rank", "anomaly_type", "alerts", share.alias("share_pct")
    )


def top_anomaly_types(
    alerts: DataFrame, by: Sequence[str] = (), n: int = TOP_TYPES
) -> DataFrame:
    """Return the ``n`` most frequent anomaly types, overall or per group, breaking ties by name."""
    typed = alerts.filter("anomaly_type IS NOT NULL")
    return rank_types(
        typed.groupBy(*by, "anomaly_type").agg(F.count("*").alias("alerts")), by, n
    )


def alert_map_points(
    alerts: DataFrame, viewport: BoundingBox, zoom: int = DEFAULT_ZOOM
) -> DataFrame:
    """Return the alerts inside the viewport with their map tiles. Requires no shuffle."""
    return filter_bbox(alerts, viewport, "location.lat", "location.lon").select(
        "event_id",
        "scooter_id",
        F.col("timestamp").alias("ts"),
        "anomaly_type",
        "location.*",
        *map_tile("location.lat", "location.lon", zoom),
    )


def tile_pyramid(alerts: DataFrame, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Return the alert count and most frequent anomaly type per tile at every zoom level.

    Alerts are counted at ``max_zoom`` only, then rolled up by right-shifting the tile coordinates,
    so every tile's count equals the sum of its four children.
    """
    mappable = alerts.filter(
        f"""location.lat BETWEEN -{MERCATOR_MAX_LAT}D AND {MERCATOR_MAX_LAT}D
            AND location.lon >= -180 AND location.lon < 180"""
    )
    by_tile = mappable.groupBy(
        *map_tile("location.lat", "location.lon", max_zoom), "anomaly_type"
    )
    axes = ("tile_x", "tile_y")
    coords_at_zoom = {
        axis: F.expr(f"shiftright({axis}, {max_zoom} - zoom)") for axis in axes
    }
    top_type_sql = (
        "min(struct(-alerts, anomaly_type)) FILTER (WHERE anomaly_type IS NOT NULL)"
    )
    return (
        by_tile.agg(F.count("*").alias("alerts"))
        .withColumn("zoom", F.expr(f"explode(sequence(0, {max_zoom}))"))
        .withColumns(coords_at_zoom)
        .groupBy("zoom", "tile_x", "tile_y", "anomaly_type")
        .agg(F.sum("alerts").alias("alerts"))
        .groupBy("zoom", "tile_x", "tile_y")
        .agg(
            F.sum("alerts").alias("alerts"),
            F.expr(top_type_sql)["anomaly_type"].alias("top_anomaly_type"),
        )
    )


def sample_map(alerts: DataFrame, per_cell: int = 10, seed: int = 0) -> DataFrame:
    """Sample each cell's distinct alerts uniformly, with weights that preserve exact cell totals.

    The ids with the smallest hashes are selected, so row order and duplicates have no effect.
    """
    candidates = (
        alerts.filter(
            F.isnotnull("event_id") & is_located("location.lat", "location.lon")
        )
        .select(*grid_cell_columns("location.lat", "location.lon"), "event_id")
        .distinct()
    )
    sample_hash = F.xxhash64(F.lit(seed), *CELL, "event_id")
    sampled = top_per_key(
        candidates, CELL, [sample_hash, "event_id"], per_cell, "draw_no"
    )
    counts = candidates.groupBy(*CELL).agg(F.count("*").alias("cell_alerts"))
    weight = F.expr(f"cell_alerts / least(cell_alerts, {per_cell}) AS sample_weight")
    return sampled.join(counts, list(CELL)).select(
        *cell_centre_columns(), "event_id", "cell_alerts", weight
    )
