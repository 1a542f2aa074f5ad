"""Jobs that publish the dashboard panels and the data quality report."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.times import as_utc, format_utc
from fleetspark.operators import dashboard, quality, search
from fleetspark.operators.filters import BoundingBox, filter_recent
from fleetspark.session import materialize, run_concurrently
from fleetspark.sources.store import Source, Store
from fleetspark.sources.tables import TableSpec

# Default dashboard view: the last 15 minutes, around the main town.
DEFAULT_RANGE = timedelta(minutes=15)
DEFAULT_VIEWPORT = BoundingBox(
    min_lat=40.9799, min_lon=28.82813, max_lat=41.11247, max_lon=29.0918
)

TIMELINE_PANEL = TableSpec("panel_timeline", "bucket_start timestamp, alerts bigint")
TYPES_PANEL = TableSpec(
    "panel_types",
    "type_rank int, anomaly_type string, alerts bigint, share_pct decimal(5,2)",
)
MAP_PANEL = TableSpec("panel_map", "zoom int, tile_x int, tile_y int, alerts bigint")
MAP_POINTS = TableSpec(
    "panel_map_points",
    """event_id string, scooter_id string, ts timestamp, anomaly_type string,
       lat double, lon double, zoom int, tile_x int, tile_y int""",
)
QUALITY_REPORT = TableSpec(
    "quality_report", "metric string, value double, passed boolean"
)


def refresh_dashboard(
    store: Store,
    now: datetime,
    lookback: timedelta = DEFAULT_RANGE,
    viewport: BoundingBox = DEFAULT_VIEWPORT,
    zoom: int = dashboard.DEFAULT_ZOOM,
    source: Source | None = None,
) -> None:
    """Overwrite every panel from a single snapshot of the alerts in the ``lookback`` window."""
    start_date = as_utc(now - lookback).date()
    end_date = as_utc(now).date()
    days = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    alerts = materialize(
        filter_recent((source or store).read("alerts", days), now, lookback)
    )
    points = dashboard.alert_map_points(alerts, viewport, zoom).withColumn(
        "zoom", F.lit(zoom)
    )
    panels = {
        TIMELINE_PANEL: dashboard.alert_histogram(
            alerts, dashboard.choose_bucket_interval(lookback)
        ),
        TYPES_PANEL: dashboard.top_anomaly_types(alerts),
        MAP_PANEL: points.groupBy("zoom", "tile_x", "tile_y").agg(
            F.count("*").alias("alerts")
        ),
        MAP_POINTS: points,
    }
    writes = (partial(store.table(spec).replace, df) for spec, df in panels.items())
    run_concurrently(store.spark, *writes)


def dashboard_overview(store: Store) -> DataFrame:
    """Union the timeline, types and map panels into one DataFrame of labelled counts."""
    panels = {
        "timeline": (TIMELINE_PANEL, format_utc("bucket_start")),
        "types": (TYPES_PANEL, F.col("anomaly_type")),
        "map": (MAP_PANEL, F.concat_ws("/", "zoom", "tile_x", "tile_y")),
    }
    timeline, types, tiles = (
        store.table(spec).read().withColumns({"panel": F.lit(panel), "label": label})
        for panel, (spec, label) in panels.items()
    )
    return (
        timeline.unionByName(types, allowMissingColumns=True)
        .unionByName(tiles, allowMissingColumns=True)
        .select("panel", "label", "alerts", "share_pct")
    )


def write_quality_report(store: Store, source: Source | None = None) -> DataFrame:
    """Run all data quality checks, then write and return the report even if some fail."""
    source = source or store
    table = store.table(QUALITY_REPORT)
    table.replace(
        quality.quality_report(source.read("telemetry"), source.read("alerts"))
    )
    return table.read()


def look_up_history(source: Source, field: str, value: str) -> DataFrame:
    """Return all readings for a vehicle (``scooter_id``) or trip (``trip_id``), newest first."""
    return search.reading_history(source.read("telemetry"), field, value)
