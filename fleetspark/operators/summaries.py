"""Daily aggregations: trips and fares, rides per grid cell, and revenue."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark import schemas
from fleetspark.functions.aggregates import ridden_km
from fleetspark.functions.basic import rounded_ratio
from fleetspark.functions.billing import (
    BASE_FARE_TL,
    PER_KM_TL,
    duration_minutes,
    fare,
    speed_to_km,
)
from fleetspark.functions.geo import CELL_DEG
from fleetspark.functions.times import nightly_run_time, utc_date
from fleetspark.operators.filters import filter_day, filter_on_trip
from fleetspark.operators.grid import CELL, grid_cell_columns, cell_centre_columns
from fleetspark.operators.merge import first_per_key

# Trip ids are device-generated, so the same id on two vehicles identifies two different trips.
TRIP_KEY = ("trip_id", "scooter_id")

TRIP_MEASURES = ("distance_km", "duration_min", "revenue_tl")


def trip_summaries(
    telemetry: DataFrame,
    day: date | None = None,
    base_fare: float = BASE_FARE_TL,
    rate_per_km: float = PER_KM_TL,
    whole_trips: bool = False,
) -> DataFrame:
    """Compute each trip's start, end, distance, duration and fare, for one UTC day or all days.

    Billing runs daily, so a trip that crosses midnight yields one fragment per ``report_date``.
    With ``whole_trips`` it yields a single row, and ``day`` filters on the start date.
    """
    trip_readings = filter_on_trip(
        telemetry if whole_trips else filter_day(telemetry, day)
    )
    date_keys = [] if whole_trips else [utc_date("ts").alias("report_date")]
    trips = trip_readings.groupBy(*date_keys, *TRIP_KEY).agg(
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        ridden_km().alias("distance_km"),
    )
    return (filter_day(trips, day, "started_at") if whole_trips else trips).withColumns(
        {
            "duration_min": duration_minutes("started_at", "ended_at"),
            "revenue_tl": fare("distance_km", base_fare, rate_per_km),
        }
    )


def validate_fragments(fragments: DataFrame) -> DataFrame:
    """Return one row per day and trip id, validated against the trips table's constraints.

    ``skip_reason`` is set if vehicles share the trip id or a measure overflows its column type.
    """
    column_types = schemas.column_types(schemas.TRIPS)
    overflow_sql = " OR ".join(
        f"try_cast({name} AS {column_types[name]}) IS DISTINCT FROM {name}"
        for name in TRIP_MEASURES
    )
    fragment = F.struct("scooter_id", "started_at", "ended_at", *TRIP_MEASURES)
    reason = F.when(F.col("vehicles") > 1, "several_vehicles").when(
        F.expr(overflow_sql), "too_large"
    )
    return (
        fragments.groupBy("report_date", "trip_id")
        .agg(F.count("*").alias("vehicles"), F.min(fragment).alias("fragment"))
        .select("report_date", "trip_id", "vehicles", "fragment.*")
        .withColumn("skip_reason", reason)
    )


def filter_billable(validated: DataFrame) -> DataFrame:
    """Keep the validated fragments that have no ``skip_reason``."""
    return validated.filter("skip_reason IS NULL")


def replay_nightly_trips(validated: DataFrame) -> DataFrame:
    """Rebuild the trips table as if the nightly job had run in date order.

    The first fragment inserts the trip, and each later one overwrites its end time and measures.
    """
    return (
        filter_billable(validated)
        .groupBy("trip_id")
        .agg(
            F.min(F.struct("report_date", "scooter_id", "started_at")).alias("first"),
            F.max_by(F.struct("ended_at", *TRIP_MEASURES), "report_date").alias("last"),
        )
        .select(
            "trip_id",
            "first.scooter_id",
            "first.started_at",
            "last.*",
            nightly_run_time("first.report_date").alias("created_at"),
        )
    )


def replay_nightly_revenue(validated: DataFrame) -> DataFrame:
    """Compute daily revenue from each trip's first fragment, as nightly runs in date order do."""
    return daily_revenue(
        first_per_key(filter_billable(validated), ["trip_id"], ["report_date"])
    )


def ride_cells(telemetry: DataFrame, cell_deg: float = CELL_DEG) -> DataFrame:
    """Return on-trip readings that have coordinates, with their ``report_date`` and grid cell."""
    gps_readings = filter_on_trip(telemetry, located=True)
    return gps_readings.select(
        "*", utc_date("ts").alias("report_date"), *grid_cell_columns(size=cell_deg)
    )


def daily_hotspots(
    telemetry: DataFrame,
    day: date | None = None,
    cell_deg: float = CELL_DEG,
    sample_seconds: float = 1,
) -> DataFrame:
    """Aggregate distinct rides and kilometres per day and cell.

    Each reading represents ``sample_seconds`` of riding. The exact distinct count first groups by
    cell and trip, which also mitigates skew from hot cells.
    """
    return (
        ride_cells(filter_day(telemetry, day), cell_deg)
        .groupBy("report_date", *CELL)
        .agg(
            F.count_distinct("trip_id").alias("ride_count"),
            speed_to_km(F.sum("speed_kmh"), sample_seconds).alias("total_km"),
        )
        .select(
            "report_date", *cell_centre_columns(size=cell_deg), "ride_count", "total_km"
        )
    )


def mean_trip_km(total_km: Column, trip_count: Column) -> Column:
    """Compute the exact mean over trips with a non-null distance, rounding only once."""
    return rounded_ratio(total_km, trip_count, 3).cast("decimal(12,3)")


def daily_revenue(trips: DataFrame, day: date | None = None) -> DataFrame:
    """Aggregate trip count, distance, revenue and mean distance by start date.

    Days without trips are omitted.
    """
    return (
        filter_day(trips.filter("started_at IS NOT NULL"), day, "started_at")
        .groupBy(utc_date("started_at").alias("report_date"))
        .agg(
            F.count("*").alias("total_trips"),
            F.sum("distance_km").cast("decimal(20,3)").alias("total_km"),
            F.sum("revenue_tl").cast("decimal(20,2)").alias("total_revenue_tl"),
            mean_trip_km(F.sum("distance_km"), F.count("distance_km")).alias(
                "avg_trip_km"
            ),
        )
    )
