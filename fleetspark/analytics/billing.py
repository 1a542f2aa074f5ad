"""Billing reconciliation, refunds, demand pricing and trip concurrency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.aggregates import READING_ORDER, earliest, ridden_km
from fleetspark.functions.billing import fare, odometer_distance
from fleetspark.functions.geo import is_located, max_travel_metres, snap_to_grid
from fleetspark.functions.times import (
    HOUR,
    bucket_start,
    exact_seconds,
    micros_between,
    utc_date,
)
from fleetspark.operators.filters import filter_on_trip
from fleetspark.operators.ordered import (
    order_within_keys,
    previous_non_null,
    running_count,
    running_sum,
)
from fleetspark.operators.ranking import join_as_of
from fleetspark.operators.summaries import TRIP_KEY, trip_summaries
from fleetspark.session import materialize

# Pricing curve parameters: the maximum surcharge, and the daily ride count that yields half of it.
MAX_SURCHARGE_PCT = 50
HALF_SURCHARGE_RIDE_COUNT = 40


def recalculate_trip_fares(telemetry: DataFrame, trips: DataFrame) -> DataFrame:
    """Recalculate each trip's fare from all its readings and compare it with the stored fare."""
    billed = trips.select(*TRIP_KEY, F.col("revenue_tl").alias("billed_tl"))
    adjustment = F.expr("CAST(revenue_tl - coalesce(billed_tl, 0) AS decimal(12,2))")
    recalculated = trip_summaries(telemetry, whole_trips=True)
    return recalculated.join(billed, list(TRIP_KEY), "left").withColumn(
        "adjustment_tl", adjustment
    )


def cross_midnight_revenue_leakage(telemetry: DataFrame) -> DataFrame:
    """Compute the revenue per start date that daily totals miss by booking only a trip's first day."""
    daily_segments = (
        filter_on_trip(telemetry)
        .groupBy(*TRIP_KEY, utc_date("ts").alias("day"))
        .agg(F.min("odometer_km").alias("low"), F.max("odometer_km").alias("high"))
    )
    cross_midnight_trips = (
        daily_segments.groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("days"),
            F.min("day").alias("start_date"),
            F.zeroifnull(F.min_by(odometer_distance("low", "high"), "day")).alias(
                "booked"
            ),
            F.zeroifnull(odometer_distance(F.min("low"), F.max("high"))).alias("whole"),
        )
        .filter("days > 1")
    )
    return (
        cross_midnight_trips.groupBy("start_date")
        .agg(
            F.count("*").alias("crossing_trips"),
            F.sum("booked").cast("decimal(20,3)").alias("booked_km"),
            F.sum("whole").cast("decimal(20,3)").alias("whole_km"),
            F.sum(fare("booked")).cast("decimal(20,2)").alias("booked_tl"),
            F.sum(fare("whole")).cast("decimal(20,2)").alias("whole_tl"),
        )
        .withColumn("lost_tl", F.expr("CAST(whole_tl - booked_tl AS decimal(20,2))"))
    )


def odometer_anomaly_refunds(telemetry: DataFrame) -> DataFrame:
    """Compute refunds for trips whose odometer decreased or jumped implausibly.

    Fares are based on the maximum minus the minimum odometer value, so one mid-trip reset bills
    thousands of kilometres. The corrected distance sums only the physically plausible deltas.
    """
    odometer_readings = filter_on_trip(telemetry).filter("odometer_km IS NOT NULL")
    lagged = order_within_keys(odometer_readings, TRIP_KEY, READING_ORDER).scan(
        last_ts=previous_non_null("ts"), last_km=previous_non_null("odometer_km")
    )
    delta_km = F.col("odometer_km") - F.col("last_km")
    max_metres = max_travel_metres(exact_seconds(micros_between("last_ts", "ts")))
    is_plausible = (delta_km * 1000).between(0, max_metres)
    corrected_km = F.least(
        F.zeroifnull(F.sum(F.when(is_plausible, delta_km))), ridden_km()
    )
    return (
        lagged.rows.groupBy(*TRIP_KEY)
        .agg(
            F.count_if(~is_plausible).alias("glitches"),
            ridden_km().alias("billed_km"),
            corrected_km.cast("decimal(12,3)").alias("fair_km"),
        )
        .filter("glitches > 0")
        .withColumn(
            "refund_tl", (fare("billed_km") - fare("fair_km")).cast("decimal(12,2)")
        )
    )


def demand_multiplier(demand: Column) -> Column:
    """Return the price multiplier: 1 with no demand, otherwise above 1 and saturating at the cap."""
    ride_count = F.greatest(demand, F.lit(0)).cast("bigint")
    surcharge_pct = F.ceil(
        MAX_SURCHARGE_PCT * ride_count / (ride_count + HALF_SURCHARGE_RIDE_COUNT)
    )
    return ((100 + surcharge_pct) / 100).cast("decimal(4,2)")


def demand_priced_fares(telemetry: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Apply a surcharge to each fare, based on the start cell's latest report as of trip start."""
    cell_keys = ["grid_lat", "grid_lon"]
    start = earliest("lat", "lon", where=is_located())
    trips = (
        filter_on_trip(telemetry)
        .groupBy(*TRIP_KEY)
        .agg(fare(ridden_km()).alias("base_fare_tl"), start.alias("start"))
        .select(
            *TRIP_KEY,
            "base_fare_tl",
            snap_to_grid("start.lat").alias("grid_lat"),
            snap_to_grid("start.lon").alias("grid_lon"),
            F.col("start.ts").alias("at"),
        )
    )
    # A report takes effect at midnight at the end of its day. The struct stops the as-of join from
    # skipping a report with a null count in favour of an older one.
    reports = hotspots.selectExpr(
        *cell_keys,
        "timestamp_seconds((unix_date(report_date) + 1L) * 86400) AS at",
        "struct(ride_count) AS report",
    )
    return (
        join_as_of(materialize(trips), reports, cell_keys, "at", "report")
        .select(
            *TRIP_KEY, "base_fare_tl", F.zeroifnull("report.ride_count").alias("demand")
        )
        .withColumn("multiplier", demand_multiplier(F.col("demand")))
        .withColumn(
            "priced_fare_tl", F.expr("CAST(base_fare_tl * multiplier AS decimal(14,2))")
        )
    )


def _trip_boundary_events(trips: DataFrame) -> DataFrame:
    """Unpivot each trip with a positive duration into start and end events, timestamped ``at``."""
    unpivot_expr = "stack(2, started_at, true, ended_at, false) AS (at, is_start)"
    return trips.filter("ended_at > started_at").selectExpr("*", unpivot_expr)


def overlapping_trips(trips: DataFrame) -> DataFrame:
    """Return trips that overlap others on the same vehicle, with their overlap counts.

    A sweep line avoids a self-join. A trip overlaps every trip that starts before it ends, except
    itself and those that have ended by its start. One pass over a vehicle's events counts both.
    """
    running_counts = order_within_keys(
        _trip_boundary_events(trips), ["scooter_id"], ["at", "is_start", "trip_id"]
    ).scan(
        started=running_count(F.col("is_start")),
        ended=running_count(~F.col("is_start")),
    )
    return (
        running_counts.rows.groupBy(*TRIP_KEY, "started_at", "ended_at", "revenue_tl")
        .agg(F.expr("sum(if(is_start, -ended, started)) - 1 AS overlap_count"))
        .filter("overlap_count > 0")
    )


def peak_concurrent_trips(trips: DataFrame) -> DataFrame:
    """Return the number of trips started per hour and the peak concurrency at those start times."""
    deltas = (
        _trip_boundary_events(trips)
        .groupBy("at")
        .agg(
            F.count_if("is_start").alias("starts"),
            F.expr("sum(if(is_start, 1, -1)) AS change"),
        )
    )
    concurrency = order_within_keys(materialize(deltas), [], ["at"]).scan(
        under_way=running_sum("change")
    )
    return (
        concurrency.rows.filter("starts > 0")
        .groupBy(bucket_start("at", HOUR).alias("hour_start"))
        .agg(
            F.sum("starts").alias("trips_started"),
            F.max("under_way").alias("peak_trips"),
            F.expr("min_by(at, struct(-under_way, at)) AS peak_at"),
        )
    )
