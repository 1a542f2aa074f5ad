"""Per-vehicle state and history: utilization, parking, batteries and faults."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.aggregates import (
    READING_ORDER,
    count_anomalies,
    earliest,
    latest,
    latest_value,
    ridden_km,
)
from fleetspark.functions.geo import is_located
from fleetspark.functions.text import is_present
from fleetspark.functions.times import (
    DAY,
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    exact_seconds,
    micros_between,
    utc_date,
)
from fleetspark.operators.grid import CELL, grid_cell_columns, cell_centre_columns
from fleetspark.operators.ordered import (
    next_non_null,
    order_within_keys,
    previous_non_null,
    row_number,
    running_count,
)
from fleetspark.operators.runs import label_runs
from fleetspark.session import materialize

LOW_BATTERY_PCT = 20
# Minimum charge increase between two readings, in percentage points, that indicates a battery swap.
SWAP_RISE_PCT = 20
# Motor faults at most this far apart belong to one breakdown.
BREAKDOWN_GAP_SECONDS = 10 * MINUTE
# No vehicle can cross this many cells (about 10 km) within five minutes.
MIN_SEPARATION_CELLS = 20

VALID_BATTERY_FILTER = "battery_pct BETWEEN 0 AND 100"


def vehicle_state(telemetry: DataFrame) -> DataFrame:
    """Return each vehicle's latest trip state, charge, position and anomaly. Supports streaming."""
    return (
        telemetry.groupBy("scooter_id")
        .agg(
            F.count("*").alias("readings"),
            latest("trip_id").alias("last"),
            latest_value("battery_pct").alias("battery_pct"),
            latest("lat", "lon", where=is_located()).alias("fix"),
            latest("anomaly_type", where=is_present("anomaly_type")).alias("anomaly"),
        )
        .selectExpr(
            "scooter_id",
            "readings",
            "last.ts AS last_seen",
            "last.trip_id",
            "battery_pct",
            "fix.lat",
            "fix.lon",
            "fix.ts AS fix_ts",
            "anomaly.anomaly_type AS last_anomaly_type",
            "anomaly.ts AS last_anomaly_ts",
        )
    )


def parked_vehicles(telemetry: DataFrame) -> DataFrame:
    """Return the latest state of vehicles not on a trip, ignoring out-of-range battery values."""
    valid_battery_pct = F.expr(f"if({VALID_BATTERY_FILTER}, battery_pct, NULL)")
    return vehicle_state(telemetry.withColumn("battery_pct", valid_battery_pct)).filter(
        "trip_id IS NULL"
    )


def battery_collection_list(
    telemetry: DataFrame, threshold_pct: int = LOW_BATTERY_PCT
) -> DataFrame:
    """Rank parked vehicles with a low battery within each cell, lowest charge first."""
    low_battery = parked_vehicles(telemetry).filter(
        F.col("battery_pct") < threshold_pct
    )
    candidates = materialize(
        low_battery.select(
            "scooter_id", "battery_pct", "last_seen", *grid_cell_columns()
        )
    )
    ranked = order_within_keys(candidates, CELL, ["battery_pct", "scooter_id"]).scan(
        pickup_order=row_number()
    )
    return ranked.rows.select(
        "scooter_id",
        "battery_pct",
        "last_seen",
        *cell_centre_columns(),
        F.col("pickup_order").cast("int"),
    )


def shared_vehicle_ids(telemetry: DataFrame) -> DataFrame:
    """Detect ids shared by several vehicles, based on distant positions in one five-minute bucket.

    A cell needs at least two readings in the bucket, so a single GPS outlier is ignored.
    """
    cell_counts = (
        telemetry.filter(is_located())
        .groupBy(
            "scooter_id",
            bucket_start("ts", 5 * MINUTE).alias("at"),
            *grid_cell_columns(),
        )
        .count()
        .filter("count >= 2")
    )
    extent = F.greatest(*(F.max(axis) - F.min(axis) for axis in CELL))
    return (
        cell_counts.groupBy("scooter_id", "at")
        .agg(extent.alias("extent"))
        .filter(F.col("extent") > MIN_SEPARATION_CELLS)
        .groupBy("scooter_id")
        .agg(
            F.count("*").alias("conflicts"),
            F.min("at").alias("first_conflict"),
            F.max("at").alias("last_conflict"),
        )
    )


def daily_utilization(telemetry: DataFrame) -> DataFrame:
    """Aggregate readings, anomalies, trips, distance and ride time per vehicle and UTC day."""
    daily_trip_totals = telemetry.groupBy(
        "scooter_id", utc_date("ts").alias("event_date"), "trip_id"
    ).agg(
        F.count("*").alias("readings"),
        count_anomalies().alias("anomalies"),
        ridden_km().alias("km"),
        micros_between(F.min("ts"), F.max("ts")).alias("micros"),
    )
    km, micros = (
        F.expr(f"coalesce(sum({name}) FILTER (WHERE trip_id IS NOT NULL), 0)")
        for name in ("km", "micros")
    )
    return daily_trip_totals.groupBy("scooter_id", "event_date").agg(
        F.sum("readings").alias("readings"),
        F.sum("anomalies").alias("anomalies"),
        F.count("trip_id").alias("trips"),
        km.cast("decimal(20,3)").alias("km"),
        exact_seconds(micros).alias("ride_seconds"),
        (micros / (DAY * MICROS_PER_SECOND)).alias("utilization"),
    )


def downsample(telemetry: DataFrame, bucket_seconds: int = 5 * MINUTE) -> DataFrame:
    """Aggregate readings to one row per vehicle and non-empty time bucket."""
    last_fix = latest("lat", "lon", where=is_located())
    mean_speed = F.try_divide(F.sum("speed_kmh").cast("double"), F.count("speed_kmh"))
    return telemetry.groupBy(
        "scooter_id", bucket_start("ts", bucket_seconds).alias("bucket_start")
    ).agg(
        F.count("*").alias("readings"),
        F.count("trip_id").alias("riding_readings"),
        count_anomalies().alias("anomalies"),
        mean_speed.alias("mean_speed_kmh"),
        F.max("speed_kmh").alias("max_speed_kmh"),
        latest_value("battery_pct").alias("last_battery_pct"),
        latest_value("odometer_km").alias("last_odometer_km"),
        last_fix["lat"].alias("last_lat"),
        last_fix["lon"].alias("last_lon"),
    )


def parking_sessions(telemetry: DataFrame) -> DataFrame:
    """Sessionize each vehicle's consecutive readings without a trip and compute battery drain."""
    is_parked = F.isnull("trip_id").alias("parked")
    readings = telemetry.select("scooter_id", *READING_ORDER, "battery_pct", is_parked)
    numbered = (
        order_within_keys(readings, ["scooter_id"], READING_ORDER)
        .shuffled_once()
        .scan(was_parked=previous_non_null("parked"), next_ts=next_non_null("ts"))
        .scan(spell_no=running_count(F.expr("parked AND was_parked IS NOT TRUE")))
    )
    parked_from = F.min("ts")
    parked_until = latest("next_ts")["next_ts"]
    first_battery_pct = earliest("battery_pct", where=F.isnotnull("battery_pct"))[
        "battery_pct"
    ]
    return (
        numbered.rows.filter("parked")
        .groupBy("scooter_id", "spell_no")
        .agg(
            F.count("*").alias("readings"),
            parked_from.alias("parked_from"),
            parked_until.alias("parked_until"),
            exact_seconds(micros_between(parked_from, parked_until)).alias(
                "parked_seconds"
            ),
            (first_battery_pct - latest_value("battery_pct")).alias("battery_lost_pct"),
        )
    )


def battery_cycles(telemetry: DataFrame) -> DataFrame:
    """Split each vehicle's history at battery swaps and compute the distance ridden per cycle.

    The reported charge drops temporarily during a critical-battery event. Those readings are
    excluded, since the recovery would look like a swap.
    """
    valid_readings = telemetry.filter(
        f"{VALID_BATTERY_FILTER} AND NOT anomaly_type <=> 'critical_battery'"
    )
    valid_readings = valid_readings.select(
        "scooter_id", *READING_ORDER, "battery_pct", "odometer_km", "trip_id"
    )
    is_cycle_start = F.expr(
        f"last_pct IS NULL OR battery_pct - last_pct >= {SWAP_RISE_PCT}"
    )
    numbered = (
        order_within_keys(valid_readings, ["scooter_id"], READING_ORDER)
        .shuffled_once()
        .scan(last_pct=previous_non_null("battery_pct"))
        .scan(cycle_no=running_count(is_cycle_start))
    )
    km_per_pct = (
        "if(start_pct > end_pct, CAST(km AS double) / (start_pct - end_pct), NULL)"
    )
    return (
        numbered.rows.groupBy("scooter_id", "cycle_no")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            earliest("battery_pct")["battery_pct"].alias("start_pct"),
            latest("battery_pct")["battery_pct"].alias("end_pct"),
            F.count_distinct("trip_id").alias("trips"),
            ridden_km().alias("km"),
        )
        .withColumn("km_per_pct", F.expr(km_per_pct))
    )


def _breakdown_stats(faults: DataFrame) -> DataFrame:
    """Return each vehicle's breakdown count and the median hours between breakdown starts.

    Breakdowns are more than ``BREAKDOWN_GAP_SECONDS`` apart, so the time range of the data bounds
    the number per vehicle.
    """
    spans = faults.groupBy("scooter_id", bucket_start("ts", BREAKDOWN_GAP_SECONDS)).agg(
        F.min("ts").alias("first_at"), F.max("ts").alias("last_at")
    )
    starts = label_runs(spans, ["scooter_id"], BREAKDOWN_GAP_SECONDS).filter(
        "first_at = run_start"
    )
    prev_start = F.expr(
        "lag(first_at) OVER (PARTITION BY scooter_id ORDER BY first_at)"
    )
    hours = micros_between(prev_start, "first_at") / (HOUR * MICROS_PER_SECOND)
    return (
        starts.withColumn("hours", hours)
        .groupBy("scooter_id")
        .agg(
            F.count("*").alias("breakdowns"),
            F.median("hours").alias("median_hours_between"),
        )
    )


def reliability(telemetry: DataFrame) -> DataFrame:
    """Return each vehicle's distance and time between breakdowns and most frequent fault code."""
    distances = (
        telemetry.groupBy("scooter_id", "trip_id")
        .agg(ridden_km().alias("km"))
        .groupBy("scooter_id")
        .agg(F.expr("coalesce(sum(km) FILTER (WHERE trip_id IS NOT NULL), 0) AS km"))
    )
    faults = telemetry.filter("anomaly_type = 'motor_fault'")
    fault_stats = (
        faults.groupBy("scooter_id", "fault_code")
        .count()
        .groupBy("scooter_id")
        .agg(
            F.sum("count").alias("motor_faults"),
            F.expr(
                "min(struct(-count, fault_code)) FILTER (WHERE fault_code IS NOT NULL) AS top"
            ),
        )
    )
    return (
        distances.join(fault_stats, "scooter_id", "left")
        .join(_breakdown_stats(faults), "scooter_id", "left")
        .selectExpr(
            "scooter_id",
            "CAST(km AS decimal(20,3)) AS ridden_km",
            "coalesce(motor_faults, 0) AS motor_faults",
            "coalesce(breakdowns, 0) AS breakdowns",
            "CAST(km AS double) / breakdowns AS km_per_breakdown",
            "median_hours_between",
            "top.fault_code AS top_fault_code",
        )
    )
