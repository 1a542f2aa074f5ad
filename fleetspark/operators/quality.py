"""Data quality checks: volume, anomaly share, completeness, consistency and late-arriving data."""

from collections.abc import Mapping
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.aggregates import READING_ORDER, count_anomalies
from fleetspark.functions.basic import percentage
from fleetspark.functions.geo import great_circle_km, is_located, max_travel_metres
from fleetspark.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    bucket_start,
    micros_between,
    nightly_run_time,
    utc_date,
)
from fleetspark.operators.filters import filter_on_trip
from fleetspark.operators.ordered import order_within_keys, previous_non_null
from fleetspark.operators.routing import route_by_rules
from fleetspark.operators.summaries import TRIP_KEY

TARGET_ANOMALY_PCT = Decimal("4.00")
MANDATORY_COLUMNS = ("event_id", "scooter_id", "ts", "speed_kmh", "battery_pct")
CHECKS = ("routing_gap", "incomplete", "fault_mismatches", "geo_violations")
MAX_SPEED_KMH = 25


def is_late() -> Column:
    """Return whether a reading was ingested at or after the nightly run for its day."""
    return F.col("ingested_at") >= nightly_run_time(utc_date("ts"))


def _per_minute(records: Column, first_at: Column, last_at: Column) -> Column:
    return F.try_divide(
        records, micros_between(first_at, last_at) / (MINUTE * MICROS_PER_SECOND)
    )


def _fault_mismatch() -> Column:
    return F.isnull("anomaly_type") != F.isnull("fault_code")


def _with_geo_state(telemetry: DataFrame) -> DataFrame:
    position_state = (
        F.when(F.expr("lat IS NULL AND lon IS NULL"), "none")
        .when(F.expr("lat IS NULL OR lon IS NULL"), "half")
        .when(is_located(), "valid")
        .otherwise("out_of_range")
    )
    state_cols = {
        "gps_loss": F.expr("anomaly_type <=> 'gps_loss'"),
        "flag": F.expr("coalesce(CAST(gps_valid AS string), 'null')"),
        "position_state": position_state,
    }
    is_valid_loss = F.expr("gps_loss AND flag = 'false' AND position_state = 'none'")
    is_valid_fix = F.expr("NOT gps_loss AND flag = 'true' AND position_state = 'valid'")
    return telemetry.withColumns(state_cols).withColumn(
        "consistent", is_valid_loss | is_valid_fix
    )


def ingest_volume(telemetry: DataFrame) -> DataFrame:
    """Count rows and vehicles per UTC ingest day, with the mean and peak rates per minute."""
    readings = telemetry.withColumn("ingest_date", utc_date("ingested_at"))
    minute_counts = readings.groupBy(
        "ingest_date", bucket_start("ingested_at", MINUTE)
    ).agg(
        F.count("*").alias("records"),
        F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"),
    )
    vehicles = readings.select("ingest_date", "scooter_id").distinct()
    records = F.sum("records")
    first_at = F.min("first_at")
    last_at = F.max("last_at")
    return (
        minute_counts.unionByName(vehicles, allowMissingColumns=True)
        .groupBy("ingest_date")
        .agg(
            records.alias("records"),
            F.count("scooter_id").alias("vehicles"),
            first_at.alias("first_at"),
            last_at.alias("last_at"),
            _per_minute(records, first_at, last_at).alias("records_per_minute"),
            F.expr(
                "max(records) FILTER (WHERE first_at IS NOT NULL) AS peak_minute_records"
            ),
        )
    )


def anomaly_share(
    telemetry: DataFrame, target_pct: Decimal = TARGET_ANOMALY_PCT
) -> DataFrame:
    """Compute the daily anomaly share, its deviation from the target and the cumulative share."""
    daily = telemetry.groupBy(utc_date("ts").alias("event_date")).agg(
        F.count("*").alias("readings"), count_anomalies().alias("anomalies")
    )
    # An unpartitioned window is safe here: there is only one row per calendar day.
    window = Window.orderBy("event_date")
    share = percentage("anomalies", "readings")
    running = percentage(
        F.sum("anomalies").over(window), F.sum("readings").over(window)
    )
    gap = (share - F.lit(target_pct)).cast("decimal(5,2)")
    return daily.withColumns(
        {"share_pct": share, "gap_pct": gap, "running_share_pct": running}
    )


def check_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the nulls in each mandatory column of each named table of readings."""

    def count_nulls(name: str, readings: DataFrame) -> DataFrame:
        null_counts = (
            F.count_if(F.isnull(column)).alias(column) for column in MANDATORY_COLUMNS
        )
        readings = readings.withColumnRenamed("timestamp", "ts")
        total_rows = F.count("*").alias("total_rows")
        return readings.agg(F.lit(name).alias("table_name"), total_rows, *null_counts)

    counts = reduce(
        DataFrame.unionByName, (count_nulls(name, df) for name, df in tables.items())
    )
    by_column = counts.unpivot(
        ["table_name", "total_rows"], None, "column_name", "null_rows"
    )
    return by_column.selectExpr(
        "table_name",
        "column_name",
        "total_rows",
        "null_rows",
        "null_rows = 0 AS passed",
    )


def check_fault_consistency(telemetry: DataFrame) -> DataFrame:
    """Count, per anomaly type, the readings with an anomaly type or a fault code but not both."""
    mismatch = _fault_mismatch()
    return telemetry.groupBy("anomaly_type").agg(
        F.count("*").alias("readings"),
        F.count_if(mismatch).alias("violations"),
        F.count_distinct(F.when(mismatch, F.col("scooter_id"))).alias(
            "violating_vehicles"
        ),
        F.min(F.when(mismatch, F.col("event_id"))).alias("example_event_id"),
    )


def check_geo_validity(telemetry: DataFrame) -> DataFrame:
    """Count readings by GPS loss, validity flag and position state, and flag consistent groups."""
    state_cols = ("gps_loss", "flag", "position_state")
    return (
        _with_geo_state(telemetry)
        .groupBy(*state_cols, "consistent")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("scooter_id").alias("vehicles"),
        )
        .select(*state_cols, "readings", "vehicles", "consistent")
    )


def quality_report(telemetry: DataFrame, alerts: DataFrame) -> DataFrame:
    """Compute five metrics and four checks in one scan. A check passes if its value is 0."""
    totals = _with_geo_state(telemetry).agg(
        F.count("*").alias("records"),
        _per_minute(F.count("*"), F.min("ingested_at"), F.max("ingested_at")).alias(
            "records_per_minute"
        ),
        count_anomalies().alias("anomalies"),
        F.expr(f"count(*) - count({', '.join(MANDATORY_COLUMNS)}) AS incomplete"),
        F.count_if(_fault_mismatch()).alias("fault_mismatches"),
        F.count_if(~F.col("consistent")).alias("geo_violations"),
    )
    metrics = (
        totals.withColumn("alert_documents", alerts.agg(F.count("*")).scalar())
        .withColumn("anomaly_share", F.try_divide("anomalies", "records"))
        .withColumn("routing_gap", F.expr("alert_documents - anomalies"))
        .unpivot([], None, "metric", "value")
    )
    is_check = F.col("metric").isin(*CHECKS)
    return metrics.withColumn("passed", F.when(is_check, F.col("value") == 0))


def late_reading_report(telemetry: DataFrame) -> DataFrame:
    """Report the days with readings that missed the nightly run, and whether trips are affected."""
    delay = F.when(is_late(), micros_between("ts", "ingested_at"))
    trip_stats = (
        telemetry.select(
            utc_date("ts").alias("report_date"), "trip_id", delay.alias("delay")
        )
        .groupBy("report_date", "trip_id")
        .agg(
            F.count("*").alias("seen"),
            F.count("delay").alias("late"),
            F.max("delay").alias("delay"),
        )
    )
    return (
        trip_stats.groupBy("report_date")
        .agg(
            F.sum("seen").alias("readings"),
            F.sum("late").alias("late_readings"),
            F.expr("count(trip_id) FILTER (WHERE late > 0) AS late_trips"),
            F.expr("count(trip_id) FILTER (WHERE late = seen) AS unseen_trips"),
            F.expr(f"max(delay) div {MICROS_PER_SECOND} AS max_delay_seconds"),
        )
        .filter("late_readings > 0")
        .withColumn("needs_rerun", F.col("late_trips") > 0)
    )


def sensor_plausibility(telemetry: DataFrame) -> DataFrame:
    """Find schema-valid but implausible values, returning one row per reading and failed check."""

    def find_violations(readings: DataFrame, **checks: Column) -> DataFrame:
        violations = route_by_rules(readings, checks)
        return violations.selectExpr(
            "event_id", "route AS check_name", "scooter_id", "ts"
        )

    out_of_range = find_violations(
        telemetry,
        speed_range=~F.col("speed_kmh").between(0, MAX_SPEED_KMH),
        battery_range=~F.col("battery_pct").between(0, 100),
    )

    by_timestamp = order_within_keys(telemetry, ["scooter_id", "ts"], ["event_id"])
    with_previous_id = by_timestamp.scan(twin=previous_non_null("event_id")).rows
    duplicate_timestamps = find_violations(
        with_previous_id, same_instant=F.isnotnull("twin")
    )

    gps_fix = F.when(is_located(), F.struct("ts", "lat", "lon"))
    by_trip = order_within_keys(
        filter_on_trip(telemetry).withColumn("fix", gps_fix), TRIP_KEY, READING_ORDER
    )
    by_trip = by_trip.scan(
        last_odometer_km=previous_non_null("odometer_km"),
        last_fix=previous_non_null("fix"),
    )
    metres = great_circle_km(F.col("last_fix"), F.col("fix")) * 1000
    seconds = micros_between("last_fix.ts", "ts") / MICROS_PER_SECOND
    invalid_movement = find_violations(
        by_trip.rows,
        odometer_fell=F.expr("odometer_km < last_odometer_km"),
        gps_jump=metres > max_travel_metres(seconds),
    )
    return out_of_range.unionByName(duplicate_timestamps).unionByName(invalid_movement)
