"""Approximate distinct counts, percentiles and frequent items using bounded-size sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.text import is_present
from fleetspark.functions.times import MICROS_PER_SECOND, micros_between, utc_date
from fleetspark.operators.grid import CELL, cell_centre_columns
from fleetspark.operators.summaries import ride_cells

# 2**13 registers: at most 8 KB per sketch, with a standard error of about 1.1%.
SKETCH_BITS = 13

PERCENTILES = (1, 10, 50, 90, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# With this many counters, the error in a code's count is below 0.1% of all alerts. A 0.75%
# threshold therefore includes every code with a share of at least 1%, and none below 0.5%.
MAX_TRACKED_CODES = 3_000
MIN_REPORTED_SHARE = 0.0075


def ride_sketches(telemetry: DataFrame) -> DataFrame:
    """Count readings and build HyperLogLog sketches of rides and vehicles per day and cell."""
    return (
        ride_cells(telemetry)
        .groupBy("report_date", *CELL)
        .agg(
            F.count("*").alias("readings"),
            # Hash the ids first because sketches ignore empty strings.
            F.hll_sketch_agg(F.xxhash64("trip_id"), SKETCH_BITS).alias("rides"),
            F.hll_sketch_agg(F.xxhash64("scooter_id"), SKETCH_BITS).alias("vehicles"),
        )
        .select("report_date", *cell_centre_columns(), "readings", "rides", "vehicles")
    )


def estimate_rides(sketches: DataFrame) -> DataFrame:
    """Estimate distinct rides and vehicles by day, by week and overall, per cell and in total.

    Distinct counts are not additive, so the sketches are merged instead.
    """
    periods_sql = """stack(3, 'day', report_date, 'week', trunc(report_date, 'week'), 'all', NULL)
                 AS (grain, period_start)"""
    period_keys = ["grain", "period_start"]
    cell_keys = ["grid_lat", "grid_lon"]
    sketch_columns = ("rides", "vehicles")
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in sketch_columns
    )
    return (
        sketches.selectExpr("*", periods_sql)
        .groupingSets([period_keys + cell_keys, period_keys], *period_keys, *cell_keys)
        .agg(F.sum("readings").alias("readings"), *estimates)
    )


def sensor_quantiles(
    telemetry: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate daily percentiles of riding speed, battery charge and ingest delay."""
    metrics = telemetry.select(
        utc_date("ts").alias("event_date"),
        F.expr("if(trip_id IS NULL, NULL, CAST(speed_kmh AS double)) AS speed_kmh"),
        F.col("battery_pct").cast("double"),
        (micros_between("ts", "ingested_at") / MICROS_PER_SECOND).alias(
            "ingest_delay_seconds"
        ),
    )
    estimates = F.percentile_approx(
        "value", [p / 100 for p in percentiles], PERCENTILE_ACCURACY
    )
    by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "estimates")
    return (
        metrics.unpivot("event_date", None, "metric", "value")
        .filter("value IS NOT NULL")
        .groupBy("event_date", "metric")
        .agg(F.count("*").alias("value_count"), estimates.alias("estimates"))
        .select("*", F.explode(by_percentile).alias("percentile", "estimate"))
        .select("event_date", "metric", "percentile", "value_count", "estimate")
    )


def frequent_fault_codes(alerts: DataFrame) -> DataFrame:
    """Return the fault codes that account for about 1% or more of the alerts with a code.

    Supports streaming input. The only state is one frequent-items sketch with a fixed number of
    counters.
    """
    top_k = int(2 / MIN_REPORTED_SHARE)
    return (
        alerts.filter(is_present("fault_code"))
        .agg(
            F.count("*").alias("total_alerts"),
            F.expr(f"approx_top_k(fault_code, {top_k}, {MAX_TRACKED_CODES}) AS codes"),
        )
        .selectExpr("inline(codes) AS (fault_code, estimated_alerts)", "total_alerts")
        .filter(f"estimated_alerts >= {MIN_REPORTED_SHARE} * total_alerts")
    )
