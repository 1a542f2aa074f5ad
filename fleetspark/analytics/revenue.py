"""Revenue rollups and trends from the trips table."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.times import utc_date
from fleetspark.operators.summaries import mean_trip_km

WEEK_DAYS = 7


def _daily_vehicle_totals(trips: DataFrame) -> DataFrame:
    """Compute additive totals per start date and vehicle, for rolling up to longer periods."""
    return (
        trips.filter("started_at IS NOT NULL")
        .groupBy(utc_date("started_at").alias("day"), "scooter_id")
        .agg(
            F.count("*").alias("trips"),
            F.count("distance_km").alias("measured"),
            F.sum("distance_km").alias("km"),
            F.sum("revenue_tl").alias("revenue"),
        )
    )


def revenue_rollup(trips: DataFrame) -> DataFrame:
    """Roll up vehicle and fleet totals by day, week and month. Fleet rows have a null vehicle id."""
    periods_sql = """stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))
                 AS (grain, period_start)"""
    period_keys = ["grain", "period_start"]
    vehicle_totals = (
        _daily_vehicle_totals(trips)
        .selectExpr("*", periods_sql)
        .groupBy(*period_keys, "scooter_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("trips", "measured", "km", "revenue")
            )
        )
    )
    return vehicle_totals.groupingSets(
        [[*period_keys, "scooter_id"], period_keys], *period_keys, "scooter_id"
    ).agg(
        F.sum("trips").alias("total_trips"),
        F.count("*").alias("active_vehicles"),
        F.sum("km").cast("decimal(20,3)").alias("total_km"),
        F.sum("revenue").cast("decimal(20,2)").alias("total_revenue_tl"),
        mean_trip_km(F.sum("km"), F.sum("measured"))
        .cast("decimal(10,3)")
        .alias("avg_trip_km"),
    )


def revenue_trend(trips: DataFrame) -> DataFrame:
    """Return gap-filled daily revenue with rolling 7-day, month-to-date and week-over-week metrics."""
    daily_totals = _daily_vehicle_totals(trips)
    daily_revenue = daily_totals.groupBy(F.col("day").alias("report_date")).agg(
        F.sum("revenue").alias("revenue")
    )
    # A vehicle counts as active on the day of a trip and on the following six days.
    active_dates = F.sequence("day", F.date_add("day", WEEK_DAYS - 1))
    active_vehicles = (
        daily_totals.withColumn("report_date", F.explode(active_dates))
        .groupBy("report_date")
        .agg(F.count_distinct("scooter_id").alias("vehicles_7d"))
    )
    date_spine = daily_revenue.agg(
        F.expr("sequence(min(report_date), max(report_date)) AS days")
    ).select(F.explode("days").alias("report_date"))
    daily_metrics = date_spine.join(daily_revenue, "report_date", "left").join(
        active_vehicles, "report_date", "left"
    )

    # These windows stay small because the input has only one row per calendar day.
    date_window = Window.orderBy("report_date")
    week_window = date_window.rowsBetween(1 - WEEK_DAYS, 0)
    month_window = Window.partitionBy(F.trunc("report_date", "month")).orderBy(
        "report_date"
    )
    revenue = F.col("revenue").cast("decimal(20,2)")
    prev_week_revenue = F.lag(revenue, WEEK_DAYS).over(date_window)
    return daily_metrics.fillna(0).select(
        "report_date",
        revenue.alias("revenue_tl"),
        F.sum(revenue).over(week_window).cast("decimal(20,2)").alias("revenue_7d_tl"),
        "vehicles_7d",
        F.sum(revenue)
        .over(month_window)
        .cast("decimal(20,2)")
        .alias("month_to_date_tl"),
        F.try_divide(
            (revenue - prev_week_revenue).cast("double"), prev_week_revenue
        ).alias("week_change"),
    )
