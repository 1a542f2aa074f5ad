"""Reconciliation checks between the log files and the stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.basic import evaluate_once, look_up, nulls_last
from fleetspark.functions.text import is_present
from fleetspark.functions.wire import READING_JSON_TYPES, json_type_of
from fleetspark.operators.decoding import parse_lines, string_field
from fleetspark.operators.joins import join_lookup
from fleetspark.operators.shaping import to_search_documents
from fleetspark.operators.summaries import daily_revenue


def reconcile_alerts(telemetry: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the event ids whose alerts are missing, duplicated or unexpected.

    Comparing row counts is not enough, since a missing alert and a duplicate cancel out.
    """
    readings = telemetry.select(
        "event_id", is_present("anomaly_type").alias("is_anomaly")
    )
    document_counts = alerts.groupBy("event_id").agg(F.count("*").alias("documents"))
    status = """
        CASE WHEN is_anomaly IS NULL THEN 'unknown'
             WHEN is_anomaly AND documents IS NULL THEN 'missing'
             WHEN is_anomaly AND documents > 1 THEN 'duplicated'
             WHEN NOT is_anomaly AND documents > 0 THEN 'not_anomalous'
        END AS status"""
    return (
        readings.join(document_counts, "event_id", "full")
        .selectExpr("event_id", status, "coalesce(documents, 0) AS documents")
        .filter("status IS NOT NULL")
    )


def reconcile_revenue(trips: DataFrame, revenue: DataFrame) -> DataFrame:
    """Return the days on which the revenue table does not match the trips table's totals."""
    total_cols = ("total_trips", "total_km", "total_revenue_tl")
    booked = revenue.select("report_date", F.struct(*total_cols).alias("booked"))
    billed = daily_revenue(trips).select(
        "report_date", F.struct(*total_cols).alias("billed")
    )
    totals_match = " AND ".join(
        f"booked.{name} <=> billed.{name}" for name in total_cols
    )
    status = """
        CASE WHEN booked IS NULL THEN 'missing'
             WHEN billed IS NULL THEN 'no_trips'
             ELSE 'differs'
        END AS status"""
    return (
        booked.join(billed, "report_date", "full")
        .filter(f"billed IS NULL OR NOT ({totals_match})")
        .selectExpr(
            "report_date",
            status,
            "booked.total_trips AS booked_trips",
            "billed.total_trips AS billed_trips",
            "booked.total_km AS booked_km",
            "billed.total_km AS billed_km",
            "booked.total_revenue_tl AS booked_tl",
            "billed.total_revenue_tl AS billed_tl",
        )
    )


def reconcile_log(
    lines: DataFrame, telemetry: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Count each log file's lines by category and its events missing from the table or index."""

    def get_distinct_ids(df: DataFrame, flag_col: str) -> DataFrame:
        event_ids = df.select(F.lower("event_id").alias("event_id")).distinct()
        return event_ids.withColumn(flag_col, F.lit(True))

    # Each file's malformed lines are grouped together under a null event id.
    events = (
        parse_lines(lines)
        .groupBy("file_name", F.lower(string_field("event_id")).alias("event_id"))
        .agg(
            F.count("*").alias("copies"),
            F.bool_or(is_present(string_field("anomaly_type"))).alias("is_alert"),
        )
        .join(get_distinct_ids(telemetry, "in_table"), "event_id", "left")
        .join(get_distinct_ids(alerts, "in_index"), "event_id", "left")
    )
    event_counts = events.groupBy("file_name").agg(
        F.expr("sum(copies) FILTER (WHERE event_id IS NOT NULL) AS records"),
        F.expr("sum(copies) FILTER (WHERE event_id IS NULL) AS bad_lines"),
        F.expr("count(event_id) AS distinct_events"),
        F.expr("count(event_id) FILTER (WHERE in_table IS NULL) AS not_stored"),
        F.expr("count(event_id) FILTER (WHERE is_alert) AS alert_events"),
        F.expr(
            "count(event_id) FILTER (WHERE is_alert AND in_index IS NULL) AS not_indexed"
        ),
    )
    line_counts = lines.groupBy("file_name").agg(
        F.count("*").alias("total_lines"),
        F.count_if(~is_present("raw_line")).alias("blank_lines"),
    )
    return line_counts.join(event_counts, "file_name", "left").fillna(0)


def log_schema_drift(lines: DataFrame) -> DataFrame:
    """Count the JSON types of each top-level field per log file and flag the expected ones."""
    fields = evaluate_once(F.col("record").cast("map<string, variant>"))
    field_names = F.array_union(F.map_keys("fields"), F.lit(list(READING_JSON_TYPES)))
    actual_type = F.coalesce(
        json_type_of(F.expr("fields[field_name]")), F.lit("missing")
    )
    expected_type = look_up(READING_JSON_TYPES, F.col("field_name"))
    return (
        parse_lines(lines)
        .withColumn("fields", fields)
        .withColumn("field_name", F.explode(field_names))
        .groupBy("file_name", "field_name", actual_type.alias("json_kind"))
        .agg(F.count("*").alias("line_count"))
        .withColumn(
            "expected",
            expected_type.isNotNull() & F.col("json_kind").isin("null", expected_type),
        )
    )


def get_expected_alerts(telemetry: DataFrame, alerts: DataFrame) -> DataFrame:
    """Return the expected alert ``document`` for each anomalous or indexed event id.

    The telemetry table is the source of truth for its ids: ``document`` is null for a normal
    reading. An id found only in the alert store keeps its earliest document with an anomaly.
    """
    is_alert = is_present("anomaly_type")
    document = F.when(is_alert, F.struct(*alerts.columns))
    order_by = nulls_last("timestamp", "scooter_id", "anomaly_type", "fault_code")
    first_doc = F.min(
        F.when(is_alert, F.struct(*order_by, document.alias("document")))
    )["document"]
    indexed = (
        alerts.filter("event_id IS NOT NULL")
        .groupBy("event_id")
        .agg(F.count("*").alias("copies"), first_doc.alias("indexed"))
    )
    stored = to_search_documents(telemetry).select(
        "event_id", F.lit(True).alias("is_stored"), document.alias("stored")
    )
    return (
        stored.join(indexed, "event_id", "full")
        .filter("stored IS NOT NULL OR copies IS NOT NULL")
        .selectExpr(
            "event_id",
            "if(is_stored, stored, indexed) AS document",
            """CASE WHEN is_stored IS NULL THEN 'index'
                    WHEN copies IS NULL THEN 'telemetry'
                    ELSE 'both' END AS origin""",
            "coalesce(copies, 0) AS copies_before",
        )
    )


def find_surplus_alerts(alerts: DataFrame, expected: DataFrame) -> DataFrame:
    """Return the distinct documents a repair removes, with the ``copies`` removed and a reason."""
    counts = alerts.groupBy(F.struct(*alerts.columns).alias("found")).count()
    counts = counts.withColumn("event_id", F.col("found.event_id"))
    joined = join_lookup(
        counts, expected.select("event_id", "document"), ["event_id"], "left"
    )
    joined = joined.withColumn("is_kept", F.expr("found <=> document"))
    reason = """
        CASE WHEN event_id IS NULL THEN 'no_event_id'
             WHEN document IS NULL THEN 'not_anomalous'
             WHEN is_kept THEN 'copy'
             ELSE 'superseded'
        END AS reason"""
    surplus = joined.selectExpr(
        "found.*", "count - CAST(is_kept AS int) AS copies", reason
    )
    return surplus.filter("copies > 0")
