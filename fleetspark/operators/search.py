"""Lookups over readings and alerts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.basic import nulls_last
from fleetspark.operators.ordered import order_within_keys, row_number
from fleetspark.operators.ranking import top_per_key
from fleetspark.session import materialize

LOOKUP_FIELDS = ("scooter_id", "trip_id", "fault_code", "anomaly_type")


def latest_by_value(
    telemetry: DataFrame, fields: Sequence[str] = LOOKUP_FIELDS, max_hits: int = 10
) -> DataFrame:
    """Return the latest readings and the total ``matches`` count for each value of each field."""
    key_cols = ["field_name", "field_value"]
    reading_cols = ["event_id", "scooter_id", "ts"]
    stack_args = ", ".join(f"'{name}', `{name}`" for name in fields)
    unpivoted = telemetry.selectExpr(
        f"stack({len(fields)}, {stack_args}) AS (field_name, field_value)",
        *reading_cols,
    ).filter("field_value IS NOT NULL")
    latest = top_per_key(
        unpivoted, key_cols, [F.desc("ts"), "event_id"], max_hits, "hit_no"
    )
    match_counts = unpivoted.groupBy(*key_cols).agg(F.count("*").alias("matches"))
    return latest.join(match_counts, key_cols).select(
        *key_cols, "hit_no", *reading_cols, "matches"
    )


def reading_history(telemetry: DataFrame, field: str, value: str) -> DataFrame:
    """Return all readings where ``field`` equals ``value``, numbered newest first in ``hit_no``."""
    hits = materialize(telemetry.filter(F.col(field) == value))
    numbered = order_within_keys(hits, [], [-F.unix_micros("ts"), "event_id"]).scan(
        hit_no=row_number()
    )
    return numbered.rows.select(
        F.lit(field).alias("field_name"),
        F.lit(value).alias("field_value"),
        "hit_no",
        *hits.columns,
    )


def search_fault_codes(
    alerts: DataFrame, code_prefix: str, anomaly_type: str = "motor_fault"
) -> DataFrame:
    """Return the alerts matching an anomaly type and fault code prefix, numbered newest first."""
    hits = alerts.filter(
        (F.col("anomaly_type") == anomaly_type)
        & F.col("fault_code").startswith(code_prefix)
    ).select(F.col("timestamp").alias("ts"), "event_id", "scooter_id", "fault_code")
    # A stable tiebreaker lets any number of duplicate documents be split across blocks.
    hits_with_id = materialize(hits.withColumn("copy", F.monotonically_increasing_id()))
    order_by = [
        *nulls_last(-F.unix_micros("ts"), "event_id", "scooter_id", "fault_code"),
        "copy",
    ]
    numbered = order_within_keys(hits_with_id, [], order_by).scan(hit_no=row_number())
    return numbered.rows.select("hit_no", *hits.columns)
