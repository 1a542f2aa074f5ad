"""Gap-based sessionization of time intervals into runs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.times import MICROS_PER_SECOND, micros_between


def label_runs(
    intervals: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Assign a shared ``run_start`` to intervals that are at most ``gap_seconds`` apart.

    Each interval spans ``first_at`` to ``last_at``. Rows in a time bucket as wide as the gap always
    belong to the same run, so callers pre-aggregate each bucket into one interval. This bounds the
    intervals per key by elapsed time rather than row count, so a plain window is safe under skew.
    """
    window = Window.partitionBy(*keys).orderBy("first_at", "last_at")
    max_prev_end = F.max("last_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = (
        micros_between(max_prev_end, "first_at") <= gap_seconds * MICROS_PER_SECOND
    )
    with_starts = intervals.withColumn(
        "run_start", F.when(within_gap, None).otherwise(F.col("first_at"))
    )
    return with_starts.withColumn("run_start", F.max("run_start").over(window))
