"""Top-N, exact median and as-of join operators that tolerate skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.basic import ColumnOrName
from fleetspark.operators.ordered import (
    order_within_keys,
    previous_non_null,
    running_sum,
    partition_sum,
)
from fleetspark.session import materialize


def top_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark pushes the row number filter down so that each map task emits at most ``n`` rows per
    key, which avoids shuffling every row of a hot key.
    """
    row_num = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_num).filter(F.col(rank_col) <= n)


def middle_values(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Compute the exact ``lower_middle``, ``upper_middle`` and ``value_count`` per key.

    The middle values are equal for an odd count. Values are ranked in blocks because Spark's
    ``median`` would collect all values of a key in a single task. Nulls are ignored.
    """
    counts = (
        df.filter(F.isnotnull(value_col))
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("copies"))
    )
    ranked = order_within_keys(materialize(counts), keys, [value_col]).scan(
        reached=running_sum("copies"), value_count=partition_sum("copies")
    )
    return ranked.rows.groupBy(*keys).agg(
        F.expr(
            f"min({value_col}) FILTER (WHERE 2 * reached >= value_count) AS lower_middle"
        ),
        F.expr(
            f"min({value_col}) FILTER (WHERE 2 * reached > value_count) AS upper_middle"
        ),
        F.max("value_count").alias("value_count"),
    )


def join_as_of(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
) -> DataFrame:
    """Add the latest ``value_col`` from ``right`` at or before each left row's time, or null.

    Both sides must have the join ``keys`` and ``time_col``. Timestamp ties resolve to the greatest
    value. The sides are unioned and sorted, which avoids a many-to-many join.
    """
    combined = (
        right.select(*keys, time_col, value_col)
        .withColumn("is_probe", F.lit(False))
        .unionByName(left.withColumn("is_probe", F.lit(True)), allowMissingColumns=True)
    )
    # The hash breaks ties between left rows with the same timestamp so they can span blocks.
    order_by = [
        time_col,
        "is_probe",
        value_col,
        F.when(F.col("is_probe"), F.xxhash64(*left.columns)),
    ]
    filled = order_within_keys(combined, keys, order_by).scan(
        **{value_col: previous_non_null(value_col)}
    )
    return filled.rows.filter("is_probe").select(*left.columns, value_col)
