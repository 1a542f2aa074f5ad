"""Assign rows to consecutive ranges of roughly equal size without shuffling them.

The functions use the struct column ``_position`` as the sort key. A range boundary is a position
serialized as JSON, which is parsed back into the query plan as a literal of the column's type.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from fleetspark.functions.wire import JSON_OPTIONS


def sample_positions(df: DataFrame, sample_size: int) -> DataFrame:
    """Sample approximately ``sample_size`` positions, capped at twice that number."""
    sample = df.sample(sample_size / max(df.count(), sample_size), seed=0)
    return sample.select("_position").limit(2 * sample_size)


def to_range_boundaries(positions: DataFrame) -> list[str]:
    """Collect sampled positions as JSON-encoded range boundaries in ascending order."""
    json_boundaries = F.transform(
        F.sort_array(F.collect_list("_position")),
        lambda pos: F.to_json(pos, JSON_OPTIONS),
    )
    return positions.agg(json_boundaries).first()[0]


def assign_range_ids(
    df: DataFrame, boundaries: Sequence[str], id_col: str, condition: Column
) -> DataFrame:
    """Add ``id_col``, the number of ascending ``boundaries`` at or before each row's position.

    Rows that do not match ``condition`` get null.

    Uses a binary search that computes one bit of the id per projection. Unlike an array search
    with a lambda, it supports code generation, which makes it several times faster. Do not filter
    on the result: predicate pushdown would double the size of the filter expression at every step.
    """
    array_type = ArrayType(df.schema["_position"].dataType)
    df = df.withColumn(id_col, F.when(condition, 0))
    for bit in reversed(range(len(boundaries).bit_length())):
        midpoints = ",".join(boundaries[2**bit - 1 :: 2 ** (bit + 1)])
        midpoint = F.get(
            F.from_json(F.lit(f"[{midpoints}]"), array_type, JSON_OPTIONS), id_col
        )
        in_upper_half = F.when(midpoint <= F.col("_position"), 1).otherwise(0)
        df = df.withColumn(id_col, 2 * F.col(id_col) + in_upper_half)
    return df
