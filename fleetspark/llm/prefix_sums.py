"""Global row numbers and prefix sums, computed without an unpartitioned window."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.session import materialize

# The bits of monotonically_increasing_id() that hold the row number within a partition.
ROW_NUMBER_MASK = 2**33 - 1


def with_prefix_sums(
    df: DataFrame, order: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Add the row index ``rows_before`` and, if weighted, the exclusive sum ``weight_before``.

    Rows are range-partitioned, sorted and materialized so that retried tasks see the same
    partitions. Only one total per partition is collected. A row's prefix sum is the total of the
    preceding partitions plus that of the preceding rows in its own partition.
    """
    sorted_df = materialize(_range_partition_and_sort(df, order))
    totals = (
        sorted_df.groupBy("_range")
        .agg(F.count("*"), F.sum(weight or F.lit(0)))
        .collect()
    )

    sums = {
        "rows_before": _partition_offset({pid: n for pid, n, _ in totals})
        + F.col("_place")
    }
    if weight:
        running_sum = F.sum(weight).over(Window.partitionBy("_range").orderBy("_place"))
        offset = _partition_offset({pid: total for pid, _, total in totals})
        sums["weight_before"] = offset + running_sum - F.col(weight)
    return sorted_df.withColumns(sums).drop("_range", "_place")


def filter_with_global_ranks(
    df: DataFrame,
    order: Sequence[Column | str],
    filter_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``filter_fn`` and add ``rows_before``, each row's global index before filtering.

    ``filter_fn`` receives range-partitioned, sorted data. It must keep the last row of each
    partition and pass through any extra columns. Only the filtered rows are materialized.
    """
    filtered_df = materialize(filter_fn(_range_partition_and_sort(df, order)))
    partition_sizes = dict(
        filtered_df.groupBy("_range").agg(F.max("_place") + 1).collect()
    )
    rows_before = _partition_offset(partition_sizes) + F.col("_place")
    return filtered_df.withColumn("rows_before", rows_before).drop("_range", "_place")


def _range_partition_and_sort(
    df: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    row_index = F.monotonically_increasing_id().bitwiseAND(ROW_NUMBER_MASK)
    return sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_place": row_index}
    )


def _partition_offset(totals: dict[int, int]) -> Column:
    offsets = accumulate(
        (totals.get(pid, 0) for pid in range(max(totals, default=0))), initial=0
    )
    return F.get(F.from_json(F.lit(str(list(offsets))), "array<long>"), "_range")
