"""Partitioning a corpus into contiguous shards balanced by byte size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.prefix_sums import with_prefix_sums
from fleetspark.session import materialize

# Maximum number of rows in a group that share a salted join key.
STRETCH_ROWS = 10_000


def assign_shards(
    df: DataFrame,
    num_shards: int,
    size: Column,
    order: Sequence[Column | str] = ("doc_id",),
    group: Column | None = None,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot`` (its position in the shard), both zero-based.

    Rows are sorted by ``order`` and global prefix sums of ``size`` give their byte offsets. Shard
    boundaries are evenly spaced and each row goes to the shard containing its midpoint, so no shard
    deviates from the target size by more than the largest row. Rows with the same ``group`` are
    adjacent and stay in one shard unless their total size exceeds that of the largest row, in which
    case balance takes priority.

    All columns are shuffled, so pass only those that are needed. Existing ``shard`` and ``slot``
    columns are replaced. Null or negative sizes count as 0, nulls in ``order`` sort first, and rows
    with a null group are ungrouped. Ties and duplicates get consecutive positions in
    nondeterministic order. Some shards are empty if there are too few rows. Empty input returns an
    empty DataFrame.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    records = df.select(
        F.struct("*").alias("row"),
        F.greatest(size.cast("long"), F.lit(0)).alias("size"),
        (F.lit(0) if group is None else group).alias("group"),
        F.struct(*order).alias("order"),
    )
    # The sort makes an extra sampling pass, so materialize to compute sizes and groups only once.
    records = with_prefix_sums(materialize(records), ["group", "order"], "size")
    row_count, total_size, max_size = records.agg(
        F.count("*"), F.sum("size"), F.max("size")
    ).first()
    total_size = total_size or 1
    max_size = max_size or 0

    boundary_df = _rows_near_shard_boundaries(
        records.drop("row", "order"), total_size / num_shards, max_size
    )
    if group is not None:
        boundary_df = _merge_small_groups(materialize(boundary_df), max_size)
    twice_midpoint = "CAST(2 * weight_before + size AS decimal(20))"
    shard = F.expr(
        f"least({twice_midpoint} * {num_shards} DIV {2 * total_size}, {num_shards - 1})"
    )
    # One row per shard.
    bounds = boundary_df.groupBy(shard.cast("int").alias("shard")).agg(
        F.min("rows_before").alias("first"), F.max("rows_before").alias("last")
    )
    input_cols = [
        F.col("row")[name].alias(name) for name in df.drop("shard", "slot").columns
    ]
    return _join_bounds(
        records, bounds, bucket_rows=row_count // num_shards + 1
    ).select(*input_cols, "shard", F.expr("rows_before - first AS slot"))


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write one Parquet directory per shard. Reading its files in name order gives slot order.

    A large shard is written by multiple tasks. ``path`` must not already exist.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def _rows_near_shard_boundaries(
    line: DataFrame, shard_size: float, max_row_size: int
) -> DataFrame:
    """Return rows whose midpoint is within ``2 * max_row_size`` of a multiple of ``shard_size``.

    The result includes each shard's first and last row. For a group that spans a boundary, it
    includes either the whole group or more than ``max_row_size`` bytes of it, which is enough to
    decide whether the group must stay together. Every other group is already within one shard.
    """
    margin = 2.0 * max_row_size
    midpoint = F.col("weight_before") + F.col("size") / 2
    return line.filter(F.pmod(midpoint + margin, F.lit(shard_size)) <= 2 * margin)


def _merge_small_groups(line: DataFrame, limit: int) -> DataFrame:
    """For groups of at most ``limit`` bytes, replace each row's offset and size with its group's.

    A group's rows are consecutive, so salting the join key with the row range (``stretch``) spreads
    a hot key across many tasks without a separate skew detection pass.
    """
    line = line.withColumn("stretch", F.expr(f"rows_before DIV {STRETCH_ROWS}"))
    small_groups = (
        line.groupBy("group")
        .agg(
            F.min("weight_before").alias("start"),
            F.sum("size").alias("bytes"),
            F.count("*").alias("members"),
            F.min("stretch").alias("first"),
            F.max("stretch").alias("last"),
        )
        .filter((F.col("members") > 1) & (F.col("bytes") <= limit))
        .select(
            "group",
            "start",
            "bytes",
            F.explode(F.sequence("first", "last")).alias("stretch"),
        )
    )
    return line.join(small_groups, ["group", "stretch"], "left").withColumns(
        {
            "weight_before": F.coalesce("start", "weight_before"),
            "size": F.coalesce("bytes", "size"),
        }
    )


def _join_bounds(line: DataFrame, bounds: DataFrame, bucket_rows: int) -> DataFrame:
    """Range-join rows to shard bounds on ``rows_before`` between ``first`` and ``last``.

    Rows are bucketed by index, so each is compared only with the bounds that overlap its bucket.
    """
    buckets = F.expr(f"sequence(first DIV {bucket_rows}, last DIV {bucket_rows})")
    return (
        line.withColumn("bucket", F.expr(f"rows_before DIV {bucket_rows}"))
        .join(F.broadcast(bounds.withColumn("bucket", F.explode(buckets))), "bucket")
        .filter("rows_before BETWEEN first AND last")
    )
