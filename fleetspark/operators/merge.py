"""Key-based merges and upserts: ``INSERT ... ON CONFLICT`` semantics implemented with joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.operators.joins import fits_broadcast


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by``.

    Partial aggregation reduces any number of duplicates before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in keys]
    first_row = F.min_by(F.struct(*value_cols), F.struct(*order_by)).alias("first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "first.*").select(*df.columns)


def filter_matching_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key is in the batch. A small batch avoids a target shuffle."""
    batch_keys = batch.select(*keys)
    batch_keys = F.broadcast(batch_keys) if fits_broadcast(batch_keys) else batch_keys
    return target.join(batch_keys, list(keys), "left_semi")


def filter_new_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in the target.

    A plain anti join would shuffle every target key for each small batch. Instead, the target is
    first filtered to a small batch's keys, which leaves few enough to broadcast.
    """
    batch_keys = batch.select(*keys)
    target_keys = target.select(*keys)
    if fits_broadcast(batch_keys):
        target_keys = F.broadcast(
            target_keys.join(F.broadcast(batch_keys), list(keys), "left_semi")
        )
    return batch.join(target_keys, list(keys), "left_anti")


def upsert(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Upsert a batch into the target rows.

    Matched rows take the batch's values, including nulls, except in the ``keep`` columns. Unmatched
    rows from both sides are retained. Duplicate keys in the batch are ambiguous and raise an error.
    """
    is_unique = F.count("*").over(Window.partitionBy(*keys)) == 1
    duplicate_error = F.raise_error(
        f"the batch holds a value of ({', '.join(keys)}) more than once"
    )
    value_cols = [name for name in target.columns if name not in keys]
    old = target.select(*keys, F.struct(*value_cols).alias("old"))
    new = batch.select(
        *keys,
        F.when(is_unique, F.struct(*value_cols))
        .otherwise(duplicate_error)
        .alias("new"),
    )

    def build_merge_expr(name: str) -> str:
        if name in keys:
            return f"`{name}`"
        source_row = "coalesce(old, new)" if name in keep else "coalesce(new, old)"
        return f"{source_row}.`{name}` AS `{name}`"

    return old.join(new, list(keys), "full").selectExpr(
        *map(build_merge_expr, target.columns)
    )


def diff_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the rows added or removed from ``old`` to ``new``; ``added`` is true for additions."""
    combined = old.withColumn("sign", F.lit(-1)).unionByName(
        new.withColumn("sign", F.lit(1))
    )
    net_counts = combined.groupBy(*old.columns).agg(F.sum("sign").alias("sign"))
    return net_counts.filter("sign != 0").select(
        *old.columns, F.expr("sign > 0 AS added")
    )


def apply_changes(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply the output of ``diff_rows`` to the target rows."""
    unchanged = target.join(changes, list(keys), "left_anti")
    return unchanged.unionByName(changes.filter("added").drop("added"))
