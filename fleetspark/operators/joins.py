"""Skew-resistant joins that choose between broadcasting and salting based on measured size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.basic import look_up
from fleetspark.operators.ranges import sample_positions

BROADCAST_BYTES = 32 * 2**20
ROW_OVERHEAD_BYTES = 16
SAMPLES_PER_TASK = 64


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is small enough to broadcast, based on its size as JSON."""
    row_bytes = F.octet_length(F.to_json(F.struct(*df.columns))) + ROW_OVERHEAD_BYTES
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed DataFrame to a lookup table with one row per key.

    Broadcasts a small lookup table and falls back to ``join_salted`` otherwise. Both sides are
    read more than once.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), list(keys), how)
    return join_salted(df, lookup, keys, how)


def join_salted(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table of any size with one row per key, salting hot keys to avoid skew.

    Hot keys are detected by sampling ``df``. Their rows are salted and their lookup rows replicated
    for every salt, while other keys are joined as is. Adaptive query execution is no substitute: it
    cannot split a skewed join whose other side is an aggregate over the same keys.
    """
    # Hash keys as strings, since their types may differ between the two sides.
    key_hash = F.xxhash64(*(F.col(key).cast("string") for key in keys))
    salt_counts = _get_hot_key_salt_counts(df.select(key_hash.alias("_position")))
    if not salt_counts:
        return df.join(lookup, list(keys), how)
    num_salts = F.when(
        key_hash.isin(*salt_counts), look_up(salt_counts, key_hash)
    ).otherwise(1)
    # Include the partition id in the hash so that duplicate rows are also spread across salts.
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), num_salts)
    salted_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        df.withColumn("_salt", salt)
        .join(salted_lookup, [*keys, "_salt"], how)
        .drop("_salt")
    )


def _get_hot_key_salt_counts(key_hashes: DataFrame) -> dict[int, int]:
    """Map each hot key's hash to its salt count: two per average shuffle partition it would fill.

    A key is hot if the sample suggests that it would fill at least one.
    """
    num_tasks = int(key_hashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = (
        sample_positions(key_hashes, num_tasks * SAMPLES_PER_TASK)
        .groupBy("_position")
        .count()
    )
    hot_keys = counts.filter(F.col("count") >= SAMPLES_PER_TASK).collect()
    return {key: 2 * count // SAMPLES_PER_TASK for key, count in hot_keys}
