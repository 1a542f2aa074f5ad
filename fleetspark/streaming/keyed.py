"""Streaming inserts that deduplicate by key without scanning the table for every batch.

Each table's existing keys are tracked in Spark's state store. They are loaded from the table only
at job startup, and only if the table was last modified by a different writer.
"""

from collections.abc import Callable, Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.operators.merge import filter_new_rows
from fleetspark.session import materialize
from fleetspark.sources.files import Folder
from fleetspark.sources.jsonl import stream_folder
from fleetspark.sources.tables import Batch, Table
from fleetspark.streaming.runtime import Run


def start_insert_stream(
    run: Run,
    df: DataFrame,
    candidates_by_table: Mapping[Table, DataFrame],
    write: Callable[..., None],
) -> StreamingQuery:
    """Call ``write`` with each batch of ``df``, its identifier, and an insert function per table.

    ``candidates_by_table`` maps each table to the stream's candidate rows for it. The table's
    insert function takes those rows, one per key, and appends the ones with new keys. If another
    job modifies a table concurrently, the stream fails rather than insert a duplicate key, and
    catches up on restart.
    """
    spark = df.sparkSession
    writer_id = run.writer(df.sparkSession)
    key_snapshots = Folder(spark, f"{run.checkpoint}/stored-keys")
    key_snapshots.make("")
    unsynced_tables = [
        t
        for t in candidates_by_table
        if (not writer_id or t.last_writer() != writer_id) and t.days()
    ]
    for table in unsynced_tables:
        if not key_snapshots.has(name := f"{table.spec.name}-{table.version}"):
            table.read().select(_key(table)).write.parquet(
                key_snapshots / (staging_name := key_snapshots.new_draft())
            )
            key_snapshots.publish(staging_name, name)

    stored_keys = stream_folder(
        spark, key_snapshots.path, "_key string", max_bytes=None
    )
    candidate_keys = (
        candidates_df.select(_key(table), F.lit(False))
        for table, candidates_df in candidates_by_table.items()
    )
    # current_timestamp() is the batch timestamp, so it is stable when a batch is retried.
    new_keys = (
        reduce(
            DataFrame.union,
            candidate_keys,
            stored_keys.withColumn("is_stored", F.lit(True)),
        )
        .withColumn("seen", F.current_timestamp())
        .groupBy("_key")
        .agg(F.expr("min(seen) = max(seen) AND NOT bool_or(is_stored) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    # A restarted job may first retry a batch that was planned before these keys were loaded.
    tables_to_recheck = set(unsynced_tables if writer_id else ())

    def write_batch(combined_df: DataFrame, batch: Batch) -> None:
        combined_df = materialize(combined_df)

        def insert(table: Table, candidates_df: DataFrame) -> None:
            new_df = candidates_df.select("*", _key(table)).join(
                combined_df, "_key", "left_semi"
            )
            if table in tables_to_recheck:
                new_df = filter_new_rows(
                    table.read(), materialize(new_df), table.spec.key
                )
            table.append(new_df, batch)

        batch_df = combined_df.filter("_key IS NULL").drop("_key")
        write(
            batch_df, batch, *(partial(insert, table) for table in candidates_by_table)
        )
        tables_to_recheck.clear()

    return run.start(df.unionByName(new_keys, allowMissingColumns=True), write_batch)


def _key(table: Table) -> Column:
    key_columns = (F.col(name).cast("string") for name in table.spec.key)
    return F.to_json(F.array(F.lit(table.spec.name), *key_columns)).alias("_key")
