"""Configuration and startup of streaming jobs."""

import json
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetspark.session import configured
from fleetspark.sources.files import Folder
from fleetspark.sources.store import Store
from fleetspark.sources.tables import Batch, TableSpec

# Without a watermark, streaming state outgrows the heap, so keep it on disk in RocksDB.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Run:
    """Checkpoint location and trigger interval for a streaming job.

    If ``every`` is set, e.g. to "1 second", the job runs until it is stopped. Otherwise it
    processes the available input and terminates.
    """

    checkpoint: str
    every: str | None = None

    def start(
        self,
        df: DataFrame,
        write: Callable[[DataFrame, Batch], None],
        output_mode: str = "update",
    ) -> StreamingQuery:
        """Call ``write`` with each micro-batch and a batch identifier that is stable across retries.

        If ``write`` uses the output of an aggregation more than once, it must materialize it.
        Caching is not enough: a self-join misses the cache and updates the state a second time.
        """

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            # The query ID is stored in the checkpoint, so a new checkpoint starts a new batch sequence.
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            # Spark disables AQE for stateful streams, but the writes themselves are stateless.
            with configured(spark, {"spark.sql.adaptive.enabled": "true"}):
                write(batch_df, Batch(f"stream-{query_id}", batch_id))

        conf = df.sparkSession.conf
        for key, default in STATE_DEFAULTS.items():
            conf.set(key, conf.get(key, default))
        trigger = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(output_mode)
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)

    def writer(self, spark: SparkSession) -> str | None:
        """Return the writer ID for the job's batches, or None if the job has never started."""
        checkpoint_folder = Folder(spark, self.checkpoint)
        if not checkpoint_folder.has("metadata"):
            return None
        return f"stream-{json.loads(checkpoint_folder.read_text('metadata'))['id']}"

    def upsert(self, df: DataFrame, store: Store, spec: TableSpec) -> StreamingQuery:
        """Upsert each micro-batch's updated rows from a streaming aggregation into a table."""
        return self.start(
            df, lambda updates_df, _: store.table(spec).upsert(updates_df)
        )
