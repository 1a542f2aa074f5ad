"""Replay stored rows through a streaming job for backfills or testing."""

import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fleetspark.functions.basic import ColumnOrName
from fleetspark.session import scratch_folder
from fleetspark.sources import jsonl
from fleetspark.sources.files import Folder

NUM_DELIVERIES = 3
# Small row groups let multiple tasks read one delivered file in parallel.
ROW_GROUP_BYTES = 8 * 2**20


class Feed:
    """A file source that publishes rows unchanged, in consecutive deliveries sorted by ``order_by``.

    The stream reads each delivery's files in the same order, in batches of at most ``max_bytes``.
    Use ``columns`` to select only the columns the job reads. With ``as_text``, the rows are log
    lines and are written as text files.
    """

    def __init__(
        self,
        df: DataFrame,
        order_by: Sequence[ColumnOrName],
        columns: Sequence[str] = ("*",),
        deliveries: int = NUM_DELIVERIES,
        as_text: bool = False,
        max_bytes: int = jsonl.MAX_BATCH_BYTES,
    ):
        spark = df.sparkSession
        self.deliveries = deliveries
        self._max_bytes = max_bytes
        self._spark = spark
        self._schema = df.select(*columns).schema
        self._as_text = as_text
        self._folder = Folder(spark, scratch_folder(spark, "feed"))
        self.inbox = self._folder / "inbox"
        self._folder.make("inbox")

        num_partitions = deliveries * max(df.rdd.getNumPartitions(), 1)
        sorted_df = df.repartitionByRange(
            num_partitions, *order_by
        ).sortWithinPartitions(*order_by)
        writer = sorted_df.select(*([jsonl.line_text()] if as_text else columns)).write
        writer.option("parquet.block.size", ROW_GROUP_BYTES).save(
            self._folder / "waiting",
            "text" if as_text else "parquet",
            maxRecordsPerFile=max(max_bytes // jsonl.MAX_LINE_BYTES, 1),
        )
        self._files = self._folder.names("waiting/part-*")
        self._first_millis = time.time_ns() // 10**6 - len(self._files)

    def deliver(self, delivery_index: int) -> None:
        """Publish one delivery with increasing file mtimes, since streams read oldest first."""
        for file_index, name in enumerate(self._files):
            if file_index * self.deliveries // len(self._files) == delivery_index:
                self._folder.set_modified(
                    f"waiting/{name}", self._first_millis + file_index
                )
                self._folder.publish(f"waiting/{name}", f"inbox/{name}")

    def stream(self) -> DataFrame:
        """Return the delivered rows as a streaming DataFrame."""
        if self._as_text:
            return jsonl.stream_log(self._spark, self.inbox, self._max_bytes)
        return jsonl.stream_folder(
            self._spark, self.inbox, self._schema, self._max_bytes
        )


def replay(start_query: Callable[[], StreamingQuery], *feeds: Feed) -> None:
    """Publish deliveries one at a time, restarting the query and running it to completion for each."""
    for delivery_index in range(max(feed.deliveries for feed in feeds)):
        for feed in feeds:
            feed.deliver(delivery_index)
        start_query().awaitTermination()
