"""Batch and streaming I/O for the reading log, a directory of UTF-8 JSON Lines files.

Spark tracks files rather than byte offsets, so it misses lines appended to a file it has read.
The log therefore consists of immutable, uniquely named files, as produced by ``write_jsonl``.
"""

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetspark.functions.wire import encode_reading
from fleetspark.operators.decoding import decode_readings, parse_lines
from fleetspark.session import materialize
from fleetspark.sources.files import Folder

MAX_FILE_BYTES = 50 * 2**20
# Upper bound for a reading within the table's constraints, even if all its text needs escaping.
MAX_LINE_BYTES = 1024
# Maximum input size per micro-batch.
MAX_BATCH_BYTES = 2**30

BYTE_ORDER_MARK = "\ufeff"


def _unescape(path: Column) -> Column:
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _file_name() -> Column:
    """Return a line's source file name, or the original name if ``restore_log`` split the file."""
    partition_value = F.regexp_extract(
        "_metadata.file_path", r"/log_file=([^/]+)/[^/]+$", 1
    )
    return (
        F.when(partition_value == "", _unescape(F.col("_metadata.file_name")))
        .when(partition_value == "__HIVE_DEFAULT_PARTITION__", "")
        .otherwise(_unescape(_unescape(partition_value)))
        .alias("file_name")
    )


def line_text() -> Column:
    """Return ``raw_line`` as a ``value`` column for the text writer.

    Readers strip a BOM at the start of a file, so prepend a newline to lines that begin with one.
    """
    return F.regexp_replace("raw_line", f"^{BYTE_ORDER_MARK}", "\n$0").alias("value")


def read_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read all log files, including rotated ones, as ``file_name`` and ``raw_line`` columns."""
    lines_df = spark.read.text(folder, recursiveFileLookup=True)
    return lines_df.select(_file_name(), F.col("value").alias("raw_line"))


def read_jsonl(spark: SparkSession, folder: str) -> DataFrame:
    """Read the log as typed readings. Invalid lines are kept and flagged with ``violations``."""
    lines_df = read_log(spark, folder)
    parallelism = spark.sparkContext.defaultParallelism
    # Decoding costs ten times as much as a shuffle. A large log has enough partitions to balance
    # the load, but in a small log one big file would cause a straggler and leave other cores idle.
    if lines_df.rdd.getNumPartitions() < 2 * parallelism:
        lines_df = lines_df.repartition(parallelism)
    return decode_readings(parse_lines(lines_df))


def stream_folder(
    spark: SparkSession,
    folder: str,
    schema: str,
    max_bytes: int | None = MAX_BATCH_BYTES,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream a directory's files, oldest first, in micro-batches of at most ``max_bytes``."""
    rate_limit_options = (
        {} if max_bytes is None else {"maxBytesPerTrigger": str(max_bytes)}
    )
    return spark.readStream.load(
        folder,
        file_format,
        schema,
        recursiveFileLookup="true",
        **rate_limit_options,
        **options,
    )


def stream_log(
    spark: SparkSession, folder: str, max_bytes: int | None = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream raw lines from the beginning of the log."""
    lines_df = stream_folder(spark, folder, "value string", max_bytes, "text")
    return lines_df.select(_file_name(), F.col("value").alias("raw_line"))


def stream_jsonl(
    spark: SparkSession, folder: str, max_bytes: int | None = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the log as typed readings."""
    return decode_readings(parse_lines(stream_log(spark, folder, max_bytes)))


def stream_log_blocks(
    spark: SparkSession, folder: str, max_bytes: int | None = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream log lines with the metadata that ``number_lines`` needs for each micro-batch.

    ``chunk_id`` identifies the file, and ``block`` identifies the input split within it.
    """
    lines_df = stream_folder(
        spark, folder, "value string", max_bytes, "text", lineSep="\n"
    )
    return lines_df.select(
        F.xxhash64("_metadata.file_path").alias("chunk_id"),
        F.col("_metadata.file_block_start").alias("block"),
        _file_name(),
        F.expr(
            r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS raw_line"
        ),
    )


def filter_lines(lines_df: DataFrame, condition: Column) -> DataFrame:
    """Filter lines. If unnumbered, null out non-matching lines instead to preserve positions."""
    if "line_no" in lines_df.columns:
        return lines_df.filter(condition)
    return lines_df.withColumn("raw_line", F.when(condition, F.col("raw_line")))


def number_lines(batch_df: DataFrame) -> DataFrame:
    """Add a 1-based, per-file ``line_no`` to a materialized batch unless it already has one.

    Each task reads its input split in order, so only per-split line counts need to be shuffled.
    """
    if "line_no" in batch_df.columns:
        return batch_df
    block_keys = ["chunk_id", "block"]
    indexed_df = batch_df.withColumn("row", F.monotonically_increasing_id())
    cumulative_lines = F.sum("lines").over(
        Window.partitionBy("chunk_id").orderBy("block")
    )
    offsets_df = (
        indexed_df.groupBy(*block_keys)
        .agg(F.count("*").alias("lines"), F.max("row").alias("last_row"))
        .select(*block_keys, (cumulative_lines - F.col("last_row")).alias("shift"))
    )
    joined_df = indexed_df.filter("raw_line IS NOT NULL").join(offsets_df, block_keys)
    return materialize(
        joined_df.selectExpr("* EXCEPT (block, row, shift)", "row + shift AS line_no")
    )


def write_jsonl(
    records_df: DataFrame,
    folder: str,
    name: str | None = None,
    max_bytes: int = MAX_FILE_BYTES,
) -> None:
    """Append records to the log as files of at most ``max_bytes`` in the subdirectory ``name``.

    Files become visible only once all are written. The write is skipped if ``name`` already
    exists, so retrying a batch under the same name is idempotent.
    """
    if max_bytes < MAX_LINE_BYTES:
        raise ValueError(
            f"a log file needs room for one line of {MAX_LINE_BYTES} bytes"
        )
    log_dir = Folder(records_df.sparkSession, folder)
    name = name or f"readings-{uuid.uuid4().hex}"
    if log_dir.has(name):
        return
    length_error = F.raise_error(
        f"a record takes {MAX_LINE_BYTES} bytes or more; validate it first"
    )
    lines_df = records_df.select(encode_reading().alias("line")).select(
        F.when(F.octet_length("line") < MAX_LINE_BYTES, F.col("line")).otherwise(
            length_error
        )
    )
    staging_name = log_dir.new_draft()
    writer = lines_df.toDF("value").write.option(
        "maxRecordsPerFile", max_bytes // MAX_LINE_BYTES
    )
    writer.text(log_dir / staging_name)
    log_dir.publish(staging_name, name)


def restore_log(lines_df: DataFrame, folder: str) -> None:
    """Write a table of log lines back out as text to a directory that must not already exist.

    Each log file becomes a partition directory whose part files preserve line order, so a large
    file can be split across multiple tasks.
    """
    (
        lines_df.withColumnRenamed("file_name", "log_file")
        .repartitionByRange("log_file", "line_no")
        .sortWithinPartitions("log_file", "line_no")
        .select("log_file", line_text())
        .write.partitionBy("log_file")
        .text(folder)
    )
