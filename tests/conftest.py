"""Shared Spark session and store fixtures."""

import os
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession
from fleetspark.session import build_session
from fleetspark.sources.store import Store

CHECKPOINTING = "org.apache.spark.sql.execution.streaming.checkpointing"
TEST_SETTINGS = {
    "spark.sql.shuffle.partitions": "4",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # Results must not depend on the session's time zone, so tests run in one far from UTC.
    "spark.sql.session.timeZone": "Pacific/Chatham",
    # Disable checksum files: on local disk each spawns a subprocess, and tests write many tiny files.
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{CHECKPOINTING}.FileSystemBasedCheckpointFileManager"
    ),
}
MAX_CONCURRENT_QUERIES = 6


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    dir_settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", TEST_SETTINGS | dir_settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def store(spark: SparkSession, tmp_path: Path) -> Store:
    return Store(spark, str(tmp_path / "store"))
