"""Default dates and shared query helpers for reading extracts and creating stores."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from fleetspark.plans.storage import bootstrap
from fleetspark.session import scratch_folder
from fleetspark.sources.jsonl import restore_log
from fleetspark.sources.store import TELEMETRY, Extract, Store
from fleetspark.sources.tables import Table

RUN_TIME = datetime(2025, 10, 6, 2, tzinfo=UTC)
DASHBOARD_TIME = datetime(2025, 10, 5, 17, 0, 10, tzinfo=UTC)
LAST_RESTATEMENT = datetime(2025, 9, 29, 2, tzinfo=UTC)
FIRST_HOT_DAY = date(2025, 9, 29)
TRAINING_CUTOFF = date(2025, 10, 2)
FORECAST_CUTOFF = date(2025, 10, 3)


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the extract."""
    return Extract(spark, data_dir).read(table_name)


def create_empty_store(spark: SparkSession) -> Store:
    """Create an empty store in the session's shared folder."""
    return Store(spark, scratch_folder(spark, "store"))


def create_store_from_extract(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Store:
    """Create a store seeded with copies of the given extract tables."""
    store = create_empty_store(spark)
    bootstrap(store, Extract(spark, data_dir), table_names)
    return store


def create_log_folder(spark: SparkSession, data_dir: str) -> str:
    """Write the extract's log as text files to a new scratch folder and return its path."""
    folder = scratch_folder(spark, "log")
    restore_log(read(spark, data_dir, "log_lines"), folder)
    return folder


def added_readings(store: Store, snapshot: Table) -> DataFrame:
    """Return the readings appended to the store's telemetry table since ``snapshot``."""
    return store.table(TELEMETRY).appended_since(snapshot.version).drop("ingested_at")
