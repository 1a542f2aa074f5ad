"""Fleet table definitions and their two data sources: a table store and a flat Parquet extract."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetspark import schemas
from fleetspark.operators.filters import filter_days
from fleetspark.sources.files import Folder
from fleetspark.sources.tables import Table, TableSpec

TELEMETRY = TableSpec(
    "telemetry",
    schemas.TELEMETRY,
    key=("event_id",),
    day="ts",
    sort=("scooter_id", "ts"),
)
ALERTS = TableSpec(
    "alerts",
    schemas.SEARCH_DOCUMENTS,
    key=("event_id",),
    day="timestamp",
    sort=("timestamp",),
)
TRIPS = TableSpec("trips", schemas.TRIPS, key=("trip_id",), day="started_at")
DAILY_HOTSPOTS = TableSpec(
    "daily_hotspots",
    schemas.DAILY_HOTSPOTS,
    key=("report_date", "grid_lat", "grid_lon"),
    day="report_date",
)
DAILY_REVENUE = TableSpec(
    "daily_revenue", schemas.DAILY_REVENUE, key=("report_date",), day="report_date"
)
FLEET_TABLES = {
    spec.name: spec
    for spec in (TELEMETRY, ALERTS, TRIPS, DAILY_HOTSPOTS, DAILY_REVENUE)
}

# File name and schema of each table and raw input that an extract can contain.
EXTRACT_FILES = {
    "telemetry": ("telemetry", schemas.TELEMETRY),
    "alerts": ("alert_docs", schemas.SEARCH_DOCUMENTS),
    "trips": ("stored_trips", schemas.TRIPS),
    "daily_hotspots": ("stored_hotspots", schemas.DAILY_HOTSPOTS),
    "daily_revenue": ("stored_revenue", schemas.DAILY_REVENUE),
    "device_readings": ("device_readings", schemas.DEVICE_READINGS),
    "log_lines": ("log_lines", schemas.LOG_LINES),
    "log_chunks": ("log_chunks", schemas.LOG_CHUNKS),
    "depots": ("depots", schemas.DEPOTS),
}


@dataclass(frozen=True)
class Store:
    """A folder of tables maintained by the jobs."""

    spark: SparkSession
    path: str

    def table(self, spec: TableSpec) -> Table:
        """Open a table at its latest version. A table that does not exist yet reads as empty."""
        return Table(self.spark, f"{self.path}/{spec.name}", spec)

    def tables(self) -> list[Table]:
        """Return all tables that have at least one commit."""
        folder = Folder(self.spark, self.path)
        names = (
            name for name in folder.names("*") if folder.last_name(f"{name}/listings/*")
        )
        return [Table(self.spark, folder / name) for name in names]

    def read(self, name: str, days: Iterable[date] | None = None) -> DataFrame:
        """Read a table by name, optionally restricted to the given UTC days."""
        return Table(self.spark, f"{self.path}/{name}", FLEET_TABLES.get(name)).read(
            days
        )

    def create_tables(self) -> None:
        """Create any fleet tables that do not exist yet."""
        for spec in FLEET_TABLES.values():
            self.table(spec).create()

    def register_views(self) -> None:
        """Register each table's current snapshot as a temporary view for ``spark.sql``."""
        for table in self.tables():
            table.read().createOrReplaceTempView(table.spec.name)


@dataclass(frozen=True)
class Extract:
    """A read-only folder with one ``<name>.parquet`` for each exported table."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return the path to a table's Parquet data."""
        return f"{self.path}/{EXTRACT_FILES[name][0]}.parquet"

    def read(self, name: str, days: Iterable[date] | None = None) -> DataFrame:
        """Read a table by name, optionally restricted to the given UTC days."""
        df = self.spark.read.schema(EXTRACT_FILES[name][1]).parquet(self.location(name))
        return df if days is None else filter_days(df, days, FLEET_TABLES[name].day)


Source = Store | Extract
