"""Run one of the fleet's jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import SparkSession

from fleetspark import schemas, settings
from fleetspark.operators import filters, shaping
from fleetspark.operators.dashboard import DEFAULT_ZOOM
from fleetspark.operators.filters import BoundingBox
from fleetspark.plans import (
    alerts,
    exports,
    ingest,
    nightly,
    reports,
    storage,
    training,
)
from fleetspark.queries.catalog import all_queries
from fleetspark.session import build_session
from fleetspark.sources.catalog import publish_tables
from fleetspark.sources.database_store import DatabaseStore
from fleetspark.sources.jsonl import (
    stream_folder,
    read_log,
    stream_log,
    stream_log_blocks,
)
from fleetspark.sources.store import Extract, Store
from fleetspark.streaming import billing, counters, delivery, incidents, intake
from fleetspark.streaming.fleet import run_fleet
from fleetspark.streaming.runtime import Run

# Maps each live table to the streaming job that updates it and the log reader for its input.
READINGS = intake.logged_telemetry
ALERTS = intake.logged_alerts
LIVE_TABLES = {
    "alert-histogram": (counters.stream_alert_histogram, ALERTS),
    "anomaly-mix": (counters.stream_anomaly_mix, ALERTS),
    "fault-codes": (counters.stream_frequent_fault_codes, ALERTS),
    "alert-episodes": (incidents.stream_alert_episodes, ALERTS),
    "anomaly-rate": (counters.stream_anomaly_rate, READINGS),
    "hotspots": (counters.stream_hotspots, READINGS),
    "vehicle-state": (counters.stream_vehicle_state, READINGS),
    "trip-billing": (billing.stream_trip_billing, READINGS),
    "silent-vehicles": (incidents.stream_silent_vehicles, READINGS),
    "unique-alerts": (intake.stream_unique_alerts, stream_log_blocks),
    "routes": (intake.stream_by_rules, stream_log),
}


def _bounding_box(text: str) -> BoundingBox:
    return BoundingBox(*map(float, text.split(",")))


# Command parameters become CLI options. Maps each parameter name to its converter and help text.
OPTIONS = {
    "store": (str, "folder of the fleet's tables"),
    "extract": (str, "folder with one <name>.parquet per exported table"),
    "source": (str, "Parquet file or folder to read"),
    "documents": (str, "folder in which indexed alerts arrive as Parquet files"),
    "log": (str, "folder of the JSON Lines log"),
    "archive": (str, "folder of the cold tier"),
    "checkpoint": (str, "folder for the stream's position and state"),
    "output": (
        str,
        "new folder for the result as Parquet; without it the first rows are shown",
    ),
    "every": (str, "keep running and look for input this often, such as '1 second'"),
    "name": (str, "which one"),
    "database": (str, "name of the catalog database"),
    "table": (str, "name of the database table"),
    "field": (str, "column to look in"),
    "value": (str, "value to look for"),
    "now": (datetime.fromisoformat, "ISO time to run as of; the present by default"),
    "since": (
        datetime.fromisoformat,
        "ISO time; where the last run stopped by default",
    ),
    "day": (date.fromisoformat, "one UTC day to process; all days by default"),
    "before": (date.fromisoformat, "first UTC day to keep hot"),
    "cutoff": (date.fromisoformat, "first UTC day that is not trained on"),
    "days": (int, "days to predict"),
    "minutes": (int, "length of the time range"),
    "zoom": (int, "zoom level of the map"),
    "limit": (int, "rows to show"),
    "viewport": (_bounding_box, "min_lat,min_lon,max_lat,max_lon"),
}

COMMANDS: dict[str, Callable[..., None]] = {}


def command(function: Callable[..., None]) -> Callable[..., None]:
    """Register a function as a CLI subcommand. It takes a SparkSession followed by its options."""
    COMMANDS[function.__name__.replace("_", "-")] = function
    return function


@command
def bootstrap(spark: SparkSession, store: str, extract: str | None = None) -> None:
    """Create any missing fleet tables and optionally load an extract into them."""
    Store(spark, store).create_tables()
    if extract:
        storage.bootstrap(Store(spark, store), Extract(spark, extract))


@command
def ingest_readings(spark: SparkSession, store: str, source: str, log: str) -> None:
    """Validate, log and store a batch of device readings."""
    ingest.ingest_readings(source, Store(spark, store), log)


@command
def replay_log(spark: SparkSession, store: str, log: str) -> None:
    """Store the readings that are in the log but not in the table."""
    ingest.replay_log(log, Store(spark, store))


@command
def summarize(spark: SparkSession, store: str, now: datetime | None = None) -> None:
    """Run the nightly job: merge yesterday's trips, hotspots and revenue."""
    nightly.run_daily_summary(Store(spark, store), now or datetime.now(UTC))


@command
def summarize_database(
    spark: SparkSession, store: str, now: datetime | None = None
) -> None:
    """The nightly job on the tables of the database at spark.fleetspark.jdbc.url."""
    database = _require_value(settings.database(spark), "set spark.fleetspark.jdbc.url")
    nightly.run_daily_summary(
        DatabaseStore(spark, store, database), now or datetime.now(UTC)
    )


@command
def publish(spark: SparkSession, store: str, database: str) -> None:
    """Register the fleet's tables in a catalog database so SQL clients can query them by name."""
    publish_tables(Store(spark, store), database)


@command
def run_all(
    spark: SparkSession,
    store: str,
    source: str,
    log: str,
    checkpoint: str,
    now: datetime | None = None,
) -> None:
    """Store, log and index new readings, bill yesterday's trips, and reconcile the outputs."""
    daily_report = run_fleet(
        source, Store(spark, store), log, checkpoint, now or datetime.now(UTC)
    )
    daily_report.orderBy("event_date").show()


@command
def backfill(spark: SparkSession, store: str) -> None:
    """Backfill empty summary tables from the full history."""
    nightly.backfill(Store(spark, store)).orderBy("report_date").show()


@command
def restate_hotspots(
    spark: SparkSession, store: str, since: datetime | None = None
) -> None:
    """Recompute hotspots for days with late-arriving readings."""
    nightly.restate_hotspots(Store(spark, store), since).groupBy(
        "change_type"
    ).count().show()


@command
def dashboard(
    spark: SparkSession,
    store: str,
    now: datetime | None = None,
    minutes: int = 15,
    viewport: BoundingBox = reports.DEFAULT_VIEWPORT,
    zoom: int = DEFAULT_ZOOM,
) -> None:
    """Write the alert dashboard's panels."""
    now = now or datetime.now(UTC)
    lookback = timedelta(minutes=minutes)
    reports.refresh_dashboard(Store(spark, store), now, lookback, viewport, zoom)


@command
def quality(spark: SparkSession, store: str) -> None:
    """Write and show the data quality report."""
    reports.write_quality_report(Store(spark, store)).show()


@command
def lookup(
    spark: SparkSession, store: str, field: str, value: str, limit: int = 10
) -> None:
    """Show the latest readings for a vehicle, trip, fault code or anomaly type."""
    telemetry = Store(spark, store).read("telemetry")
    filters.lookup_readings(telemetry, limit, **{field: value}).show(
        limit, truncate=False
    )


@command
def history(
    spark: SparkSession, store: str, field: str, value: str, output: str
) -> None:
    """Export all readings for a vehicle or trip, numbered from newest to oldest."""
    reports.look_up_history(Store(spark, store), field, value).write.parquet(output)


@command
def repair_alerts(spark: SparkSession, store: str) -> None:
    """Repair the alert store so it contains each alert exactly once."""
    alerts.repair_alerts(Store(spark, store)).groupBy("origin").count().show()


@command
def deliver_alerts(spark: SparkSession, store: str, log: str) -> None:
    """Post the log's alerts to the service at spark.fleetspark.search.url."""
    service = _require_value(
        settings.search_service(spark), "set spark.fleetspark.search.url"
    )
    results = alerts.deliver_alerts(read_log(spark, log), Store(spark, store), service)
    results.groupBy("delivered", "http_status").count().show()


@command
def export_log(
    spark: SparkSession, store: str, log: str, day: date | None = None
) -> None:
    """Export stored readings as JSON Lines."""
    exports.export_jsonl(Store(spark, store).read("telemetry", day and [day]), log)


@command
def index_documents(spark: SparkSession, store: str) -> None:
    """Rebuild the telemetry and alert indexes."""
    exports.index_documents(Store(spark, store).read("telemetry"), Store(spark, store))


@command
def load_database(
    spark: SparkSession, store: str, table: str, day: date | None = None
) -> None:
    """Append normal readings to a table of the database at spark.fleetspark.jdbc.url."""
    database = _require_value(settings.database(spark), "set spark.fleetspark.jdbc.url")
    records = shaping.to_log_records(
        Store(spark, store).read("telemetry", day and [day])
    )
    exports.load_database(records, database, table)


@command
def condense(spark: SparkSession, store: str, day: date | None = None) -> None:
    """Write five-minute summaries and ride sketches, which are retained longer than readings."""
    telemetry = Store(spark, store).read("telemetry", day and [day])
    exports.write_downsampled(telemetry, Store(spark, store))
    exports.write_ride_sketches(telemetry, Store(spark, store))


@command
def archive_telemetry(
    spark: SparkSession, store: str, archive: str, before: date
) -> None:
    """Move old telemetry partitions to cold storage."""
    storage.archive_telemetry(Store(spark, store), Store(spark, archive), before)


@command
def compact(spark: SparkSession, store: str) -> None:
    """Compact the small files created by appends and list unused folders."""
    for table in Store(spark, store).tables():
        table.compact()
        for folder in table.unused_folders():
            print(folder)


@command
def train(spark: SparkSession, store: str, cutoff: date, days: int = 1) -> None:
    """Train and save the fault, demand and battery models, and show their evaluation metrics."""
    fleet_store = Store(spark, store)
    telemetry = fleet_store.read("telemetry")
    training.train_fault_model(telemetry, fleet_store, cutoff, days)
    training.forecast_demand(telemetry, fleet_store, cutoff, days)
    training.train_drain_model(telemetry, fleet_store, cutoff)
    fleet_store.table(training.MODEL_QUALITY).read().orderBy(
        "cutoff", "model", ascending=False
    ).show()


@command
def stream_ingest(
    spark: SparkSession,
    store: str,
    source: str,
    log: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream device readings from a folder into the log and the telemetry table."""
    readings = stream_folder(spark, source, schemas.DEVICE_READINGS)
    run_config = Run(checkpoint, every)
    intake.stream_ingest(
        readings, Store(spark, store), run_config, log
    ).awaitTermination()


@command
def stream_alerts(
    spark: SparkSession, store: str, log: str, checkpoint: str, every: str | None = None
) -> None:
    """Stream the log and forward its anomalies."""
    intake.stream_alerts(
        log, Store(spark, store), Run(checkpoint, every)
    ).awaitTermination()


@command
def stream_deliveries(
    spark: SparkSession, store: str, log: str, checkpoint: str, every: str | None = None
) -> None:
    """Stream the log and post its alerts to the service at spark.fleetspark.search.url."""
    service = _require_value(
        settings.search_service(spark), "set spark.fleetspark.search.url"
    )
    run_config = Run(checkpoint, every)
    delivery.stream_deliveries(
        log, Store(spark, store), run_config, service
    ).awaitTermination()


@command
def stream_table(
    spark: SparkSession,
    store: str,
    name: str,
    log: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Stream the log and update the named live table."""
    job, read_stream = _require_value(
        LIVE_TABLES.get(name), f"choose one of: {', '.join(LIVE_TABLES)}"
    )
    job(
        read_stream(spark, log), Store(spark, store), Run(checkpoint, every)
    ).awaitTermination()


@command
def stream_undelivered(
    spark: SparkSession,
    store: str,
    source: str,
    documents: str,
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Track anomalies that never reached the alert index."""
    telemetry = stream_folder(spark, source, schemas.TELEMETRY)
    indexed = stream_folder(spark, documents, schemas.SEARCH_DOCUMENTS)
    fleet_store = Store(spark, store)
    run_config = Run(checkpoint, every)
    incidents.stream_undelivered_alerts(
        telemetry, indexed, fleet_store, run_config
    ).awaitTermination()


@command
def query(
    spark: SparkSession, name: str, extract: str, output: str | None = None
) -> None:
    """Run a named query on an extract."""
    queries = all_queries()
    result = _require_value(queries.get(name), f"choose one of: {', '.join(queries)}")(
        spark, extract
    )
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _require_value[T](value: T | None, error_message: str) -> T:
    if value is None:
        raise SystemExit(error_message)
    return value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all registered commands."""
    parser = argparse.ArgumentParser(prog="fleetspark", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, function in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=function.__doc__, description=function.__doc__
        )
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            converter, help_text = OPTIONS[parameter.name]
            subparser.add_argument(
                f"--{parameter.name}",
                type=converter,
                help=help_text,
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    COMMANDS[options.pop("command")](spark or build_session(), **options)
