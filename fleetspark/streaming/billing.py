"""Streaming trip billing, which provides fares ahead of the nightly job."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fleetspark.functions.aggregates import ridden_km
from fleetspark.functions.billing import fare
from fleetspark.operators.joins import join_lookup
from fleetspark.operators.summaries import TRIP_KEY
from fleetspark.session import materialize
from fleetspark.sources.store import Store
from fleetspark.sources.tables import UNDATED, Batch, TableSpec, first_day
from fleetspark.streaming.runtime import Run

# Partitioned by completion date, so all open trips are in the UNDATED partition.
TRIP_BILLING = TableSpec(
    "trip_billing",
    """trip_id string, scooter_id string, started_at timestamp, ended_at timestamp,
       distance_km decimal(12,3), revenue_tl decimal(12,2), completed boolean,
       completed_at timestamp""",
    key=TRIP_KEY,
    day="completed_at",
)


def stream_trip_billing(telemetry: DataFrame, store: Store, run: Run) -> StreamingQuery:
    """Maintain each trip's fare. A trip is complete once its vehicle reports after the trip's end.

    Late readings update their trip however late they arrive, and can reopen it.
    """
    # Also aggregate each reading under a null trip_id, whose end is the vehicle's last-seen time.
    trip_totals = (
        telemetry.withColumn(
            "trip_id", F.expr("explode(array_distinct(array(trip_id, NULL)))")
        )
        .groupBy(*TRIP_KEY)
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            ridden_km().alias("distance_km"),
        )
    )

    def write_batch(updates: DataFrame, _: Batch) -> None:
        table = store.table(TRIP_BILLING)
        updates = materialize(updates)
        trips = updates.filter("trip_id IS NOT NULL")
        last_seen = updates.filter("trip_id IS NULL").selectExpr(
            "scooter_id", "ended_at AS last_seen"
        )
        open_trips = table.read([UNDATED]).join(trips, list(TRIP_KEY), "left_anti")
        trips_to_bill = open_trips.select(*trips.columns).unionByName(trips)
        billed_trips = join_lookup(
            trips_to_bill, last_seen, ["scooter_id"]
        ).withColumns(
            {
                "revenue_tl": fare("distance_km"),
                "completed": F.expr("last_seen > ended_at"),
                "completed_at": F.expr("if(last_seen > ended_at, ended_at, NULL)"),
            }
        )
        table.upsert(
            billed_trips, within=table.days(since=first_day(trips, "started_at"))
        )

    return run.start(trip_totals, write_batch)
