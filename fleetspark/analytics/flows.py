"""Graph analytics over grid cells: origin-destination flows, travel times and PageRank."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.analytics.routes import trip_endpoints
from fleetspark.functions.aggregates import READING_ORDER
from fleetspark.functions.geo import CELL_DEG, TOWN_DEG, grid_index
from fleetspark.functions.times import MICROS_PER_SECOND, exact_seconds, micros_between
from fleetspark.operators.grid import (
    CELL,
    cell_from_id,
    cell_id,
    grid_cell_columns,
    cell_centre_columns,
)
from fleetspark.operators.joins import join_lookup
from fleetspark.operators.ordered import order_within_keys, previous_non_null
from fleetspark.operators.ranking import middle_values
from fleetspark.operators.summaries import TRIP_KEY, ride_cells
from fleetspark.operators.tiles import propagate_weights, shortest_times
from fleetspark.session import materialize

# Probability that a vehicle moves by a ride rather than being relocated at random by a crew.
DAMPING_FACTOR = 0.85

CELL_PAIR_KEYS = ["from_y", "from_x", "to_y", "to_x"]


def _trip_origins_and_destinations(telemetry: DataFrame) -> DataFrame:
    """Return the origin cell, destination cell and duration of trips with at least two points."""
    return (
        trip_endpoints(telemetry)
        .filter("points >= 2")
        .select(
            *grid_cell_columns("first.lat", "first.lon", name="from"),
            *grid_cell_columns("last.lat", "last.lon", name="to"),
            micros_between("first.ts", "last.ts").alias("micros"),
        )
    )


def origin_destination_flows(telemetry: DataFrame) -> DataFrame:
    """Return the trip count, exact median duration and reverse trip count for each cell pair."""
    flows = middle_values(
        _trip_origins_and_destinations(telemetry), CELL_PAIR_KEYS, "micros"
    )
    reverse_flows = flows.select(
        "to_y", "to_x", "from_y", "from_x", "value_count"
    ).toDF(*CELL_PAIR_KEYS, "reverse")
    return flows.join(reverse_flows, CELL_PAIR_KEYS, "left").select(
        *cell_centre_columns("from", name="from"),
        *cell_centre_columns("to", name="to"),
        F.col("value_count").alias("trips"),
        F.expr(
            f"(lower_middle + upper_middle) / {2 * MICROS_PER_SECOND} AS median_seconds"
        ),
        F.zeroifnull("reverse").alias("reverse_trips"),
    )


def cell_travel_times(telemetry: DataFrame) -> DataFrame:
    """Compute the shortest travel time to every visited cell from any town's most visited cell.

    An edge's cost is the median time between entering its source cell and entering its target.
    """
    cell_entry = F.expr("if(cell <=> last_cell, NULL, struct(cell, ts))")
    readings = ride_cells(telemetry).select(
        *TRIP_KEY, *READING_ORDER, cell_id().alias("cell")
    )
    lagged = (
        order_within_keys(readings, TRIP_KEY, READING_ORDER)
        .shuffled_once()
        .scan(last_cell=previous_non_null("cell"))
        .scan(last_entry=previous_non_null(cell_entry))
    )
    visits = materialize(
        lagged.rows.filter("NOT cell <=> last_cell").select(
            F.col("last_cell").alias("cell"),
            F.col("cell").alias("target"),
            micros_between("last_entry.ts", "ts").alias("micros"),
        )
    )
    costs = middle_values(visits, ["cell", "target"], "micros")
    edges = materialize(costs.selectExpr("cell", "target", "lower_middle AS cost"))

    # A town has a fixed number of cells, which bounds the size of each window partition.
    town_keys = [grid_index(axis, round(TOWN_DEG / CELL_DEG)) for axis in CELL]
    visit_rank = F.row_number().over(
        Window.partitionBy(*town_keys).orderBy(F.desc("visits"), "cell")
    )
    cells = materialize(
        visits.groupBy(F.col("target").alias("cell"))
        .agg(F.count("*").alias("visits"))
        .select("*", *cell_from_id("cell"))
        .withColumn("is_source", visit_rank == 1)
    )
    return cells.join(
        shortest_times(cells.filter("is_source"), edges), "cell", "left"
    ).select(
        *cell_centre_columns(),
        "visits",
        "is_source",
        exact_seconds(F.col("micros")).alias("travel_seconds"),
    )


def cell_pagerank(
    telemetry: DataFrame, damping_factor: float = DAMPING_FACTOR
) -> DataFrame:
    """Compute each cell's steady-state share of the fleet using PageRank over the trip graph.

    Teleportation is uniform, so the shares are proportional to the total weight that propagates
    through each cell when every cell starts with one unit.
    """
    flows = materialize(
        _trip_origins_and_destinations(telemetry)
        .groupBy(cell_id("from").alias("cell"), cell_id("to").alias("target"))
        .agg(F.count("*").alias("trips"))
    )
    cells = materialize(
        flows.selectExpr(
            "stack(2, cell, trips, 0L, target, 0L, trips) AS (cell, leaving, coming)"
        )
        .groupBy("cell")
        .agg(F.sum("leaving").alias("departures"), F.sum("coming").alias("arrivals"))
    )
    targets = cells.selectExpr("cell AS target", "departures > 0 AS leads_on")
    transition_prob = (damping_factor * F.expr("trips / departures")).alias("chance")
    edges = join_lookup(join_lookup(flows, cells, ["cell"]), targets, ["target"])
    edges = materialize(edges.select("cell", "target", "leads_on", transition_prob))

    weights = propagate_weights(cells, edges)
    share = (F.col("passed") / weights.agg(F.sum("passed")).scalar()).alias(
        "long_run_share"
    )
    ranked = cells.join(weights, "cell").select("*", *cell_from_id("cell"))
    return ranked.select(*cell_centre_columns(), "departures", "arrivals", share)
