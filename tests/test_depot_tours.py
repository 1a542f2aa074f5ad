"""Test that each vehicle is assigned to one round trip from its nearest depot, within van capacity."""

import math
from collections import Counter

import pytest

from fleetspark import schemas
from fleetspark.analytics.collection import vehicles_to_collect
from fleetspark.analytics.depots import plan_tours
from fleetspark.queries.common import read
from fleetspark.queries.vehicles import plan_depot_tours
from tests.compare import to_records
from tests.rows import make_df

VEHICLE_SCHEMA = (
    "scooter_id string, lat double, lon double, reason string, battery_pct decimal(5,2)"
)
KM_PER_DEGREE = 6371 * math.pi / 180


def plan_stops_by_scooter(spark, vehicles, depots, **options):
    input_dfs = make_df(spark, VEHICLE_SCHEMA, vehicles), make_df(
        spark, schemas.DEPOTS, depots
    )
    return {
        stop["scooter_id"]: stop
        for stop in to_records(plan_tours(*input_dfs, **options))
    }


def test_tour_follows_square_perimeter_from_nearest_valid_depot(spark):
    invalid_depots = [
        (1, 0.0, 0.01, 0),
        (2, 0.0, 0.01, None),
        (3, None, 0.01, 5),
        (4, 91.0, 181.0, 5),
    ]
    depots = [
        *invalid_depots,
        (8, 0.0, 0.0, 9),
        (7, 0.0, 0.0, 3),
        (5, 0.1, 0.1, 9),
        (6, 10.13, 0.0, 1),
    ]
    corner_vehicles = [("a", 0.0, 0.01), ("b", 0.01, 0.01), ("c", 0.01, 0.0)]
    edge_case_vehicles = [
        ("across", 10.12, 0.0),
        ("far", 50.0, 50.0),
        ("lost", None, None),
    ]
    stops = plan_stops_by_scooter(spark, corner_vehicles + edge_case_vehicles, depots)

    assert len(stops) == 6 and stops["b"]["stop_no"] == 2
    for stop in map(stops.get, "abc"):
        assert (stop["depot_id"], stop["tour_no"]) == (7, 1)
        assert stop["leg_km"] == pytest.approx(0.01 * KM_PER_DEGREE)
        assert stop["tour_km"] == pytest.approx(0.04 * KM_PER_DEGREE)
    assert stops["across"]["depot_id"] == 6
    assert stops["across"]["tour_km"] == pytest.approx(0.02 * KM_PER_DEGREE)
    for stop in stops["far"], stops["lost"]:
        assert stop["depot_id"] is stop["tour_no"] is stop["tour_km"] is None


def test_tours_are_balanced_within_van_capacity_and_shift_limit(spark):
    vehicles = [(f"{lat}-{n}", lat, n * 1e-3) for lat in (0.0, 20.0) for n in range(10)]
    stops = plan_stops_by_scooter(
        spark, vehicles, [(1, 0.01, 0.0, 4), (2, 20.0, 0.0, 10**6)], shift_stops=6
    )
    stops_per_tour = Counter(
        (stop["depot_id"], stop["tour_no"]) for stop in stops.values()
    )
    assert stops_per_tour == {(1, 1): 4, (1, 2): 3, (1, 3): 3, (2, 1): 5, (2, 2): 5}
