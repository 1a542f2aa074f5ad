"""Tests for connected components, shortest paths and route planning across tile boundaries."""

import random
from itertools import pairwise, permutations
from unittest.mock import Mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetspark.analytics import collection, flows, hubs, rebalancing, routes
from fleetspark.operators import tiles
from fleetspark.operators.grid import CELL, cell_from_id, cell_id, label_connected_areas
from tests import brute_force
from tests.compare import assert_same_rows, to_records, to_sorted_tuples
from tests.rows import make_df, make_reading, make_telemetry_df, make_uuid


def label_cell_areas(spark, cells, radius_squared):
    labelled_df = label_connected_areas(
        make_df(spark, "cell_y int, cell_x int", cells), radius_squared
    )
    return labelled_df.select(*CELL, *cell_from_id("area", "root"))


def test_long_winding_chain_is_one_connected_component(spark):
    horizontal_cells = [(y, x) for y in range(-600, 601, 200) for x in range(-700, 700)]
    vertical_cells = [(y, 700 if y // 200 % 2 else -701) for y in range(-600, 600)]
    expected = [(*cell, -600, -700) for cell in horizontal_cells + vertical_cells] + [
        (5, 5, 5, 5)
    ]
    assert_same_rows(
        label_cell_areas(spark, [*horizontal_cells, *vertical_cells, (5, 5)], 2),
        expected,
    )


@pytest.mark.parametrize(("reach_squared", "density"), [(2, 0.38), (16, 0.08)])
def test_connected_components_match_flood_fill(spark, reach_squared, density):
    rng = random.Random(2)
    cells = {
        (y, x) for y in range(-40, 40) for x in range(-40, 40) if rng.random() < density
    }
    offsets = range(-4, 5)
    neighbour_offsets = [
        (dy, dx) for dy in offsets for dx in offsets if dy**2 + dx**2 <= reach_squared
    ]
    roots = {}
    for root in sorted(cells):
        stack = [root]
        while stack:
            y, x = cell = stack.pop()
            if cell in cells and cell not in roots:
                roots[cell] = root
                stack += [(y + dy, x + dx) for dy, dx in neighbour_offsets]
    assert_same_rows(
        label_cell_areas(spark, cells, reach_squared),
        [(*cell, *roots[cell]) for cell in cells],
    )


def test_shortest_path_can_leave_and_reenter_tile(spark):
    detour = [0, 100, 200, 1, 2, 300]
    edges = [(0, src, 0, dst, 1) for src, dst in pairwise(detour)] + [
        (0, 0, 0, 1, 50),
        (0, 7, 0, 0, 1),
    ]
    edges_df = make_df(
        spark, "cell_y int, cell_x int, to_y int, to_x int, cost bigint", edges
    )
    edges_df = edges_df.select(
        cell_id().alias("cell"), cell_id("to").alias("target"), "cost"
    )
    times_df = tiles.shortest_times(edges_df.filter("cost = 50"), edges_df)
    expected = [(0, x, cost) for cost, x in enumerate(detour)]
    assert_same_rows(times_df.select(*cell_from_id("cell"), "micros"), expected)


def test_pagerank_across_tile_boundary(spark):
    west, east = -0.005, 0.005
    trips = [(west, east), (east, west), (east, east)]
    readings = [
        make_reading(
            2 * trip_index + endpoint_index, trip_id=make_uuid(trip_index), lon=lon
        )
        for trip_index, endpoints in enumerate(trips)
        for endpoint_index, lon in enumerate(endpoints)
    ]
    ranks_df = flows.cell_pagerank(make_telemetry_df(spark, readings)).select(
        "departures", "long_run_share"
    )
    assert_same_rows(ranks_df, [(1, 0.5 / 1.425), (2, 1 - 0.5 / 1.425)])


def test_weight_propagation_converges_quickly_on_cross_tile_cycles(spark, monkeypatch):
    edges = [(0, 500, 0.425), (0, 1000, 0.425), (500, 0, 0.85), (1000, 0, 0.85)]
    edges_df = make_df(spark, "cell_x int, to_x int, chance double", edges)
    edges_df = edges_df.selectExpr(
        "*", "0 AS cell_y", "0 AS to_y", "true AS leads_on"
    ).select(
        cell_id().alias("cell"), cell_id("to").alias("target"), "chance", "leads_on"
    )
    materialize_spy = Mock(wraps=tiles.materialize)
    monkeypatch.setattr(tiles, "materialize", materialize_spy)
    weights_df = tiles.propagate_weights(edges_df.select("cell").distinct(), edges_df)
    hub_weight = (1 + 2 * 0.85) / (1 - 0.85**2)
    assert_same_rows(
        weights_df.select("passed"),
        [(hub_weight,), (1 + 0.425 * hub_weight,), (1 + 0.425 * hub_weight,)],
    )
    assert materialize_spy.call_count <= 6


def test_all_hubs_are_placed_for_dropoffs_within_one_metre(spark):
    dropoffs = [
        make_reading(n, trip_id=make_uuid(n), lat=41.05 + n % 11 * 1e-7)
        for n in range(60)
    ]
    hubs_df = hubs.parking_hubs(make_telemetry_df(spark, dropoffs))
    assert sorted(row["hub_no"] for row in to_records(hubs_df)) == list(range(1, 9))
    reordered_df = make_telemetry_df(spark, reversed(dropoffs)).repartition(3)
    assert to_sorted_tuples(hubs_df) == to_sorted_tuples(
        hubs.parking_hubs(reordered_df)
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 40), min_size=1, max_size=5), st.integers(0, 2**32 - 1))
def test_batched_douglas_peucker_matches_brute_force(lengths, seed):
    points = np.random.default_rng(seed).normal(size=(sum(lengths), 2)).cumsum(axis=0)
    offsets = np.cumsum([0, *lengths])
    lines = (
        [tuple(point) for point in points[start:end]]
        for start, end in pairwise(offsets)
    )
    expected = [
        point for line in lines for point in brute_force.douglas_peucker(line, 1.0)
    ]
    retained = routes.douglas_peucker(points @ [1, 1j], offsets, 1.0)
    assert [tuple(point) for point in points[retained]] == expected


def test_two_opt_paths_are_near_optimal():
    def compute_path_length(points, order):
        return np.linalg.norm(np.diff(points[list(order)], axis=0), axis=1).sum()

    rng, ratios = np.random.default_rng(3), []
    for _ in range(20):
        points = rng.uniform(0, 0.01, (6, 2))
        min_length = min(
            compute_path_length(points, order) for order in permutations(range(6))
        )
        ratios.append(
            compute_path_length(points, collection.two_opt_path(*points.T)) / min_length
        )
    assert np.mean(ratios) < 1.05


def test_each_collection_round_covers_one_cluster(spark):
    corners = [(40.95, 28.95), (40.95, 29.05), (41.05, 28.95), (41.05, 29.05)]
    vehicles = [
        (f"SC{i}", "topple", 50, lat + i * 1e-5, lon)
        for i, (lat, lon) in enumerate(corners * 5)
    ]
    schema = "scooter_id string, reason string, battery_pct decimal(5,2), lat double, lon double"
    plan = to_records(
        collection.plan_rounds(make_df(spark, schema, vehicles), capacity=5)
    )
    assert {stop["round_no"] for stop in plan} == {1, 2, 3, 4}
    assert all(stop["round_km"] < 0.02 for stop in plan)


@settings(deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 3), st.integers(0, 3)), max_size=6),
    st.integers(0, 99),
)
def test_min_cost_transport_matches_brute_force(units, seed):
    cost = np.random.default_rng(seed).integers(0, 9, (4, 4)) / 7
    sources, targets = np.array(units, int).reshape(-1, 2).T
    supply, demand = (np.bincount(nodes, minlength=4) for nodes in (sources, targets))
    flow = rebalancing.solve_min_cost_transport(cost, supply, demand)
    assert (
        (flow >= 0).all()
        and (flow.sum(1) == supply).all()
        and (flow.sum(0) == demand).all()
    )
    min_cost = min(cost[sources, list(order)].sum() for order in permutations(targets))
    assert (flow * cost).sum() == pytest.approx(min_cost)
