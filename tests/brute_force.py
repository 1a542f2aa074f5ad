"""Brute-force Python reference implementations of logic that SQL cannot express."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq

Point = tuple[float, float]


def load(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_by(
    rows: Iterable[dict], key: Callable[[dict], Hashable]
) -> dict[Hashable, list[dict]]:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def is_non_blank(text: str | None) -> bool:
    return bool(text and text.strip(" \t\n\r\f\v"))


def has_valid_position(row: dict | None) -> bool:
    if row is None or row["lat"] is None or row["lon"] is None:
        return False
    return abs(row["lat"]) <= 90 and abs(row["lon"]) <= 180


def snap_to_grid(coordinate: float | Decimal, cell_size: str = "0.005") -> Decimal:
    return (Decimal(str(coordinate)) / Decimal(cell_size)).quantize(
        1, ROUND_HALF_UP
    ) * Decimal(cell_size)


def cell(row: dict, cell_size: str = "0.005") -> tuple[Decimal, Decimal]:
    return snap_to_grid(row["lat"], cell_size), snap_to_grid(row["lon"], cell_size)


def routes(readings: Iterable[dict]) -> dict[tuple[str, str], list[dict]]:
    trip_readings = (
        row for row in readings if row["trip_id"] and has_valid_position(row)
    )
    sorted_readings = sorted(
        trip_readings, key=lambda row: (row["ts"], row["event_id"])
    )
    return group_by(sorted_readings, lambda row: (row["trip_id"], row["scooter_id"]))


def distance_to_segment(point: Point, start: Point, end: Point) -> float:
    (px, py), (ax, ay), (bx, by) = point, start, end
    squared_length = (bx - ax) ** 2 + (by - ay) ** 2
    fraction = (
        ((px - ax) * (bx - ax) + (py - ay) * (by - ay)) / squared_length
        if squared_length
        else 0
    )
    fraction = min(max(fraction, 0), 1)
    return math.dist(point, (ax + fraction * (bx - ax), ay + fraction * (by - ay)))


def douglas_peucker(line: list[Point], tolerance: float) -> list[Point]:
    distances = [distance_to_segment(point, line[0], line[-1]) for point in line]
    if max(distances) <= tolerance:
        return line[:1] + line[1:][-1:]
    split_index = distances.index(max(distances))
    first_half = douglas_peucker(line[: split_index + 1], tolerance)
    return first_half[:-1] + douglas_peucker(line[split_index:], tolerance)


def area_under_curve(rows: list[dict], score_col: str, label_col: str) -> float:
    positives, negatives = (
        [row[score_col] for row in rows if row[label_col] is label]
        for label in (True, False)
    )
    return sum((a > b) + (a == b) / 2 for a in positives for b in negatives) / (
        len(positives) * len(negatives)
    )


def root_mean_square(errors: Iterable[float]) -> float:
    errors = list(errors)
    return math.sqrt(sum(error**2 for error in errors) / len(errors))
