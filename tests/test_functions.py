"""Tests for column expressions, focusing on rounding and boundary cases."""

import json
import math
from datetime import date, datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from fleetspark import functions, schemas
from fleetspark.functions.basic import rounded_ratio
from fleetspark.functions.geo import great_circle_km
from fleetspark.functions.times import bucket_start, format_utc
from fleetspark.operators.dashboard import choose_bucket_interval
from tests.brute_force import snap_to_grid
from tests.compare import to_sorted_tuples
from tests.rows import parse_utc, make_df, make_reading


@pytest.mark.parametrize("size", ["0.005", "0.0001", "0.25", "0.003"])
def test_snap_to_grid_uses_decimal_rounding_at_and_near_ties(spark, size):
    num_cells = int(180 / float(size))
    ties = [
        float((n + Decimal("0.5")) * Decimal(size))
        for n in range(-num_cells, num_cells, num_cells // 700)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (-200, 200)
    ]
    values = [*ties, *near_ties, 0.0, 29.0175]
    coordinates_df = make_df(spark, "x double", zip(values))
    snapped_df = coordinates_df.select("x", functions.snap_to_grid("x", float(size)))
    assert dict(to_sorted_tuples(snapped_df)) == {
        value: snap_to_grid(value, size) for value in values
    }


def test_snap_to_grid_returns_null_for_invalid_coordinates(spark):
    invalid_df = make_df(spark, "x double", zip([None, math.nan, math.inf, -1e300]))
    assert (
        to_sorted_tuples(invalid_df.select(functions.snap_to_grid("x")))
        == [(None,)] * 4
    )


def test_fares_are_exact_for_every_metre(spark):
    distances_df = spark.range(5_000).selectExpr(
        "CAST(id * 0.001 AS decimal(10,3)) AS km"
    )
    for km, fare in to_sorted_tuples(distances_df.select("km", functions.fare("km"))):
        assert fare == (5 + Decimal("3.5") * km).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )


def test_null_or_negative_distance_returns_base_fare(spark):
    distances_df = make_df(spark, "km decimal(10,3)", zip([None, -2]))
    assert (
        to_sorted_tuples(distances_df.select(functions.fare("km", base=4.2)))
        == [(Decimal("4.20"),)] * 2
    )


@pytest.mark.parametrize(
    ("total", "count", "mean"),
    [
        ("10.000", 20_001, "0.000"),
        ("0.001", 2, "0.001"),
        ("-0.001", 2, "-0.001"),
        ("1", 0, None),
    ],
)
def test_ratios_are_rounded_once(spark, total, count, mean):
    ratio = rounded_ratio(F.lit(Decimal(total)), F.lit(count), 3)
    assert spark.range(1).select(ratio).first()[0] == (mean and Decimal(mean))


def test_speed_to_km_scales_with_sampling_interval(spark):
    speed = F.lit(Decimal("1.80"))
    distances = (functions.speed_to_km(speed, seconds) for seconds in (1, 0.9999, 30))
    result_df = spark.range(1).select(*distances)
    assert tuple(result_df.first()) == (
        Decimal("0.001"),
        Decimal("0.000"),
        Decimal("0.015"),
    )


def test_only_ascii_whitespace_is_blank(spark):
    expected = {
        None: False,
        "": False,
        " \t\n\r\f\v": False,
        "\u00a0": True,
        " x ": True,
    }
    text_df = make_df(spark, "text string", zip(expected))
    assert (
        dict(to_sorted_tuples(text_df.select("text", functions.is_present("text"))))
        == expected
    )


@pytest.mark.parametrize(
    "moment", ["2025-10-05 23:59:59.999999", "1969-12-31 23:00:00.5"]
)
def test_time_functions_use_utc(spark, moment):
    df = make_df(spark, "ts timestamp", [(parse_utc(moment),)])
    result_df = df.select(
        functions.utc_date("ts"), bucket_start("ts", 3600), format_utc("ts")
    )
    assert to_sorted_tuples(result_df) == [
        (parse_utc(moment).date(), parse_utc(moment[:13]), moment[:19])
    ]


def test_report_day_is_previous_utc_day():
    utc_plus_3 = timezone(timedelta(hours=3))
    assert functions.report_day(datetime(2025, 10, 6, 2)) == date(2025, 10, 5)
    assert functions.report_day(datetime(2025, 10, 6, 2, tzinfo=utc_plus_3)) == date(
        2025, 10, 4
    )


def test_map_tiles(spark):
    points_df = make_df(
        spark, "lat double, lon double", [(41.06, 29.0), (0.0, 0.0), (85.05, -180.0)]
    )
    tiles_df = points_df.select(*functions.map_tile("lat", "lon", 12))
    assert to_sorted_tuples(tiles_df) == [(0, 0), (2048, 2048), (2377, 1534)]


def test_great_circle_distances(spark):
    def compute_distance_km(*endpoints):
        start, end = (
            F.expr(f"struct(double({lat}) AS lat, double({lon}) AS lon)")
            for lat, lon in endpoints
        )
        return spark.range(1).select(great_circle_km(start, end)).first()[0]

    assert compute_distance_km((41.05, 29), (41.05, 29)) == 0
    assert compute_distance_km((12, 0), (-12, 180)) == pytest.approx(math.pi * 6371)
    assert compute_distance_km((0, 0), ("NULL", 0)) is None


def test_readings_are_encoded_with_nulls_and_microseconds(spark):
    reading_df = make_df(spark, schemas.READING, [make_reading(0, anomaly_type="ısı")])
    line = reading_df.select(functions.encode_reading()).first()[0]
    assert '"ısı"' in line
    assert json.loads(line)["timestamp"] == "2025-10-05T12:00:00.000000+00:00"
    assert json.loads(line)["trip_id"] is None


@pytest.mark.parametrize(
    ("minutes", "width"), [(15, 30), (25, 30), (26, 60), (10**6, 86400)]
)
def test_bucket_interval_scales_with_time_range(minutes, width):
    assert choose_bucket_interval(timedelta(minutes=minutes)) == width
