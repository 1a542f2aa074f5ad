"""Reconstruct, measure and simplify trip routes from GPS readings."""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetspark.functions.aggregates import READING_ORDER, earliest, latest, ridden_km
from fleetspark.functions.geo import great_circle_km, is_located
from fleetspark.operators.filters import filter_on_trip
from fleetspark.operators.joins import join_lookup
from fleetspark.operators.ordered import (
    next_non_null,
    order_within_keys,
    previous_non_null,
    row_number,
)
from fleetspark.operators.summaries import TRIP_KEY
from fleetspark.session import materialize

# Maximum distance from a dropped point to the simplified route, in degrees (about 15 m).
ROUTE_TOLERANCE_DEG = 0.00015
# Maximum number of points in a route chunk that is simplified within a single task.
MAX_CHUNK_POINTS = 20_000
# A split is lopsided if its smaller side is below this fraction of the chunk. After this many
# lopsided splits, ``_split_chunks`` prefers more balanced ones.
LOPSIDED_SHARE, LOPSIDED_SPLITS = 1 / 16, 16


def trip_endpoints(telemetry: DataFrame) -> DataFrame:
    """Return each trip's number of GPS fixes (``points``) and its ``first`` and ``last`` fix."""
    return (
        filter_on_trip(telemetry, located=True)
        .groupBy(*TRIP_KEY)
        .agg(
            F.count("*").alias("points"),
            earliest("lat", "lon").alias("first"),
            latest("lat", "lon").alias("last"),
        )
    )


def fill_gps_gaps(telemetry: DataFrame) -> DataFrame:
    """Estimate missing positions in trip readings from the previous and next GPS fixes."""
    fix = F.when(
        is_located(), F.struct(F.unix_micros("ts").alias("micros"), "lat", "lon")
    )
    ordered = order_within_keys(
        filter_on_trip(telemetry).withColumn("fix", fix), TRIP_KEY, READING_ORDER
    )
    gaps = ordered.scan(
        before=previous_non_null("fix"), after=next_non_null("fix")
    ).rows.filter("fix IS NULL")
    fraction = "coalesce(try_divide(unix_micros(ts) - before.micros, after.micros - before.micros), 0)"
    estimates = (
        f"""coalesce(before.{axis} + (after.{axis} - before.{axis}) * {fraction},
                     before.{axis}, after.{axis}) AS est_{axis}"""
        for axis in ("lat", "lon")
    )
    method_sql = """
        CASE WHEN before IS NOT NULL AND after IS NOT NULL THEN 'interpolated'
             WHEN before IS NOT NULL OR after IS NOT NULL THEN 'carried'
             ELSE 'none'
        END AS method"""
    return gaps.selectExpr("event_id", *TRIP_KEY, "ts", method_sql, *estimates)


def route_points(telemetry: DataFrame) -> DataFrame:
    """Number each trip's GPS fixes in time order and add the distance from the previous fix."""
    point = F.struct("lat", "lon")
    ordered = order_within_keys(
        filter_on_trip(telemetry, located=True), TRIP_KEY, READING_ORDER
    )
    points = ordered.scan(
        point_no=row_number(), last_point=previous_non_null(point)
    ).rows
    leg_km = F.zeroifnull(great_circle_km(F.col("last_point"), point)).alias("leg_km")
    return points.select(*TRIP_KEY, "point_no", "event_id", "ts", "lat", "lon", leg_km)


def route_lengths(points: DataFrame, telemetry: DataFrame) -> DataFrame:
    """Return each route's endpoints and its path, great-circle and odometer distances."""
    routes = points.groupBy(*TRIP_KEY).agg(
        F.count("*").alias("points"),
        F.min_by("lat", "point_no").alias("start_lat"),
        F.min_by("lon", "point_no").alias("start_lon"),
        F.max_by("lat", "point_no").alias("end_lat"),
        F.max_by("lon", "point_no").alias("end_lon"),
        F.sum("leg_km").alias("route_km"),
    )
    start, end = (
        F.expr(f"struct({prefix}_lat AS lat, {prefix}_lon AS lon)")
        for prefix in ("start", "end")
    )
    odometers = (
        filter_on_trip(telemetry)
        .groupBy(*TRIP_KEY)
        .agg(ridden_km().alias("odometer_km"))
    )
    return routes.withColumn("straight_km", great_circle_km(start, end)).join(
        odometers, list(TRIP_KEY)
    )


def simplify_routes(
    points: DataFrame,
    tolerance: float = ROUTE_TOLERANCE_DEG,
    max_chunk_points: int = MAX_CHUNK_POINTS,
) -> DataFrame:
    """Simplify each route with Douglas-Peucker and return the retained points.

    Route length is unbounded, since a device may never end its trip. Long routes are first split
    with distributed aggregations until each chunk is within the tolerance or has at most
    ``max_chunk_points`` points. Each chunk is then simplified within a single task.

    The result matches simplifying the whole route, unless a chunk is still oversized after
    ``LOPSIDED_SPLITS`` lopsided splits, as in a long zigzag. Such a chunk is split in its middle
    half (see ``_split_chunks``), so different points may be kept. The tolerance holds either way.
    """

    @F.arrow_udf("array<boolean>")
    def compute_keep_mask(lat: pa.Array, lon: pa.Array) -> pa.Array:
        offsets = np.concatenate([[0], np.cumsum(lat.value_lengths().to_numpy())])
        coords = lon.flatten().to_numpy() + 1j * lat.flatten().to_numpy()
        return pa.ListArray.from_arrays(
            offsets, douglas_peucker(coords, offsets, tolerance)
        )

    points = materialize(
        points.select(
            *TRIP_KEY, F.struct("point_no", "event_id", "lat", "lon").alias("point")
        )
    )
    return (
        _chunk_routes(points, tolerance, max(max_chunk_points, 2))
        .groupBy(*TRIP_KEY, "piece")
        .agg(F.sort_array(F.collect_list("point")).alias("point"))
        .withColumn("is_kept", compute_keep_mask("point.lat", "point.lon"))
        .select(*TRIP_KEY, "piece", F.inline(F.arrays_zip("point", "is_kept")))
        .filter("is_kept AND (piece = 1 OR point.point_no > piece)")
        .select(*TRIP_KEY, "point.*")
        .withColumn("point_no", F.col("point_no").cast("int"))
    )


def _chunk_routes(points: DataFrame, tolerance: float, max_points: int) -> DataFrame:
    """Split routes into chunks of at most ``max_points`` candidate points.

    The chunk id, ``piece``, is the number of its first point, shared with the previous chunk.
    """
    long_routes = materialize(
        points.filter(f"point.point_no = 1 OR point.point_no > {max_points}")
        .groupBy(*TRIP_KEY)
        .agg(
            F.min("point").alias("first"),
            F.max("point").alias("last"),
            F.lit(0).alias("lopsided"),
        )
        .filter("last.point_no > 1")
    )
    if long_routes.isEmpty():
        return points.withColumn("piece", F.lit(1))
    needs_split = F.expr(f"is_bent AND last.point_no - first.point_no >= {max_points}")
    chunks = join_lookup(points, long_routes, TRIP_KEY, "left").withColumn(
        "is_bent", F.isnotnull("last")
    )
    finished = []
    while True:
        finished.append(
            chunks.filter(~needs_split).selectExpr(
                *TRIP_KEY, "nvl(first.point_no, 1) AS piece", "point"
            )
        )
        if chunks.filter(needs_split).isEmpty():
            return reduce(DataFrame.union, finished)
        chunks = materialize(_split_chunks(chunks.filter(needs_split), tolerance))


def _split_chunks(chunks: DataFrame, tolerance: float) -> DataFrame:
    """Split each chunk at its farthest point, or keep only its endpoints if within tolerance.

    A regular zigzag would shrink by only one vertex per pass. After many lopsided splits, the
    farthest point in the chunk's middle half is preferred, provided it also exceeds the tolerance.
    """
    fraction = "(point.point_no - first.point_no) / (last.point_no - first.point_no)"
    split_priority = F.struct(
        F.expr(f"lopsided >= {LOPSIDED_SPLITS} AND abs({fraction} - 0.5) <= 0.25"),
        _distance_to_chord(),
        -F.col("point.point_no"),
        F.expr(f"int(abs({fraction} - 0.5) > {0.5 - LOPSIDED_SHARE}) AS lopsided"),
        "point",
    )
    candidates = chunks.filter(_distance_to_chord() > tolerance)
    splits = materialize(
        candidates.groupBy(*TRIP_KEY, "first").agg(F.max(split_priority).alias("split"))
    )
    bounds_sql = """
        if(split IS NULL, array(struct(first, last)),
           array(struct(first, split.point AS last), struct(split.point AS first, last)))"""
    return (
        join_lookup(chunks, splits, [*TRIP_KEY, "first"], "left")
        .filter(
            "split IS NOT NULL OR point.point_no IN (first.point_no, last.point_no)"
        )
        .selectExpr(
            *TRIP_KEY,
            "point",
            "lopsided + split.lopsided AS lopsided",
            "split IS NOT NULL AS is_bent",
            f"inline({bounds_sql})",
        )
        .filter("point.point_no BETWEEN first.point_no AND last.point_no")
    )


def _distance_to_chord() -> Column:
    """Return the distance from ``point`` to the segment between ``first`` and ``last``."""
    x, y, chord_x, chord_y = (
        F.col(f"{end}.{axis}") - F.col(f"first.{axis}")
        for end in ("point", "last")
        for axis in ("lon", "lat")
    )
    fraction = F.try_divide(
        x * chord_x + y * chord_y, chord_x * chord_x + chord_y * chord_y
    )
    fraction = F.least(F.greatest(fraction, F.lit(0.0)), F.lit(1.0))
    return F.hypot(x - fraction * chord_x, y - fraction * chord_y)


def douglas_peucker(
    points: np.ndarray, offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a boolean mask of the points to keep for a batch of polylines.

    Points are complex numbers, and polyline ``i`` is ``offsets[i]:offsets[i + 1]``. Each iteration
    measures the distance from every pending point to the chord between its retained neighbours,
    then splits each chord at its farthest point if that distance exceeds the tolerance.
    """
    first = np.repeat(offsets[:-1], np.diff(offsets))
    last = np.repeat(offsets[1:] - 1, np.diff(offsets))
    index = np.arange(len(points))
    keep = (index == first) | (index == last)
    pending = ~keep
    while pending.any():
        index = index[pending]
        first = first[pending]
        last = last[pending]
        distance = _distance_to_segment(points[index], points[first], points[last])
        is_new_chord = np.diff(first, prepend=-1) != 0
        starts = np.flatnonzero(is_new_chord)
        chord_id = np.cumsum(is_new_chord) - 1
        max_distance = np.maximum.reduceat(distance, starts)[chord_id]
        split = np.minimum.reduceat(
            np.where(distance == max_distance, index, len(points)), starts
        )[chord_id]
        keep[split[max_distance > tolerance]] = True
        first = np.where(index > split, split, first)
        last = np.where(index < split, split, last)
        pending = (max_distance > tolerance) & (index != split)
    return keep


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    chord, offset = end - start, point - start
    fraction = np.divide(
        offset, chord, out=np.zeros_like(offset), where=chord != 0
    ).real
    return np.abs(offset - np.clip(fraction, 0, 1) * chord)
