"""Spatial grid operations: cell indexing, neighbour joins and connected components.

A cell is identified by the integer indexes ``cell_y`` (north) and ``cell_x`` (east). Jobs use these
as grouping and join keys, and convert them to degrees only for output.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.basic import ColumnOrName
from fleetspark.functions.geo import CELL_DEG, grid_degrees, grid_index
from fleetspark.session import materialize

CELL = ("cell_y", "cell_x")

# A cell ID packs both indexes into one integer. This width supports cells of 0.0001 degrees and up.
AXIS_BITS = 22
AXIS_OFFSET = 2 ** (AXIS_BITS - 1)

# Tile side length (log2, in cells) for each connected-components pass.
TILE_BITS = (8, 12, 16, 19, AXIS_BITS)


def grid_cell_columns(
    lat: ColumnOrName = "lat",
    lon: ColumnOrName = "lon",
    size: float = CELL_DEG,
    name: str = "cell",
) -> list[Column]:
    """Return the grid index columns ``<name>_y`` and ``<name>_x`` for a position."""
    return [
        grid_index(lat, size).alias(f"{name}_y"),
        grid_index(lon, size).alias(f"{name}_x"),
    ]


def cell_centre_columns(
    cell: str = "cell", size: float = CELL_DEG, name: str = "grid"
) -> list[Column]:
    """Return the columns ``<name>_lat`` and ``<name>_lon`` for the centre of a cell."""
    return [
        grid_degrees(f"{cell}_y", size).alias(f"{name}_lat"),
        grid_degrees(f"{cell}_x", size).alias(f"{name}_lon"),
    ]


def cell_id(cell: str = "cell") -> Column:
    """Encode a cell as a single integer ID. IDs sort by latitude, then longitude."""
    y_expr = f"CAST({cell}_y AS bigint) + {AXIS_OFFSET}"
    return F.expr(f"shiftleft({y_expr}, {AXIS_BITS}) + {cell}_x + {AXIS_OFFSET}")


def cell_from_id(id_column: str, name: str = "cell") -> list[Column]:
    """Decode a cell ID into the columns ``<name>_y`` and ``<name>_x``."""
    return [
        F.expr(
            f"CAST(shiftright({id_column}, {AXIS_BITS}) - {AXIS_OFFSET} AS int) AS {name}_y"
        ),
        F.expr(
            f"CAST(({id_column} & {2**AXIS_BITS - 1}) - {AXIS_OFFSET} AS int) AS {name}_x"
        ),
    ]


def join_neighbours(
    cells_df: DataFrame,
    neighbours_df: DataFrame,
    radius_squared: int,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Join each cell to the rows of ``neighbours_df`` within the radius, as the struct ``near``.

    Cells must be unique per ``group_cols`` on both sides, which bounds the matches per cell. Each
    neighbour is replicated to the square buckets its radius overlaps (at most four).
    """
    radius = math.isqrt(radius_squared)
    bucket_size = 2 * radius + 1

    def get_buckets(axis: str) -> Column:
        return F.sequence(
            *(
                F.floor((F.col(axis) + offset) / bucket_size)
                for offset in (-radius, radius)
            )
        )

    bucketed_df = (
        neighbours_df.select(
            *group_cols, F.struct(*neighbours_df.columns).alias("near")
        )
        .withColumn("square_y", F.explode(get_buckets("near.cell_y")))
        .withColumn("square_x", F.explode(get_buckets("near.cell_x")))
    )
    return (
        cells_df.withColumn("square_y", F.floor(F.col("cell_y") / bucket_size))
        .withColumn("square_x", F.floor(F.col("cell_x") / bucket_size))
        .join(bucketed_df, [*group_cols, "square_y", "square_x"])
        .filter(
            f"pow(cell_y - near.cell_y, 2) + pow(cell_x - near.cell_x, 2) <= {radius_squared}"
        )
        .drop("square_y", "square_x")
    )


def label_connected_areas(
    cells_df: DataFrame, radius_squared: int, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add an ``area`` column holding the smallest cell ID in each cell's connected component.

    Components are resolved within map tiles, and only links that cross a tile boundary carry over
    to the next pass, which uses larger tiles. Any component therefore takes at most five passes,
    and task size is bounded by tile geometry rather than data volume.
    """
    links = (
        join_neighbours(
            cells_df, cells_df.select(*group_cols, *CELL), radius_squared, group_cols
        )
        .select(
            *group_cols, cell_id().alias("root"), cell_id("near.cell").alias("area")
        )
        .filter("root < area")
    )
    labelled_df = cells_df.withColumn("area", cell_id())
    for bits in TILE_BITS:
        axis_mask = 2**AXIS_BITS - 2**bits
        tiled_df = links.withColumn(
            "tile", F.expr(f"root & {axis_mask << AXIS_BITS | axis_mask}")
        )
        roots_df = tiled_df.groupBy(*group_cols, "tile").applyInArrow(
            _link_to_roots, links.schema
        )
        min_root = F.min("root").over(Window.partitionBy(*group_cols, "area"))
        roots_df = materialize(roots_df.withColumn("best", min_root))
        labelled_df = (
            labelled_df.join(
                roots_df.filter("root = best").drop("root"),
                [*group_cols, "area"],
                "left",
            )
            .withColumn("area", F.coalesce("best", "area"))
            .drop("best")
        )
        # If two tiles assign a cell different roots, link those roots so the next pass merges them.
        links = roots_df.filter("root != best").selectExpr(
            *group_cols, "best AS root", "root AS area"
        )
        if links.isEmpty():
            break
    return labelled_df


def smallest_linked(src: np.ndarray, dst: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the smallest node index in each node's connected component, using union-find."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        low = np.minimum(root[src], root[dst])
        high = np.maximum(root[src], root[dst])
        np.minimum.at(root, high, low)
        while (root[root] != root).any():
            root = root[root]
    return root


def _link_to_roots(links: pa.Table) -> pa.Table:
    """Replace one tile's links with a link from each cell to the smallest cell in its component."""
    cell_ids, endpoints = np.unique(
        [links["root"].to_numpy(), links["area"].to_numpy()], return_inverse=True
    )
    root = smallest_linked(*endpoints.reshape(2, -1), len(cell_ids))
    group_keys = links.take(np.zeros_like(root)).drop_columns(["root", "area", "tile"])
    return pa.table(
        [*group_keys.columns, cell_ids[root], cell_ids],
        [*group_keys.column_names, "root", "area"],
    )
