"""Exact similarity search for vector groups too large for a single window or task.

Vectors are sorted and partitioned into blocks. A cell is the subset of a ``crowd`` within one
block, summarized by a pivot and an angular radius. For two cells, the triangle inequality may prove
that all or none of their pairs are linked; otherwise one task compares them. Individual vector
pairs are never shuffled.
"""

import math
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.prefix_sums import with_prefix_sums
from fleetspark.llm.vectors import as_matrix
from fleetspark.operators.grid import smallest_linked
from fleetspark.operators.joins import join_salted
from fleetspark.session import materialize

# Cosines this close to the threshold are recomputed so the result does not depend on batching.
COSINE_TOLERANCE = 1e-9
# Allows for angle rounding error, in radians, which is largest for cosines close to 1.
ANGLE_TOLERANCE = 1e-5
STRIP_ROWS = 256


def count_neighbours(
    members: DataFrame, min_cosine: float, block_rows: int, rows_at_once: int
) -> DataFrame:
    """Return each ``node``, its ``root`` and ``partners``, the sum of its neighbours' ``copies``.

    Counts are exact over all pairs of members with the same root. Each shuffle is limited to
    roughly ``rows_at_once`` vectors.
    """

    def cosine_similarity(vectors: pa.Array, root_vectors: pa.Array) -> pa.Array:
        left, right = np.split(
            _normalize_rows(rescale_vectors(pa.concat_arrays([vectors, root_vectors]))),
            2,
        )
        return pa.array(np.einsum("ij,ij->i", left, right))

    # Members at a similar distance from the root share a cell, which keeps cell radii small.
    roots = members.filter("node = root").selectExpr("root", "vector AS first")
    root_similarity = F.arrow_udf(cosine_similarity, "double")("vector", "first").alias(
        "to_root"
    )
    members = join_salted(members, roots, ["root"]).select(
        *members.columns, F.col("root").alias("crowd"), root_similarity
    )
    members = _assign_blocks(members, ["root", "to_root", "node"], block_rows)
    cell_pairs = _candidate_cell_pairs(members, min_cosine)

    symmetric_pairs_expr = (
        "stack(2, low, high_copies, high, low_copies) AS (block, proved)"
    )
    inferred_counts = cell_pairs.filter("all_linked").selectExpr(
        "crowd AS root", symmetric_pairs_expr
    )
    inferred_counts = inferred_counts.groupBy("root", "block").agg(
        F.sum("proved").alias("proved")
    )
    pairwise_counts = _compare_blocks(
        members,
        cell_pairs.filter("NOT all_linked"),
        lambda rows: _count_block_neighbours(rows, min_cosine),
        "node long, root long, block long, partners long",
        rows_at_once,
    )
    return (
        pairwise_counts.groupBy("node", "root", "block")
        .agg(F.sum("partners").alias("partners"))
        .join(inferred_counts, ["root", "block"], "left")
        .selectExpr("node", "root", "partners + coalesce(proved, 0) AS partners")
    )


def links_between_groups(
    members: DataFrame, min_cosine: float, block_rows: int, rows_at_once: int
) -> DataFrame:
    """Return links (``a``, ``b``) between roots that connect all groups with similar members."""
    members = _assign_blocks(
        members.withColumn("crowd", F.lit(0)), ["root", "node"], block_rows
    )
    cell_pairs = _candidate_cell_pairs(members, min_cosine).filter("NOT one_group")
    return _compare_blocks(
        members,
        cell_pairs,
        lambda rows: _find_block_links(rows, min_cosine),
        "a long, b long",
        rows_at_once,
    )


def rescale_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Scale vectors by powers of two so that their squares neither overflow nor underflow."""
    matrix = as_matrix(vectors)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def meets_cosine_threshold(
    left: np.ndarray, right: np.ndarray, min_cosine: float
) -> np.ndarray:
    """Return a mask of the (``left``, ``right``) row pairs with cosine at least ``min_cosine``."""
    cosines = _normalize_rows(left) @ _normalize_rows(right).T
    is_similar = cosines >= min_cosine - COSINE_TOLERANCE
    is_borderline = is_similar & (cosines < min_cosine + COSINE_TOLERANCE)
    for row in np.flatnonzero(is_borderline.any(axis=1)):
        right_vectors = right[is_borderline[row]]
        left_vectors = np.tile(left[row], (len(right_vectors), 1))
        sq_norm_products = np.einsum(
            "ij,ij->i", left_vectors, left_vectors
        ) * np.einsum("ij,ij->i", right_vectors, right_vectors)
        dot_products = np.einsum("ij,ij->i", left_vectors, right_vectors)
        is_similar[row, is_borderline[row]] = (
            dot_products / np.sqrt(sq_norm_products) >= min_cosine
        )
    return is_similar


def _assign_blocks(
    members: DataFrame, sort_cols: list[str], block_rows: int
) -> DataFrame:
    block_expr = f"rows_before DIV {block_rows} AS block"
    columns = ["node", "root", "crowd", "copies", "vector", "rows_before", block_expr]
    return with_prefix_sums(members, sort_cols).selectExpr(*columns)


def _candidate_cell_pairs(members: DataFrame, min_cosine: float) -> DataFrame:
    """Return the block pairs (``low``, ``high``) that may contain links, per ``crowd``.

    ``all_linked`` is true if every vector pair across the two cells is guaranteed to be linked.
    """
    schema = """
        crowd long, block long, copies long, first_root long, last_root long,
        pivot array<double>, radius double"""
    cells = materialize(members.groupBy("block").applyInArrow(_boundary_cells, schema))
    low_cells, high_cells = (
        cells.toDF("crowd", side, *(f"{side}_{name}" for name in cells.columns[2:]))
        for side in ("low", "high")
    )
    low_cells = (
        low_cells.withColumn("last", F.max("low").over(Window.partitionBy("crowd")))
        .filter("low < last")
        .repartition("low")
        .withColumn("high", F.expr("explode(sequence(low + 1, last))"))
    )
    products = "zip_with(low_pivot, high_pivot, (x, y) -> nvl(x * y, 0))"
    pivot_angle = F.expr(
        f"acos(greatest(-1, least(1, aggregate({products}, 0D, (x, y) -> x + y))))"
    )
    radius_sum = F.expr("low_radius + high_radius") + ANGLE_TOLERANCE
    max_angle = math.acos(min_cosine)
    return materialize(
        low_cells.join(high_cells, ["crowd", "high"])
        .filter(pivot_angle - radius_sum <= max_angle)
        .withColumn("all_linked", pivot_angle + radius_sum <= max_angle)
        .withColumn("one_group", F.expr("low_first_root = high_last_root"))
        .select(
            "crowd",
            "low",
            "high",
            "low_copies",
            "high_copies",
            "all_linked",
            "one_group",
        )
    )


def _boundary_cells(block: pa.Table) -> pa.Table:
    """Summarize a block's first and last cells. Only their groups can span multiple blocks."""
    group_ids, cells = block["crowd"].to_numpy(), []
    for group_id in {int(group_ids.min()), int(group_ids.max())}:
        rows = block.filter(group_ids == group_id)
        unit_vectors = _normalize_rows(rescale_vectors(rows["vector"]))
        vector_sum = unit_vectors.sum(axis=0)
        norm = np.linalg.norm(vector_sum)
        pivot = vector_sum / norm if norm > COSINE_TOLERANCE else unit_vectors[0]
        cells.append(
            {
                "crowd": group_id,
                "block": rows["block"][0].as_py(),
                "copies": int(rows["copies"].to_numpy().sum()),
                "first_root": int(rows["root"].to_numpy().min()),
                "last_root": int(rows["root"].to_numpy().max()),
                "pivot": pivot.tolist(),
                "radius": math.acos(np.clip((unit_vectors @ pivot).min(), -1, 1)),
            }
        )
    return pa.Table.from_pylist(cells)


def _compare_blocks(
    members: DataFrame,
    cell_pairs: DataFrame,
    compare: Callable[[pa.Table], pa.Table],
    schema: str,
    rows_at_once: int,
) -> DataFrame:
    """Apply ``compare`` to the sorted rows of each block and of each cell pair."""
    symmetric_pairs_expr = "stack(2, low, high, high, low) AS (block, other)"
    paired_blocks = cell_pairs.selectExpr("crowd", symmetric_pairs_expr).groupBy(
        "crowd", "block"
    )
    paired_blocks = materialize(
        paired_blocks.agg(F.collect_list("other").alias("others"))
    )
    target_blocks_expr = "explode(array_append(nvl(others, array()), block)) AS other"
    replicated = (
        members.join(paired_blocks, ["crowd", "block"], "left")
        .selectExpr(*members.columns, target_blocks_expr)
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("crowd", "other")
    )
    num_jobs = math.ceil(replicated.count() / max(rows_at_once, 1)) or 1
    batches = (
        replicated.filter(f"(low + high) % {num_jobs} = {job}")
        for job in range(num_jobs)
    )
    results = (
        batch.groupBy("low", "high").applyInArrow(
            lambda rows: compare(rows.sort_by("rows_before")), schema
        )
        for batch in batches
    )
    return reduce(DataFrame.union, map(materialize, results))


def _iter_strips(rows: pa.Table) -> Iterator[tuple[slice, int]]:
    """Yield row slices of the first block, each with the index at which its comparisons start.

    That index is the start of the second block or, if there is only one block, of the slice itself.
    """
    blocks = rows["block"].to_numpy()
    first_block_end = np.searchsorted(blocks, blocks[0], "right")
    for start in range(0, first_block_end, STRIP_ROWS):
        compare_start = start if first_block_end == len(rows) else first_block_end
        yield slice(start, min(start + STRIP_ROWS, first_block_end)), compare_start


def _count_block_neighbours(rows: pa.Table, min_cosine: float) -> pa.Table:
    matrix = rescale_vectors(rows["vector"])
    neighbour_counts = np.zeros(len(rows), np.int64)
    roots = rows["root"].to_numpy()
    copies = rows["copies"].to_numpy()
    for strip, compare_start in _iter_strips(rows):
        candidates = slice(
            compare_start, np.searchsorted(roots, roots[strip][-1], "right")
        )
        is_link = meets_cosine_threshold(matrix[strip], matrix[candidates], min_cosine)
        is_link &= np.triu(
            roots[strip, None] == roots[candidates], strip.start - compare_start + 1
        )
        neighbour_counts[strip] += np.einsum("ij,j->i", is_link, copies[candidates])
        neighbour_counts[candidates] += np.einsum("ij,i->j", is_link, copies[strip])
    return rows.select(["node", "root", "block"]).append_column(
        "partners", pa.array(neighbour_counts)
    )


def _find_block_links(rows: pa.Table, min_cosine: float) -> pa.Table:
    matrix = rescale_vectors(rows["vector"])
    roots, root_indices = np.unique(rows["root"].to_numpy(), return_inverse=True)
    components = np.arange(len(roots))
    for strip, compare_start in _iter_strips(rows):
        left = components[root_indices[strip]]
        right = components[root_indices[compare_start:]]
        is_disconnected = left[:, None] != right
        if is_disconnected.any():
            a, b = np.nonzero(
                is_disconnected
                & meets_cosine_threshold(
                    matrix[strip], matrix[compare_start:], min_cosine
                )
            )
            components = smallest_linked(left[a], right[b], len(roots))[components]
    return pa.table({"a": roots, "b": roots[components]}).filter(
        roots != roots[components]
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
