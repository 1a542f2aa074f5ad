"""Graph algorithms over grid cells, spatially partitioned into tiles.

Rides are short, so nearly all links stay within a small map tile. Each task solves its tile to
convergence, and only updates that cross a tile boundary are shuffled into the next iteration. This
takes a few iterations, where advancing one hop at a time would take dozens to hundreds. A tile has
a fixed number of cells and there is one link per cell pair, so task size depends on the map rather
than on traffic volume.

Links are directed edges from ``cell`` to ``target``, both cell ids.
"""

from collections.abc import Callable, Sequence
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.operators.grid import cell_from_id
from fleetspark.session import materialize

TILE_CELLS = 60
# Tile boundaries shift by a third of a tile per iteration. An area up to that size that is split
# in one iteration falls entirely within a tile in one of the next two.
TILE_SHIFT = TILE_CELLS // 3

UNREACHED = np.iinfo(np.int64).max

# Convergence threshold on the total residual weight. Each cell starts with a weight of 1.
WEIGHT_TOLERANCE = 1e-9
# Anderson acceleration: the history size, and the regularization that keeps the system well-posed.
BLENDED_PASSES = 8
BLEND_DAMPING = 1e-10


def shortest_times(sources: DataFrame, links: DataFrame) -> DataFrame:
    """Find the minimum total ``cost`` from any source ``cell`` to each reachable cell.

    The cost is returned in the ``micros`` column.
    """
    min_micros = F.min("micros").alias("micros")
    # A cell leaves the frontier once its outgoing links have been relaxed with its minimum time.
    is_relaxed = F.expr(
        "min(micros) <=> min(micros) FILTER (WHERE followed) AS followed"
    )
    best_times = sources.selectExpr("cell", "0L AS micros", "false AS followed")
    for iteration in count():
        frontier = best_times.filter("NOT followed")
        if frontier.isEmpty():
            return best_times.drop("followed")
        updates = _solve_tiles(frontier, links, iteration, _shortest_times_in_tile)
        best_times = materialize(
            best_times.unionByName(updates).groupBy("cell").agg(min_micros, is_relaxed)
        )


def propagate_weights(cells: DataFrame, links: DataFrame) -> DataFrame:
    """Propagate a unit weight from every ``cell`` and return the total ``passed`` through each.

    A link's ``chance`` is its transition probability, and ``leads_on`` indicates whether its target
    has outgoing links. Each cell's outgoing probabilities must sum to less than 1.

    Weight that cycles between distant tiles decays slowly, so each iteration starts from the
    combination of previous iterates that minimizes the residual (Anderson acceleration). Any
    coefficients that sum to 1 give the same result, so this only affects the iteration count.
    """
    state = cells.selectExpr("cell", "0D AS passed", "1D AS waiting")
    residuals = []
    for iteration in count():
        arrivals = state.select("cell", "passed", "waiting").filter("waiting != 0")
        updates = _solve_tiles(arrivals, links, iteration, _propagate_weights_in_tile)
        combined = state.withColumn("waiting", F.lit(0.0)).unionByName(
            updates, allowMissingColumns=True
        )
        history = range(iteration + 1)[-BLENDED_PASSES:]
        sum_exprs = (
            F.sum(name if i == iteration else f"{name}_{i}").alias(f"{name}_{i}")
            for name in ("passed", "waiting")
            for i in history
        )
        iterates = materialize(combined.groupBy("cell").agg(*sum_exprs))

        products_sql = ", ".join(
            f"sum(waiting_{a} * waiting_{b})" for a in history for b in history
        )
        stats = iterates.selectExpr(
            f"sum(abs(waiting_{iteration}))", f"array({products_sql})"
        )
        residual, dot_products = stats.first()
        if (residual or 0) < WEIGHT_TOLERANCE:
            return iterates.selectExpr("cell", f"passed_{iteration} AS passed")
        residuals.append(residual)
        coeffs = (
            dict(zip(history, _solve_blend_coefficients(dot_products)))
            if _is_converging(residuals)
            else {iteration: 1.0}
        )
        state = iterates.withColumns(
            {
                name: F.expr(" + ".join(f"{coeffs[i]}D * {name}_{i}" for i in coeffs))
                for name in ("passed", "waiting")
            }
        )


def _solve_blend_coefficients(dot_products: Sequence[float]) -> np.ndarray:
    """Solve for the coefficients, summing to 1, that minimize the norm of the combined residual.

    ``dot_products`` is the flattened Gram matrix of the residual vectors.
    """
    size = round(len(dot_products) ** 0.5)
    gram = np.reshape(dot_products, (size, size))
    norms = np.sqrt(gram.diagonal())
    regularized_gram = gram / np.outer(norms, norms) + BLEND_DAMPING * np.eye(size)
    coeffs = np.linalg.solve(regularized_gram, 1 / norms) / norms
    return coeffs / coeffs.sum()


def _is_converging(residuals: Sequence[float]) -> bool:
    """Return whether the residual has more than halved over every ``BLENDED_PASSES`` iterations.

    Anderson acceleration can stall, whereas plain iteration always converges.
    """
    return all(
        later < earlier / 2
        for earlier, later in zip(residuals, residuals[BLENDED_PASSES:])
    )


def _solve_tiles(
    arrivals: DataFrame,
    links: DataFrame,
    iteration: int,
    solver: Callable[[pa.Table, pa.Table], pa.Table],
) -> DataFrame:
    """Apply ``solver`` to each tile's arrivals and links. The output has the arrivals' schema."""
    shift = iteration * TILE_SHIFT
    tile_keys = ["tile_y", "tile_x"]

    def add_tile_keys(df: DataFrame) -> DataFrame:
        # Re-alias the columns to avoid ambiguous references when both sides share a source table.
        with_coords = df.toDF(*df.columns).select("*", *cell_from_id("cell", "tile"))
        tile_exprs = {
            axis: F.floor((F.col(axis) + shift) / TILE_CELLS) for axis in tile_keys
        }
        return with_coords.withColumns(tile_exprs)

    active = add_tile_keys(arrivals)
    links = add_tile_keys(links).join(active, tile_keys, "left_semi")
    return (
        active.groupBy(*tile_keys)
        .cogroup(links.groupBy(*tile_keys))
        .applyInArrow(solver, arrivals.schema)
    )


def _index_cells(arrivals: pa.Table, links: pa.Table) -> tuple[np.ndarray, ...]:
    """Return a tile's cell ids and indices into them for arrivals, link sources and targets."""
    id_arrays = [
        column.to_numpy()
        for column in (arrivals["cell"], links["cell"], links["target"])
    ]
    cells = np.unique(np.concatenate(id_arrays))
    return cells, *(np.searchsorted(cells, ids) for ids in id_arrays)


def _shortest_times_in_tile(arrivals: pa.Table, links: pa.Table) -> pa.Table:
    """Compute the shortest time to each cell reachable through a tile's links.

    ``followed`` marks the cells whose outgoing links have been relaxed.
    """
    cells, arrival_idx, src_idx, dst_idx = _index_cells(arrivals, links)
    cost = links["cost"].to_numpy()
    best_times = np.full(len(cells), UNREACHED)
    best_times[arrival_idx] = arrivals["micros"].to_numpy()
    improved = best_times < UNREACHED
    while improved.any():
        prev_times = best_times.copy()
        active = improved[src_idx]
        np.minimum.at(
            best_times, dst_idx[active], best_times[src_idx[active]] + cost[active]
        )
        improved = best_times < prev_times
    is_relaxed = np.isin(np.arange(len(cells)), np.concatenate([arrival_idx, src_idx]))
    return pa.table(
        {"cell": cells, "micros": best_times, "followed": is_relaxed}
    ).filter(best_times < UNREACHED)


def _propagate_weights_in_tile(arrivals: pa.Table, links: pa.Table) -> pa.Table:
    """Propagate incoming weight through a tile, returning ``passed`` and ``waiting`` per cell.

    ``waiting`` is the residual weight at cells whose outgoing links belong to another tile.
    """
    cells, arrival_idx, src_idx, dst_idx = _index_cells(arrivals, links)
    probabilities = links["chance"].to_numpy()
    is_external = np.zeros(len(cells), bool)
    is_external[dst_idx[links["leads_on"].to_numpy()]] = True
    is_external[src_idx] = False
    delta = np.bincount(arrival_idx, arrivals["waiting"].to_numpy(), len(cells))
    total_weight = delta.copy()
    tolerance = np.abs(delta).sum() * np.finfo(float).eps
    while np.abs(delta).sum() > max(tolerance, np.finfo(float).tiny):
        delta = np.bincount(dst_idx, delta[src_idx] * probabilities, len(cells))
        total_weight += delta
    residual = total_weight * is_external
    return pa.table(
        {"cell": cells, "passed": total_weight - residual, "waiting": residual}
    )
