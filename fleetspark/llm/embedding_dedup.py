"""Near-duplicate detection for embeddings, using passes over sorted random-projection LSH codes."""

import math
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.components import connected_components, map_to_root
from fleetspark.llm.crowds import (
    meets_cosine_threshold,
    count_neighbours,
    links_between_groups,
    rescale_vectors,
)
from fleetspark.llm.prefix_sums import filter_with_global_ranks, with_prefix_sums
from fleetspark.llm.screening import screen, sketch_vectors
from fleetspark.llm.vectors import finite_vectors
from fleetspark.operators.grid import smallest_linked
from fleetspark.operators.joins import join_salted
from fleetspark.session import materialize

CODE_BITS = 64
MIN_PASSES = 16
# Approximate limit on copies of the vectors per shuffle. A sketch is 1/8 the size of a vector.
COPIES_PER_BATCH = 4
PASSES_PER_SORT = 8 * COPIES_PER_BATCH
WINDOWS_PER_TILE = 8
WINDOWS_PER_BLOCK = 16
# Number of passes used to estimate the local density around each vector.
MEASURED_PASSES = 8
# Comparing this many blocks pairwise costs about as much as one more sort.
BLOCKS_PER_SORT = PASSES_PER_SORT


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.9,
    *,
    window: int = 256,
    recall: float = 0.99,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Group near-duplicate vectors by cosine similarity.

    Returns one row per vector: ``vec_id``, ``n_links``, ``component_id`` (the smallest id in its
    group) and ``kept``.

    Exact duplicates are merged first. Each pass then sorts all vectors lexicographically by the
    concatenated signs of random projections and compares each with the next ``window``. A pair is
    linked only if its cosine, in double precision, is at least ``min_cosine``. Groups are the
    connected components of the links from all passes. The passes sort compact sketches and fetch a
    full vector only if the sketches cannot rule out a link in its window (see ``screening``).

    ``recall`` is the target probability of finding a pair exactly at the threshold. Dense clusters
    need more passes, so each vector's hit probability is estimated from the local density of its
    codes. Vectors below the target get additional passes or, if cheaper, an all-pairs comparison.
    ``n_links`` counts every link within a group of any size, whether or not the pair was compared
    in a pass (see ``crowds``).

    Vectors that are null, empty, zero or contain a null or non-finite component have no links.
    Shorter vectors are zero-padded. Rows with a null id are dropped, and duplicate ids keep only
    their smallest vector. Other columns are ignored, and empty input produces empty output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall < 1 and window >= 1):
        raise ValueError(
            "needs 0 < min_cosine <= 1, 0 < recall < 1 and a window of at least 1"
        )
    is_nonzero = F.exists("vector", lambda component: component != 0)
    # This 128-bit hash is the join key for mapping results back to a vector's exact duplicates.
    digest = F.array(F.xxhash64("vector"), F.xxhash64(F.lit(1), "vector"))
    hashed_vectors = materialize(
        finite_vectors(vectors, id_col, vector_col)
        .withColumn("vector", F.when(is_nonzero, F.col("vector")))
        .withColumn("digest", digest)
    )
    distinct_vectors = materialize(
        hashed_vectors.filter("vector IS NOT NULL")
        .groupBy("digest", "vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    num_nodes = distinct_vectors.count()
    block_options = {
        "block_rows": WINDOWS_PER_BLOCK * window,
        "rows_at_once": COPIES_PER_BATCH * num_nodes,
    }
    nodes = distinct_vectors.drop("digest")
    links, dense_nodes = _search_links(
        nodes, num_nodes, min_cosine, window, recall, seed
    )
    components = materialize(connected_components(links))
    if not dense_nodes.isEmpty():
        dense_nodes = map_to_root(
            dense_nodes.withColumn("root", F.col("node")), "root", components
        )
        merged_roots = connected_components(
            links_between_groups(dense_nodes, min_cosine, **block_options)
        )
        components = materialize(
            map_to_root(components, "root", merged_roots).unionByName(merged_roots)
        )

    roots = components.selectExpr("root AS node", "root").distinct()
    members = materialize(nodes.join(components.unionByName(roots), "node"))
    neighbour_counts = count_neighbours(members, min_cosine, **block_options)
    link_counts = distinct_vectors.join(neighbour_counts, "node", "left").selectExpr(
        "digest",
        "coalesce(root, node) AS root",
        "copies + coalesce(partners, 0) - 1 AS n_links",
    )
    return (
        join_salted(
            hashed_vectors.drop("vector"),
            link_counts.filter("n_links > 0"),
            ["digest"],
            "left",
        )
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(root, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id = component_id"))
    )


def estimate_required_passes(
    num_vectors: int, min_cosine: float, window: int, recall: float
) -> int:
    """Estimate the passes needed to find a pair at the threshold with probability ``recall``.

    Assumes uniformly distributed vectors. A pass finds the pair if their codes have a common prefix
    shared by at most ``window`` other vectors.
    """
    hit_probability = _bit_collision_probability(min_cosine) ** _uniform_prefix_bits(
        num_vectors, window
    )
    return max(MIN_PASSES, math.ceil(-math.log1p(-recall) / hit_probability))


def _bit_collision_probability(cosine: float) -> float:
    return 1 - math.acos(cosine) / math.pi


def _uniform_prefix_bits(num_vectors: int, window: int) -> float:
    return math.log2(max(num_vectors / window, 2))


def _search_links(
    nodes: DataFrame,
    num_nodes: int,
    min_cosine: float,
    window: int,
    recall: float,
    seed: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the links found by LSH passes and the nodes in regions too dense to reach ``recall``.

    A node is dropped from the search once ``risk``, the probability of having missed a given link,
    is low enough. Any unresolved link therefore connects two of the remaining nodes.
    """
    block_rows = WINDOWS_PER_BLOCK * window
    rows_at_once = COPIES_PER_BATCH * num_nodes
    passes = range(estimate_required_passes(num_nodes, min_cosine, window, recall))
    nodes = nodes.withColumn("risk", F.lit(1.0))
    links = []
    while True:
        ranks = _candidate_ranks(nodes, passes, window, min_cosine, seed)
        candidates = materialize(nodes.select("node", "vector").join(ranks, "node"))
        num_shuffle_rows = candidates.agg(
            F.sum(F.size(F.array_compact("ranks")))
        ).first()[0]
        num_jobs = math.ceil(num_shuffle_rows / rows_at_once) if num_nodes else 1
        pass_batches = (range(job, len(passes), num_jobs) for job in range(num_jobs))
        links += [
            materialize(_compare_tiles(candidates, batch, window, min_cosine))
            for batch in pass_batches
        ]

        hit_probabilities = _estimate_hit_probabilities(
            nodes, num_nodes, passes[:MEASURED_PASSES], window, min_cosine, seed
        )
        nodes = nodes.drop("chance").join(hit_probabilities, "node")
        nodes = nodes.withColumn("risk", _miss_probability_after(len(passes)))
        nodes = materialize(nodes.filter(F.col("risk") > 1 - recall))
        num_nodes = nodes.count()
        lsh_preferred_nodes = nodes.filter(
            _miss_probability_after(num_nodes / block_rows) <= 1 - recall
        )
        if lsh_preferred_nodes.count() <= BLOCKS_PER_SORT * block_rows:
            return reduce(DataFrame.union, links), nodes.drop("risk", "chance")
        passes = range(passes.stop, passes.stop + PASSES_PER_SORT)


def _miss_probability_after(passes: float) -> Column:
    return F.col("risk") * F.pow(1 - F.col("chance"), float(passes))


def _estimate_hit_probabilities(
    nodes: DataFrame,
    num_nodes: int,
    passes: range,
    window: int,
    min_cosine: float,
    seed: int,
) -> DataFrame:
    """Estimate ``chance``, the per-node probability that one pass finds a link at the threshold.

    A neighbour is found if it shares a longer prefix with the node than the codes a window away do.
    Bits beyond those needed for uniformly distributed vectors count twice, since the hyperplanes
    that split a cluster are also the most likely to separate a pair within it. A run of identical
    codes longer than the window is conservatively given zero probability.
    """
    codes = _compute_lsh_codes(nodes, passes, seed).select("pass_no", "code", "node")
    stride_window = Window.partitionBy(
        "pass_no", F.col("rows_before") % window
    ).orderBy("rows_before")
    common_prefix_lengths = (
        F.lit(CODE_BITS) - F.length(F.bin(F.col("code").bitwiseXOR(F.col(side))))
        for side in ("before", "after")
    )
    prefix_bits = F.avg(F.greatest(*common_prefix_lengths, F.lit(0)) + 1)
    excess_bits = F.greatest(
        prefix_bits - _uniform_prefix_bits(num_nodes, window), F.lit(0)
    )
    untied_fraction = F.expr("avg(int(NOT (code <=> before OR code <=> after)))")
    return (
        with_prefix_sums(codes, codes.columns)
        .withColumns(
            {
                "before": F.lag("code").over(stride_window),
                "after": F.lead("code").over(stride_window),
            }
        )
        .groupBy("node")
        .agg(
            (
                untied_fraction
                * F.pow(
                    _bit_collision_probability(min_cosine), prefix_bits + excess_bits
                )
            ).alias("chance")
        )
    )


def _candidate_ranks(
    nodes: DataFrame, passes: range, window: int, min_cosine: float, seed: int
) -> DataFrame:
    """Return the nodes that may have a link, with ``ranks``, their sort position in each pass.

    A rank is null if the sketches prove that no vector in the node's window meets the threshold.
    """

    def filter_candidates(sorted_codes: DataFrame) -> DataFrame:
        screen_batches = partial(screen, window=window, min_cosine=min_cosine)
        return sorted_codes.mapInArrow(screen_batches, sorted_codes.schema).drop(
            "code", "sketch", "blur"
        )

    def rank_candidates(pass_batch: range) -> DataFrame:
        codes = _compute_lsh_codes(nodes, pass_batch, seed)
        # Break ties differently in each pass so that nodes with equal codes get new neighbours.
        return filter_with_global_ranks(
            codes, ["pass_no", "code", F.xxhash64("pass_no", "node")], filter_candidates
        )

    pass_batches = (
        passes[n : n + PASSES_PER_SORT] for n in range(0, len(passes), PASSES_PER_SORT)
    )
    rank_by_pass = F.map_from_entries(
        F.collect_list(F.struct("pass_no", "rows_before"))
    )
    ranks = F.transform(
        F.lit(np.array(passes)), lambda n: F.try_element_at("by_pass", n)
    )
    return (
        reduce(DataFrame.union, map(rank_candidates, pass_batches))
        .groupBy("node")
        .agg(rank_by_pass.alias("by_pass"))
        .select("node", ranks.alias("ranks"))
    )


def _compare_tiles(
    candidates: DataFrame, passes: range, window: int, min_cosine: float
) -> DataFrame:
    """Split each pass's sorted rows into tiles that overlap by one window, and search each tile."""
    tile_rows = WINDOWS_PER_TILE * window
    rank = F.get("ranks", "pass_no")
    tiles = F.sequence(F.floor((rank - window) / tile_rows), F.floor(rank / tile_rows))
    return (
        candidates.withColumn("pass_no", F.explode(F.lit(list(passes))))
        .filter(rank.isNotNull())
        .select(
            "node",
            "vector",
            "pass_no",
            rank.alias("rank"),
            F.explode(tiles).alias("tile"),
        )
        .groupBy("pass_no", "tile")
        .applyInArrow(
            lambda tile: _search_tile(tile, window, min_cosine), "a long, b long"
        )
    )


def _compute_lsh_codes(nodes: DataFrame, passes: range, seed: int) -> DataFrame:
    return nodes.select("node", "vector").mapInArrow(
        partial(_hash_batches, passes=passes, seed=seed),
        "node long, pass_no long, blur byte, code long, sketch binary",
    )


def _hash_batches(
    batches: Iterator[pa.RecordBatch], passes: range, seed: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        matrix = rescale_vectors(batch["vector"])
        sketches, sketch_errors = sketch_vectors(matrix)
        for pass_no in passes:
            hyperplanes = np.random.default_rng([seed, pass_no]).normal(
                size=(matrix.shape[1], CODE_BITS)
            )
            codes = np.packbits(matrix @ hyperplanes > 0).view(">i8").astype(np.int64)
            columns = [
                batch["node"],
                np.full(len(batch), pass_no),
                sketch_errors,
                codes,
                sketches,
            ]
            yield pa.record_batch(
                columns, ["node", "pass_no", "blur", "code", "sketch"]
            )


def _search_tile(tile: pa.Table, window: int, min_cosine: float) -> pa.Table:
    """Link each node ``a`` to ``b``, the lowest-ranked node of its connected component in the tile.

    Individual matching pairs stay local to the task.
    """
    tile = tile.sort_by("rank")
    matrix = rescale_vectors(tile["vector"])
    ranks = tile["rank"].to_numpy()
    nodes = tile["node"].to_numpy()
    next_tile_rank = (tile["tile"][0].as_py() + 1) * WINDOWS_PER_TILE * window
    overlap_start = np.searchsorted(ranks, next_tile_rank)

    pairs = [np.empty((2, 0), np.intp)]
    for start in range(0, overlap_start, window):
        end = min(start + window, overlap_start)
        is_similar = meets_cosine_threshold(
            matrix[start:end], matrix[start : end + window], min_cosine
        )
        pairs.append(np.add(np.nonzero(np.triu(is_similar, 1)), start))
    left, right = np.concatenate(pairs, axis=1)
    in_window = ranks[right] - ranks[left] <= window
    roots = nodes[smallest_linked(left[in_window], right[in_window], len(tile))]
    return pa.table({"a": nodes, "b": roots}).filter(nodes != roots)
