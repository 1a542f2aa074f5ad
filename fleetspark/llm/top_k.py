"""Exact top-k search by inner product, on a bit-sliced index.

Each index block stores one bitmap over its rows for each bit of each quantised attribute. Scores
are summed with bitwise adders, 64 rows per machine word, and are themselves bit-sliced, so the top
rows can be selected from the most significant slice down without unpacking any other scores.
"""

import math
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.llm.vectors import as_matrix, finite_vectors
from fleetspark.session import materialize

MAX_ATTRIBUTE = 2**62
MAX_SCORE = 2**63 - 1
BLOCK_SCHEMA = "block long, ids array<long>, minima array<long>, slices binary"


@dataclass(frozen=True)
class BitSlicedIndex:
    """``blocks`` has one row per block, numbered below ``block_count``, and can be saved."""

    blocks: DataFrame
    block_count: int
    scale: int


def build_index(
    vectors: DataFrame,
    scale: int = 256,
    *,
    block_rows: int = 16_384,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> BitSlicedIndex:
    """Build a bit-sliced index with about ``block_rows`` vectors per block.

    Each component x is quantised to floor(scale * x). Rows with a null id, a null vector or a null
    or non-finite component are dropped. Rows are deduplicated by id, keeping the smallest vector.
    Other columns are ignored.
    """
    partitioned, block_count = _hash_partition_vectors(
        vectors, "block", block_rows, id_col, vector_col
    )
    blocks = partitioned.groupBy("block").applyInArrow(
        lambda group: _build_index_block(group, scale), BLOCK_SCHEMA
    )
    return BitSlicedIndex(materialize(blocks), block_count, scale)


def top_k(
    index: BitSlicedIndex,
    queries: DataFrame,
    k: int = 5,
    *,
    exclude_own_id: bool = True,
    batch_rows: int = 1_024,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top matches per query: ``query_id``, ``rank``, ``vec_id``, ``score``.

    The score is the exact inner product of the quantised vectors, and ties go to the smaller id.
    Each batch of about ``batch_rows`` queries is joined with each index block in a task of bounded
    size; neither side is broadcast. Queries are preprocessed as in ``build_index``. The shorter of
    two vectors is zero-padded, and components and scores too large for 64 bits saturate. The result
    is empty if the index or ``queries`` is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    partitioned, batch_count = _hash_partition_vectors(
        queries, "batch", batch_rows, id_col, vector_col
    )
    batches = partitioned.groupBy("batch").agg(
        F.collect_list(F.struct("vec_id", "vector")).alias("queries")
    )
    # Block-batch pairs are small but CPU-heavy, so their partitions must not be coalesced by size.
    num_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["block", "batch"]
    replicated_blocks = index.blocks.withColumn("batch", _explode_range(batch_count))
    replicated_batches = batches.withColumn("block", _explode_range(index.block_count))
    block_batch_pairs = replicated_blocks.repartition(num_partitions, *join_keys).join(
        replicated_batches.repartition(num_partitions, *join_keys), join_keys
    )

    search = partial(
        _search_blocks, scale=index.scale, k=k, exclude_own_id=exclude_own_id
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        block_batch_pairs.mapInArrow(search, "query_id long, vec_id long, score long")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


def _hash_partition_vectors(
    vectors: DataFrame, bucket_col: str, bucket_size: int, id_col: str, vector_col: str
) -> tuple[DataFrame, int]:
    """Return the valid vectors, hashed into buckets of about ``bucket_size``, and the bucket count."""
    valid_vectors = materialize(
        finite_vectors(vectors, id_col, vector_col).filter("vector IS NOT NULL")
    )
    bucket_count = max(1, math.ceil(valid_vectors.count() / bucket_size))
    return (
        valid_vectors.withColumn(
            bucket_col, F.pmod(F.xxhash64("vec_id"), F.lit(bucket_count))
        ),
        bucket_count,
    )


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1)))


def _quantise(vectors: pa.Array | pa.ChunkedArray, scale: int) -> np.ndarray:
    limit = MAX_ATTRIBUTE / scale
    return np.floor(as_matrix(vectors).clip(-limit, limit) * scale).astype(np.int64)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % 64)]
    packed = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed).view("<u8")


def _set_bit_indices(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _build_index_block(table: pa.Table, scale: int) -> pa.Table:
    """Build one block: sorted ids, each attribute's minimum, and bit-sliced offsets from it."""
    table = table.sort_by("vec_id")
    values = _quantise(table["vector"], scale)
    minima = values.min(axis=0)
    offsets = (values - minima).astype(np.uint64).T
    bit_depth = max(1, int(offsets.max()).bit_length())
    slices = np.stack(
        [_pack_bitmaps(offsets >> bit & 1 == 1) for bit in range(bit_depth)]
    )
    return pa.table(
        {
            "block": table["block"][:1],
            "ids": [table["vec_id"].to_numpy()],
            "minima": [minima],
            "slices": [slices.tobytes()],
        }
    )


def _search_blocks(
    meetings: Iterator[pa.RecordBatch], scale: int, k: int, exclude_own_id: bool
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` matches for every (block, query batch) pair in ``meetings``."""
    hit_type = pa.struct(
        [(name, pa.int64()) for name in ("query_id", "vec_id", "score")]
    )
    for pair in (row for batch in meetings for row in batch.to_struct_array()):
        ids = pair["ids"].values.to_numpy()
        minima = pair["minima"].as_py()
        all_rows_mask = _pack_bitmaps(np.ones(len(ids), bool))
        slices = np.frombuffer(pair["slices"].as_py(), "<u8")
        slices = slices.reshape(-1, len(minima), len(all_rows_mask))
        # Subtract an attribute by adding its bitwise complement and subtracting the maximum offset.
        signed_slices = np.concatenate([slices, ~slices], axis=1)
        max_offset = 2 ** len(slices) - 1

        query_ids, vectors = pair["queries"].values.flatten()
        query_matrix = _quantise(vectors, scale)[:, : len(minima)]
        query_matrix = np.pad(
            query_matrix, [(0, 0), (0, len(minima) - query_matrix.shape[1])]
        )
        hits = []
        for query_id, weights in zip(query_ids.to_pylist(), query_matrix):
            added, subtracted = _non_adjacent_form(weights)
            sum_slices = _weighted_sum(
                signed_slices, np.concatenate([added, subtracted])
            )
            base_score = math.sumprod(weights.tolist(), minima) - max_offset * sum(
                subtracted.tolist()
            )
            candidates = (
                _pack_bitmaps(ids != query_id) if exclude_own_id else all_rows_mask
            )
            for row in _select_top_k(sum_slices, candidates, k).tolist():
                word, bit = divmod(row, 64)
                score = base_score + sum(
                    (int(s[word]) >> bit & 1) << n for n, s in enumerate(sum_slices)
                )
                hits.append(
                    (query_id, ids[row], max(-MAX_SCORE, min(score, MAX_SCORE)))
                )
        yield pa.RecordBatch.from_struct_array(pa.array(hits, hit_type))


def _non_adjacent_form(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Express each weight as a difference with the fewest set bits, such as 7 = 8 - 1.

    This is the non-adjacent form. Each set bit it eliminates saves one addition.
    """
    half = weights >> 1
    differing_bits = (weights + half) ^ half
    return (weights + half) & differing_bits, half & differing_bits


def _weighted_sum(slices: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
    """Return the bit slices of the attributes' weighted sum, least significant first.

    Weights must be non-negative. Each set bit of a weight contributes its attribute's slices,
    shifted by that bit's position. The bitmaps at each position are summed together with the
    carries from the previous position.
    """
    bit_depth, attribute_count, word_count = slices.shape
    weight_bits = int(weights.max()).bit_length()
    shifts, attributes = np.nonzero(weights >> np.arange(weight_bits)[:, None] & 1)
    bitmaps = slices.reshape(-1, word_count)
    base_indices = attributes - shifts * attribute_count
    operands, carries = np.empty((2, 2 * len(shifts) + 1, word_count), slices.dtype)
    sum_slices = []
    carry_count = 0
    sorted_shifts = shifts.tolist()
    while carry_count or len(sum_slices) < bit_depth + weight_bits:
        bit = len(sum_slices)
        active_indices = base_indices[
            bisect_right(sorted_shifts, bit - bit_depth) : bisect_right(
                sorted_shifts, bit
            )
        ]
        operand_count = carry_count + len(active_indices)
        # No index needs clipping, but the default mode would copy everything twice.
        bitmaps.take(
            active_indices + bit * attribute_count,
            axis=0,
            out=operands[carry_count:operand_count],
            mode="clip",
        )
        carry_count = _carry_save_reduce(operands, operand_count, carries)
        sum_slices.append(operands[0].copy())
        operands, carries = carries, operands
    return sum_slices


def _carry_save_reduce(operands: np.ndarray, count: int, carries: np.ndarray) -> int:
    """Reduce the first ``count`` bitmaps to one in place; return the number of carries written.

    Each layer of carry-save adders reduces every three bitmaps to a sum and a carry.
    """
    if count % 2 == 0:
        operands[count] = 0
        count += 1
    carry_count = 0
    while adders := count // 3:
        b = operands[count - 2 * adders : count - adders]
        c = operands[count - adders : count]
        count -= 2 * adders
        a = operands[count - adders : count]
        carry = carries[carry_count : carry_count + adders]
        np.bitwise_and(a, b, out=carry)
        a ^= b
        carry |= np.bitwise_and(a, c, out=b)
        a ^= c
        carry_count += adders
    return carry_count


def _select_top_k(
    sum_slices: list[np.ndarray], candidates: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of the ``k`` candidate rows with the highest sums.

    Scanning from the most significant slice down, each row is selected, eliminated or still tied.
    Rows tied after the last slice have exactly the cutoff score and fill the remaining slots in
    row order.
    """
    selected = np.zeros_like(candidates)
    tied = candidates
    for bitmap in reversed(sum_slices):
        tentative = selected | tied & bitmap
        if np.bitwise_count(tentative).sum() > k:
            tied = tied & bitmap
        else:
            selected, tied = tentative, tied & ~bitmap
    return np.concatenate([_set_bit_indices(selected), _set_bit_indices(tied)])[:k]
