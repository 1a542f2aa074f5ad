"""Packing of documents into fixed-length training sequences, without splitting those that fit."""

import math
from collections import defaultdict, deque
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetspark.llm.bin_completion import pack_sizes
from fleetspark.llm.bpe import ByteBpe
from fleetspark.llm.texts import split_bytes, slice_batches, select_texts_with_size

# Rounding wastes about half a sequence per pool, an overhead of about 0.01% at this size.
POOL_DOCUMENTS = 16_384
SEARCH_STEPS_PER_PIECE = 128
SEQUENCES_PER_POOL = 2**32


def tokenize_and_split(
    docs: DataFrame,
    bpe: ByteBpe,
    capacity: int = 2048,
    end_id: int = 0,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split it if it exceeds ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and ``ids``, the piece's token
    ids as little-endian uint32. Only a document's first piece can be shorter than ``capacity``.

    A null or empty text yields one piece containing ``end_id``. Rows with a null or duplicate id
    are processed normally. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    return select_texts_with_size(docs, id_col, text_col).mapInArrow(
        partial(_tokenize_and_split_batches, bpe=bpe, capacity=capacity, end_id=end_id),
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    num_documents: int,
    capacity: int = 2048,
    *,
    pool_documents: int = POOL_DOCUMENTS,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, aiming to minimize the sequence count.

    ``num_documents`` is the approximate document count. Pieces are hash-partitioned into pools,
    each a representative sample of the lengths. Each pool is packed with best-fit decreasing, then
    improved by bin completion until it reaches a lower bound or exhausts its step budget.
    Full-length pieces bypass bin packing.

    Requires ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``, as produced by
    ``tokenize_and_split``. Other columns are preserved, and ``sequence_id`` and ``offset`` are
    replaced. Pieces of equal length are assigned in id order, duplicate rows are packed separately,
    and empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    num_pools = max(1, math.ceil(num_documents / pool_documents))
    pool_id = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(num_pools)).cast("int")
    pooled_pieces = pieces.select(pool_id.alias("pool"), F.struct("*").alias("row"))
    schema = pooled_pieces.selectExpr("row", "0L AS sequence_id", "0L AS offset").schema

    def pack(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return _pack_pool(key[0].as_py() * SEQUENCES_PER_POOL, batches, capacity)

    # Run one task per pool. Sorting keeps the result deterministic across task retries.
    sort_cols = ["pool", F.desc("row.length"), "row.doc_id", "row.piece"]
    sorted_pieces = pooled_pieces.repartitionById(
        num_pools, "pool"
    ).sortWithinPartitions(*sort_cols)
    packed = sorted_pieces.groupBy("pool").applyInArrow(pack, schema)
    return packed.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def _tokenize_and_split_batches(
    batches: Iterator[pa.RecordBatch], bpe: ByteBpe, capacity: int, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        encoded = [bpe.encode(text) for text in batch["text"].to_pylist()]
        token_counts = np.array([len(tokens) for tokens in encoded])
        token_ids = np.insert(np.concatenate(encoded), np.cumsum(token_counts), end_id)
        num_full_pieces, remainders = np.divmod(token_counts, capacity)
        doc_indices = np.repeat(np.arange(len(batch)), num_full_pieces + 1)
        piece_indices = np.arange(len(doc_indices)) - np.searchsorted(
            doc_indices, doc_indices
        )
        end = remainders[doc_indices] + 1 + piece_indices * capacity
        length = np.minimum(end, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": end - length,
                "length": length,
                "ids": split_bytes(token_ids, np.r_[0, np.cumsum(length)]).cast(
                    pa.binary()
                ),
            }
        )


def _pack_pool(
    next_sequence_id: int, batches: Iterator[pa.RecordBatch], capacity: int
) -> Iterator[pa.RecordBatch]:
    """Pack one pool's pieces into sequences. Input must be sorted by descending length."""

    def build_batch(
        rows: pa.Array, sequence_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.RecordBatch:
        return pa.record_batch(
            [rows, sequence_ids, offsets], ["row", "sequence_id", "offset"]
        )

    short_piece_chunks = []
    for batch in batches:
        num_full = np.count_nonzero(batch["row"].field("length").to_numpy() == capacity)
        yield build_batch(
            batch["row"][:num_full],
            next_sequence_id + np.arange(num_full),
            np.zeros(num_full, np.int64),
        )
        next_sequence_id += num_full
        if num_full < len(batch):
            short_piece_chunks.append(batch["row"][num_full:])

    lengths = [
        length
        for chunk in short_piece_chunks
        for length in chunk.field("length").to_pylist()
    ]
    rows_by_length = defaultdict(deque)
    for row, length in enumerate(lengths):
        rows_by_length[length].append(row)
    assignments = np.zeros((2, len(lengths)), np.int64)
    sequences = pack_sizes(lengths, capacity, SEARCH_STEPS_PER_PIECE * len(lengths))
    for sequence_id, sizes in enumerate(sequences, next_sequence_id):
        for size, offset in zip(sizes, accumulate(sizes, initial=0)):
            assignments[:, rows_by_length[size].popleft()] = sequence_id, offset
    for chunk, start in zip(
        short_piece_chunks, accumulate(map(len, short_piece_chunks), initial=0)
    ):
        yield build_batch(chunk, *assignments[:, start : start + len(chunk)])
