"""BPE tokenization with chunk-level deduplication, so repeated chunks are encoded only once.

Content-defined chunking with a rolling hash splits duplicate documents and shared passages into
the same chunks regardless of position. Chunk boundaries can fall inside words, so the tokens
around each boundary are re-encoded until they exactly match those of the unsplit text.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fleetspark.llm.bpe import ID_TYPE, ByteBpe, find_word_boundaries
from fleetspark.llm.texts import (
    split_bytes,
    flatten_bytes,
    slice_batches,
    select_texts_with_size,
)
from fleetspark.operators.joins import join_salted
from fleetspark.session import write_scratch_table

# Gear rolling hash: sums one random value per byte, shifted by its distance from the window end.
HASH_WINDOW = 32
BYTE_HASHES = np.random.default_rng(0).integers(2**32, size=256, dtype=np.uint32)
# A span packs a chunk's start and end offsets into one long to avoid a sort-based aggregation.
SPAN_BASE = 2**32


def encode_documents(
    docs_df: DataFrame,
    bpe: ByteBpe,
    *,
    chunk_bytes: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each row, identical to encoding the full text.

    Chunks of about ``chunk_bytes`` are counted by hash across the corpus. Each repeated chunk is
    encoded in the partition holding its first document, and its ids are joined to every
    occurrence, with salting for skewed keys. Texts are compressed and shuffled once, and only the
    vocabulary is broadcast.

    Null and empty texts produce no tokens, and long texts are never truncated. Rows with null or
    duplicate document ids, and duplicate rows, are encoded normally. Other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    texts_df = select_texts_with_size(docs_df, id_col, text_col).withColumn(
        "doc", F.xxhash64("doc_id", "text")
    )
    list_chunks = partial(_list_chunks, chunk_bytes=chunk_bytes)
    occurrences_df = write_scratch_table(
        texts_df.mapInArrow(list_chunks, "doc long, span long, chunk long")
    )
    compressed_df = texts_df.mapInArrow(
        _compress_texts, "doc long NOT NULL, doc_id long, size int, packed binary"
    )

    first_occurrences_df = (
        occurrences_df.groupBy("chunk")
        .agg(
            F.count("*").alias("n"),
            F.min("doc").alias("doc"),
            F.min_by("span", "doc").alias("span"),
        )
        .filter("n > 1")
        .groupBy("doc")
        .agg(F.collect_list(F.struct("span", "chunk")).alias("chunks"))
    )
    shared_chunks_df = compressed_df.join(first_occurrences_df, "doc").mapInArrow(
        partial(_encode_shared_chunks, bpe=bpe), "chunk long, ids binary"
    )
    reusable_chunks_df = (
        join_salted(occurrences_df, shared_chunks_df, ["chunk"])
        .groupBy("doc")
        .agg(F.collect_set(F.struct("span", "ids")).alias("chunks"))
    )
    return compressed_df.join(reusable_chunks_df, "doc", "left").mapInArrow(
        partial(_assemble_token_ids, bpe=bpe), "doc_id long, ids array<int>"
    )


def find_chunk_boundaries(
    data: np.ndarray, offsets: np.ndarray, chunk_bytes: int
) -> np.ndarray:
    """Return the sorted chunk boundary offsets for concatenated texts, starting at 0.

    Texts are split at character boundaries where the hash of the preceding ``HASH_WINDOW`` bytes
    is below a threshold. A candidate within one window of the previous candidate is dropped,
    since repetitive text can produce matches throughout.
    """
    hashes = BYTE_HASHES[data]
    for bit in range(HASH_WINDOW.bit_length() - 1):
        lag = 2**bit
        hashes[lag:] += hashes[:-lag] << lag
    splits = np.flatnonzero(hashes[:-1] < 2**32 // chunk_bytes) + 1
    text_starts = offsets[np.searchsorted(offsets, splits, "right") - 1]
    splits = splits[(splits - text_starts >= HASH_WINDOW) & (data[splits] >> 6 != 0b10)]
    return np.union1d(splits[np.diff(splits, prepend=0) >= HASH_WINDOW], offsets)


def repair_joins(
    bpe: ByteBpe, ids: np.ndarray, offsets: np.ndarray, splits: np.ndarray
) -> np.ndarray:
    """Correct the token ids of concatenated texts that were encoded in segments.

    ``splits`` holds the byte offsets where segments meet. The word spanning each split is
    re-encoded. If its ids change, they are replaced and the window is widened until they converge.
    Windows end at word boundaries, so a split cannot affect tokens outside its window.
    """
    data, token_starts = bpe.spell(ids)
    word_boundaries = find_word_boundaries(data, offsets)
    text_boundary_idx = np.searchsorted(word_boundaries, offsets)
    splits = np.setdiff1d(splits, word_boundaries)
    margin = 0
    while len(splits):
        word_idx = np.searchsorted(word_boundaries, splits)
        text_idx = np.searchsorted(offsets, splits)
        starts = word_boundaries[
            np.maximum(word_idx - 1 - margin, text_boundary_idx[text_idx - 1])
        ]
        ends = word_boundaries[
            np.minimum(word_idx + margin, text_boundary_idx[text_idx])
        ]
        # Clip overlapping windows so each starts where the previous one ends.
        starts = np.maximum(starts, np.r_[0, ends[:-1]])
        reencoded = [
            bpe.encode(str(data[start:end], "utf-8")).tobytes()
            for start, end in zip(starts, ends)
        ]

        bounds = np.r_[0, np.column_stack([starts, ends]).ravel(), len(data)]
        segments = split_bytes(ids, np.searchsorted(token_starts, bounds)).to_pylist()
        splits = splits[[old != new for old, new in zip(segments[1::2], reencoded)]]
        segments[1::2] = reencoded
        ids = np.frombuffer(b"".join(segments), ID_TYPE)
        token_starts = bpe.spell(ids)[1]
        margin = 2 * margin + 1
    return ids


def _list_chunks(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        splits = find_chunk_boundaries(data, offsets, chunk_bytes)
        hashes = [
            xxh3_64_intdigest(data[start:end])
            for start, end in pairwise(splits.tolist())
        ]
        rows = np.searchsorted(offsets, splits[1:]) - 1
        yield pa.record_batch(
            {
                "doc": batch["doc"].take(rows),
                "span": (splits[:-1] - offsets[rows]) * SPAN_BASE
                + splits[1:]
                - offsets[rows],
                "chunk": np.array(hashes, np.uint64).view(np.int64),
            }
        )


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    compress = zstandard.ZstdCompressor().compress
    for batch in slice_batches(batches):
        blobs = map(compress, batch["text"].cast(pa.large_binary()).to_pylist())
        yield batch.select(["doc", "doc_id", "size"]).append_column(
            "packed", pa.array(blobs)
        )


def _decompress_texts(
    batch: pa.RecordBatch,
) -> Iterator[tuple[bytes, list[tuple[int, int, object]]]]:
    """Yield each row's decompressed text and its chunks as sorted (start, end, payload) tuples."""
    decompress = zstandard.ZstdDecompressor().decompress
    for blob, chunks in zip(batch["packed"].to_pylist(), batch["chunks"].to_pylist()):
        entries = (chunk.values() for chunk in chunks or ())
        yield decompress(blob), sorted(
            (*divmod(span, SPAN_BASE), payload) for span, payload in entries
        )


def _encode_shared_chunks(
    batches: Iterator[pa.RecordBatch], bpe: ByteBpe
) -> Iterator[pa.RecordBatch]:
    id_dtype = bpe.narrowest_id_type()
    for batch in slice_batches(batches):
        encoded = {
            chunk: bpe.encode(text[start:end].decode(errors="ignore"))
            .astype(id_dtype)
            .tobytes()
            for text, chunks in _decompress_texts(batch)
            for start, end, chunk in chunks
        }
        yield pa.record_batch({"chunk": list(encoded), "ids": list(encoded.values())})


def _assemble_token_ids(
    batches: Iterator[pa.RecordBatch], bpe: ByteBpe
) -> Iterator[pa.RecordBatch]:
    """Encode the text between shared chunks, concatenate the segments and fix boundary tokens."""
    id_dtype = bpe.narrowest_id_type()
    for batch in slice_batches(batches):
        segments, offsets, splits = [], [0], []
        for text, chunks in _decompress_texts(batch):
            cursor = 0
            for start, end, packed_ids in chunks:
                ids = np.frombuffer(packed_ids, id_dtype).astype(ID_TYPE)
                # Guard against hash collisions: reuse ids only if they decode to the same bytes.
                decoded, _ = bpe.spell(ids)
                if (
                    cursor <= start < end <= len(text)
                    and decoded.tobytes() == text[start:end]
                ):
                    segments += [bpe.encode(text[cursor:start].decode()), ids]
                    splits += [offsets[-1] + start, offsets[-1] + end]
                    cursor = end
            segments.append(bpe.encode(text[cursor:].decode()))
            offsets.append(offsets[-1] + len(text))

        ids = repair_joins(
            bpe, np.concatenate(segments), np.array(offsets), np.array(splits, np.int64)
        )
        id_offsets = np.searchsorted(bpe.spell(ids)[1], offsets).astype(np.int32)
        id_lists = pa.ListArray.from_arrays(id_offsets, ids.astype(np.int32))
        yield pa.record_batch({"doc_id": batch["doc_id"], "ids": id_lists})
