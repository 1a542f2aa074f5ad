"""Near-duplicate prefiltering on 4-bit quantised vectors, with no false negatives.

A vector's ``sketch`` is its quantised direction, and ``blur`` is an upper bound on the angular
quantisation error. By the triangle inequality, the angle between two vectors is at least the angle
between their sketches minus both error bounds.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from fleetspark.llm.texts import split_bytes, flatten_bytes

MAX_QUANTISATION_LEVEL = 7
# Allows for rounding error in single-precision cosine similarities.
TOLERANCE = 1e-3


def sketch_vectors(matrix: np.ndarray) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return each non-zero row's packed 4-bit sketch and its error bound in whole degrees."""
    matrix = np.pad(matrix, [(0, 0), (0, matrix.shape[1] % 2)])
    quantised = np.rint(
        matrix / np.abs(matrix).max(axis=1, keepdims=True) * MAX_QUANTISATION_LEVEL
    )
    cosines = np.einsum("ij,ij->i", _normalize_rows(matrix), _normalize_rows(quantised))
    error_bounds = np.degrees(np.arccos(cosines.clip(-1, 1))).astype(np.int8) + 1
    high = quantised[:, ::2].astype(np.int8)
    low = quantised[:, 1::2].astype(np.int8)
    packed = high << 4 | low & 15
    offsets = np.arange(len(packed) + 1) * packed.shape[1]
    return split_bytes(packed.ravel(), offsets).cast(pa.binary()), error_bounds


def screen(
    batches: Iterator[pa.RecordBatch], window: int, min_cosine: float
) -> Iterator[pa.RecordBatch]:
    """Yield rows that may have a near-duplicate in the window, based on ``sketch`` and ``blur``.

    The first and last ``window`` rows are always kept because some of their neighbours are outside
    these batches.
    """
    pending, pending_mask = [], np.ones(window, bool)
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        keep_mask = np.pad(
            _has_candidate_neighbour(rows, window, min_cosine),
            (0, max(window - len(rows), 0)),
        )
        keep_mask[:window] |= pending_mask
        flush_count = len(keep_mask) - window
        yield rows[:flush_count].filter(keep_mask[:flush_count])
        pending = [rows[flush_count:]]
        pending_mask = keep_mask[flush_count:]
    yield from pending


def _has_candidate_neighbour(
    rows: pa.RecordBatch, window: int, min_cosine: float
) -> np.ndarray:
    unit_vectors = _normalize_rows(_unpack_sketches(rows["sketch"]))
    errors = rows["blur"].to_numpy() * (math.pi / 180)
    has_candidate = np.zeros(len(rows), bool)
    for start in range(0, len(rows), window):
        block = slice(start, start + window)
        neighbours = slice(start, start + 2 * window)
        max_angles = np.minimum(
            math.acos(min_cosine) + errors[block] + errors[neighbours].max(), math.pi
        )
        is_close = (
            unit_vectors[block] @ unit_vectors[neighbours].T
            >= np.float32(np.cos(max_angles) - TOLERANCE)[:, None]
        )
        np.fill_diagonal(is_close, False)
        has_candidate[block] |= is_close.any(axis=1)
        has_candidate[neighbours] |= is_close.any(axis=0)
    return has_candidate


def _unpack_sketches(sketches: pa.BinaryArray) -> np.ndarray:
    """Unpack sketches into matrix rows, zero-padded to the length of the longest."""
    data, offsets = flatten_bytes(sketches)
    lengths = np.diff(offsets)
    packed = np.zeros((len(lengths), lengths.max()), np.int8)
    packed[np.arange(lengths.max()) < lengths[:, None]] = data.view(np.int8)
    quantised = np.stack([packed >> 4, packed << 4 >> 4], axis=-1)
    return quantised.reshape(len(packed), -1).astype(np.float32)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
