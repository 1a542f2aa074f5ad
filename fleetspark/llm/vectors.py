"""Helpers for reading embedding columns."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def finite_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Return one row per ``vec_id`` with its smallest valid ``vector``, or null if it has none.

    A vector with a null or non-finite component is invalid. Rows with a null id are dropped.
    """
    is_finite = F.forall(vector_col, lambda component: F.abs(component) < float("inf"))
    return (
        df.select(
            F.col(id_col).cast("long").alias("vec_id"),
            F.when(is_finite, F.col(vector_col)).alias("vector"),
        )
        .filter("vec_id IS NOT NULL")
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert vectors to rows of a matrix of doubles, zero-padded to the longest vector."""
    lengths = pc.list_value_length(vectors).to_numpy()
    value_mask = np.arange(lengths.max(initial=1)) < lengths[:, None]
    matrix = np.zeros(value_mask.shape)
    matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
    return matrix
