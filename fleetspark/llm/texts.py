"""Handing text columns to Python tasks, in portions of bounded size."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

BATCH_SLICE_BYTES = 2**20


def sanitize_text(text: Column | str) -> Column:
    """The text as valid UTF-8; null counts as empty."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def map_texts(
    text: Column | str, function: Callable[[str], object], returns: str
) -> Column:
    """Apply ``function`` to each whole text. Texts come in Arrow batches, unpacked one by one."""
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    def each_text(texts: pa.Array) -> pa.Array:
        return pa.array([function(value.as_py()) for value in texts], arrow_type)

    return F.arrow_udf(each_text, result_type)(sanitize_text(text))


def select_texts_with_size(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only ``doc_id``, the whole ``text`` and its ``size`` in bytes."""
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        sanitize_text(text_col).alias("text"),
    )
    return texts.withColumn("size", F.octet_length("text"))


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches into slices whose ``size`` adds up to ``PORTION_BYTES``, plus at most one row."""
    for batch in batches:
        sizes = batch["size"].to_numpy()
        portion = (np.cumsum(sizes) - sizes) // BATCH_SLICE_BYTES
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(portion, prepend=-1)), len(batch)]
        ):
            yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of text or binary values back to back, and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def split_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.LargeBinaryArray:
    """The stretches of ``data`` between consecutive offsets, as binary values, without copying."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
