"""Sampling and fold assignment for labelled classifier training data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(id_col: str, fold: int, num_folds: int) -> Column:
    """Return whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; null for null ids."""
    return F.crc32(F.col(id_col).cast("string")) % num_folds == fold


def sample_labelled_documents(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_labelled: int,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``text`` and ``label`` for at most ``max_labelled`` documents, sampled by id hash.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 1. The limit keeps the
    sampled labels small enough to broadcast, which avoids shuffling the texts.
    """
    sampled_labels = (
        labels.select(
            F.col(id_col).alias("key"), F.col(label_col).try_cast("int").alias("label")
        )
        .filter("key IS NOT NULL AND label IN (0, 1)")
        .groupBy("key")
        .agg(F.max("label").alias("label"))
        .orderBy(F.xxhash64("key"), "key")
        .limit(max_labelled)
    )
    texts = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text"))
    return texts.join(F.broadcast(sampled_labels), "key").select("text", "label")
