"""Preprocess a raw corpus into packed training sequences.

    spark-submit corpus_pipeline.py CORPUS OUTPUT

CORPUS contains the Parquet tables ``documents`` and ``labels``. The pipeline filters out toxic and
low-quality documents, removes near-duplicates, masks PII, then tokenizes and packs the result. The
two classifiers are trained on the corpus's labelled documents.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm import queries
from fleetspark.llm.bpe import ByteBpe
from fleetspark.llm.packing import tokenize_and_split, pack_pieces
from fleetspark.llm.pii import mask_personal_data
from fleetspark.llm.simhash import drop_near_duplicates
from fleetspark.session import build_session, scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the lexicon scores as toxic. Null and empty texts are kept."""
    return docs.filter(
        queries.corpus_lexicon(spark, sf_dir).score("text") < queries.TOXIC_FROM
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that meet the quality threshold. Null, empty and blank texts are dropped."""
    return docs.filter(
        queries.corpus_quality_model(spark, sf_dir).score("text") >= queries.GOOD_FROM
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group, dropping null ids."""
    return drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and recompute ``n_chars`` from the masked text. No rows are dropped."""
    return mask_personal_data(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, checksum and sequence position."""
    chunks = tokenize_and_split(docs, ByteBpe.load(spark), queries.SEQUENCE_TOKENS)
    chunks = chunks.withColumn("ids_crc32", F.crc32("ids"))
    return pack_pieces(chunks, docs.count(), queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_dedup", drop_near_copies),
    ("pii", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the corpus's documents and return the packed chunks.

    Each stage's output is checkpointed as Parquet in a new directory under ``spark.checkpoint.dir``
    and read back, so losing an executor only requires recomputing part of one stage.
    """
    checkpoint_dir = scratch_folder(spark, "corpus")
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a raw corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
