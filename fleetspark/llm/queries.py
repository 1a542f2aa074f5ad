"""Entry points that run each operator in this package on a corpus with production settings.

A corpus is a directory with the Parquet tables ``documents`` (doc_id, text, ...), ``labels``
(doc_id, quality, toxic) and ``embeddings`` (vec_id, embedding). Results are summary reports, so
large outputs such as token ids are replaced by their digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetspark.llm.bpe import ByteBpe
from fleetspark.llm.chunk_reuse import encode_documents
from fleetspark.llm.embedding_dedup import near_duplicate_vectors
from fleetspark.llm.labels import in_fold
from fleetspark.llm.licenses import scan_licenses
from fleetspark.llm.packing import tokenize_and_split, pack_pieces
from fleetspark.llm.pii import RECOGNIZERS, find_personal_data
from fleetspark.llm.quality import QualityModel, fit_quality, score_quality
from fleetspark.llm.sharding import assign_shards
from fleetspark.llm.simhash import near_duplicates
from fleetspark.llm.texts import sanitize_text
from fleetspark.llm.top_k import build_index, top_k
from fleetspark.llm.toxicity import Lexicon, learn_lexicon, score_toxicity

TOXIC_FROM, GOOD_FROM = 0.5, 0.7
# (held-out fold, number of folds) for each classifier.
TOXICITY_HELD_OUT = (0, 5)
QUALITY_HELD_OUT = (2, 4)
SHINGLE_WORDS, MAX_BIT_DISTANCE = 3, 2
SEQUENCE_TOKENS = 2048
SHARDS, RECORD_OVERHEAD_BYTES = 40, 16

# DuckDB SQL reference implementations of nearest_vectors and shard_assignment.
NEAREST_VECTORS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM quantised q JOIN quantised v ON q.vec_id % 50 = 0 AND q.vec_id != v.vec_id
)
SELECT query_id,
    (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank,
    vec_id, score
FROM scored
QUALIFY rank <= 5
"""
SHARD_ASSIGNMENT_SQL = """
WITH sized AS (
    SELECT doc_id, strlen(coalesce(text, '')) + 16 AS size, md5(coalesce(text, '')) AS digest
    FROM documents
), laid AS (
    SELECT *, sum(size) OVER (ORDER BY digest, doc_id) AS row_end,
        sum(size) OVER (ORDER BY digest) AS group_end,
        sum(size) OVER (PARTITION BY digest) AS group_size
    FROM sized
), cut AS (
    SELECT *, (if(group_size <= max(size) OVER (), 2 * group_end - group_size, 2 * row_end - size)
        * 40 // (2 * sum(size) OVER ()))::INT AS shard
    FROM laid
)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY row_end) - 1 AS slot
FROM cut
"""


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{corpus_dir}/{name}.parquet")


def corpus_lexicon(spark: SparkSession, corpus_dir: str) -> Lexicon:
    """Learn a toxicity lexicon from the corpus labels, excluding the held-out fold."""
    labels = read_table(spark, corpus_dir, "labels").filter(
        ~in_fold("doc_id", *TOXICITY_HELD_OUT)
    )
    return learn_lexicon(read_table(spark, corpus_dir, "documents"), labels)


def corpus_quality_model(spark: SparkSession, corpus_dir: str) -> QualityModel:
    """Fit a quality model on the corpus labels, excluding the held-out fold."""
    labels = read_table(spark, corpus_dir, "labels").filter(
        ~in_fold("doc_id", *QUALITY_HELD_OUT)
    )
    return fit_quality(read_table(spark, corpus_dir, "documents"), labels)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th vector by quantised inner product."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return top_k(
        build_index(vectors, scale=256), vectors.filter("vec_id % 50 = 0"), k=5
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    scored = score_toxicity(
        read_table(spark, sf_dir, "documents"), corpus_lexicon(spark, sf_dir)
    )
    return _predictions(scored, TOXICITY_HELD_OUT, TOXIC_FROM)


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    model = corpus_quality_model(spark, sf_dir)
    scored = score_quality(read_table(spark, sf_dir, "documents"), model)
    return _predictions(scored, QUALITY_HELD_OUT, GOOD_FROM)


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document piece's position in the training sequences and its token checksum."""
    docs = read_table(spark, sf_dir, "documents")
    pieces = tokenize_and_split(docs, ByteBpe.load(spark), SEQUENCE_TOKENS)
    digests = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(digests, docs.count(), SEQUENCE_TOKENS)


def token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    bpe = ByteBpe.load(spark)
    return encode_documents(read_table(spark, sf_dir, "documents"), bpe).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids"), 256).alias("decoded_sha256"),
    )


def shard_assignment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 40 shards balanced by byte size, keeping duplicate texts adjacent."""
    text = sanitize_text("text")
    doc_sizes = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.octet_length(text).cast("long") + RECORD_OVERHEAD_BYTES).alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.unhex(F.md5(text)).alias("digest"),
    )
    return assign_shards(
        doc_sizes, SHARDS, F.col("size"), group=F.col("digest")
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's hexadecimal fingerprint and near-duplicate group."""
    groups = near_duplicates(
        read_table(spark, sf_dir, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return all PII spans per document, plus counts and a digest of its base spans."""

    def format_spans(spans: Column | str) -> Column:
        entries = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(entries, ",")

    def count_spans(kind: str) -> Column:
        matches = F.filter("spans.kind", lambda span_kind: span_kind == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    return find_personal_data(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        *(
            count_spans(recognizer.kind)
            for recognizer in RECOGNIZERS
            if recognizer.is_base
        ),
        F.sha2(format_spans(F.filter("spans", lambda span: span.is_base)), 256).alias(
            "base_sha256"
        ),
        format_spans("spans").alias("spans"),
    )


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's neighbour count, group and keep flag at a cosine threshold of 0.9."""
    return near_duplicate_vectors(
        read_table(spark, sf_dir, "embeddings"), min_cosine=0.9
    )


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize each document's base phrase matches, licence labels and highest confidence."""
    base_matches = F.filter("detections", lambda detection: detection.kind == "base")
    return scan_licenses(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base_matches["label"])), ",").alias(
            "base_labels"
        ),
        F.array_join("labels", ",").alias("labels"),
        "score",
    )


def _predictions(
    scored: DataFrame, held_out: tuple[int, int], threshold: float
) -> DataFrame:
    return scored.select(
        "doc_id",
        in_fold("doc_id", *held_out).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
